"""Date and time arithmetic on epoch milliseconds, always in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr

from curbwatch.settings import DAY_MS, HOUR_MS

FIRST_MS, LAST_MS = -(2**63), 2**63 - 1


def add_duration_sql(ts_ms: str, duration_ms: int | str) -> str:
    """Return SQL that adds a duration to a timestamp, capped at ``LAST_MS`` as faulty trackers can send any value."""
    return (
        f"if({ts_ms} > {LAST_MS} - {duration_ms}, {LAST_MS}, {ts_ms} + {duration_ms})"
    )


def within_duration_sql(ts_ms: str, start_ms: str, duration_ms: int | str) -> str:
    """Return a SQL predicate for ``ts_ms <= start_ms + duration_ms``. Unlike a subtraction, it cannot overflow."""
    return f"({ts_ms} <= {add_duration_sql(start_ms, duration_ms)})"


def time_diff_ms(start_ms: str, end_ms: str) -> Column:
    """Return ``end_ms - start_ms``, clamped to ``LAST_MS`` or ``-LAST_MS`` on overflow."""
    return expr(
        f"nvl(try_subtract({end_ms}, {start_ms}), (2 * int({end_ms} > {start_ms}) - 1) * {LAST_MS})"
    )


def floor_to_period(ts_ms: str, period_ms: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period, including before 1970. Returns null on underflow."""
    return expr(f"try_subtract({ts_ms}, pmod({ts_ms}, {period_ms}))")


def period_index(ts_ms: str, period_ms: int) -> Column:
    """Return the index of the epoch-aligned period containing ``ts_ms``, negative before 1970."""
    return expr(f"{ts_ms} div {period_ms} - int({ts_ms} % {period_ms} < 0)")


def utc_date(ts_ms: str) -> Column:
    """Return the UTC date, or null for an out-of-range timestamp, such as one in nanoseconds."""
    return date_from_unix_date(period_index(ts_ms, DAY_MS).try_cast("int"))


def utc_hour(ts_ms: str) -> Column:
    return expr(f"int(pmod({ts_ms}, {DAY_MS}) div {HOUR_MS})")
