"""Notices for match changes triggered by a new policy version or a vehicle timeout rather than by an event."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from curbwatch.functions.clock import add_duration_sql
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.matching import match_policies, build_vehicle_histories
from curbwatch.operators.versions import PolicyTimeline
from curbwatch.settings import DEFAULT_TIMING, Timing

NOTICE_COLUMNS = (
    "policy_id",
    "arrival_no",
    "event_id",
    "vehicle_id",
    "ts_ms",
    "matched",
    "notice_ts_ms",
)


def find_timed_out_events(
    events: DataFrame, now_ms: int, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Return events followed by inactivity longer than the timeout as of ``now_ms``, with ``notice_ts_ms``."""
    return (
        build_vehicle_histories(events.filter(f"ts_ms <= {now_ms}"))
        .with_next("ts_ms")
        .rows.withColumn(
            "notice_ts_ms", expr(add_duration_sql("ts_ms", timing.timeout_ms))
        )
        .filter(f"nvl(next_ts_ms, {now_ms}) > notice_ts_ms")
        .select(*events.columns, "notice_ts_ms")
    )


def vehicle_timeouts(
    events: DataFrame,
    catalogue: Catalogue,
    now_ms: int,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Return one timeout notice per timed-out event and matching policy, including all event columns."""
    return match_policies(
        find_timed_out_events(events, now_ms, timing), catalogue
    ).withColumn("matched", lit(False))


def match_notices(
    events: DataFrame,
    timeline: PolicyTimeline,
    now_ms: int | None,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Return rematch and timeout notices for versioned policies, each with a ``version_no``.

    An event is its vehicle's current state until the next event or the timeout. Each version that arrives in that
    interval and covers the event's zones produces a rematch notice (``matched`` true). If the event times out before
    ``now_ms``, each policy matched during the interval produces a timeout notice (``matched`` false), using the
    version current at the timeout. If ``now_ms`` is None, timeouts are disabled.
    """
    histories = build_vehicle_histories(events).with_next("ts_ms")
    expiry_ms = add_duration_sql("ts_ms", timing.timeout_ms)
    event_intervals = histories.rows.withColumns(
        {
            "until_ms": expr(f"least(next_ts_ms, {expiry_ms})"),
            "times_out": (
                lit(False)
                if now_ms is None
                else expr(f"least(next_ts_ms, {now_ms}) > {expiry_ms}")
            ),
        }
    )
    overlaps = timeline.spells_over(event_intervals, col("zones"), "ts_ms", "until_ms")
    notices = (
        timeline.with_revisions_at(overlaps, seen="ts_ms", reached="until_ms")
        .selectExpr(
            "*",
            "greatest(seen + 1, first_revision) AS low",
            "least(reached, last_revision) AS high",
        )
        .withColumn("catches", expr("if(low <= high, sequence(low, high), array())"))
        .withColumn(
            "caught_by",
            expr("explode(if(times_out, concat(catches, array(null)), catches))"),
        )
        .selectExpr(
            "*",
            "caught_by IS NOT NULL AS matched",
            "nvl(caught_by, reached) AS revision",
        )
        .select(
            *histories.partition,
            "arrival_no",
            "event_id",
            "ts_ms",
            "policy_id",
            "revision",
            "matched",
        )
        .distinct()
    )
    return (
        timeline.with_terms(notices)
        .withColumn("notice_ts_ms", expr(f"if(matched, valid_from_ms, {expiry_ms})"))
        .select("version_no", *NOTICE_COLUMNS)
    )


def rematch_on_update(
    events: DataFrame, timeline: PolicyTimeline, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """For each policy version, return the active vehicles whose latest event is in its zones when it arrives."""
    return match_notices(events, timeline, None, timing)
