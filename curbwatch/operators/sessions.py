"""Build sessions and panes per vehicle and policy."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from curbwatch.functions.clock import add_duration_sql, within_duration_sql
from curbwatch.functions.rules import at_least, unit_conversion_factor
from curbwatch.operators.panes import PaneSpec, build_panes
from curbwatch.plans.slices import SlicedFrame, MergeableAggregate
from curbwatch.schemas import SPEED, TIME
from curbwatch.settings import DEFAULT_TIMING, Timing

POLICY = ("policy_id", "policy_type")


def to_base_units(bound_col: str) -> Column:
    """Convert a bound of the governing rule to kph or milliseconds."""
    return col(bound_col) * unit_conversion_factor("rule_units")


def build_policy_pane_spec(timing: Timing = DEFAULT_TIMING, *opening: str) -> PaneSpec:
    """Build the pane spec for policy updates: an exit closes any pane, and a compliant reading closes a speed pane.

    Each pane includes the ``opening`` columns of its first update, plus ``limit_ms`` for time policies.
    """
    limit_ms = when(expr(f"policy_type = '{TIME}'"), to_base_units("rule_maximum"))
    return PaneSpec(
        by=POLICY,
        gap_ms=timing.gap_ms,
        closes=expr(f"NOT if(policy_type = '{SPEED}', is_violating, matched)"),
        opening={"limit_ms": limit_ms, **{name: col(name) for name in opening}},
    )


def with_pane_bounds(panes: DataFrame, timing: Timing = DEFAULT_TIMING) -> DataFrame:
    """Add ``end_ms`` (the session expiry time), the observed ``duration_ms`` and ``closed_by``."""
    return panes.selectExpr(
        "*",
        f"{add_duration_sql('last_ts_ms', timing.gap_ms)} AS end_ms",
        "last_ts_ms - first_ts_ms AS duration_ms",
        "CASE WHEN exited THEN 'exit' WHEN closed THEN 'compliant' ELSE 'gap' END AS closed_by",
    )


def of_type(feed: SlicedFrame, policy_type: str) -> SlicedFrame:
    """Filter updates by policy type. Spark pushes the filter down to the catalogue."""
    return feed.holding(feed.rows.filter(col("policy_type") == policy_type))


def sessionize(feed: SlicedFrame, timing: Timing = DEFAULT_TIMING) -> SlicedFrame:
    """Add ``session_start_ms`` to every update. Updates exactly one session gap apart belong to the same session."""
    feed = feed.pinned().with_running(
        *POLICY, exclusive=True, earlier_ms=MergeableAggregate("max", col("ts_ms"))
    )
    new_session_start_ms = expr(
        f"if({within_duration_sql('ts_ms', 'earlier_ms', timing.gap_ms)}, null, ts_ms)"
    )
    feed = feed.pinned().with_running(
        *POLICY, session_start_ms=MergeableAggregate("max", new_session_start_ms)
    )
    return feed.holding(feed.rows.drop("earlier_ms"))


def label_panes(feed: SlicedFrame, timing: Timing = DEFAULT_TIMING) -> SlicedFrame:
    """Add ``session_start_ms``, the ``pane_no`` within the session and an ``is_closer`` flag to every update."""
    feed = sessionize(
        feed.holding(
            feed.rows.withColumn("is_closer", build_policy_pane_spec(timing).closes)
        ),
        timing,
    )
    closing_row_count = MergeableAggregate("sum", expr("int(is_closer)"))
    feed = feed.pinned().with_running(
        *POLICY, "session_start_ms", exclusive=True, pane_no=closing_row_count
    )
    return feed.holding(feed.rows.withColumn("pane_no", expr("nvl(pane_no, 0) + 1")))


def match_sessions(feed: SlicedFrame, timing: Timing = DEFAULT_TIMING) -> DataFrame:
    """Return one row per session with its bounds and its match and exit counts. An exit does not end a session."""
    spec = PaneSpec(
        POLICY,
        timing.gap_ms,
        lit(False),
        totals={"n_matches": MergeableAggregate("sum", expr("int(matched)"))},
    )
    return with_pane_bounds(build_panes(feed, spec), timing).selectExpr(
        "policy_id",
        "vehicle_id",
        "start_ms",
        "policy_type",
        "last_ts_ms",
        "end_ms",
        "n_matches",
        "n_updates - n_matches AS n_exits",
    )


def speed_panes(feed: SlicedFrame, timing: Timing = DEFAULT_TIMING) -> DataFrame:
    """Return one row per speed pane with its earliest reading, breaking timestamp ties by latest arrival."""
    earliest_reading = MergeableAggregate(
        "min", expr("struct(ts_ms, ~arrival_no AS later_first, arrival_no, speed)")
    )
    spec = replace(
        build_policy_pane_spec(timing), totals={"kept": earliest_reading}, numbered=True
    )
    return with_pane_bounds(build_panes(of_type(feed, SPEED), spec), timing).selectExpr(
        "policy_id",
        "vehicle_id",
        "start_ms",
        "pane_no",
        "first_ts_ms",
        "last_ts_ms",
        "n_updates",
        "n_updates - int(closed) AS n_violating",
        "closed_by",
        "kept.arrival_no AS kept_arrival_no",
        "kept.speed AS kept_speed",
    )


def dwell_panes(feed: SlicedFrame, timing: Timing = DEFAULT_TIMING) -> DataFrame:
    """Return one row per stay under a time policy, comparing its dwell time (including the exit) to the limit."""
    spec = replace(build_policy_pane_spec(timing), numbered=True)
    return with_pane_bounds(build_panes(of_type(feed, TIME), spec), timing).selectExpr(
        "policy_id",
        "vehicle_id",
        "start_ms",
        "pane_no",
        "first_ts_ms",
        "last_ts_ms",
        "duration_ms",
        "n_updates - int(exited) AS n_matches",
        "exited",
        "limit_ms",
        "duration_ms - limit_ms AS excess_ms",
    )


def short_stays(feed: SlicedFrame, timing: Timing = DEFAULT_TIMING) -> DataFrame:
    """Return stays ended by an exit at or before the policy's minimum. Stays ended by inactivity are excluded."""
    spec = replace(
        build_policy_pane_spec(timing),
        opening={"minimum_ms": to_base_units("rule_minimum")},
    )
    is_short = col("exited") & at_least("minimum_ms", "last_ts_ms - first_ts_ms")
    return with_pane_bounds(
        build_panes(of_type(feed, TIME), spec, is_short), timing
    ).select(
        "policy_id",
        "first_arrival_no",
        "vehicle_id",
        "start_ms",
        "end_ms",
        "first_ts_ms",
        "last_ts_ms",
        "duration_ms",
        "minimum_ms",
    )
