"""Reports on offending vehicles and the frequency and severity of their violations."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from curbwatch.functions.clock import add_duration_sql
from curbwatch.functions.rules import at_least
from curbwatch.operators.panes import build_panes
from curbwatch.operators.sessions import of_type, build_policy_pane_spec
from curbwatch.operators.violations import Mode
from curbwatch.plans.lineage import materialize
from curbwatch.plans.ranking import top_per_key
from curbwatch.plans.slices import SlicedFrame, MergeableAggregate
from curbwatch.schemas import SPEED, TIME, VEHICLE_KEY, VIOLATION_KEY
from curbwatch.settings import DAY_MS, DEFAULT_TIMING, Timing


def top_offenders(violations: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` vehicles per policy by violation count, breaking ties by longest total duration, then id."""
    offenders = violations.groupBy("policy_id", "vehicle_id").agg(
        expr("count(*) AS n_violations"),
        expr("sum(duration_ms) AS violation_ms"),
        expr("max(first_ts_ms) AS latest_ts_ms"),
    )
    sort_order = [desc("n_violations"), desc("violation_ms"), "vehicle_id"]
    return top_per_key(offenders, ["policy_id"], sort_order, n).select(
        "policy_id",
        "place",
        "vehicle_id",
        "n_violations",
        "violation_ms",
        "latest_ts_ms",
    )


def repeat_offenders(
    violations: DataFrame, threshold: int = 3, period_ms: int = 7 * DAY_MS
) -> DataFrame:
    """Find vehicles that violate the same policy at least ``threshold`` times within a sliding window.

    Reports when the threshold was first reached and the peak count. Each violation increments a running count at its
    start time and decrements it ``period_ms`` later.
    """
    group_keys = ("policy_id", "vehicle_id")
    deltas = (
        violations.withColumn(
            "lapses_ms", expr(add_duration_sql("first_ts_ms", period_ms))
        )
        .selectExpr(
            *group_keys, "stack(2, first_ts_ms, 1, lapses_ms, -1) AS (at_ms, change)"
        )
        .groupBy(*group_keys, "at_ms")
        .agg(expr("sum(change) AS change"), expr("count_if(change > 0) AS n_started"))
    )
    running_counts = SlicedFrame.of(
        materialize(deltas), group_keys, ["at_ms"]
    ).with_running(n_recent=MergeableAggregate("sum", col("change")))
    return (
        running_counts.rows.filter("n_started > 0")
        .groupBy(*group_keys)
        .agg(
            expr(f"min(if(n_recent >= {threshold}, at_ms, null)) AS flagged_at_ms"),
            expr("max(n_recent) AS peak_count"),
            expr("min_by(at_ms, struct(-n_recent, at_ms)) AS peak_at_ms"),
            expr("sum(n_started) AS n_violations"),
        )
        .filter("flagged_at_ms IS NOT NULL")
    )


def violation_incidents(violations: DataFrame) -> DataFrame:
    """Transitively merge each vehicle's overlapping or touching violation intervals, so an incident is charged once."""
    intervals = materialize(
        violations.select(
            "vehicle_id", "first_ts_ms", "last_ts_ms", "policy_type", *VIOLATION_KEY
        )
    )
    labelled_intervals = (
        SlicedFrame.of(intervals, VEHICLE_KEY, ["first_ts_ms", *VIOLATION_KEY])
        .with_running(
            exclusive=True, covered_ms=MergeableAggregate("max", col("last_ts_ms"))
        )
        .with_running(
            incident_ms=MergeableAggregate(
                "max", expr("if(first_ts_ms <= covered_ms, null, first_ts_ms)")
            )
        )
    )
    return labelled_intervals.rows.groupBy(
        "vehicle_id", col("incident_ms").alias("first_ts_ms")
    ).agg(
        expr("max(last_ts_ms) AS last_ts_ms"),
        expr("max(last_ts_ms - incident_ms) AS duration_ms"),
        expr(f"count_if(policy_type = '{SPEED}') AS n_speed"),
        expr(f"count_if(policy_type = '{TIME}') AS n_time"),
        expr("count(DISTINCT policy_id) AS n_policies"),
    )


def speeding_severity(feed: SlicedFrame, timing: Timing = DEFAULT_TIMING) -> DataFrame:
    """Summarize each speed violation's violating readings: counts, peak and mean speed, and excess over the limit."""
    top_speed_key = expr(
        "if(is_violating, struct(-speed AS faster_first, ts_ms, arrival_no, speed), null)"
    )
    aggregates = {
        "n_over": MergeableAggregate(
            "sum", at_least("speed", "rule_maximum").cast("int")
        ),
        "speed_sum": MergeableAggregate("sum", expr("if(is_violating, speed, null)")),
        "top": MergeableAggregate("min", top_speed_key),
    }
    spec = replace(build_policy_pane_spec(timing, "rule_maximum"), totals=aggregates)
    return build_panes(of_type(feed, SPEED), spec, Mode.INTENDED.reports()).selectExpr(
        "policy_id",
        "first_arrival_no",
        "vehicle_id",
        "first_ts_ms",
        "last_ts_ms - first_ts_ms AS duration_ms",
        "n_over",
        "n_updates - int(closed) - n_over AS n_under",
        "top.speed AS top_speed",
        "speed_sum / (n_updates - int(closed)) AS mean_speed",
        "top.arrival_no AS top_arrival_no",
        "if(n_over > 0, top.speed - rule_maximum, null) AS top_excess",
    )
