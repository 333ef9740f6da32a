"""Backtests that evaluate historical events under different limits, session gaps, rules or policy versions."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, when

from curbwatch.functions.readings import has_finite_speed
from curbwatch.functions.rules import is_violating
from curbwatch.operators.applicability import ALL_CHECKS
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.matching import build_update_feed, build_vehicle_histories
from curbwatch.operators.panes import build_panes
from curbwatch.operators.sessions import POLICY, build_policy_pane_spec
from curbwatch.operators.versions import PolicyTimeline, match_policies_as_of
from curbwatch.operators.violations import (
    Mode,
    detect_violations,
    fired_windows,
    drop_redundant_updates,
)
from curbwatch.schemas import SPEED
from curbwatch.settings import DEFAULT_TIMING, MINUTE_MS, Timing


def simulate_limit_changes(
    events: DataFrame,
    catalogue: Catalogue,
    percents: Sequence[int] = (50, 75, 100, 125, 150),
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Count each policy's violations with its maximum scaled to each of ``percents``. Events are matched only once."""
    exploded_percents = explode(lit(list(percents)))
    feed = build_update_feed(build_vehicle_histories(events), catalogue, timing)
    scaled_feed = feed.holding(
        feed.rows.withColumn("limit_percent", exploded_percents)
        .withColumn("rule_maximum", expr("rule_maximum * (limit_percent / 100)"))
        .withColumn("is_violating", is_violating())
    )
    spec = replace(build_policy_pane_spec(timing), by=(*POLICY, "limit_percent"))
    totals = (
        build_panes(
            drop_redundant_updates(scaled_feed, timing.gap_ms, timing),
            spec,
            Mode.INTENDED.reports(),
        )
        .groupBy("policy_id", "limit_percent")
        .agg(
            expr("count(*) AS n_violations"),
            expr("count(DISTINCT vehicle_id) AS n_offenders"),
            expr("sum(last_ts_ms - first_ts_ms) AS violation_ms"),
        )
    )
    scenarios = catalogue.policies.select(
        *POLICY, exploded_percents.alias("limit_percent")
    )
    return scenarios.join(totals, ["policy_id", "limit_percent"], "left").fillna(0)


def gap_sensitivity(
    events: DataFrame,
    catalogue: Catalogue,
    gaps_minutes: Sequence[int] = (2, 5, 10, 30),
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Count sessions and violations per matched policy for each session gap in ``gaps_minutes``."""
    feed = build_update_feed(build_vehicle_histories(events), catalogue, timing)
    feed = feed.holding(
        feed.rows.withColumn("gap_minutes", explode(lit(list(gaps_minutes))))
    )
    gap_ms_sql = f"(gap_minutes * {MINUTE_MS}L)"
    spec = replace(
        build_policy_pane_spec(timing),
        by=(*POLICY, "gap_minutes"),
        gap_ms=gap_ms_sql,
        numbered=True,
    )
    is_violation = Mode.INTENDED.reports()
    scenario_keys = ("policy_id", "gap_minutes", "policy_type")
    return (
        build_panes(
            drop_redundant_updates(feed, spec.gap_ms, timing),
            spec,
            is_violation | expr("first_ts_ms = start_ms"),
        )
        .withColumn(
            "violation_ms", when(is_violation, expr("last_ts_ms - first_ts_ms"))
        )
        .groupBy(*scenario_keys, "vehicle_id")
        .agg(
            expr("count_if(pane_no = 1) AS n_sessions"),
            expr("count(violation_ms) AS n_violations"),
            expr("sum(violation_ms) AS violation_ms"),
        )
        .groupBy(*scenario_keys)
        .agg(
            expr("sum(n_sessions) AS n_sessions"),
            expr("sum(n_violations) AS n_violations"),
            expr("count_if(n_violations > 0) AS n_offenders"),
            expr("nvl(sum(violation_ms), 0) AS violation_ms"),
        )
    )


def compare_detection_modes(
    events: DataFrame, catalogue: Catalogue, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Compare detection and vehicle counts per policy across the literal, intended and fully enforced modes."""
    modes = ("literal", "intended", "enforced")
    baseline = fired_windows(events, catalogue, timing).selectExpr(
        "policy_id",
        "vehicle_id",
        "true AS literal",
        "confirmed AS intended",
        "false AS enforced",
    )
    enforced = detect_violations(
        events, catalogue, timing=timing, enforce=ALL_CHECKS
    ).selectExpr(
        "policy_id",
        "vehicle_id",
        "false AS literal",
        "false AS intended",
        "true AS enforced",
    )
    totals = (
        baseline.unionByName(enforced)
        .groupBy("policy_id", "vehicle_id")
        .agg(*(expr(f"count_if({mode}) AS {mode}") for mode in modes))
        .groupBy("policy_id")
        .agg(
            *(expr(f"sum({mode}) AS n_{mode}") for mode in modes),
            *(expr(f"count_if({mode} > 0) AS vehicles_{mode}") for mode in modes),
            expr("count_if(intended > 0 AND enforced = 0) AS vehicles_cleared"),
        )
    )
    return (
        catalogue.policies.select(*POLICY).join(totals, "policy_id", "left").fillna(0)
    )


def policy_change_impact(events: DataFrame, timeline: PolicyTimeline) -> DataFrame:
    """Compare the speed and violation metrics of each speed policy version with those of the previous version."""
    version_keys = ["policy_id", "revision"]
    version_metrics = (
        match_policies_as_of(events.filter(has_finite_speed()), timeline)
        .filter(f"policy_type = '{SPEED}'")
        .groupBy(*version_keys)
        .agg(
            expr("count(*) AS n_readings"),
            expr("count_if(is_violating) AS n_violating"),
            expr("count_if(is_violating) / count(*) AS violating_share"),
            expr("avg(speed) AS mean_speed"),
        )
    )
    # Emit each version's metrics for both its own revision and the next, to avoid scanning the events twice.
    paired_metrics = (
        version_metrics.selectExpr(
            "policy_id", "struct(*) AS figures", "explode(array(0, 1)) AS step"
        )
        .groupBy("policy_id", expr("figures.revision + step AS revision"))
        .agg(
            expr("max(if(step = 0, figures, null)) AS own"),
            expr("max(if(step = 1, figures, null)) AS previous"),
        )
    )
    versions = timeline.versions.rows.select(*version_keys, "terms.*").filter(
        f"policy_type = '{SPEED}'"
    )
    return versions.join(paired_metrics, version_keys, "left").selectExpr(
        "version_no",
        "policy_id",
        "revision",
        "rule_maximum",
        "nvl(own.n_readings, 0) AS n_readings",
        "nvl(own.n_violating, 0) AS n_violating",
        "own.violating_share",
        "own.mean_speed",
        "previous.violating_share AS previous_share",
        "previous.mean_speed AS previous_mean_speed",
    )
