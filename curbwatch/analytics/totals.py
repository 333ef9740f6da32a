"""Exact totals for periodic reports, pre-aggregated per vehicle so that city-wide policies do not become hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbwatch.functions.clock import utc_date, utc_hour
from curbwatch.functions.readings import vehicle_class
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.matching import match_policies
from curbwatch.operators.violations import detect_violations
from curbwatch.settings import DEFAULT_TIMING, Timing


def daily_policy_report(
    events: DataFrame, catalogue: Catalogue, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Count matched and offending vehicles per policy and UTC date. Violations are attributed to their start date."""
    group_keys = ("policy_id", "event_date", "policy_type")
    common_cols = ("policy_id", "policy_type", "vehicle_id")
    matches = match_policies(events, catalogue).select(
        *common_cols, utc_date("ts_ms").alias("event_date")
    )
    violations = detect_violations(events, catalogue, timing=timing).select(
        *common_cols, utc_date("first_ts_ms").alias("event_date"), "duration_ms"
    )
    return (
        matches.unionByName(violations, allowMissingColumns=True)
        .groupBy(*group_keys, "vehicle_id")
        .agg(
            expr("count(*) n_rows"),
            expr("count(duration_ms) n_violations"),
            expr("sum(duration_ms) total_ms"),
        )
        .groupBy(*group_keys)
        .agg(
            expr("sum(n_rows - n_violations) AS n_matches"),
            expr("count(*) AS n_vehicles"),
            expr("sum(n_violations) AS n_violations"),
            expr("count_if(n_violations > 0) AS n_offenders"),
            expr("nvl(sum(total_ms), 0) AS violation_ms"),
        )
        .withColumn("compliant_share", expr("(n_vehicles - n_offenders) / n_vehicles"))
    )


def violation_totals(
    events: DataFrame, catalogue: Catalogue, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Build a violations cube over policy type, vehicle type and UTC hour. Subtotals are labelled ``All`` or -1."""
    return (
        detect_violations(events, catalogue, timing=timing, opening=["vehicle_type"])
        .withColumns({"vehicle_type": vehicle_class(), "hour": utc_hour("first_ts_ms")})
        .groupBy("policy_type", "vehicle_type", "hour", "vehicle_id")
        .agg(expr("count(*) AS n_violations"), expr("sum(duration_ms) AS violation_ms"))
        .cube("policy_type", "vehicle_type", "hour")
        .agg(
            expr("sum(n_violations) AS n_violations"),
            expr("count(DISTINCT vehicle_id) AS n_offenders"),
            expr("sum(violation_ms) AS violation_ms"),
        )
        .fillna({"policy_type": "All", "vehicle_type": "All", "hour": -1})
        .withColumnRenamed("hour", "hour_of_day")
    )
