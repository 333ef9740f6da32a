"""Approximate aggregations using mergeable sketches. Tasks shuffle one bounded sketch per group instead of raw rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
    xxhash64,
)

from curbwatch.analytics.zones import explode_event_zones
from curbwatch.functions.clock import utc_date, utc_hour
from curbwatch.functions.readings import is_moving
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.matching import match_policies
from curbwatch.schemas import SPEED

# 2^13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
_HLL_PRECISION = 13
# Quantile rank error is at most 0.1% of the group size.
_QUANTILE_ACCURACY = 1_000
# Frequent item count error is less than 0.1% of the group size.
_MAX_TRACKED_VEHICLES = 4_096


def _vehicle_sketch() -> Column:
    """Build an HLL sketch of vehicle ids. Ids are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64("vehicle_id"), _HLL_PRECISION)


def _approx_percentile_columns(
    value_col: str, suffix: str, *percentiles: int
) -> list[Column]:
    estimates = percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return [
        estimates[i].alias(f"p{percentile}_{suffix}")
        for i, percentile in enumerate(percentiles)
    ]


def approx_zone_vehicles(events: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct vehicle count per zone and UTC date."""
    return (
        explode_event_zones(events)
        .groupBy("zone_id", utc_date("ts_ms").alias("event_date"))
        .agg(
            expr("count(*) AS n_events"),
            hll_sketch_estimate(_vehicle_sketch()).alias("approx_vehicles"),
        )
    )


def daily_offender_summaries(violations: DataFrame) -> DataFrame:
    """Return the violation count and a persistable HLL sketch of offending vehicles per policy and UTC date."""
    return violations.groupBy(
        "policy_id", utc_date("first_ts_ms").alias("event_date")
    ).agg(expr("count(*) AS n_violations"), _vehicle_sketch().alias("offenders"))


def approx_trailing_offenders(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Count violations and estimate distinct offenders over the ``days``-day window ending on each summary's date."""
    trailing_window = (
        Window.partitionBy("policy_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    return summaries.select(
        "policy_id",
        "event_date",
        F.sum("n_violations").over(trailing_window).alias("n_violations"),
        hll_sketch_estimate(hll_union_agg("offenders").over(trailing_window)).alias(
            "approx_offenders"
        ),
    )


def approx_speed_quantiles(events: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Estimate the daily p50, p85 and p99 speeds of moving vehicles per speed policy, alongside the policy's limit."""
    return (
        match_policies(events.filter(is_moving()), catalogue.of_type(SPEED))
        .groupBy("policy_id", utc_date("ts_ms").alias("event_date"))
        .agg(
            expr("count(*) AS n_readings"),
            expr("first(rule_maximum) AS rule_maximum"),
            *_approx_percentile_columns("speed", "speed", 50, 85, 99),
        )
    )


def approx_dwell_quantiles(panes: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 durations of ``dwell_panes`` per policy and UTC start hour."""
    return (
        panes.filter("n_matches > 0")
        .groupBy("policy_id", utc_hour("first_ts_ms").alias("hour_of_day"))
        .agg(
            expr("count(*) AS n_stays"),
            *_approx_percentile_columns("duration_ms", "ms", 50, 90, 99),
        )
    )


def approx_heavy_hitter_vehicles(events: DataFrame) -> DataFrame:
    """Find vehicles that account for over 1% of the rows received on a UTC date. None below 0.5% are returned."""
    return (
        events.filter("vehicle_id IS NOT NULL")
        .groupBy(utc_date("received_at_ms").alias("received_date"))
        .agg(
            expr("count(*) AS day_rows"),
            expr(f"approx_top_k(vehicle_id, 200, {_MAX_TRACKED_VEHICLES}) AS busiest"),
        )
        .selectExpr(
            "received_date", "day_rows", "inline(busiest) AS (vehicle_id, approx_rows)"
        )
        .filter("approx_rows > 0.0075 * day_rows")
        .select("received_date", "vehicle_id", "day_rows", "approx_rows")
    )
