"""Forecast hourly violation counts per policy for patrol planning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, lag, nvl, try_divide, weekday

from curbwatch.functions.clock import floor_to_period, utc_date, utc_hour
from curbwatch.models.result import ModelResult
from curbwatch.operators.catalogue import Catalogue
from curbwatch.plans.lineage import materialize
from curbwatch.settings import HOUR_MS

# Shrinkage prior: violations needed in a slot for a policy's seasonality to get the same weight as its type's.
_PRIOR_VIOLATIONS = 40
# Weights of the centered three-hour moving average, keyed by hour offset.
_SMOOTHING_WEIGHTS = {-1: 0.2, 0: 0.6, 1: 0.2}


def _seasonality_columns(ts_col: str) -> dict[str, Column]:
    return {"is_weekend": weekday(utc_date(ts_col)) >= 5, "hour": utc_hour(ts_col)}


def forecast_violations(
    violations: DataFrame,
    catalogue: Catalogue,
    from_ms: int,
    horizon_hours: int = 48,
    history_hours: int = 240,
) -> ModelResult:
    """Forecast hourly violations per policy from ``from_ms`` (which must be hour-aligned), using only earlier data.

    ``baseline`` is the policy's mean hourly count. ``forecast`` scales it by the policy type's seasonal index for the
    slot (hour of day, weekday or weekend) and by a per-policy adjustment, which shrinks toward 1 when data is sparse.
    The metrics compare the squared errors of both against ``actual``.
    """
    since_ms = from_ms - history_hours * HOUR_MS
    until_ms = from_ms + horizon_hours * HOUR_MS
    counts = (
        violations.filter(f"first_ts_ms >= {since_ms} AND first_ts_ms < {until_ms}")
        .groupBy(
            "policy_id", floor_to_period("first_ts_ms", HOUR_MS).alias("hour_start_ms")
        )
        .agg(expr("count(*) AS actual"))
    )
    hourly_counts = materialize(
        catalogue.policies.selectExpr(
            "policy_id",
            "policy_type",
            f"explode(sequence({since_ms}L, {until_ms - 1}L, {HOUR_MS})) AS hour_start_ms",
        )
        .join(counts, ["policy_id", "hour_start_ms"], "left")
        .fillna(0)
        .withColumns(_seasonality_columns("hour_start_ms"))
    )
    slot_cols = ["is_weekend", "hour"]
    history = hourly_counts.filter(f"hour_start_ms < {from_ms}")
    baselines = history.groupBy("policy_id").agg(
        expr(f"sum(actual) / {history_hours} AS baseline")
    )

    window = Window.partitionBy("policy_id").orderBy("hour_start_ms")
    smoothed = sum(
        weight * nvl(lag("actual", offset).over(window), "actual")
        for offset, weight in _SMOOTHING_WEIGHTS.items()
    )
    policy_totals = (
        history.withColumn("smoothed", smoothed)
        .join(baselines, "policy_id")
        .groupBy("policy_id", "policy_type", *slot_cols)
        .agg(expr("sum(smoothed) AS seen"), expr("sum(baseline) AS flat"))
    )
    type_factors = policy_totals.groupBy("policy_type", *slot_cols).agg(
        expr("(sum(seen) + 1) / (sum(flat) + 1) AS busyness")
    )
    policy_factors = policy_totals.join(
        type_factors, ["policy_type", *slot_cols]
    ).selectExpr(
        "policy_id",
        *slot_cols,
        f"busyness * (seen + {_PRIOR_VIOLATIONS}) / (busyness * flat + {_PRIOR_VIOLATIONS}) factor",
    )
    forecasts = materialize(
        hourly_counts.filter(f"hour_start_ms >= {from_ms}")
        .join(baselines, "policy_id")
        .join(policy_factors, ["policy_id", *slot_cols], "left")
        .selectExpr(
            "policy_id",
            "hour_start_ms",
            "actual",
            "baseline",
            "baseline * nvl(factor, 1) AS forecast",
        )
    )
    metrics = forecasts.selectExpr(
        "sum(actual) AS n_violations",
        "sum(pow(forecast - actual, 2)) AS forecast_error",
        "sum(pow(baseline - actual, 2)) AS baseline_error",
    ).withColumn("error_ratio", try_divide("forecast_error", "baseline_error"))
    return ModelResult(forecasts, metrics.first().asDict())
