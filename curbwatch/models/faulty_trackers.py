"""Detect trackers with unreliable readings, so that their violations can be held for review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, greatest, when

from curbwatch.functions.clock import add_duration_sql
from curbwatch.models.profiles import MAX_PLAUSIBLE_KPH
from curbwatch.models.result import ModelResult
from curbwatch.operators.matching import build_vehicle_histories
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup
from curbwatch.settings import DAY_MS, DEFAULT_TIMING, Timing

# SQL predicate per fault type: whether an event shows the symptom, or null if the check does not apply to it.
SYMPTOMS = {
    "stuck": "if(reading > 0 AND prev_reading > 0, reading = prev_reading, null)",
    "jumpy": """if(reading > 0 AND prev_reading > 0,
                   abs(reading - prev_reading) > greatest(30, 1.5 * least(reading, prev_reading)), null)""",
    "unreadable": f"NOT (speed BETWEEN 0 AND {MAX_PLAUSIBLE_KPH}) <=> true",
    "wrong_clock": f"ts_ms > received_at_ms OR ts_ms < received_at_ms - {365 * DAY_MS}",
    "hidden": "if(reading > 0, array_min(zones) IS NULL, null)",
}

# Minimum number of applicable events for a vehicle to count towards the fleet baseline.
_MIN_TRIALS = 20
# The outlier threshold is the fleet median plus this multiple of the gap between the median and the 90th percentile.
_THRESHOLD_MULTIPLIER = 2.5
# The threshold is clamped to this range.
_THRESHOLD_RANGE = (0.05, 0.8)
# Number of standard errors by which a rate must exceed its threshold (one-sided 95% confidence).
_Z_SCORE = 1.645
# The confidence interval relies on a normal approximation, which doesn't hold for fewer symptoms than this.
_MIN_SYMPTOMS = 3


def _wilson_lower_bound(fault: str) -> str:
    """Build SQL for the lower bound of a symptom rate's Wilson score interval, which discounts small samples."""
    rate = f"{fault}_rate"
    trials = f"{fault}_trials"
    z = _Z_SCORE
    margin = f"{z} * sqrt({trials} * {rate} * (1 - {rate}) + {z * z / 4})"
    bound = f"({trials} * {rate} + {z * z / 2} - {margin}) / ({trials} + {z * z})"
    return f"if(rint({trials} * {rate}) >= {_MIN_SYMPTOMS}, {bound}, 0)"


def _outlier_threshold(quantiles: list[float] | None) -> float:
    median, p90 = quantiles or (0.0, 1.0)
    return min(
        max(median + _THRESHOLD_MULTIPLIER * (p90 - median), _THRESHOLD_RANGE[0]),
        _THRESHOLD_RANGE[1],
    )


def detect_faulty_trackers(
    events: DataFrame, timing: Timing = DEFAULT_TIMING
) -> ModelResult:
    """Score each vehicle's ``SYMPTOMS`` rates against thresholds learned from the fleet.

    Healthy trackers show some symptoms too (a scooter at its governed speed reports identical readings), so each
    threshold is derived from quantiles of the fleet's rates, which are robust to a faulty minority. ``fault_score`` is
    a vehicle's highest ratio of a rate's lower confidence bound to its threshold, and ``faults`` lists the symptoms
    whose ratio exceeds 1. The report includes the thresholds under ``limits``.
    """
    rates = materialize(
        build_vehicle_histories(
            events.withColumn("reading", expr("nanvl(speed, null)"))
        )
        .with_previous("ts_ms", "reading", "event_id")
        .rows.withColumn(
            "prev_reading",
            expr(
                f"if(ts_ms > {add_duration_sql('prev_ts_ms', timing.gap_ms)} OR event_id = prev_event_id, null, prev_reading)"
            ),
        )
        .withColumns({fault: expr(predicate) for fault, predicate in SYMPTOMS.items()})
        .groupBy("vehicle_id")
        .agg(
            expr("count(*) AS n_events"),
            *(expr(f"avg(int({fault})) AS {fault}_rate") for fault in SYMPTOMS),
            *(expr(f"count({fault}) AS {fault}_trials") for fault in SYMPTOMS),
        )
    )
    fleet_quantiles = rates.selectExpr(
        *(
            f"approx_percentile(if({f}_trials >= {_MIN_TRIALS}, {f}_rate, null), array(0.5, 0.9)) {f}"
            for f in SYMPTOMS
        )
    ).first()
    thresholds = {
        fault: _outlier_threshold(fleet_quantiles[fault]) for fault in SYMPTOMS
    }

    scores = {
        fault: expr(f"{_wilson_lower_bound(fault)} / {threshold}")
        for fault, threshold in thresholds.items()
    }
    trackers = rates.select(
        "vehicle_id",
        "n_events",
        *(f"{fault}_rate" for fault in SYMPTOMS),
        greatest(*scores.values()).alias("fault_score"),
        concat_ws(
            ",", *(when(score > 1, fault) for fault, score in scores.items())
        ).alias("faults"),
    ).withColumn("is_faulty", expr("faults != ''"))
    return ModelResult(
        trackers,
        {"limits": thresholds, "n_faulty": trackers.filter("is_faulty").count()},
    )


def hold_for_review(violations: DataFrame, trackers: DataFrame) -> DataFrame:
    """Return the violations of vehicles flagged by ``detect_faulty_trackers``, with their ``faults``."""
    faulty_trackers = Lookup.of(
        trackers.filter("is_faulty").select("vehicle_id", "faults")
    )
    return faulty_trackers.join_to(violations, "vehicle_id").select(
        *violations.columns, "faults"
    )
