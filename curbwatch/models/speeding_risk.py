"""Predict from a vehicle's history whether it will speed on a given active day."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from curbwatch.functions.clock import utc_date
from curbwatch.functions.readings import has_vehicle_and_timestamp
from curbwatch.models.profiles import MAX_PLAUSIBLE_KPH
from curbwatch.models.result import ModelResult
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.matching import match_policies
from curbwatch.operators.violations import detect_violations
from curbwatch.plans.lineage import materialize
from curbwatch.schemas import SPEED

# Computed from a vehicle's totals over prior days. Additive smoothing shrinks short histories toward typical values.
_FEATURES = (
    "ln((past_violated + 0.5) / (past_days - past_violated + 0.5))",
    "ln((past_breaches + 0.5) / (past_moving + 10))",
    "ln((past_speed_sum + 100) / (past_moving + 5))",
    "ln((past_moving + 20) / (past_days + 1))",
    "ln(past_days)",
)


def _aggregate_vehicle_days(events: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return activity totals and the ``violated`` label for each vehicle and UTC date with an event."""
    keys = ["vehicle_id", "event_date"]
    valid_events = events.filter(has_vehicle_and_timestamp()).withColumn(
        "event_date", utc_date("ts_ms")
    )
    moving_speed = f"if(speed > 0 AND speed <= {MAX_PLAUSIBLE_KPH}, speed, null)"
    activity = valid_events.groupBy(*keys).agg(
        expr(f"count({moving_speed}) AS moving"),
        expr(f"sum({moving_speed}) AS speed_sum"),
    )
    breaches = (
        match_policies(valid_events, catalogue)
        .filter("is_violating")
        .groupBy(*keys)
        .agg(expr("count(*) AS breaches"))
    )
    labels = (
        detect_violations(events, catalogue)
        .select(
            "vehicle_id",
            utc_date("first_ts_ms").alias("event_date"),
            lit(1).alias("violated"),
        )
        .distinct()
    )
    return (
        activity.join(breaches, keys, "left")
        .join(labels, keys, "left")
        .fillna(0)
        .withColumn("days", lit(1))
    )


def _fit_and_score_risk(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    n_examples, n_violated = train_df.selectExpr(
        "count(*)", "count_if(violated = 1)"
    ).first()
    if n_violated in (0, n_examples):
        return test_df.withColumn("risk", lit((n_violated + 1) / (n_examples + 2)))
    model = LogisticRegression(
        labelCol="violated", regParam=0.01, maxIter=20, tol=1e-4
    ).fit(train_df)
    return model.transform(test_df).withColumn(
        "risk", vector_to_array("probability")[1]
    )


def predict_speeding_risk(
    events: DataFrame, catalogue: Catalogue, split_date: date
) -> ModelResult:
    """Score active vehicle-days from ``split_date`` on with logistic regression, skipping those with no history.

    Features use only the vehicle's prior days, and the model is trained only on days before ``split_date``.
    The metrics compare the scores with actual outcomes: ROC AUC, mean risk and observed violation rate.
    """
    prior_days = (
        Window.partitionBy("vehicle_id")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_cols = ("days", "violated", "breaches", "moving", "speed_sum")
    vehicle_days = materialize(
        _aggregate_vehicle_days(events, catalogue.of_type(SPEED))
        .withColumns(
            {f"past_{name}": F.sum(name).over(prior_days) for name in sum_cols}
        )
        .filter("past_days > 0")
        .withColumn("features", array_to_vector(array(*map(expr, _FEATURES))))
        .select("vehicle_id", "event_date", "violated", "features")
    )
    is_train = col("event_date") < split_date
    scored = _fit_and_score_risk(
        vehicle_days.filter(is_train), vehicle_days.filter(~is_train)
    )

    summary = scored.selectExpr(
        "count(*) AS n_days",
        "avg(risk) AS mean_risk",
        "avg(violated) AS violated_share",
    )
    metrics = summary.first().asDict()
    has_both_classes = metrics["violated_share"] not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="violated"
    )
    metrics["auc"] = evaluator.evaluate(scored) if has_both_classes else None
    return ModelResult(
        scored.selectExpr(
            "vehicle_id", "event_date", "violated = 1 AS violated", "risk"
        ),
        metrics,
    )
