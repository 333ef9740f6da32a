"""Inferring a vehicle's type from how it moves, to fill missing types and to catch false ones."""

from itertools import pairwise

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, get, lit

from curbwatch.models.result import ModelResult
from curbwatch.plans.lineage import materialize
from curbwatch.schemas import VEHICLE_TYPES

# Bands of speed in kph, narrow where bikes and scooters differ. Anything faster than the last is a sensor fault.
_SPEED_BANDS = (0, 10, 13, 16, 19, 20, 22, 24, 25, 28, 35, 50, 150)
# Governors hold scooters at exactly these speeds.
_GOVERNED_SPEEDS = (20, 25)
_CYCLING_KPH = 35
# Tells the learner the classes, which it would otherwise take from the examples, however few those show.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": list(VEHICLE_TYPES)}}


def _feature_exprs() -> list[str]:
    moving = f"speed > 0 AND speed <= {_SPEED_BANDS[-1]}"
    cycling_speed = f"if(speed > 0 AND speed <= {_CYCLING_KPH}, speed, null)"
    shares = [
        f"speed > {low} AND speed <= {high}" for low, high in pairwise(_SPEED_BANDS)
    ]
    return [
        *(
            f"avg(if({moving}, int({condition}), null))"
            for condition in [*shares, f"speed IN {_GOVERNED_SPEEDS}"]
        ),
        f"avg(if({moving}, speed, null))",
        f"avg({cycling_speed})",
        f"max({cycling_speed})",
        f"stddev_pop({cycling_speed}) / avg({cycling_speed})",
        f"max({cycling_speed}) / avg({cycling_speed})",
    ]


def classify_vehicle_type(events: DataFrame, seed: int = 0) -> ModelResult:
    """Predict every vehicle's type with a random forest over the distribution of its speeds.

    ``reported_type`` is the known type that a vehicle sends most often. Vehicles whose id ends in 0 to 3 are
    ``held_out``: they are predicted like all others but not learned from, and give the reported accuracy.
    """
    types = lit(list(VEHICLE_TYPES))
    vehicles = materialize(
        events.filter("vehicle_id IS NOT NULL")
        .groupBy("vehicle_id")
        .agg(
            array(
                *(expr(f"count_if(vehicle_type = '{name}')") for name in VEHICLE_TYPES)
            ).alias("votes"),
            array_to_vector(
                array(*(expr(f"nvl({feature}, -1)") for feature in _feature_exprs()))
            ).alias("features"),
        )
        .withColumn(
            "label",
            expr(
                "if(array_max(votes) > 0, int(array_position(votes, array_max(votes))) - 1, null)"
            ),
        )
        .withColumn("held_out", expr("right(vehicle_id, 1) IN ('0', '1', '2', '3')"))
    )
    label = col("label").cast("double").alias("label", metadata=_LABEL_METADATA)
    examples = vehicles.filter("label IS NOT NULL AND NOT held_out").select(
        "features", label
    )
    if examples.isEmpty():
        predicted = vehicles.withColumn("prediction", lit(0))
    else:
        predicted = (
            RandomForestClassifier(numTrees=40, maxDepth=6, seed=seed)
            .fit(examples)
            .transform(vehicles)
        )
    rows = predicted.select(
        "vehicle_id",
        get(types, "label").alias("reported_type"),
        "held_out",
        get(types, expr("int(prediction)")).alias("predicted_type"),
    )
    quality = rows.filter("held_out").selectExpr(
        "count(reported_type) AS n_held_out",
        "avg(int(predicted_type = reported_type)) AS accuracy",
    )
    return ModelResult(rows, quality.first().asDict())
