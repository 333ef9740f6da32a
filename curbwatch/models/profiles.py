"""Cluster vehicles into driving profiles, so policies can target behaviour rather than reported vehicle type."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, expr, lit

from curbwatch.models.result import ModelResult
from curbwatch.plans.concurrency import run_concurrently
from curbwatch.plans.lineage import materialize

FEATURES = ("mean_speed", "speed_spread", "stopped_share")
MIN_READINGS = 20
MAX_PLAUSIBLE_KPH = 200

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def cluster_driving_profiles(
    events: DataFrame, n_profiles: int = 4, n_init: int = 3
) -> ModelResult:
    """Run k-means on the standardized ``FEATURES`` of vehicles with at least ``MIN_READINGS`` valid readings.

    The lowest-cost model of ``n_init`` runs is used. The metrics give each profile's size and feature means.
    """
    vehicles = materialize(
        events.filter(
            f"vehicle_id IS NOT NULL AND speed BETWEEN 0 AND {MAX_PLAUSIBLE_KPH}"
        )
        .groupBy("vehicle_id")
        .agg(
            expr("count(*) AS n_readings"),
            expr("avg(speed) AS mean_speed"),
            expr("stddev_pop(speed) AS speed_spread"),
            expr("count_if(speed = 0) / count(*) AS stopped_share"),
        )
        .filter(f"n_readings >= {MIN_READINGS}")
    )
    clustered = _assign_clusters(
        _standardize_features(vehicles), n_profiles, n_init
    ).select(*vehicles.columns, "profile_no")
    profiles = clustered.groupBy("profile_no").agg(
        expr("count(*) AS n_vehicles"), *(avg(f).alias(f) for f in FEATURES)
    )
    return ModelResult(
        clustered,
        {
            "profiles": [
                profile.asDict() for profile in sorted(profiles.take(n_profiles))
            ]
        },
    )


def _standardize_features(vehicles: DataFrame) -> DataFrame:
    """Add ``point``, the features scaled to mean 0 and variance 1. A constant feature becomes 0."""
    stats = vehicles.selectExpr(
        *(f"(avg({name}), nvl(stddev_pop({name}), 0))" for name in FEATURES)
    ).first()
    scaled = [
        (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
    ]
    return vehicles.withColumn("point", array(*scaled))


def _assign_clusters(points: DataFrame, n_profiles: int, n_init: int) -> DataFrame:
    """Add ``profile_no``. K-means needs more distinct points than clusters; otherwise each gets its own cluster."""
    distinct_points = sorted(
        point for (point,) in points.select("point").distinct().take(n_profiles + 1)
    )
    if len(distinct_points) <= n_profiles:
        centroids = lit(distinct_points).cast("array<array<double>>")
        return points.withColumn(
            "profile_no", array_position(centroids, col("point")).cast("int") - 1
        )

    points = points.withColumn("features", array_to_vector(col("point")))
    k_means = partial(
        KMeans, k=n_profiles, maxIter=40, tol=0.01, predictionCol="profile_no"
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(k_means(seed=seed).fit, points) for seed in range(n_init)),
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)
