"""Tests that evaluate the models on held-out data."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from curbwatch import Catalogue, Tables, detect_violations
from curbwatch.models.faulty_trackers import detect_faulty_trackers, hold_for_review
from curbwatch.models.forecast import forecast_violations
from curbwatch.models.profiles import FEATURES, cluster_driving_profiles
from curbwatch.models.speeding_risk import predict_speeding_risk
from curbwatch.models.vehicle_type import classify_vehicle_type
from curbwatch.queries import estimates
from curbwatch.settings import HOUR_MS
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import make_catalogue, event, make_events_df, make_speed_policy


@pytest.fixture
def city(data_dir):
    return f"{data_dir}/sf0.1"


def test_vehicle_type_classifier_is_accurate_on_held_out_data(spark, city):
    held_out = (
        estimates.classify_vehicle_type(spark, city)
        .where("held_out AND reported_type IS NOT NULL")
        .toPandas()
    )
    assert len(held_out) >= 100
    assert (held_out.predicted_type == held_out.reported_type).mean() >= 0.9


def test_every_vehicle_is_classified_without_training_data(spark):
    events = make_events_df(
        spark,
        event(0, math.nan, vehicle="tied-0", vehicle_type="Scooter"),
        event(1, None, vehicle="tied-0", vehicle_type="Car"),
        event(0, math.inf, vehicle="untyped", vehicle_type=" Car"),
        event(0, vehicle=None),
    )
    expected = [("tied-0", "Car", True, "Bike"), ("untyped", None, False, "Bike")]
    assert_same_rows(classify_vehicle_type(events).rows, expected)


def test_classifier_trained_on_single_class_predicts_that_class(spark):
    events = make_events_df(
        spark, event(0, 15, vehicle_type="Bike"), event(0, 80, vehicle="held-out-1")
    )
    assert collect_sorted_rows(
        classify_vehicle_type(events).rows, "predicted_type"
    ) == [("Bike",), ("Bike",)]


def test_driving_profile_clusters_are_compact_and_converged(spark, city):
    vehicles = estimates.cluster_driving_profiles(spark, city).toPandas()
    features = vehicles[list(FEATURES)].to_numpy()
    labels = vehicles.profile_no.to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    distances = np.stack(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(4)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.97
    assert distances[labels, np.arange(len(labels))].sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize(("n_readings", "n_vehicles"), [(19, 0), (20, 2)])
def test_clustering_handles_insufficient_readings_and_identical_vehicles(
    spark, n_readings, n_vehicles
):
    readings = [
        event(0, speed, vehicle=vehicle)
        for vehicle in "ab"
        for speed in [0.1] * n_readings + [math.nan, 201]
    ]
    result = cluster_driving_profiles(make_events_df(spark, *readings))
    assert collect_sorted_rows(result.rows, "profile_no") == [(0,)] * n_vehicles
    assert (
        sum(profile["n_vehicles"] for profile in result.quality["profiles"])
        == n_vehicles
    )


def test_speeding_risk_meets_auc_and_calibration_thresholds(spark, city):
    predictions = estimates.predict_speeding_risk(spark, city).toPandas()
    margins = np.subtract.outer(
        predictions.risk[predictions.violated].to_numpy(),
        predictions.risk[~predictions.violated].to_numpy(),
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.7
    assert predictions.risk.between(0, 1).all()
    assert predictions.risk.mean() == pytest.approx(
        predictions.violated.mean(), abs=0.08
    )


def test_speeding_risk_has_no_same_day_leakage(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/sf0.01")
    first_date = date(2025, 4, 3)
    speeding_events = tables.events.withColumn(
        "speed", expr("if(ts_ms >= 1743638400000, 150, speed)")
    )
    risks = [
        predict_speeding_risk(events, Catalogue.of(tables.policies), first_date)
        .rows.where(col("event_date") == first_date)
        .select("vehicle_id", "risk")
        for events in (tables.events, speeding_events)
    ]
    assert not risks[0].isEmpty()
    assert_same_rows(*risks)


def test_speeding_risk_defaults_to_50_percent_without_history(spark):
    events = make_events_df(spark, event(0, None), event(24 * 60, 70))
    result = predict_speeding_risk(
        events, make_catalogue(spark, make_speed_policy()), date(1970, 1, 1)
    )
    assert collect_sorted_rows(result.rows) == [("v", date(1970, 1, 2), True, 0.5)]


def test_forecast_outperforms_constant_baseline(spark, city):
    predictions = estimates.forecast_violations(spark, city).toPandas()
    assert (predictions.groupby("policy_id").size() == 48).all()
    assert (predictions.forecast >= 0).all()
    assert ((predictions.forecast - predictions.actual) ** 2).sum() <= 0.8 * (
        (predictions.baseline - predictions.actual) ** 2
    ).sum()


def test_forecast_reports_exact_actuals_and_uses_only_historical_data(spark):
    catalogue = make_catalogue(
        spark, make_speed_policy("old", zones="a"), make_speed_policy("new", zones="b")
    )
    events = make_events_df(
        spark,
        event(-241 * 60, 70, "a"),
        event(-1, 70, "a"),
        event(61, 70, "b"),
        event(90, 70, "b"),
    )
    predictions = forecast_violations(
        detect_violations(events, catalogue), catalogue, from_ms=0
    ).rows
    assert collect_sorted_rows(predictions.where("actual > 0")) == [
        ("new", HOUR_MS, 2, 0.0, 0.0)
    ]
    assert (
        collect_sorted_rows(
            predictions.where("policy_id = 'old' AND forecast > 0"), "baseline"
        )
        == [(1 / 240,)] * 48
    )


def test_injected_faults_are_detected_and_violations_held_for_review(spark):
    rng = random.Random(0)

    def make_trip(vehicle, inject_fault=lambda minute: {}, length=60):
        return [
            event(minute, rng.uniform(20, 45), vehicle=vehicle) | inject_fault(minute)
            for minute in range(length)
        ]

    # Synthetic faults. Each key is also the ID of the affected vehicle.
    faults = {
        "stuck": lambda minute: {"speed": 77.0},
        "jumpy": lambda minute: {"speed": 190.0} if minute % 5 == 0 else {},
        "unreadable": lambda minute: (
            {"speed": (None, math.nan, -1.0)[minute % 3]} if minute < 30 else {}
        ),
        "wrong_clock": lambda minute: {"received_at_ms": -HOUR_MS},
        "hidden": lambda minute: {"zones": [None]},
    }
    readings = [
        row
        for name, inject_fault in faults.items()
        for row in make_trip(name, inject_fault)
    ]
    readings += [row for i in range(40) for row in make_trip(f"healthy-{i}")]
    events = make_events_df(
        spark, *readings, *make_trip("too-short-to-tell", faults["stuck"], length=2)
    )

    trackers = detect_faulty_trackers(events).rows
    assert_same_rows(
        trackers.where("is_faulty").select("vehicle_id", "faults"),
        [(name, name) for name in faults],
    )
    held_violations = hold_for_review(
        detect_violations(events, make_catalogue(spark, make_speed_policy(maximum=44))),
        trackers,
    )
    assert (
        {"stuck", "jumpy"}
        <= {
            vehicle_id
            for (vehicle_id,) in collect_sorted_rows(held_violations, "vehicle_id")
        }
        <= set(faults)
    )


def test_sample_fault_rate_is_low_and_only_faulty_trackers_have_violations_held(
    spark, data_dir
):
    trackers = estimates.detect_faulty_trackers(spark, f"{data_dir}/sf0.01").toPandas()
    held_violations = estimates.held_violations(spark, f"{data_dir}/sf0.01").toPandas()
    assert 0 < trackers.is_faulty.mean() < 0.1
    assert (
        set()
        < set(held_violations.vehicle_id)
        <= set(trackers.vehicle_id[trackers.is_faulty])
    )
