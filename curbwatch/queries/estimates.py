"""Queries based on approximate sketches and machine learning models."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from curbwatch.analytics import estimates
from curbwatch.models import (
    faulty_trackers,
    forecast,
    profiles,
    speeding_risk,
    vehicle_type,
)
from curbwatch.operators.sessions import dwell_panes
from curbwatch.operators.violations import detect_violations
from curbwatch.plans.lineage import create_scratch_dir
from curbwatch.queries.inputs import (
    compute_all_updates,
    compute_all_violations,
    load_events_and_catalogue,
)
from curbwatch.settings import SECOND_MS
from curbwatch.sources.sinks import Outputs
from curbwatch.sources.tables import Tables

FIRST_PREDICTED_DATE = date(2025, 4, 3)


def approx_zone_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct vehicles per zone and day."""
    return estimates.approx_zone_vehicles(Tables(spark, folder).events)


def approx_weekly_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct offenders per policy over the trailing week from stored daily sketches."""
    summaries = estimates.daily_offender_summaries(
        compute_all_violations(spark, folder)
    )
    stored_summaries = Outputs(create_scratch_dir(spark, "sketches")).write(
        "daily_offenders", summaries
    )
    return estimates.approx_trailing_offenders(stored_summaries)


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily median, 85th and 99th percentile speeds for each speed policy."""
    return estimates.approx_speed_quantiles(*load_events_and_catalogue(spark, folder))


def approx_stay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate dwell time quantiles per time policy and hour of arrival."""
    return estimates.approx_dwell_quantiles(
        dwell_panes(compute_all_updates(spark, folder))
    )


def approx_flooding_trackers(spark: SparkSession, folder: str) -> DataFrame:
    """Find approximate heavy hitters: vehicles that send a disproportionate share of each day's events."""
    return estimates.approx_heavy_hitter_vehicles(Tables(spark, folder).events)


def classify_vehicle_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each vehicle's type from its movement and return it alongside the reported type."""
    return vehicle_type.classify_vehicle_type(Tables(spark, folder).events).reported(
        "Vehicle types"
    )


def cluster_driving_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vehicles into four driving profiles."""
    return profiles.cluster_driving_profiles(Tables(spark, folder).events).reported(
        "Driving profiles"
    )


def predict_speeding_risk(
    spark: SparkSession, folder: str, first_date: date = FIRST_PREDICTED_DATE
) -> DataFrame:
    """Predict the speeding probability per vehicle and active day from ``first_date``, alongside the actual outcome."""
    events, catalogue = load_events_and_catalogue(spark, folder)
    return speeding_risk.predict_speeding_risk(events, catalogue, first_date).reported(
        "Speeding risk"
    )


def forecast_violations(
    spark: SparkSession, folder: str, first_date: date = FIRST_PREDICTED_DATE
) -> DataFrame:
    """Forecast hourly violations per policy for two days from ``first_date``, alongside the actual counts."""
    events, catalogue = load_events_and_catalogue(spark, folder)
    start_ms = int(datetime.combine(first_date, time(), UTC).timestamp()) * SECOND_MS
    return forecast.forecast_violations(
        detect_violations(events, catalogue), catalogue, start_ms
    ).reported("Forecast")


def detect_faulty_trackers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tracker's indicators of stuck, erratic or tampered readings, and flag anomalies."""
    return faulty_trackers.detect_faulty_trackers(
        Tables(spark, folder).events
    ).reported("Faulty trackers")


def held_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return violations based on readings from faulty trackers, which need review before anyone is charged."""
    return faulty_trackers.hold_for_review(
        compute_all_violations(spark, folder), detect_faulty_trackers(spark, folder)
    )
