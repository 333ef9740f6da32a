"""Reports on offenders, policies, zones and feed quality."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch.analytics import (
    audit,
    feed_quality,
    movement,
    offenders,
    totals,
    what_if,
    zones,
)
from curbwatch.queries.inputs import (
    compute_all_updates,
    compute_all_violations,
    load_events_and_catalogue,
    load_events_and_timeline,
)
from curbwatch.sources.tables import Tables


def top_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten offending vehicles for each policy."""
    return offenders.top_offenders(compute_all_violations(spark, folder))


def repeat_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Find vehicles that violated the same policy three or more times within seven days."""
    return offenders.repeat_offenders(compute_all_violations(spark, folder))


def violation_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each vehicle's overlapping violations into incidents."""
    return offenders.violation_incidents(compute_all_violations(spark, folder))


def speeding_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Grade each speed violation by how many readings violated the limit and by how much."""
    return offenders.speeding_severity(compute_all_updates(spark, folder))


def violation_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings before, during and after each violation."""
    return audit.violation_evidence(*load_events_and_catalogue(spark, folder))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible sample of twenty violations per policy for auditing."""
    return audit.audit_sample(compute_all_violations(spark, folder))


def daily_policy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the matched vehicle count, offender count and violation duration per policy and day."""
    return totals.daily_policy_report(*load_events_and_catalogue(spark, folder))


def violation_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate violations by policy type, vehicle type and hour of day, with all subtotals."""
    return totals.violation_totals(*load_events_and_catalogue(spark, folder))


def limit_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate the violations that each policy would have produced with stricter and looser limits."""
    return what_if.simulate_limit_changes(*load_events_and_catalogue(spark, folder))


def gap_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each policy's sessions and violations across session gaps of 2 to 30 minutes."""
    return what_if.gap_sensitivity(*load_events_and_catalogue(spark, folder))


def compare_detection_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare literal, intended and fully enforced detection for each policy."""
    return what_if.compare_detection_modes(*load_events_and_catalogue(spark, folder))


def policy_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare speeds and breaches between consecutive versions of each speed policy."""
    return what_if.policy_change_impact(*load_events_and_timeline(spark, folder))


def zone_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per vehicle visit to a zone."""
    return zones.zone_visits(Tables(spark, folder).events)


def zone_peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak concurrent vehicle count per zone and day, and when it occurred."""
    return zones.zone_peak_occupancy(zone_visits(spark, folder))


def zone_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact median and 85th-percentile speeds per zone and vehicle type."""
    return zones.zone_speed_profile(Tables(spark, folder).events)


def zone_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each zone's policies and traffic, to find busy zones without a policy and policies without traffic."""
    return zones.zone_coverage(
        *load_events_and_catalogue(spark, folder), Tables(spark, folder).zone_directory
    )


def zone_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Report zone-to-zone transitions and how often vehicles are speeding on arrival."""
    return movement.zone_crossings(*load_events_and_catalogue(spark, folder))


def speeding_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of adjacent city quarters across which vehicles repeatedly speed."""
    return movement.speeding_areas(
        *load_events_and_catalogue(spark, folder), Tables(spark, folder).zone_directory
    )


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events that a job with no allowed lateness would process out of order or drop."""
    return feed_quality.late_events(Tables(spark, folder).events)


def telemetry_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate deliveries, missing fields, unknown zones and delays for each vehicle."""
    tables = Tables(spark, folder)
    return feed_quality.telemetry_quality(tables.events, tables.zone_directory)
