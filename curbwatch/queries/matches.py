"""Queries for policy matches, exits, notices and fleet state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbwatch.functions.sets import join_distinct_ids
from curbwatch.operators import applicability, fleet, matching, notices, versions
from curbwatch.plans.lineage import create_scratch_dir
from curbwatch.queries.inputs import load_events_and_catalogue, load_events_and_timeline
from curbwatch.sources.sinks import Outputs
from curbwatch.sources.tables import Tables

_MATCH_COLUMNS = ("policy_id", "arrival_no", "vehicle_id", "ts_ms")


def match_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Join each event to the policies that cover its zones and flag violations of the governing speed bounds."""
    return matching.match_policies(*load_events_and_catalogue(spark, folder)).select(
        "policy_id",
        "arrival_no",
        "policy_type",
        "event_id",
        "vehicle_id",
        "ts_ms",
        "speed",
        "rule_id",
        "rule_units",
        "rule_minimum",
        "rule_maximum",
        "is_violating",
    )


def match_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the change feed of matches and exits to the speed and time outputs, then read it back."""
    updates = matching.match_updates(*load_events_and_catalogue(spark, folder))
    return Outputs(create_scratch_dir(spark, "updates")).write_by_type(
        "updates", updates
    )


def policy_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each time a vehicle left a policy's zones."""
    return matching.policy_exits(*load_events_and_catalogue(spark, folder))


def match_updates_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change feed of matches and exits, using the policy versions known as of each event's time."""
    return versions.match_updates_as_of(*load_events_and_timeline(spark, folder))


def first_violated_rule(spark: SparkSession, folder: str) -> DataFrame:
    """For each match, return the first policy rule whose speed bounds it violates."""
    matches = matching.match_policies(*load_events_and_catalogue(spark, folder))
    return matching.with_first_violated_rule(matches).select(
        *_MATCH_COLUMNS, "violated_rule_no", "violated_rule_id"
    )


def match_applicability(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each matched policy applies, based on vehicle type, effective period and supersession."""
    events, catalogue = load_events_and_catalogue(spark, folder)
    evaluated_matches = applicability.match_applicability(
        matching.match_policies(events, catalogue), catalogue
    )
    return evaluated_matches.select(
        *_MATCH_COLUMNS, "type_ok", "in_period", "superseded", "applies"
    )


def zone_rule_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings that violate any speed rule, evaluated with that rule's own zones and units."""
    return matching.zone_rule_breaches(*load_events_and_catalogue(spark, folder))


def rematch_on_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active vehicles that were inside a policy's zones when a version of that policy arrived."""
    return notices.rematch_on_update(*load_events_and_timeline(spark, folder)).select(
        "version_no",
        "vehicle_id",
        "policy_id",
        "arrival_no",
        "event_id",
        "ts_ms",
        "matched",
        "notice_ts_ms",
    )


def vehicle_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return notices for policy matches that expired after two days of vehicle inactivity."""
    events, catalogue = load_events_and_catalogue(spark, folder)
    return notices.vehicle_timeouts(
        events, catalogue, fleet.get_feed_time_ms(events)
    ).select(*notices.NOTICE_COLUMNS)


def match_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rematch and timeout notices across policy versions, taking late events into account."""
    events, timeline = load_events_and_timeline(spark, folder)
    return notices.match_notices(events, timeline, fleet.get_feed_time_ms(events))


def latest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest event and its age for each vehicle that has not timed out."""
    events = Tables(spark, folder).events
    now_ms = fleet.get_feed_time_ms(events)
    return fleet.get_latest_events(events, now_ms).select(
        "vehicle_id",
        "arrival_no",
        "event_id",
        "vehicle_type",
        join_distinct_ids("zones").alias("zone_ids"),
        "speed",
        "ts_ms",
        (now_ms - col("ts_ms")).alias("silent_ms"),
    )


def active_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active vehicle's current policy matches and their start times."""
    events, catalogue = load_events_and_catalogue(spark, folder)
    return fleet.active_matches(events, catalogue, fleet.get_feed_time_ms(events))
