"""Point-in-time snapshots of fleet state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbwatch.functions.readings import has_vehicle_and_timestamp
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.matching import (
    match_policies,
    build_update_feed,
    build_vehicle_histories,
)
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup
from curbwatch.plans.ranking import last_per_key
from curbwatch.schemas import EVENT_ORDER, VEHICLE_KEY
from curbwatch.settings import DEFAULT_TIMING, Timing


def get_feed_time_ms(events: DataFrame) -> int:
    """Return the latest ingestion time, which is unaffected by tracker clock skew, or 0 for an empty feed."""
    return events.selectExpr("nvl(max(received_at_ms), 0)").first()[0]


def get_latest_events(
    events: DataFrame, now_ms: int, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Return the latest event as of ``now_ms`` for each vehicle that has not timed out."""
    recent = events.filter(has_vehicle_and_timestamp()).filter(
        f"ts_ms BETWEEN {now_ms - timing.timeout_ms} AND {now_ms}"
    )
    return last_per_key(recent, VEHICLE_KEY, EVENT_ORDER)


def with_policy_ids(events: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add ``policy_ids``, the sorted ids of the policies that each event matches."""
    matched = (
        match_policies(events, catalogue)
        .groupBy("arrival_no")
        .agg(expr("collect_list(policy_id) policy_ids"))
    )
    return events.join(matched, "arrival_no", "left").withColumn(
        "policy_ids", expr("sort_array(coalesce(policy_ids, array()))")
    )


def active_matches(
    events: DataFrame,
    catalogue: Catalogue,
    now_ms: int,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Return each active vehicle's current policy matches, with ``since_ms``, the time of its most recent entry."""
    latest_events = materialize(get_latest_events(events, now_ms, timing))
    current_matches = match_policies(latest_events, catalogue)
    histories = build_vehicle_histories(events.filter(f"ts_ms <= {now_ms}"))
    active_rows = Lookup.of(latest_events.select(*VEHICLE_KEY)).join_to(
        histories.rows, *VEHICLE_KEY, how="left_semi"
    )
    entry_times = (
        build_update_feed(histories.holding(active_rows), catalogue, timing)
        .rows.filter("NOT prev_matched")
        .groupBy("vehicle_id", "policy_id")
        .agg(expr("max(ts_ms) AS since_ms"))
    )
    return current_matches.join(entry_times, ["vehicle_id", "policy_id"]).select(
        "vehicle_id",
        "policy_id",
        "policy_type",
        "arrival_no",
        "ts_ms",
        "is_violating",
        "since_ms",
    )
