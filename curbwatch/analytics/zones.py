"""Zone usage metrics for setting limits, covering zones with and without policies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
)

from curbwatch.functions.clock import floor_to_period, within_duration_sql, utc_date
from curbwatch.functions.readings import (
    is_moving,
    has_vehicle_and_timestamp,
    vehicle_class,
)
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.matching import build_vehicle_histories
from curbwatch.operators.panes import PaneSpec, build_panes
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup
from curbwatch.plans.slices import SlicedFrame, MergeableAggregate
from curbwatch.schemas import SPEED, TIME
from curbwatch.settings import DAY_MS, DEFAULT_TIMING, Timing


def explode_event_zones(events: DataFrame) -> DataFrame:
    """Explode each event that has a vehicle and timestamp into one row per distinct non-null ``zone_id``."""
    event_zones = events.filter(has_vehicle_and_timestamp()).withColumn(
        "zone_id", explode(array_distinct("zones"))
    )
    return event_zones.filter("zone_id IS NOT NULL")


def zone_visits(events: DataFrame, timing: Timing = DEFAULT_TIMING) -> DataFrame:
    """Sessionize each vehicle's events into zone visits.

    A visit ends at the first event outside the zone, provided that event falls within the session gap.
    """
    histories = build_vehicle_histories(events).with_previous("ts_ms", "zones")
    recent_zones_sql = f"if({within_duration_sql('ts_ms', 'prev_ts_ms', timing.gap_ms)}, prev_zones, null)"
    zone_updates = (
        histories.rows.selectExpr(
            "*",
            f"explode(array_union(nvl(zones, array()), nvl({recent_zones_sql}, array()))) zone_id",
        )
        .filter("zone_id IS NOT NULL")
        .withColumn("matched", expr("array_contains(zones, zone_id) <=> true"))
    )
    spec = PaneSpec(by=("zone_id",), gap_ms=timing.gap_ms, closes=expr("NOT matched"))
    return build_panes(histories.holding(zone_updates), spec).selectExpr(
        "zone_id",
        "first_arrival_no",
        "vehicle_id",
        "first_ts_ms",
        "last_ts_ms",
        "last_ts_ms - first_ts_ms AS duration_ms",
        "n_updates - int(exited) AS n_events",
        "exited",
    )


def zone_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Return peak occupancy, the time it was first reached, and total vehicle time per zone and UTC date.

    Visits are split at midnight. Each interval increments a running count at its start and decrements it at its end.
    Ends sort before starts at the same timestamp, so the count never overstates the actual occupancy.
    """
    group_keys = ("zone_id", "midnight_ms")
    day_starts = sequence(
        floor_to_period("first_ts_ms", DAY_MS),
        floor_to_period("(last_ts_ms - 1)", DAY_MS),
        lit(DAY_MS),
    )
    deltas = (
        visits.filter("duration_ms > 0")
        .withColumn("midnight_ms", explode(day_starts))
        .selectExpr(
            *group_keys,
            f"""stack(
                2, greatest(first_ts_ms, midnight_ms), 1, least(last_ts_ms, midnight_ms + {DAY_MS}), -1
            ) AS (at_ms, change)""",
        )
        .withColumn("move_no", monotonically_increasing_id())
    )
    ordered_deltas = SlicedFrame.of(
        materialize(deltas), group_keys, ["at_ms", "change", "move_no"]
    )
    occupancy = ordered_deltas.with_running(
        n_inside=MergeableAggregate("sum", col("change"))
    )
    return (
        occupancy.rows.groupBy(*group_keys)
        .agg(
            expr("max(n_inside) AS peak_vehicles"),
            expr("min_by(at_ms, struct(-n_inside, at_ms)) AS peak_at_ms"),
            expr("sum(change * (midnight_ms - at_ms)) AS vehicle_ms"),
        )
        .select(
            "zone_id",
            utc_date("midnight_ms").alias("event_date"),
            "peak_vehicles",
            "peak_at_ms",
            "vehicle_ms",
        )
    )


def zone_speed_profile(events: DataFrame) -> DataFrame:
    """Compute the exact p50 and p85 speeds of moving vehicles per zone and vehicle type.

    Percentiles come from cumulative counts per distinct speed, so no task has to hold all of a zone's readings.
    """
    group_keys = ("zone_id", "vehicle_type")
    speed_counts = materialize(
        explode_event_zones(
            events.filter(is_moving()).withColumn("vehicle_type", vehicle_class())
        )
        .groupBy(*group_keys, "speed")
        .agg(expr("count(*) AS n"))
    )
    group_sizes = Lookup.of(
        speed_counts.groupBy(*group_keys).agg(expr("sum(n) AS n_readings"))
    )
    running_counts = SlicedFrame.of(speed_counts, group_keys, ["speed"]).with_running(
        n_up_to=MergeableAggregate("sum", col("n"))
    )
    return (
        group_sizes.join_to(running_counts.rows, *group_keys)
        .groupBy(*group_keys, "n_readings")
        .agg(
            expr("sum(speed * n) / n_readings AS mean_speed"),
            *(
                expr(
                    f"min(if(100 * n_up_to >= {p} * n_readings, speed, null)) AS p{p}_speed"
                )
                for p in (50, 85)
            ),
            expr("max(speed) AS top_speed"),
        )
    )


def zone_coverage(
    events: DataFrame, catalogue: Catalogue, zone_directory: DataFrame
) -> DataFrame:
    """Return policy, traffic and uncovered event counts for every zone in the directory, policies or events."""
    policy_zones = catalogue.lookup.reshape(
        lambda df: df.selectExpr("policy_type", "explode(policy_zones) AS zone_id")
    )
    policy_counts = policy_zones.reshape(
        lambda df: df.groupBy("zone_id").agg(
            expr(f"count_if(policy_type = '{SPEED}') AS n_speed_policies"),
            expr(f"count_if(policy_type = '{TIME}') AS n_time_policies"),
        )
    )
    traffic = (
        explode_event_zones(events)
        .groupBy("zone_id")
        .agg(
            expr("count(*) AS n_events"),
            expr("count(DISTINCT vehicle_id) AS n_vehicles"),
        )
    )
    # Pre-aggregate by zone set: it has low cardinality and fully determines whether an event is covered.
    zone_set_counts = (
        events.filter(has_vehicle_and_timestamp())
        .groupBy(expr("sort_array(array_distinct(zones)) AS zones"))
        .count()
    )
    uncovered_counts = (
        policy_counts.join_to(
            zone_set_counts.withColumn("zone_id", explode("zones")),
            "zone_id",
            how="left",
        )
        .groupBy("zones", "count")
        .agg(expr("count(n_speed_policies) AS n_covered_zones"))
        .filter("n_covered_zones = 0")
        .withColumn("zone_id", explode(array_compact("zones")))
        .groupBy("zone_id")
        .agg(F.sum("count").alias("n_uncovered"))
    )
    return (
        zone_directory.selectExpr(
            "zone_id", "true AS in_directory", "zone_name", "zone_kind"
        )
        .join(policy_counts.rows, "zone_id", "full")
        .join(traffic, "zone_id", "full")
        .join(uncovered_counts, "zone_id", "left")
        .fillna(0)
        .fillna(False)
    )
