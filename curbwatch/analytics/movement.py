"""Vehicle transitions between zones, and areas where speeding continues across zone boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, explode, explode_outer, expr

from curbwatch.functions.clock import within_duration_sql
from curbwatch.functions.rules import violates_bounds
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.graphs import connected_components
from curbwatch.operators.matching import build_vehicle_histories
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup
from curbwatch.schemas import SPEED
from curbwatch.settings import DEFAULT_TIMING, Timing


def _flag_speeding_by_zone(events: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Explode events by ``zone_id`` and flag speed violations in ``speeds``. Events without zones keep one row.

    A reading violates at least one of a zone's policies if and only if it violates their strictest bounds.
    """
    strictest_bounds = catalogue.of_type(SPEED).lookup.reshape(
        lambda policies: policies.withColumn("zone_id", explode("policy_zones"))
        .groupBy("zone_id")
        .agg(
            expr("max(nanvl(rule_minimum, null)) AS minimum"),
            expr("min(rule_maximum) AS maximum"),
        )
    )
    event_zones = strictest_bounds.join_to(
        events.withColumn("zone_id", explode_outer("zones")), "zone_id", how="left"
    )
    return event_zones.withColumn("speeds", violates_bounds())


def zone_crossings(
    events: DataFrame, catalogue: Catalogue, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Count crossings per origin and destination zone, and how many of them violate a speed policy on entry."""
    histories = build_vehicle_histories(events).with_previous("ts_ms", "zones")
    transitions = (
        histories.rows.filter(within_duration_sql("ts_ms", "prev_ts_ms", timing.gap_ms))
        .withColumns(
            {
                "left": array_except("prev_zones", "zones"),
                "entered": array_except("zones", "prev_zones"),
            }
        )
        .filter("size(left) > 0 AND size(entered) > 0")
    )
    return (
        _flag_speeding_by_zone(transitions, catalogue)
        .groupBy(*histories.partition, "arrival_no", "left", "entered")
        .agg(expr("bool_or(speeds) AS speeds"))
        .withColumn("from_zone_id", explode("left"))
        .withColumn("to_zone_id", explode("entered"))
        .dropna(subset=["from_zone_id", "to_zone_id"])
        .groupBy("from_zone_id", "to_zone_id")
        .agg(
            expr("count(*) AS n_crossings"),
            expr("count(DISTINCT vehicle_id) AS n_vehicles"),
            expr("count_if(speeds) AS n_violating"),
        )
    )


def speeding_areas(
    events: DataFrame,
    catalogue: Catalogue,
    zone_directory: DataFrame,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Group city quarters into connected components linked by boundaries with frequent speeding.

    A crossing counts as speeding if the events on both sides violate a speed policy. Two quarters share an edge if at
    least two, and at least a third, of the crossings between them are speeding.
    """
    quarters = Lookup.of(
        zone_directory.filter("zone_kind = 'quarter'").selectExpr(
            "zone_id", "zone_id AS quarter"
        )
    )
    histories = build_vehicle_histories(events)
    events_with_quarter = (
        quarters.join_to(
            _flag_speeding_by_zone(histories.rows, catalogue), "zone_id", how="left"
        )
        .groupBy(*histories.labels, *histories.order)
        .agg(expr("min(quarter) AS quarter"), expr("bool_or(speeds) AS speeds"))
    )
    edges = materialize(
        histories.holding(events_with_quarter)
        .with_previous("ts_ms", "quarter", "speeds")
        .rows.filter(
            f"quarter != prev_quarter AND {within_duration_sql('ts_ms', 'prev_ts_ms', timing.gap_ms)}"
        )
        .groupBy(
            expr("least(quarter, prev_quarter) AS a"),
            expr("greatest(quarter, prev_quarter) AS b"),
        )
        .agg(
            expr("count(*) AS n_moves"),
            expr("count_if(speeds AND prev_speeds) AS n_fast"),
        )
        .filter("n_fast >= 2 AND 3 * n_fast >= n_moves")
    )
    speeding_counts = edges.groupBy(col("a").alias("node")).agg(
        expr("sum(n_fast) AS n_fast")
    )
    components = connected_components(edges)
    area_totals = (
        components.join(speeding_counts, "node", "left")
        .groupBy("component")
        .agg(expr("count(*) AS n_zones"), expr("sum(n_fast) AS n_fast_moves"))
    )
    return components.join(area_totals, "component").selectExpr(
        "node AS zone_id", "component AS area_id", "n_zones", "n_fast_moves"
    )
