"""Data quality checks for the telemetry feed, where bad records can cause missed or false violations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, isnull, when

from curbwatch.functions.clock import time_diff_ms
from curbwatch.functions.readings import (
    has_finite_speed,
    has_known_type,
    is_clock_ahead,
    is_late,
)
from curbwatch.functions.sets import is_empty
from curbwatch.operators.arrival import with_event_clock
from curbwatch.plans.lookup import Lookup
from curbwatch.settings import DEFAULT_TIMING, Timing


def late_events(events: DataFrame, timing: Timing = DEFAULT_TIMING) -> DataFrame:
    """Return the events that would affect a job with no tolerance for out-of-order data.

    The ``verdict`` is ``ahead`` if the device clock runs fast, ``expired`` if the event arrived after its session
    window closed, and ``disordered`` for any other out-of-order event.
    """
    verdict = (
        when(is_clock_ahead(timing), "ahead")
        .when(expr(f"behind_ms >= {timing.gap_ms}"), "expired")
        .when(expr("behind_ms > 0"), "disordered")
    )
    return (
        with_event_clock(events, timing)
        .withColumn("behind_ms", time_diff_ms("ts_ms", "clock_ms"))
        .select(
            "arrival_no",
            "vehicle_id",
            "ts_ms",
            "clock_ms",
            "behind_ms",
            verdict.alias("verdict"),
        )
        .filter("verdict IS NOT NULL")
    )


def telemetry_quality(
    events: DataFrame, zone_directory: DataFrame, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Count duplicate events and each kind of quality issue per vehicle. Null vehicle ids are grouped under ``''``."""
    events = events.withColumn("vehicle_id", expr("nvl(vehicle_id, '')"))
    issue_conditions = {
        "n_no_time": isnull("ts_ms"),
        "n_late": is_late(timing),
        "n_ahead": is_clock_ahead(timing),
        "n_bad_speed": ~(has_finite_speed() & expr("speed >= 0")).eqNullSafe(True),
        "n_bad_type": ~has_known_type(),
        "n_no_zone": is_empty("zones"),
    }
    counts = events.groupBy("vehicle_id").agg(
        expr("count(*) AS n_rows"),
        expr("count(event_id) - count(DISTINCT event_id) AS n_resends"),
        *(
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    event_zones = events.selectExpr(
        "vehicle_id", "arrival_no", "explode(zones) AS zone_id"
    ).filter("zone_id IS NOT NULL")
    unknown_zone_counts = (
        Lookup.of(zone_directory.select("zone_id"))
        .join_to(event_zones, "zone_id", how="left_anti")
        .groupBy("vehicle_id")
        .agg(expr("count(DISTINCT arrival_no) AS n_unknown_zone"))
    )
    return counts.join(unknown_zone_counts, "vehicle_id", "left").fillna(0)
