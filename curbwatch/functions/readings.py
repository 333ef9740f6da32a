"""Predicates and classification expressions over the fields of a single event."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from curbwatch.functions.clock import within_duration_sql
from curbwatch.schemas import VEHICLE_TYPES
from curbwatch.settings import Timing


def has_vehicle_and_timestamp() -> Column:
    """Check that the event has the vehicle ID and timestamp needed to order it in a vehicle's history."""
    return expr("vehicle_id IS NOT NULL AND ts_ms IS NOT NULL")


def is_late(timing: Timing) -> Column:
    return ~expr(within_duration_sql("received_at_ms", "ts_ms", timing.tolerance_ms))


def is_clock_ahead(timing: Timing) -> Column:
    return ~expr(within_duration_sql("ts_ms", "received_at_ms", timing.tolerance_ms))


def has_finite_speed() -> Column:
    """Check that the speed is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return expr("abs(speed) < double('inf')")


def is_moving() -> Column:
    return has_finite_speed() & expr("speed > 0")


def has_known_type() -> Column:
    return col("vehicle_type").isin(*VEHICLE_TYPES).eqNullSafe(True)


def vehicle_class() -> Column:
    """Return the vehicle type if it exactly matches a known type, otherwise ``Other``."""
    return when(has_known_type(), col("vehicle_type")).otherwise("Other")
