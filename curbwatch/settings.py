"""Time thresholds that affect job results, and Spark settings that only affect performance."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


@dataclass(frozen=True)
class Timing:
    """Thresholds for session gaps, vehicle inactivity and clock skew.

    Attributes:
        gap_ms: Maximum gap between two updates for the same policy and vehicle before their session ends.
        timeout_ms: Maximum inactivity before a vehicle is released from its policies and its state expires.
        tolerance_ms: Maximum skew between the tracker and receiver clocks for an event to count as on time.
    """

    gap_ms: int = 10 * MINUTE_MS
    timeout_ms: int = 2 * DAY_MS
    tolerance_ms: int = 10 * MINUTE_MS

    def __post_init__(self) -> None:
        if self.gap_ms <= 0 or self.timeout_ms <= 0 or self.tolerance_ms < 0:
            raise ValueError(
                f"gap and timeout must be positive, and tolerance not negative: {self}"
            )


DEFAULT_TIMING = Timing()


@dataclass(frozen=True)
class Setting:
    """An integer tuning setting read from the session configuration. Settings never affect results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


@contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a built-in Spark setting for actions run inside the ``with`` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


# Maximum size of a broadcast lookup table. Larger tables use a salted shuffle join.
BROADCAST_LIMIT_BYTES = Setting("spark.curbwatch.broadcastLimitBytes", 32 * 1024 * 1024)
# Budget for replicating a whole lookup table to every shuffle partition. Above it, only hot keys are replicated.
COPY_BUDGET_BYTES = Setting("spark.curbwatch.copyBudgetBytes", 2 * 1024**3)
# Minimum row count for a hot key. Smaller keys are not worth splitting across tasks.
MIN_HOT_KEY_ROWS = Setting("spark.curbwatch.minHotKeyRows", 40_000)
# Approximate maximum rows of an ordered table sorted per task, before the fan-out by zone and policy.
ROWS_PER_TASK = Setting("spark.curbwatch.rowsPerTask", 125_000)
# State tables smaller than this on disk are shuffled in full, which is cheaper than filtering to a batch's vehicles.
SMALL_STATE_BYTES = Setting("spark.curbwatch.smallStateBytes", 1024 * 1024)
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
