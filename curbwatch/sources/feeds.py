"""Stream stored feeds from a directory and replay historical data in arrival order."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, nvl, percentile_approx

from curbwatch.functions.clock import FIRST_MS
from curbwatch.sources import filesystem, wire
from curbwatch.sources.strict_json import parse_strictly

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def stream_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files recursively from a directory with an explicit schema.

    Each micro-batch reads all new files, because files from the same write overlap in time. Writes must therefore be
    atomic, as they are in an ``Inbox``. Put a ``FileStager`` in front of any other directory.
    """
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


def stream_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream binary files recursively from a directory. The ``content`` column is only read if selected."""
    return spark.readStream.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )


def stream_event_files(
    spark: SparkSession, path: str, use_file_mtime: bool = False
) -> DataFrame:
    """Stream a directory of JSON array files as an event feed.

    ``received_at_ms`` is the event time, or the file modification time if ``use_file_mtime`` is set. A malformed file
    yields one row with null event fields and an ``arrival_no`` that identifies the file, so that jobs reject it.
    """
    events = _files_to_feed(
        stream_files(spark, path),
        wire.EVENT,
        wire.event_columns,
        "arrival_no",
        use_file_mtime,
    )
    return events if use_file_mtime else with_zero_arrival_delay(events)


def read_policy_feed_files(
    spark: SparkSession, path: str, use_file_mtime: bool = False
) -> DataFrame:
    """Batch-read a directory of JSON array files as a policy feed. A malformed file yields a version with a null id.

    Versions apply from ``FIRST_MS`` in path order, or from the file modification time if ``use_file_mtime`` is set.
    """
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return _files_to_feed(
        files, wire.POLICY, wire.policy_columns, "version_no", use_file_mtime
    )


def with_zero_arrival_delay(events: DataFrame) -> DataFrame:
    """Set ``received_at_ms`` to the event time. Events with a null timestamp sort first."""
    return events.withColumn("received_at_ms", nvl("ts_ms", lit(FIRST_MS)))


def _files_to_feed(
    files: DataFrame,
    element_schema: str,
    to_columns: Callable[[Column], dict],
    order_col: str,
    use_file_mtime: bool,
) -> DataFrame:
    received_at_expr = "unix_millis(modificationTime)" if use_file_mtime else FIRST_MS
    json_df = files.selectExpr(
        "path", f"{received_at_expr} AS received_at_ms", "string(content) AS json_text"
    )
    entries = (
        parse_strictly(json_df, f"ARRAY<{element_schema}>")
        .filter("document IS NULL OR size(document) > 0")
        .selectExpr("*", "posexplode_outer(document) AS (place, entry)")
    )
    return entries.select(
        expr(
            f"struct(received_at_ms, path, nvl(place + 1, 0) AS entry_no) AS {order_col}"
        ),
        *(column.alias(name) for name, column in to_columns(col("entry")).items()),
        "received_at_ms",
    )


def compute_delivery_boundaries(feed: DataFrame, n_deliveries: int) -> list[int]:
    """Return the ``received_at_ms`` boundaries that split a feed into deliveries of roughly equal row counts."""
    quantiles = [delivery_no / n_deliveries for delivery_no in range(1, n_deliveries)]
    boundaries = (
        feed.select(percentile_approx("received_at_ms", quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    return sorted(set(boundaries or []))


def build_period_filters(boundaries: list[int]) -> list[Column]:
    """Build filters that split the full ``received_at_ms`` range at the given boundaries."""
    received_by = [expr(f"received_at_ms <= {boundary}") for boundary in boundaries]
    return [
        by_end & ~by_start
        for by_start, by_end in pairwise([lit(False), *received_by, lit(True)])
    ]


def build_delivery_filters(feed: DataFrame, n_deliveries: int) -> list[Column]:
    return build_period_filters(compute_delivery_boundaries(feed, n_deliveries))


@dataclass(frozen=True)
class Inbox:
    """A landing directory that a feed is written to and a job streams from."""

    spark: SparkSession
    folder: str
    schema: str

    def deliver(self, df: DataFrame, delivery_no: int) -> None:
        """Publish the rows atomically. Repeating a ``delivery_no`` is a no-op."""
        filesystem.publish_once(df, self.folder, f"delivery-{delivery_no}")

    def stream(self) -> DataFrame:
        return stream_table(self.spark, self.folder, self.schema)

    def contents(self) -> DataFrame:
        """Read all rows delivered so far."""
        return self.spark.read.schema(self.schema).parquet(
            self.folder, recursiveFileLookup=True
        )
