"""Read events and policies from uploaded JSON files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    startswith,
    struct,
    substr,
    when,
)

from curbwatch import schemas
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup
from curbwatch.plans.slices import SlicedFrame, MergeableAggregate
from curbwatch.sources import filesystem, wire
from curbwatch.sources.strict_json import parse_strictly

_EMPTY_ARRAY = r"\A[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"


class MalformedFileError(ValueError):
    """Raised in strict mode when a file is not a JSON array of objects matching the schema."""


@dataclass(frozen=True)
class ParsedFiles:
    """A set of JSON array files and their parsed entries.

    Attributes:
        files: One row per file, with ``file_id``, ``file_name`` and ``json_text``.
        entries: One typed row per object in the valid files, with ``file_id`` and the 1-based position ``entry_no``.
    """

    files: DataFrame
    entries: DataFrame

    @property
    def malformed(self) -> DataFrame:
        """The id and name of each file that has no entries but is not an empty array. Does not reparse the files."""
        candidates = self.files.filter(~col("json_text").rlike(_EMPTY_ARRAY)).select(
            "file_id", "file_name"
        )
        return candidates.join(
            self.entries.filter("entry_no = 1").select("file_id"),
            "file_id",
            "left_anti",
        )

    def raise_if_malformed(self) -> None:
        malformed_file = self.malformed.first()
        if malformed_file is not None:
            raise MalformedFileError(
                f"{malformed_file.file_name} is not a JSON array of objects with the declared types"
            )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, as ``(file_id, file_name, json_text)``.

    ``file_name`` is relative to the directory, and ``file_id`` starts at 1 in path order. Contents are read on the
    executors. Scans skip zero-length files, so the names come from Spark's file listing.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    paths = materialize(filesystem.get_input_files(files).select(_uri_to_path("uri")))
    numbered_paths = (
        SlicedFrame.of(paths, [], ["path"])
        .with_running(file_id=MergeableAggregate("sum", lit(1)))
        .rows
    )
    dir_prefix = lit(filesystem.absolute_path(spark, path).rstrip("/") + "/")
    relative_path = when(
        startswith("path", dir_prefix), substr("path", length(dir_prefix) + 1)
    )
    listing = Lookup.of(
        numbered_paths.select(
            "path", "file_id", relative_path.otherwise(col("path")).alias("file_name")
        )
    )

    json_df = files.select(
        _uri_to_path("_metadata.file_path"), expr("string(content) AS json_text")
    )
    empty_files = listing.rows.join(json_df, "path", "left_anti").withColumn(
        "json_text", lit("")
    )
    return (
        listing.join_to(json_df, "path", hot_keys=False)
        .unionByName(empty_files)
        .select("file_id", "file_name", "json_text")
    )


def _uri_to_path(uri_col: str) -> Column:
    """Strip a file URI's scheme and host and decode its escapes, as these differ between the listing and the scan."""
    return expr(
        f"url_decode(replace(regexp_replace({uri_col}, '^[^/]*(//[^/]*)?', ''), '+', '%2B')) AS path"
    )


def _parse_arrays(
    files: DataFrame,
    element_schema: str,
    to_columns: Callable[[Column], dict[str, Column]],
) -> ParsedFiles:
    entries = (
        parse_strictly(files, f"ARRAY<{element_schema}>")
        .selectExpr("file_id", "posexplode(document) AS (entry_no, entry)")
        .withColumns({"entry_no": expr("entry_no + 1"), **to_columns(col("entry"))})
        .drop("entry")
    )
    return ParsedFiles(files, entries)


def parse_event_files(files: DataFrame) -> ParsedFiles:
    """Parse files that each contain one JSON array of events. Events and files are not deduplicated."""
    return _parse_arrays(files, wire.EVENT, wire.event_columns)


def parse_policy_files(files: DataFrame) -> ParsedFiles:
    """Parse files that each contain one JSON array of policies. Invalid and duplicate policies are kept."""
    return _parse_arrays(files, wire.POLICY, wire.policy_columns)


def with_upload_order(entries: DataFrame, order_col: str) -> DataFrame:
    """Combine ``file_id`` and ``entry_no`` into a struct that serves as the sort key of a feed or list."""
    other_cols = [
        column for column in entries.columns if column not in ("file_id", "entry_no")
    ]
    return entries.select(struct("file_id", "entry_no").alias(order_col), *other_cols)


def read_policies(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a policy list from ``parquet`` or ``json`` array files. Raise if any JSON file is malformed."""
    if file_format == "parquet":
        return spark.read.schema(schemas.POLICIES_SCHEMA).parquet(path)
    if file_format == "json":
        parsed = parse_policy_files(read_files(spark, path))
        parsed.raise_if_malformed()
        return with_upload_order(parsed.entries, "entry_no")
    raise ValueError(f"policies can be read from parquet or json, not {file_format}")


def read_events(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read events from ``parquet``, ``json`` array files or ``jsonl``, which unlike a JSON array is splittable.

    Malformed JSON raises an error. JSON events have no ``received_at_ms``, and their ``arrival_no`` is their position
    in the files.
    """
    if file_format == "parquet":
        return spark.read.schema(schemas.EVENTS_SCHEMA).parquet(path)
    if file_format == "json":
        parsed = parse_event_files(read_files(spark, path))
        parsed.raise_if_malformed()
        return with_upload_order(parsed.entries, "arrival_no")
    if file_format == "jsonl":
        return _read_event_lines(spark, path)
    raise ValueError(
        f"events can be read from parquet, json or jsonl, not {file_format}"
    )


def _read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path).selectExpr(
        "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() line_id) AS arrival_no",
        "value AS json_text",
    )
    error_message_expr = (
        "concat('malformed event in ', substring_index(arrival_no.file_path, '/', -1))"
    )
    event = expr(f"nvl(document, raise_error({error_message_expr}))")
    return (
        parse_strictly(lines.filter("trim(json_text) != ''"), wire.EVENT)
        .withColumns(wire.event_columns(event))
        .drop("json_text", "document")
    )
