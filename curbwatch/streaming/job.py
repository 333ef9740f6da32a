"""Base class for streaming jobs: a ``foreachBatch`` query with multiple exactly-once outputs and state tables.

Spark's state store supports only order-independent aggregates or a Python function per key. A vehicle's previous event
and open panes depend on order, and a per-key function would send all events of a hot key through one task. Instead,
each micro-batch runs the batch operators, which split hot keys, and persists the changed state rows for later batches.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, ClassVar, NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from curbwatch.plans.concurrency import run_concurrently
from curbwatch.plans.ranking import last_per_key
from curbwatch.schemas import POLICY_TYPES
from curbwatch.sources import filesystem

logger = logging.getLogger(__name__)

# Number of state table segments that are compacted into one segment of the next level.
_FAN_IN = 8
# Sentinel batch id for the output of ``finish``.
_END = -1


class StateUpdate(NamedTuple):
    """``rows`` to upsert into a state table by ``key``. Rows that fail the ``alive`` predicate may be evicted."""

    rows: DataFrame
    key: Sequence[str]
    alive: str = "true"


@dataclass
class BatchResult:
    """The outputs and state changes of one micro-batch.

    Attributes:
        outputs: Rows to append, by output name. A name may end in ``/column=value`` to target a partition. DataFrames
            with only a ``json_text`` column are written as text.
        tables: Updates to the state tables, available to later batches.
        values: JSON-serializable values, available to the next batch.
    """

    outputs: dict[str, DataFrame] = field(default_factory=dict)
    tables: dict[str, StateUpdate] = field(default_factory=dict)
    values: dict[str, Any] = field(default_factory=dict)

    def __or__(self, other: BatchResult) -> BatchResult:
        return BatchResult(
            self.outputs | other.outputs,
            self.tables | other.tables,
            self.values | other.values,
        )


def partition_by_policy_type(name: str, df: DataFrame) -> dict[str, DataFrame]:
    """Split ``df`` into one output per ``policy_type`` partition. The partitions read back together as ``name``."""
    return {
        f"{name}/policy_type={policy_type}": df.filter(f"policy_type = '{policy_type}'")
        for policy_type in POLICY_TYPES
    }


@dataclass(frozen=True)
class StateSnapshot:
    """Job state as of the last committed batch. ``batch_id`` is -1 before the first commit."""

    spark: SparkSession
    folder: str
    batch_id: int = -1
    values: Mapping[str, Any] = field(default_factory=dict)
    schemas: Mapping[str, dict] = field(default_factory=dict)

    def versions(self, name: str) -> DataFrame | None:
        """Read a state table, including superseded and expired rows. ``written_in`` holds each row's batch id."""
        if name not in self.schemas:
            return None
        paths = (
            f"{self.folder}/{name}/{segment}"
            for segment in _state_dirs(self.batch_id + 1)
        )
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            *paths
        )

    def recall(
        self, name: str, key: Sequence[str], prefilter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | None:
        """Return the latest row per key after applying ``prefilter``. Only the filtered rows are shuffled."""
        if (versions := self.versions(name)) is None:
            return None
        df = prefilter(versions)
        is_single_segment = len(_state_dirs(self.batch_id + 1)) == 1
        return (
            df if is_single_segment else last_per_key(df, key, ["written_in"])
        ).drop("written_in")

    def next_part(self, name: str, update: StateUpdate) -> tuple[str, DataFrame]:
        """Return the path and rows of the next segment: the update merged with any segments due for compaction."""
        current_dirs = _state_dirs(self.batch_id + 1)
        next_dirs = _state_dirs(self.batch_id + 2)
        df = update.rows.withColumn("written_in", lit(self.batch_id + 1))
        if to_compact := [
            f"{self.folder}/{name}/{segment}"
            for segment in current_dirs
            if segment not in next_dirs
        ]:
            df = df.union(self.spark.read.schema(df.schema).parquet(*to_compact))
            df = last_per_key(df.filter(update.alive), update.key, ["written_in"])
        return f"{self.folder}/{name}/{next_dirs[-1]}", df


def _state_dirs(n_batches: int, level: int = 0) -> list[str]:
    """List the segment directories after ``n_batches``, oldest first, with one level per base-``_FAN_IN`` digit."""
    quotient, digit = divmod(n_batches, _FAN_IN)
    return [
        *(_state_dirs(quotient, level + 1) if quotient else []),
        *(f"{level}-{index}" for index in range(digit)),
    ]


def union_with_previous(df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
    """Union ``df`` with the same columns of ``previous_df``, if there is one."""
    return (
        df
        if previous_df is None
        else df.unionByName(previous_df.selectExpr(*df.columns))
    )


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its outputs, state tables and Spark checkpoint under one shared directory.

    Each batch is published to each output atomically and exactly once, so downstream jobs can stream from it. State
    updates go to directories that the previous snapshot doesn't use and take effect once the commit metadata is
    written, so a batch that fails at any point is retried from the same state. The directories are reused, which keeps
    the state size bounded.
    """

    spark: SparkSession
    folder: str

    output_mode: ClassVar[str] = "append"

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return source

    @abstractmethod
    def process(self, batch: DataFrame, state: StateSnapshot) -> BatchResult:
        """Transform a micro-batch into outputs. Must be deterministic, so that a retry produces the same rows."""

    def flush(self, state: StateSnapshot) -> dict[str, DataFrame]:
        """Return the outputs still pending at the end of the input."""
        return {}

    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer without starting it."""
        writer = self.prepare(source).writeStream.outputMode(self.output_mode)
        return writer.option("checkpointLocation", self.checkpoint).foreachBatch(
            self.apply
        )

    def start(self, source: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start or resume the job, triggering a micro-batch every ``interval``."""
        return self.writer(source).trigger(processingTime=interval).start()

    def catch_up(self, source: DataFrame) -> None:
        """Process all available input, then stop."""
        self.writer(source).trigger(availableNow=True).start().awaitTermination()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Replaying a committed batch is a no-op."""
        state = self.memory()
        if batch_id not in (state.batch_id, state.batch_id + 1):
            raise RuntimeError(
                f"got batch {batch_id}, but the state in {self.folder} is of batch {state.batch_id}"
            )
        # Only serialized blocks are compressed. Deserialized, the zone arrays take many times their source size.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Spark commits its stateful operators only when the batch is fully consumed, even on a replay.
            n_rows = batch.count()
            if batch_id > state.batch_id:
                self._commit(self.process(batch, state), state)
                logger.info(
                    "Completed batch %d of %d rows in %s", batch_id, n_rows, self.folder
                )
        finally:
            batch.unpersist()

    def finish(self) -> None:
        """Signal the end of input for a stopped job and flush its pending outputs.

        The state is not modified. If more input arrives, the next batch replaces the flushed output.
        """
        state = self.memory()
        if state.batch_id >= 0:
            pending = self.flush(state)
            run_concurrently(
                self.spark,
                *(partial(self._write_end, name, df) for name, df in pending.items()),
            )

    def read(self, name: str) -> DataFrame:
        """Read all rows written to the named output."""
        schemas = self.memory().schemas
        if name not in schemas:
            raise LookupError(f"no batch in {self.folder} has written {name}")
        schema = StructType.fromJson(schemas[name])
        return self.spark.read.load(
            f"{self.folder}/{name}", _infer_output_format(schema), schema
        ).selectExpr(*schema.names)

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def memory(self) -> StateSnapshot:
        commits = (
            filesystem.read_json_metadata(self.spark, self._note_path(parity)) or {}
            for parity in (0, 1)
        )
        return max(
            (
                StateSnapshot(self.spark, f"{self.folder}/state", **commit)
                for commit in commits
            ),
            key=lambda s: s.batch_id,
        )

    def _note_path(self, batch_id: int) -> str:
        return f"{self.folder}/state/note-{batch_id % 2}.json"

    def _commit(self, result: BatchResult, state: StateSnapshot) -> None:
        batch_id = state.batch_id + 1
        segments = {
            name: state.next_part(name, update)
            for name, update in result.tables.items()
        }
        run_concurrently(
            self.spark,
            *(
                partial(self._publish, name, df, batch_id)
                for name, df in result.outputs.items()
            ),
            *(
                partial(df.write.parquet, path, "overwrite")
                for path, df in segments.values()
            ),
        )
        written = result.outputs | {name: df for name, (_, df) in segments.items()}
        schemas = {
            name.partition("/")[0]: df.schema.jsonValue()
            for name, df in written.items()
        }
        metadata = {
            "batch_id": batch_id,
            "values": result.values,
            "schemas": {**state.schemas, **schemas},
        }
        filesystem.write_note(self.spark, self._note_path(batch_id), metadata)

    def _publish(self, name: str, df: DataFrame, batch_id: int) -> None:
        if filesystem.exists(self.spark, f"{self.folder}/{name}/batch={_END}"):
            self._write_end(name, df.filter("false"))
        filesystem.publish_once(
            df,
            f"{self.folder}/{name}",
            f"batch={batch_id}",
            _infer_output_format(df.schema),
        )

    def _write_end(self, name: str, df: DataFrame) -> None:
        df.write.save(
            f"{self.folder}/{name}/batch={_END}",
            _infer_output_format(df.schema),
            "overwrite",
        )


def _infer_output_format(schema: StructType) -> str:
    return "text" if schema.names == ["json_text"] else "parquet"
