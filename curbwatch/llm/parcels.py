"""Bulk shuffle of NumPy arrays, for workloads where one row per element would be too fine-grained.

A message is a row holding a few compressed arrays, keyed by ``target``. Its ``tag`` identifies the payload type. Each
target receives its messages one at a time, sorted by tag.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from curbwatch.llm.arrays import run_offsets
from curbwatch.llm.tasks import BLOCK_BYTES, Batches, map_partitions
from curbwatch.plans.lineage import materialize_to_parquet
from curbwatch.settings import SHUFFLE_PARTITIONS, overridden

# The block size used when splitting rows into messages, and the approximate number of rows per target.
DEALT_BYTES, _TARGET_ROWS = 2**24, 2**18
_MESSAGE_SCHEMA = "target long, tag int, payload binary, weight long"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class Message(NamedTuple):
    """Arrays addressed to a target. ``weight`` is a payload metric that Spark can read without deserializing it."""

    target: int
    tag: int
    arrays: Iterable[np.ndarray]
    weight: int = 0


Inbox = Iterator[tuple[int, list[np.ndarray]]]


def pack(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize and compress arrays, downcasting non-negative int64 arrays to the smallest dtype that fits."""

    def downcast(values: np.ndarray) -> np.ndarray:
        can_downcast = values.dtype == np.int64 and values.size and values.min() >= 0
        return (
            values.astype(np.min_scalar_type(values.max())) if can_downcast else values
        )

    return zstandard.compress(
        pickle.dumps([(downcast(values), values.dtype.str) for values in arrays]), 1
    )


def unpack(payload: bytes) -> list[np.ndarray]:
    return [
        values.astype(dtype, copy=False)
        for values, dtype in pickle.loads(zstandard.decompress(payload))
    ]


def target_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of targets needed to fit each target's rows in memory and use all shuffle partitions."""
    return max(n_rows // _TARGET_ROWS + 1, SHUFFLE_PARTITIONS.get(spark))


def group_indices_by_target(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct target with the indices where it occurs. Targets must be non-negative."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    return (
        (int(targets[indices[0]]), indices)
        for indices in np.split(order, run_offsets(targets[order]))[1:-1]
    )


def concat_payloads(inbox: Inbox) -> list[np.ndarray]:
    """Concatenate the corresponding arrays of messages that share a payload type."""
    return list(map(np.concatenate, zip(*(arrays for _, arrays in inbox), strict=True)))


def emit_messages(
    rows: DataFrame, make_messages: Callable[[Batches], Iterable[Message]]
) -> DataFrame:
    """Apply ``make_messages`` to each partition and return the serialized messages."""

    def serialize_messages(batches: Batches) -> Iterator[list]:
        buffer, n_bytes = [], 0
        for target, tag, arrays, weight in make_messages(batches):
            buffer.append((target, tag, pack(arrays), weight))
            if (n_bytes := n_bytes + len(buffer[-1][2])) >= BLOCK_BYTES:
                yield list(zip(*buffer, strict=True))
                buffer, n_bytes = [], 0
        if buffer:
            yield list(zip(*buffer, strict=True))

    return map_partitions(rows, serialize_messages, _MESSAGE_SCHEMA)


def deliver(messages: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition messages by ``target`` and any ``extra_keys``, then sort each partition by those keys and ``tag``."""
    keys = ["target", *extra_keys]
    return (
        messages.repartition(*keys)
        .sortWithinPartitions(*keys, "tag")
        .select(*keys, "tag", "payload")
    )


def iter_inboxes(batches: Batches) -> Iterator[tuple[int, Inbox]]:
    """Group a partition of ``deliver`` output by key, yielding each group's target and ``(tag, arrays)`` pairs."""
    rows = (
        (
            [column[row].as_py() for column in batch.columns[:-2]],
            batch["tag"][row].as_py(),
            batch["payload"][row],
        )
        for batch in batches
        for row in range(batch.num_rows)
    )
    for key, group in groupby(rows, itemgetter(0)):
        yield key[0], ((tag, unpack(payload.as_py())) for _, tag, payload in group)


def process_messages(
    messages: DataFrame,
    handler: Callable[[int, Inbox], Iterable[Message]],
    *extra_keys: str,
) -> DataFrame:
    """Shuffle messages to their targets, call ``handler`` on each inbox and return the messages it emits."""

    def process_partition(batches: Batches) -> Iterator[Message]:
        for target, inbox in iter_inboxes(batches):
            yield from handler(target, inbox)

    return emit_messages(deliver(messages, *extra_keys), process_partition)


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Execute the message shuffles upstream of ``rows`` and materialize the result to Parquet.

    Messages are large enough to fill any Arrow batch that Spark sends to Python, and several copies of each batch are
    held off-heap on the executor, so the batch size is capped while the job runs.
    """
    with overridden(rows.sparkSession, _ARROW_BATCH_BYTES_KEY, str(BLOCK_BYTES)):
        return materialize_to_parquet(rows, label)
