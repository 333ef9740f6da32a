"""Helpers for running NumPy and Arrow code in Spark tasks on blocks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbwatch.llm.arrays import text_slices
from curbwatch.plans.lineage import create_scratch_dir
from curbwatch.sources import filesystem

Batches = Iterator[pa.RecordBatch]

BLOCK_BYTES = 2**20
_LIBRARY_ARCHIVE = "curbwatch-library.zip"
# Maximum number of partial sums left after each level of the tree reduction.
_TREE_REDUCE_LEVELS = (256, 8)


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    if any(path.endswith(_LIBRARY_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_scratch_dir(spark, 'library')}/{_LIBRARY_ARCHIVE}"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns. Unsigned hashes are reinterpreted as longs."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def to_record_batch(columns: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(_to_arrow_array, columns, schema.types)), schema=schema
    )


def _to_arrow_array(
    column: pa.Array | np.ndarray | list, kind: pa.DataType
) -> pa.Array:
    if isinstance(column, pa.Array):
        return column.cast(kind)
    if isinstance(column, np.ndarray) and column.dtype == np.uint64:
        column = column.view(np.int64)
    return pa.array(column, kind)


def as_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def split_text_blocks(batches: Batches, block_bytes: int = BLOCK_BYTES) -> Batches:
    """Split batches into blocks with about ``block_bytes`` in the ``text`` column. Individual texts are never split."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], block_bytes)
    )


def rebatch_text_blocks(batches: Batches, block_bytes: int) -> Batches:
    """Like ``split_text_blocks``, but the blocks may be larger than the input batches."""
    return coalesce_batches(split_text_blocks(batches), block_bytes)


def coalesce_batches(batches: Batches, block_bytes: int) -> Batches:
    """Concatenate batches into blocks of at least ``block_bytes``. The last block may be smaller."""
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= block_bytes:
            block = pa.concat_batches(buffered)
            buffered = []
            n_bytes = 0
            yield block
    if buffered:
        yield pa.concat_batches(buffered)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that computes one value per text, in blocks of about ``block_bytes``."""
    ship_library(spark)

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts, block_bytes)]
        )

    return arrow_udf(apply_in_blocks, return_type)


def sum_over_partitions(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``func`` over all batches with a tree reduction, collecting only the last level to the driver."""

    def make_reducer(
        batch_func: Callable[[pa.RecordBatch], np.ndarray],
    ) -> Callable[[Batches], Iterable[list]]:
        def sum_partition(batches: Batches) -> Iterable[list]:
            total = sum(map(batch_func, batches))
            return [[[total.astype(np.float64).tobytes()]]] if np.ndim(total) else []

        return sum_partition

    def merge_partial_sums(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        return sum(
            (
                np.frombuffer(total.as_buffer()).reshape(shape)
                for total in batch["total"]
            ),
            np.zeros(shape),
        )

    partial_sums = map_partitions(df, make_reducer(func), "total binary")
    for n_branches in _TREE_REDUCE_LEVELS:
        repartitioned = partial_sums.withColumn(
            "branch", spark_partition_id() % n_branches
        ).repartition("branch")
        partial_sums = map_partitions(
            repartitioned, make_reducer(merge_partial_sums), "total binary"
        )
    return merge_partial_sums(partial_sums.toArrow())
