"""SimHash fingerprints and near-neighbour search within buckets of any size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from curbwatch.llm.arrays import lengths_to_offsets, positions_in_runs, run_offsets
from curbwatch.llm.tasks import Batches
from curbwatch.operators.graphs import connected_components
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup, salted_join

FINGERPRINT_BITS = 64
# Shuffling one row costs about as much as comparing this many pairs of fingerprints.
ROW_COST = 500
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_BYTE_MAX = 255
_ROWS_PER_CHUNK = 64


def compute_simhashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the SimHash of each run of ``counts`` hashes by strict bitwise majority. An empty run gives zero.

    Each addition updates eight one-byte counters at once, so runs are summed in chunks small enough to avoid overflow.
    """
    n_chunks = -(-counts // _BYTE_MAX)
    starts = np.repeat(
        lengths_to_offsets(counts)[:-1], n_chunks
    ) + _BYTE_MAX * positions_in_runs(n_chunks)
    bit_counts = np.empty((len(starts), 8, 8), np.uint8)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> bit) & _LOWEST_BIT_OF_EACH_BYTE, starts)
        bit_counts[:, :, bit] = sums.view(np.uint8).reshape(-1, 8)
    non_empty = np.flatnonzero(counts)
    totals = np.add.reduceat(
        bit_counts.reshape(-1, FINGERPRINT_BITS).astype(np.int32),
        lengths_to_offsets(n_chunks)[non_empty],
        dtype=np.int32,
    )
    fingerprints = np.zeros(len(counts), np.uint64)
    fingerprints[non_empty] = np.packbits(
        totals > counts[non_empty, None] // 2, bitorder="little"
    ).view(np.uint64)
    return fingerprints


def split_buckets_into_tiles(
    entries: DataFrame,
    member_col: str,
    rows_per_piece: int,
    group_col: str | None = None,
) -> DataFrame:
    """Replace each entry's ``bucket`` with a ``tile`` of bounded size, so any two entries of a bucket share a tile.

    A small bucket is one tile. A skewed bucket is hash-partitioned on ``member_col`` into pieces of about
    ``rows_per_piece`` rows, and each pair of pieces forms a tile. Entries with the same ``group_col`` value need no
    comparison, so the pieces of a bucket's largest group are only paired with pieces outside that group.
    """
    label = col(group_col) if group_col else lit(None).cast("long")
    bucket_sizes = (
        entries.groupBy("bucket", label.alias("label"))
        .count()
        .groupBy("bucket")
        .agg(
            expr("max_by(label, count) AS core"),
            expr(
                f"ceil((sum(count) - max(nvl2(label, count, 0))) / {rows_per_piece}) AS n_outer"
            ),
            expr(f"ceil(max(nvl2(label, count, 0)) / {rows_per_piece}) AS n_core"),
        )
    )
    skewed_buckets = Lookup.of(bucket_sizes.filter("n_outer + n_core > 2"))
    if skewed_buckets.is_empty:
        return entries.withColumnRenamed("bucket", "tile")
    member_hash = xxhash64(member_col)
    piece = when(
        label == col("core"), pmod(member_hash, "n_core") + col("n_outer")
    ).otherwise(pmod(member_hash, "n_outer"))
    return (
        skewed_buckets.join_to(entries, "bucket", how="left")
        .fillna({"n_outer": 2, "n_core": 0})
        .filter("n_outer > 0")
        .withColumn("piece", piece)
        .withColumn(
            "other",
            expr("explode(sequence(0, n_outer - 1 + if(piece < n_outer, n_core, 0)))"),
        )
        .filter("other != piece")
        .withColumn(
            "tile",
            expr("xxhash64(bucket, least(piece, other), greatest(piece, other))"),
        )
        .drop("bucket", "core", "n_outer", "n_core", "piece", "other")
    )


def repartition_by_tile(entries: DataFrame) -> DataFrame:
    return entries.repartition("tile").sortWithinPartitions("tile")


def rebatch_by_tile(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Align ``repartition_by_tile`` batches to tile boundaries and yield each with slices for its multi-row tiles."""

    def get_multi_row_slices(bounds: np.ndarray) -> list[slice]:
        multi_row_tiles = np.flatnonzero(np.diff(bounds) > 1)
        return list(
            map(
                slice,
                bounds[multi_row_tiles].tolist(),
                bounds[multi_row_tiles + 1].tolist(),
            )
        )

    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        bounds = run_offsets(rows["tile"].to_numpy())[:-1]
        yield rows[: bounds[-1]], get_multi_row_slices(bounds)
        remainder = [rows[bounds[-1] :]]
    for rows in remainder:
        yield rows, get_multi_row_slices(np.array([0, rows.num_rows]))


def find_near_neighbours(
    fingerprints: np.ndarray, probes: np.ndarray, targets: np.ndarray, max_distance: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row that has other target rows within Hamming distance ``max_distance``, with those rows."""
    target_fingerprints = fingerprints[targets]
    for start in range(0, len(probes), _ROWS_PER_CHUNK):
        chunk = probes[start : start + _ROWS_PER_CHUNK]
        is_near = (
            np.bitwise_count(fingerprints[chunk, None] ^ target_fingerprints)
            <= max_distance
        )
        probe_idx, target_idx = np.divmod(np.flatnonzero(is_near), len(targets))
        is_other_row = chunk[probe_idx] != targets[target_idx]
        if is_other_row.any():
            rows = chunk[probe_idx[is_other_row]]
            neighbours = targets[target_idx[is_other_row]]
            bounds = run_offsets(rows)
            yield from zip(
                rows[bounds[:-1]].tolist(),
                np.split(neighbours, bounds[1:-1]),
                strict=True,
            )


def find_spanning_edges(
    n_rows: int,
    neighbours: Iterable[tuple[int, np.ndarray]],
    is_match: Callable[[int, int], bool] = lambda row, candidate: True,
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest (fewer than ``n_rows`` edges) of matching pairs, skipping pairs already connected."""
    component_ids = np.arange(n_rows)
    for row, candidates in neighbours:
        while len(
            candidates := candidates[component_ids[candidates] != component_ids[row]]
        ):
            candidate = candidates[0]
            candidates = candidates[1:]
            if is_match(row, candidate):
                component_ids[component_ids == component_ids[candidate]] = (
                    component_ids[row]
                )
                yield row, candidate


def min_per_component(nodes: DataFrame, key_col: str, edges: DataFrame) -> DataFrame:
    """Return the minimum ``first`` in the connected component of each node that appears in the edges ``(a, b)``."""
    components = Lookup.of(
        connected_components(edges).withColumnRenamed("node", key_col)
    )
    members = materialize(
        components.join_to(nodes.select(key_col, "first"), key_col, hot_keys=False)
    )
    component_mins = members.groupBy("component").agg(F.min("first").alias("first"))
    return salted_join(members.drop("first"), component_mins, "component").select(
        key_col, col("first").alias("linked_first")
    )
