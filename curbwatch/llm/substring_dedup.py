"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of ``min_length`` bytes, and its *anchor* is its minimizer: the shorter n-gram with the
smallest hash. Equal windows have equal anchors, so sharding by anchor misses no duplicates. Consecutive windows that
share an anchor are shuffled as one *segment*.

1. Segments are deduplicated by hash alone. Among identical segments, all but the first are marked as duplicates, which
   collapses duplicate groups of any size. A remaining segment with a unique anchor needs no further comparison.
2. The rest are *candidates*. Their bytes are fetched and sharded, and each shard's suffix array and longest common
   prefixes (LCPs) identify the windows that occurred earlier.
3. Each document's duplicate windows are merged into spans and removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lag,
    length,
    sort_array,
    struct,
)

from curbwatch.llm.arrays import (
    flatten_texts,
    hash_byte_ngrams,
    run_offsets,
    hash_spans,
    is_run_start,
    find_true_runs,
)
from curbwatch.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from curbwatch.llm.induced_sort import iter_suffixes_descending
from curbwatch.llm.spill import SpillWorkspace
from curbwatch.llm.tasks import Batches, map_partitions, split_text_blocks
from curbwatch.plans.lineage import create_scratch_dir, materialize_to_parquet
from curbwatch.plans.lookup import Lookup
from curbwatch.sources import filesystem

# Long texts are processed in overlapping chunks of this many windows.
_WINDOWS_PER_CHUNK = 2**15
_BLOCK_BYTES = 2**19
_POSITION_MASK = np.uint64(2**32 - 1)
_NO_WINDOW = np.uint64(2**64 - 1)
# A segment's role within a block: the only distinct segment with its anchor (_ALONE), the first of several (_LEADING),
# different from that first one (_RIVAL), or an exact duplicate of an earlier segment (_COPY).
_ALONE, _LEADING, _RIVAL, _COPY = range(4)
_RUN_COLUMNS = (*DOC_KEY, "start", "n_windows")
_RUN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, n_windows int"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Substring deduplication settings. Only ``min_length`` affects the result; the rest tune performance.

    Attributes:
        min_length: Minimum length in bytes of a duplicate substring to remove.
        anchor_bytes: Anchor length. Longer anchors are rarer, but produce more and shorter segments.
        shard_bytes: Target shard size. A hot anchor whose segments alone exceed it is split into individual windows.
        memory_items: Number of elements of each array and queue that a task keeps in memory; the rest spills to disk.
        spill_folder: Mounted directory for spill files. Defaults to a location in the shared checkpoint directory; if
            that is not mounted, spilling is disabled and a shard takes about 40 times its size in memory.
    """

    min_length: int = 100
    anchor_bytes: int = 32
    shard_bytes: int = 2**23
    memory_items: int = 2**19
    spill_folder: str | None = None


def remove_duplicate_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller id or earlier in the same text.

    Returns each row's ``doc_id``, its UTF-8 size ``n_bytes``, the maximal removed ``spans`` as byte offsets (``start``,
    exclusive ``end``) and the ``kept`` bytes, which may be cut mid-character. Windows never cross documents, may
    overlap, and are compared against the original input. Null texts are treated as empty, null ids sort last, and
    duplicate rows count as one document and get the same result.
    """
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    spans = _merge_windows(
        _find_duplicate_windows(_split_into_chunks(texts, config.min_length), config),
        config.min_length,
    )
    texts_with_spans = texts.join(spans.hint("merge"), list(DOC_KEY), "left")
    texts_with_spans = texts_with_spans.selectExpr(
        "doc_id", "text", "nvl(spans, array()) AS spans"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return map_partitions(texts_with_spans, _remove_spans, schema)


def _split_into_chunks(texts: DataFrame, min_length: int) -> DataFrame:
    starts = expr(
        f"explode(sequence(0, length(text) - {min_length}, {_WINDOWS_PER_CHUNK}))"
    )
    return (
        texts.filter(length("text") >= min_length)
        .select(*DOC_KEY, starts.alias("start"), "text")
        .withColumn(
            "text",
            expr(f"substring(text, start + 1, {_WINDOWS_PER_CHUNK + min_length - 1})"),
        )
    )


def _find_duplicate_windows(
    chunks: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Return runs of duplicate windows, each covering ``n_windows`` consecutive windows from ``start``."""
    spark = chunks.sparkSession
    min_length = config.min_length
    segments = materialize_to_parquet(
        _combine_segments(chunks, min_length, min(config.anchor_bytes, min_length)),
        "segments",
    )
    candidates = materialize_to_parquet(
        _with_segment_bytes(segments.filter("NOT is_copy"), chunks, min_length),
        "contested",
    )
    duplicates = segments.filter("is_copy").select(*_RUN_COLUMNS)

    n_bytes = F.sum(col("n_windows") + min_length - 1).alias("n_bytes")
    hot_anchors = Lookup.of(
        candidates.groupBy("anchor")
        .agg(n_bytes)
        .filter(col("n_bytes") > config.shard_bytes)
    )
    if not hot_anchors.is_empty:
        windows = _combine_segments(
            hot_anchors.join_to(candidates, "anchor", how="left_semi"),
            min_length,
            min_length,
        )
        duplicates = duplicates.unionByName(
            windows.filter("is_copy").select(*_RUN_COLUMNS)
        )
        candidates = hot_anchors.join_to(candidates, "anchor", how="left_anti")

    n_shards = (
        candidates.agg(n_bytes).first()[0] or 0
    ) // config.shard_bytes + spark.sparkContext.defaultParallelism
    shards = candidates.repartition(n_shards, "anchor").sortWithinPartitions(
        *DOC_KEY, "start"
    )
    spill_dir = config.spill_folder or filesystem.resolve_local_path(
        spark, create_scratch_dir(spark, "spill")
    )
    search_shard = partial(
        _search_shard, min_length, SpillWorkspace(spill_dir, config.memory_items)
    )
    return duplicates.unionByName(map_partitions(shards, search_shard, _RUN_SCHEMA))


def _combine_segments(
    chunks: DataFrame, min_length: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments that are exact duplicates of an earlier one (``is_copy``) or candidates for suffix search.

    To avoid skew from passages that appear in most documents, each block sends only one segment to each anchor's
    partition. Its other segments are already known to be duplicates or candidates and are partitioned by their own hashes.
    """
    emit_segments = partial(_emit_segments, min_length, anchor_bytes)
    schema = f"{_RUN_SCHEMA}, anchor long, content long, role byte"
    partition_key = f"CASE role WHEN {_COPY} THEN xxhash64(text_key, start) WHEN {_RIVAL} THEN content ELSE anchor END"
    window_spec = Window.partitionBy("route").orderBy("content", *DOC_KEY, "start")
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_content, same_text, same_start = (
        lag(name).over(window_spec).eqNullSafe(col(name))
        for name in ("content", "text_key", "start")
    )
    is_candidate = (F.max("role").over(full_frame) != _ALONE) | (
        F.min("content").over(full_frame) != F.max("content").over(full_frame)
    )
    return (
        map_partitions(chunks.select(*DOC_KEY, "start", "text"), emit_segments, schema)
        .withColumn("route", expr(partition_key))
        .withColumns(
            {
                "is_repeated_row": same_content
                & same_text
                & same_start
                & (col("role") != _COPY),
                "is_copy": same_content | (col("role") == _COPY),
                "has_rivals": is_candidate,
            }
        )
        .filter("(is_copy OR has_rivals) AND NOT is_repeated_row")
        .select(*_RUN_COLUMNS, "is_copy", expr("if(is_copy, NULL, anchor) AS anchor"))
    )


def _emit_segments(
    min_length: int, anchor_bytes: int, batches: Batches
) -> Iterator[list]:
    for block in split_text_blocks(batches, _BLOCK_BYTES):
        _, unique_idx = np.unique(_position_keys(block), axis=0, return_index=True)
        block = block.take(unique_idx)
        data, offsets = flatten_texts(block["text"])
        starts, n_windows, anchors = _find_segments(
            data, offsets, min_length, anchor_bytes
        )
        content_hashes = hash_spans(data, starts, starts + n_windows + min_length - 1)
        roles = _classify_segments(anchors, content_hashes)

        extends_duplicate_run = (
            (roles == _COPY)
            & np.roll(roles == _COPY, 1)
            & (starts == np.roll(starts + n_windows, 1))
        )
        emit_idx = np.flatnonzero(~extends_duplicate_run)
        row_idx = np.searchsorted(offsets, starts[emit_idx], "right") - 1
        doc_rank, text_key, chunk_start = _position_keys(block)[row_idx].T
        start = chunk_start + starts[emit_idx] - offsets[row_idx]
        yield [
            doc_rank,
            text_key,
            start,
            np.add.reduceat(n_windows, emit_idx),
            anchors[emit_idx],
            content_hashes[emit_idx],
            roles[emit_idx],
        ]


def _position_keys(block: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([block[name] for name in (*DOC_KEY, "start")])


def _is_window_start(offsets: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the bytes that start a window. Every text must contain at least one window."""
    counts = np.column_stack(
        [np.diff(offsets) - min_length + 1, np.full(len(offsets) - 1, min_length - 1)]
    )
    return np.repeat(np.tile([True, False], len(counts)), counts.ravel())


def _find_segments(
    data: bytes, offsets: np.ndarray, min_length: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, window count and anchor. On ties, the leftmost n-gram is the anchor."""
    hashes = hash_byte_ngrams(data, anchor_bytes)
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(data), dtype=np.uint64)
    n_covered = 1
    ngrams_per_window = min_length - anchor_bytes + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    minimizers[~_is_window_start(offsets, min_length)[: len(minimizers)]] = _NO_WINDOW
    bounds = run_offsets(minimizers)
    valid_idx = np.flatnonzero(minimizers[bounds[:-1]] != _NO_WINDOW)
    return (
        bounds[valid_idx],
        np.diff(bounds)[valid_idx],
        hashes[minimizers[bounds[valid_idx]] & _POSITION_MASK],
    )


def _classify_segments(anchors: np.ndarray, content_hashes: np.ndarray) -> np.ndarray:
    """Assign a role to each segment. Segments must be in corpus order."""
    order = np.lexsort((content_hashes, anchors))
    unique_idx = order[is_run_start(anchors[order], content_hashes[order])]
    is_first = is_run_start(anchors[unique_idx])
    roles = np.full(len(anchors), _COPY, np.int8)
    roles[unique_idx] = np.select(
        [is_first & np.roll(is_first, -1), is_first], [_ALONE, _LEADING], _RIVAL
    )
    return roles


def _with_segment_bytes(
    segments: DataFrame, chunks: DataFrame, min_length: int
) -> DataFrame:
    """Join each segment to its bytes. Most documents have candidate segments and spans, so neither is ever broadcast."""
    segments_by_chunk = segments.groupBy(
        *DOC_KEY, expr(f"start - start % {_WINDOWS_PER_CHUNK} AS piece_start")
    ).agg(collect_list(struct("anchor", "start", "n_windows")).alias("segments"))
    return (
        chunks.withColumnRenamed("start", "piece_start")
        .join(segments_by_chunk.hint("merge"), [*DOC_KEY, "piece_start"])
        .select(*DOC_KEY, "piece_start", "text", inline("segments"))
        .selectExpr(
            *_RUN_COLUMNS,
            "anchor",
            f"substring(text, start - piece_start + 1, n_windows + {min_length - 1}) AS text",
        )
        .dropDuplicates([*DOC_KEY, "start"])
    )


def _search_shard(
    min_length: int, workspace: SpillWorkspace, batches: Batches
) -> Iterator[list]:
    """Find a shard's duplicate windows. Segments are concatenated in corpus order, so the leftmost match is the original."""
    with workspace.file() as text_file, workspace.file() as window_file, workspace.file() as origin_file:
        blocks = []
        for block in split_text_blocks(batches, workspace.block):
            data, offsets = flatten_texts(block["text"])
            blocks.append(slice(text_file.tell(), text_file.tell() + len(data)))
            text_file.write(data)
            window_file.write(_is_window_start(offsets, min_length).tobytes())
            np.save(origin_file, np.column_stack([offsets[:-1], _position_keys(block)]))
        if not blocks:
            return
        text = workspace.view(text_file, np.uint8)
        is_window_start = workspace.view(window_file, bool)
        is_duplicate = mark_duplicate_windows(
            text, is_window_start, min_length, workspace
        )
        origin_file.seek(0)
        for block in blocks:
            origins, (starts, ends) = np.load(origin_file), find_true_runs(
                is_duplicate[block]
            )
            offset, doc_rank, text_key, start = origins[
                np.searchsorted(origins[:, 0], starts, "right") - 1
            ].T
            yield [doc_rank, text_key, start + starts - offset, ends - starts]


def mark_duplicate_windows(
    text: np.ndarray,
    is_window_start: np.ndarray,
    min_length: int,
    workspace: SpillWorkspace,
) -> np.ndarray:
    """Mark windows that match an earlier one. Equal windows form a suffix array run with LCP >= ``min_length``."""
    is_duplicate = workspace.zeros(len(text), bool)
    n_runs = 0
    carry_run_id = carry_position = np.empty(0, np.int64)
    for positions, lcps in iter_suffixes_descending(text, min_length, workspace):
        run_ids = n_runs + np.cumsum(lcps < min_length)
        n_runs = run_ids[-1]
        is_valid = is_window_start[positions]
        positions = np.append(carry_position, positions[is_valid])
        run_ids = np.append(carry_run_id, run_ids[is_valid])
        bounds = run_offsets(run_ids)
        first_positions = np.minimum.reduceat(positions, bounds[:-1])
        is_duplicate[
            positions[positions != np.repeat(first_positions, np.diff(bounds))]
        ] = True
        carry_run_id = run_ids[-1:]
        carry_position = first_positions[-1:]
    return is_duplicate


def _merge_windows(runs: DataFrame, min_length: int) -> DataFrame:
    window_spec = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.select(
            *DOC_KEY, "start", expr(f"start + n_windows + {min_length - 1} AS end")
        )
        .withColumn("is_apart", col("start") > prev_max_end)
        .withColumn(
            "span",
            count_if("is_apart").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*DOC_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(batches: Batches) -> Iterator[list]:
    for block in split_text_blocks(batches):
        texts = block["text"].to_pylist()
        deduped_texts = []
        for text, spans in zip(texts, block["spans"].to_pylist(), strict=True):
            bounds = [
                0,
                *(offset for span in spans for offset in span.values()),
                len(text),
            ]
            deduped_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(bounds[::2], bounds[1::2], strict=True)
                )
            )
        yield [block["doc_id"], list(map(len, texts)), block["spans"], deduped_texts]
