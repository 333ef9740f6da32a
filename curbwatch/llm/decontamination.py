"""Detect verbatim or edited benchmark items in training documents using n-gram seeding and local alignment.

Word comparison ignores case and ASCII punctuation. The scan emits only the positions of n-grams that may be in the
benchmark, and a passage is aligned with an item only if several of the item's n-grams cluster in it. Every n-gram is a
seed regardless of document frequency, because a frequent one may belong to a widely copied excerpt.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    sort_array,
    struct,
    xxhash64,
)

from curbwatch.llm.arrays import HashedWords
from curbwatch.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_doc_attributes,
    drop_documents,
    select_keyed_texts,
    sanitized_text,
)
from curbwatch.llm.tasks import Batches, map_partitions, split_text_blocks, as_uint64
from curbwatch.plans.lineage import materialize, materialize_to_parquet
from curbwatch.plans.lookup import Lookup

# Smith-Waterman scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1
# The benchmark's n-grams are broadcast as a bitmap of at most this many 64-bit words.
_MAX_BITMAP_WORDS = 2**22
_BITMAP_WORDS_PER_NGRAM = 32


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for treating a passage as a copy of a benchmark item.

    Attributes:
        seed_words: Words per n-gram. Shorter items are not evidence of leakage and are ignored.
        min_seeds: Distinct seeds a passage needs before it is aligned, capped at the item's seed count.
        min_similarity: Required alignment score, as a fraction of a verbatim copy's score.
        min_words: Lower bound on the required score, in matching words, capped at the item's length.
        sure_words: Upper bound on the required score, in matching words, so that excerpts of long items count.
    """

    seed_words: int = 3
    min_seeds: int = 2
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, best ``similarity`` and ``matches``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A match is the best alignment with one item: ``item_id``,
    ``similarity`` (1 for a verbatim copy) and the document's ``first_word`` and exclusive ``end_word``. Ties go to the
    earliest alignment. Items are deduplicated by text, keeping the smallest id. Null and empty texts on either side
    never match. Rows without matches have similarity 0, and null and duplicate ids pass through.
    """
    match = struct("item_id", "similarity", "first_word", "end_word")
    matches_by_doc = (
        _find_matches(docs, benchmark, config)
        .groupBy(*DOC_KEY)
        .agg(
            F.max("similarity").alias("similarity"),
            sort_array(collect_list(match)).alias("matches"),
        )
    )
    return join_doc_attributes(
        select_keyed_texts(docs).drop("text"), matches_by_doc
    ).selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "nvl(similarity, 0) AS similarity",
        "nvl(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``find_benchmark_overlaps`` flags as contaminated, preserving all columns."""
    return drop_documents(docs, _find_matches(docs, benchmark, config))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment (Smith and Waterman, 1981) and its start and end in the passage.

    Each cell stores ``score * scale + start``, so start positions propagate with their scores. Gaps along a row are
    computed as a running maximum, so each row takes only a few array operations.
    """
    scale = len(passage) + 1
    initial_row = np.arange(scale)
    gap_penalties = GAP * scale * initial_row
    row = best = initial_row
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row = np.maximum(row + GAP * scale, initial_row)
        row[1:] = np.maximum(row[1:], diagonal)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    end = int((best // scale).argmax())
    return *divmod(int(best[end]), scale), end


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    texts = select_keyed_texts(docs).drop("doc_id")
    items = _hash_benchmark_items(benchmark, config.seed_words)
    ngrams = items.selectExpr(
        "item_key", "size(words) AS n_words", "explode(array_distinct(ngrams)) AS ngram"
    )
    hits = materialize_to_parquet(
        _probe_ngram_bitmap(texts, _build_ngram_bitmap(ngrams), config.seed_words),
        "ngram-hits",
    )
    seeds = Lookup.of(
        ngrams.withColumn("n_seeds", count("*").over(Window.partitionBy("item_key")))
    )
    passages = Lookup.of(items.drop("ngrams")).join_to(
        _find_candidate_passages(seeds.join_to(hits, "ngram"), config), "item_key"
    )
    passages_by_doc = passages.groupBy(*DOC_KEY).agg(
        collect_list(struct("item_key", "item_id", "words", "start", "end")).alias(
            "passages"
        )
    )
    schema = f"{DOC_KEY_SCHEMA}, item_key long, item_id long, n_words int, score int, first_word int, end_word int"
    alignments = map_partitions(
        join_doc_attributes(texts, passages_by_doc, "inner"), _align_passages, schema
    )
    threshold = f"least(greatest({config.min_similarity} * n_words, {config.min_words}), n_words, {config.sure_words})"
    match_expr = f"struct(-score, first_word, end_word, item_id, score / ({MATCH} * n_words) AS similarity)"
    return (
        alignments.filter(f"score >= {MATCH} * {threshold}")
        .groupBy(*DOC_KEY, "item_key")
        .agg(expr(f"min({match_expr}) AS best"))
        .select(
            *DOC_KEY,
            "best.item_id",
            "best.similarity",
            "best.first_word",
            "best.end_word",
        )
    )


def _hash_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Deduplicate benchmark items by text and hash their ``words`` and ``ngrams``."""

    def hash_items(batches: Batches) -> Iterator[list]:
        for block in split_text_blocks(batches):
            words = HashedWords.plain(block["text"])
            ngrams, starts = words.ngrams(seed_words)
            yield [
                block["item_key"],
                block["item_id"],
                pa.ListArray.from_arrays(words.offsets, words.hashes.view(np.int64)),
                pa.ListArray.from_arrays(
                    np.searchsorted(starts, words.offsets), ngrams.view(np.int64)
                ),
            ]

    distinct_items = benchmark.groupBy(sanitized_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    schema = "item_key long, item_id long, words array<long>, ngrams array<long>"
    return materialize(
        map_partitions(
            distinct_items.withColumn("item_key", xxhash64("text")), hash_items, schema
        )
    )


def _build_ngram_bitmap(ngrams: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by the low bits of each n-gram hash. The join with the seeds removes false positives."""
    n_words = min(
        1 << (_BITMAP_WORDS_PER_NGRAM * ngrams.count()).bit_length(), _MAX_BITMAP_WORDS
    )
    nonzero_words = (
        ngrams.groupBy(expr(f"shiftright(ngram, 6) & {n_words - 1} AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(ngram & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.uint64)
    bitmap[nonzero_words["word"].to_numpy()] = as_uint64(nonzero_words["bits"])
    return bitmap


def _probe_ngram_bitmap(
    texts: DataFrame, bitmap: np.ndarray, seed_words: int
) -> DataFrame:
    bitmap_bc = texts.sparkSession.sparkContext.broadcast(bitmap)

    def probe(batches: Batches) -> Iterator[list]:
        bits = bitmap_bc.value
        for block in split_text_blocks(batches):
            words = HashedWords.plain(block["text"])
            ngrams, starts = words.ngrams(seed_words)
            hits = np.flatnonzero(
                (bits[(ngrams >> 6) & (len(bits) - 1)] >> (ngrams & 63)) & 1
            )
            rows = np.searchsorted(words.offsets, starts[hits], side="right") - 1
            yield [
                *block.select(DOC_KEY).take(rows).columns,
                ngrams[hits],
                starts[hits] - words.offsets[rows],
            ]

    return map_partitions(texts, probe, f"{DOC_KEY_SCHEMA}, ngram long, position int")


def _find_candidate_passages(seed_hits: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return padded word ranges around runs of an item's seed hits whose gaps are at most the item's length."""
    window = Window.partitionBy(*DOC_KEY, "item_key").orderBy("position")
    is_new_passage = col("position") - lag("position").over(window) > col("n_words")
    return (
        seed_hits.withColumn("is_apart", is_new_passage)
        .withColumn("passage", count_if("is_apart").over(window))
        .groupBy(*DOC_KEY, "item_key", "passage", "n_words", "n_seeds")
        .agg(
            expr("size(collect_set(ngram)) AS n_found"),
            expr("greatest(min(position) - 2 * n_words, 0) AS start"),
            expr("max(position) + 2 * n_words AS end"),
        )
        .filter(f"n_found >= least({config.min_seeds}, n_seeds)")
    )


def _align_passages(batches: Batches) -> Iterator[list]:
    for block in split_text_blocks(batches):
        words, passages = HashedWords.plain(block["text"]), block["passages"].flatten()
        rows = np.repeat(np.arange(block.num_rows), block["passages"].value_lengths())
        starts, ends = (passages.field(name).to_pylist() for name in ("start", "end"))
        alignments = [
            align(as_uint64(item.values), words.of_text(row)[start:end])
            for row, item, start, end in zip(
                rows, passages.field("words"), starts, ends, strict=True
            )
        ]
        yield [
            *block.select(DOC_KEY).take(rows).columns,
            passages.field("item_key"),
            passages.field("item_id"),
            passages.field("words").value_lengths(),
            *np.array(alignments).T,
        ]
