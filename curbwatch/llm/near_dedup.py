"""Near-duplicate detection using SimHash fingerprints, a generalised pigeonhole search and connected components."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from curbwatch.llm.documents import DOC_KEY, deduplicate_documents, select_keyed_texts
from curbwatch.llm.fingerprints import (
    repartition_by_tile,
    min_per_component,
    compute_simhashes,
    find_near_neighbours,
    find_spanning_edges,
    rebatch_by_tile,
    split_buckets_into_tiles,
)
from curbwatch.llm.pigeonhole import ProbePlan
from curbwatch.llm.tasks import Batches, map_partitions, make_text_udf, as_uint64
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import salted_join


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. Text is split on ASCII whitespace, and only A-Z is lowercased.
        max_distance: Maximum Hamming distance between matching fingerprints.
        seed: XXH64 seed for hashing shingles.
        n_partitions: Number of bit partitions in the search. By default it is derived from the corpus size.
        piece_rows: Rows per piece when splitting skewed buckets. Neither this nor ``n_partitions`` affects results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    n_partitions: int | None = None
    piece_rows: int = 2048


def find_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its component.

    A text with too few words is a single shingle. A null text or one without words has fingerprint zero and is matched
    like any other. Duplicate rows share a component, and ``component_id`` is null only if all ids in the component are.
    """
    return _assign_components(docs, simhash).select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, choosing the smallest id and preserving all columns."""
    is_canonical = expr("doc_rank = first.doc_rank AND text_key = first.text_key")
    return deduplicate_documents(
        docs, _assign_components(docs, simhash).withColumn("kept", is_canonical)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Build edges ``(a, b)`` between distinct fingerprints: a subset of matching pairs that preserves connectivity."""
    plan = ProbePlan.of(fingerprints, simhash.max_distance, simhash.n_partitions)

    def emit_bucket_entries(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield from plan.entries(as_uint64(batch["fingerprint"]))

    schema = "bucket long, fingerprint long, is_stored boolean, is_probe boolean"
    entries = map_partitions(
        fingerprints.select("fingerprint"), emit_bucket_entries, schema
    )
    tiles = repartition_by_tile(
        split_buckets_into_tiles(entries, "fingerprint", simhash.piece_rows)
    )
    return map_partitions(
        tiles, partial(_verify_candidates, simhash.max_distance), "a long, b long"
    )


def _assign_components(docs: DataFrame, simhash: SimHashConfig) -> DataFrame:
    """Return each row's key and fingerprint, with its component's canonical document as ``first``.

    Fingerprints are deduplicated before the search, so each is searched for only once.
    """
    fingerprint_udf = make_text_udf(
        docs.sparkSession, partial(_compute_fingerprints, simhash), "long"
    )
    doc_fingerprints = materialize(
        select_keyed_texts(docs)
        .withColumn("fingerprint", fingerprint_udf("text"))
        .drop("text")
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY, "doc_id")).alias("first")
        )
    )
    component_mins = min_per_component(
        distinct_fingerprints,
        "fingerprint",
        build_fingerprint_edges(distinct_fingerprints, simhash),
    )
    canonical_docs = distinct_fingerprints.join(component_mins, "fingerprint", "left")
    return salted_join(
        doc_fingerprints,
        canonical_docs.selectExpr("fingerprint", "nvl(linked_first, first) AS first"),
        "fingerprint",
    )


def _compute_fingerprints(simhash: SimHashConfig, texts: pa.Array) -> pa.Array:
    hashes = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        words = text.lower().split()
        shifted_words = (
            words[offset:] for offset in range(min(simhash.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes.append(
            np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(simhash.seed)), np.uint64
            )
        )
    return pa.array(
        compute_simhashes(
            np.concatenate(hashes), np.array(list(map(len, hashes)))
        ).view(np.int64)
    )


def _verify_candidates(max_distance: int, batches: Batches) -> Iterator[list]:
    for rows, tiles in rebatch_by_tile(batches):
        fingerprints = as_uint64(rows["fingerprint"])
        is_probe, is_stored = (
            rows[name].to_numpy(zero_copy_only=False)
            for name in ("is_probe", "is_stored")
        )
        edges = []
        for tile in tiles:
            members = fingerprints[tile]
            neighbours = find_near_neighbours(
                members,
                is_probe[tile].nonzero()[0],
                is_stored[tile].nonzero()[0],
                max_distance,
            )
            edges += [
                (members[a], members[b])
                for a, b in find_spanning_edges(len(members), neighbours)
            ]
        yield list(np.array(edges, np.uint64).reshape(-1, 2).T)
