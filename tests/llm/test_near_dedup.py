"""Tests for SimHash near-duplicate detection against brute-force pairwise comparison."""

import re
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from curbwatch.llm import queries
from curbwatch.llm.fingerprints import compute_simhashes, split_buckets_into_tiles
from curbwatch.llm.near_dedup import (
    SimHashConfig,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from curbwatch.llm.pigeonhole import (
    ProbePlan,
    allocate_thresholds,
    group_correlated_bits,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    brute_force_components,
    id_sort_key,
    random_text,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

NEAR_DUPLICATES = [
    (doc_id, replace_random_words(random_text(doc_id % 2, 400), doc_id, doc_id % 4))
    for doc_id in range(40)
]


def simhash(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def expected_components(rows) -> list[tuple]:
    rows = sorted(rows, key=lambda row: id_sort_key(row[0]))
    fingerprints = [simhash(text) for _, text in rows]
    components = brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 3
    )
    return [
        (row[0], fp, rows[component][0])
        for row, fp, component in zip(rows, fingerprints, components, strict=True)
    ]


def random_walk_fingerprints() -> np.ndarray:
    """Generate fingerprints from random walks of 1-5 bit flips per step, plus a dense cluster varying in only 12 bits."""
    rng, fingerprints = np.random.default_rng(0), []
    for fp in rng.integers(0, 2**64, 12, np.uint64).tolist():
        for _ in range(25):
            fp ^= sum(
                1 << bit
                for bit in rng.choice(64, rng.integers(1, 6), replace=False).tolist()
            )
            fingerprints.append(fp)
    return np.unique(
        np.array(fingerprints + (rng.integers(0, 2**12, 120) << 20).tolist(), np.uint64)
    )


def make_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(pa.table({"fingerprint": fingerprints.view(np.int64)}))


@pytest.mark.usefixtures("tiny_batches", "no_broadcast")
def test_components_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    actual = collect_sorted_rows(
        find_near_duplicates(
            make_documents_df(spark, rows), SimHashConfig(piece_rows=2)
        )
    )
    expected = expected_components(rows)
    assert_same_rows(
        [(doc_id, fp % 2**64, canonical_id) for doc_id, fp, canonical_id in actual],
        expected,
    )
    assert len({row[2] for row in expected}) + 5 < len({row[1] for row in expected})


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{fp:016x}", canonical_id)
        for doc_id, fp, canonical_id in expected_components(sample_rows)
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_drop_near_duplicates_keeps_first_row_per_component(spark):
    rows = [
        *NEAR_DUPLICATES,
        NEAR_DUPLICATES[0],
        (None, "alone"),
        (50, None),
        (51, " "),
    ]
    canonical_ids = {canonical_id for _, _, canonical_id in expected_components(rows)}
    expected_df = make_documents_df(
        spark, {row for row in rows if row[0] in canonical_ids}
    )
    assert_same_rows(drop_near_duplicates(make_documents_df(spark, rows)), expected_df)


@pytest.mark.parametrize(
    ("max_distance", "n_partitions"), [(3, 2), (3, 3), (3, 4), (5, None)]
)
def test_edges_yield_same_components_as_brute_force(spark, max_distance, n_partitions):
    fingerprints = random_walk_fingerprints()
    config = SimHashConfig(
        max_distance=max_distance, n_partitions=n_partitions, piece_rows=32
    )
    edge_rows = collect_sorted_rows(
        build_fingerprint_edges(make_fingerprints_df(spark, fingerprints), config)
    )
    edges = {frozenset(fp % 2**64 for fp in edge) for edge in edge_rows}
    nodes = fingerprints.tolist()
    expected = brute_force_components(
        nodes, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    assert (
        brute_force_components(nodes, lambda a, b: frozenset((a, b)) in edges)
        == expected
    )


def test_skewed_fingerprints_skip_their_constant_bit_partition(spark):
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 60_000, np.uint64)
    fingerprints[10_000:] |= np.uint64(0x1111111111111111)
    plan = ProbePlan.of(make_fingerprints_df(spark, fingerprints), 3, 4)
    assert sorted(plan.partitions[0].bits) == list(range(0, 64, 4))
    thresholds = plan.thresholds(fingerprints)
    assert (thresholds.sum(axis=0) == 0).all()
    assert (thresholds[0, 10_000:] == -1).all() and (
        thresholds[:, :10_000] == 0
    ).mean() > 0.99


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(2).random((3, 5, 50))
    for query_idx, allocation in enumerate(allocate_thresholds(costs).T):
        candidates = [
            candidate
            for candidate in product(range(5), repeat=3)
            if sum(candidate) == 4
        ]
        assert tuple(allocation) == min(
            candidates,
            key=lambda candidate: costs[range(3), candidate, query_idx].sum(),
        )


def test_constant_bits_are_still_grouped():
    assert sorted(np.concatenate(group_correlated_bits(np.zeros((64, 64)), 3))) == list(
        range(64)
    )


def test_tied_bit_is_zero_and_counts_do_not_overflow():
    hashes = np.array([0b011, 0b110, *[2**63] * 600, *[1] * 599], np.uint64)
    assert compute_simhashes(hashes, np.array([0, 2, 1199, 0])).tolist() == [
        0,
        0b010,
        2**63,
        0,
    ]


def test_skewed_bucket_is_split_into_small_tiles(spark):
    tiles_df = split_buckets_into_tiles(
        spark.range(2000).selectExpr("0L AS bucket", "id"), "id", 100
    )
    assert tiles_df.groupBy("tile").count().agg({"count": "max"}).first()[0] < 300


def test_tiling_skips_comparisons_within_connected_component(spark):
    entries_df = spark.range(2000).selectExpr(
        "0L AS bucket", "id", "greatest(id, 1990) AS part"
    )
    assert (
        split_buckets_into_tiles(entries_df, "id", 100, "part").count() == 1991 + 9 * 20
    )
