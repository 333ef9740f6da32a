"""Tests for substring deduplication and suffix sorting against a brute-force window scan and a naive suffix sort."""

import hashlib
import random
import re
import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbwatch.llm import queries
from curbwatch.llm.induced_sort import iter_suffixes_descending
from curbwatch.llm.spill import DiskQueue, SpillWorkspace
from curbwatch.llm.substring_dedup import (
    SubstringDedupConfig,
    mark_duplicate_windows,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    deduplicate_and_sort,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def expected_removals(rows, min_length: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        results[doc_id, text] = (
            len(data),
            spans,
            bytes(byte for i, byte in enumerate(data) if not removal_mask[i]),
        )
    return [(doc_id, *results[doc_id, text or ""]) for doc_id, text in rows]


def collect_removals(spark, rows, config: SubstringDedupConfig) -> list[tuple]:
    results = remove_duplicate_substrings(
        make_documents_df(spark, rows), config
    ).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    ]


def test_windows_overlap_but_never_cross_documents(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "cdef abc"),
        (4, "abcdefgh!abcd"),
        (5, "zzzzzz"),
        (6, "xyzé"),
        (7, "xyzè"),
    ]
    assert sorted(
        collect_removals(
            spark, rows, SubstringDedupConfig(min_length=4, anchor_bytes=2)
        )
    )[2:] == [
        (3, 8, [], b"cdef abc"),
        (4, 13, [(0, 8), (9, 13)], b"!"),
        (5, 6, [(1, 6)], b"z"),
        (6, 5, [], "xyzé".encode()),
        (7, 5, [(0, 4)], "è".encode()[1:]),
    ]


@pytest.mark.usefixtures("tiny_batches", "no_broadcast")
@pytest.mark.parametrize(
    "repeats",
    [SubstringDedupConfig(), SubstringDedupConfig(shard_bytes=3000, memory_items=500)],
)
def test_handles_edge_cases_near_duplicates_and_boilerplate(spark, repeats):
    boilerplate_rows = [
        (
            doc_id,
            f"{random_text(doc_id, 12)} {random_text(-1, 25)} {random_text(doc_id % 7, 12)}",
        )
        for doc_id in range(60)
    ]
    near_duplicate_rows = [
        (doc_id, replace_random_words(random_text(-2, 120), doc_id, doc_id % 3))
        for doc_id in range(60, 70)
    ]
    chunk_boundary_rows = [(70, EDGE_CASE_ROWS[-1][1][30_000:34_000])]
    rows = (
        EDGE_CASE_ROWS
        + boilerplate_rows
        + near_duplicate_rows
        + chunk_boundary_rows
        + boilerplate_rows[:9]
    )
    assert_same_rows(
        collect_removals(spark, rows, repeats), expected_removals(rows, 100)
    )


@pytest.mark.parametrize("shard_bytes", [10**6, 1500])
def test_matches_brute_force_on_binary_alphabet(spark, shard_bytes):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(200))))
        for doc_id in range(40)
    ]
    config = SubstringDedupConfig(
        min_length=14, anchor_bytes=4, shard_bytes=shard_bytes
    )
    assert_same_rows(collect_removals(spark, rows, config), expected_removals(rows, 14))


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in sorted(
            expected_removals(sample_rows, 100)
        )
    ]


@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=60),
    st.integers(1, 6),
    st.integers(1, 40),
    st.sampled_from([2, 7, 1000]),
)
@settings(deadline=None, max_examples=150)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols, n_copies, max_lcp, block_size):
    text = bytes(symbols * n_copies)
    batches = list(
        iter_suffixes_descending(
            np.frombuffer(text, np.uint8), max_lcp, SpillWorkspace(None, block_size)
        )
    )
    positions, lcps = (
        np.concatenate(column).tolist() for column in zip(*batches, strict=True)
    )
    suffixes = sorted((text[start:] for start in range(len(text))), reverse=True)
    assert [text[start:] for start in positions] == suffixes
    assert lcps == [
        min(len(commonprefix(pair)), max_lcp) for pair in pairwise([b"", *suffixes])
    ]


def test_shard_search_peak_memory_is_below_suffix_array_size(tmp_path):
    text = np.tile(np.random.default_rng(0).integers(0, 4, 300_000, np.uint8), 2)
    is_window_start = np.arange(len(text)) <= len(text) - 100
    tracemalloc.start()
    is_duplicate = mark_duplicate_windows(
        text, is_window_start, 100, SpillWorkspace(str(tmp_path), 2**13)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.flatnonzero(is_duplicate).tolist() == list(range(300_000, len(text) - 99))
    assert peak_bytes < 4 * len(text)
    assert not any(tmp_path.iterdir())


def test_disk_queue_preserves_order_across_spills(tmp_path):
    queue = DiskQueue(SpillWorkspace(str(tmp_path), 3))
    for record in range(20):
        queue.push(-(record % 2), np.array([record]))
    assert np.concatenate(list(queue.drain(-1))).tolist() == list(range(1, 20, 2))
    assert queue.pop(newest=True)[-1] == 18 and queue.pop()[0] == 0
    queue.close()
