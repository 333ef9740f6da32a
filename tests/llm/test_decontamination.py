"""Tests for benchmark decontamination: detection of injected copies, and alignment against reference Smith-Waterman."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbwatch.llm import queries
from curbwatch.llm.decontamination import (
    align,
    find_benchmark_overlaps,
    drop_contaminated,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support.compare import assert_same_rows

ITEM = random_text(-11, 30).split()
LONG_ITEM = random_text(-12, 400).split()
SHORT_ITEM = random_text(-13, 4).split()
ITEMS = [
    (1, " ".join(ITEM)),
    (5, " ".join(ITEM)),
    (2, " ".join(LONG_ITEM)),
    (None, " ".join(SHORT_ITEM)),
]


def make_benchmark_df(spark, items=ITEMS):
    return spark.createDataFrame(
        [*items, (7, None), (8, ""), (9, "Two Words")], "item_id long, text string"
    )


def within_prose(words):
    return f"{random_text(100, 50)} {' '.join(words)} {random_text(101, 50)}"


def smith_waterman(a, b):
    best_score, row = 0, [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if x == y else -1),
                    prev_row[j + 1] - 1,
                    row[j] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


@given(*[st.lists(st.integers(0, 3), max_size=25)] * 2)
@settings(deadline=None)
def test_alignment_score_and_span_match_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == smith_waterman(item, passage)
        == smith_waterman(item, passage[start:end])
    )


@pytest.mark.usefixtures("tiny_batches", "no_broadcast")
def test_detects_edited_copies_and_ignores_incidental_overlaps(spark):
    contaminated_cases = [
        (ITEM, 1, 1.0),
        ([f"{word.title()},\n" for word in ITEM if word[0] != "ß"] + ITEM, 1, 1.0),
        (["other" if i % 5 == 2 else word for i, word in enumerate(ITEM)], 1, 42 / 60),
        (ITEM[:10] + ["two", "more"] + ITEM[10:20] + ITEM[23:], 1, 49 / 60),
        (ITEM[:13], 1, 26 / 60),
        (LONG_ITEM[200:220], 2, 0.05),
        (SHORT_ITEM, None, 1.0),
    ]
    clean_cases = [ITEM[:12], ITEM[::-1], ITEM[:4] * 9, SHORT_ITEM[:3]]
    rows = [
        *enumerate(
            map(within_prose, [words for words, *_ in contaminated_cases] + clean_cases)
        ),
        *EDGE_CASE_ROWS,
    ]
    result_df = find_benchmark_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark)
    )
    expected = [
        (doc_id, True, similarity, [item_id])
        for doc_id, (_, item_id, similarity) in enumerate(contaminated_cases)
    ]
    expected += [
        (doc_id, False, 0.0, []) for doc_id, _ in rows[len(contaminated_cases) :]
    ]
    assert_same_rows(
        result_df.withColumn("matches", result_df.matches.item_id), expected
    )
    assert result_df.filter("doc_id = 0").first().matches == [(1, 1.0, 50, 80)]


def test_retains_seeds_for_item_present_in_most_documents(spark):
    contaminated_rows = [
        (doc_id, f"{random_text(doc_id, 20)}\n{', '.join(ITEM)}!")
        for doc_id in range(200)
    ]
    clean_rows = [
        (0, "another text under the same id"),
        (None, "clean"),
        (None, "clean"),
    ]
    docs_df = make_documents_df(
        spark, [*contaminated_rows, *clean_rows, (None, contaminated_rows[0][1])]
    )
    assert_same_rows(
        drop_contaminated(docs_df, make_benchmark_df(spark)),
        make_documents_df(spark, clean_rows),
    )


def test_detects_short_excerpts_in_thousands_of_documents(spark):
    excerpts = [
        ITEM[:13],
        LONG_ITEM[200:220],
        [*LONG_ITEM[50:58], "other", *LONG_ITEM[59:67]],
        ITEM[:12],
    ]
    expected_matches = [
        [(1, 26 / 60, 5, 18)],
        [(2, 40 / 800, 5, 25)],
        [(2, 31 / 800, 5, 22)],
        [],
    ]
    rows = [
        (n, f"page {n} of 4000 says {' '.join(excerpts[n % 4])}") for n in range(4000)
    ]
    actual = find_benchmark_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark)
    ).collect()
    assert {row.doc_id: row.matches for row in actual} == {
        n: expected_matches[n % 4] for n, _ in rows
    }


def test_benchmark_without_usable_items_flags_nothing(spark):
    assert drop_contaminated(
        make_documents_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_query_detects_contamination_in_sample_data(spark, sample_dir, sample_rows):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()

    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    expected = [
        (doc_id, any(normalize(item) in normalize(text) for item in items))
        for doc_id, text in sample_rows
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
