"""Tests for exact deduplication against hand-computed results and reference SQL."""

import re

from curbwatch.llm import exact_dedup, queries
from curbwatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)


def test_keeps_longest_raw_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab c"),
        (3, "a\tb c"),
        (2, "a b\nc"),
        (None, "abc  "),
        (4, "Abc"),
        (5, "a bc"),
        (6, "éé "),
        (7, "éé"),
    ]
    expected = [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (None, 2, 4, False),
    ]
    expected += [(4, 4, 1, True), (5, 5, 1, True), (6, 6, 2, True), (7, 6, 2, False)]
    assert_same_rows(find_exact_duplicates(make_documents_df(spark, rows)), expected)


def test_hashes_only_length_and_prefix_matches_without_python_udfs(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return original_materialize(df)

    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    body = random_text(0, 50)
    rows = [
        (1, body + "a"),
        (2, body + "b"),
        (3, body + "a"),
        (4, "a" + body),
        (5, body),
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(make_documents_df(spark, rows)), "keep_id"
    ) == [(1,), (1,), (2,), (4,), (5,)]
    assert collect_sorted_rows(
        materialized_dfs[-1].where("full_hash IS NOT NULL"), "doc_id"
    ) == [(1,), (2,), (3,)]
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in materialized_dfs
    )
    assert not re.search("Python|Pandas|InArrow", plans)


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    hot_key_rows = [(doc_id, "same" + " " * (doc_id % 3)) for doc_id in range(300)]
    make_documents_df(spark, EDGE_CASE_ROWS + hot_key_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for input_dir in (sample_dir, str(tmp_path)):
        assert_matches_sql(
            queries.exact_duplicate_groups(spark, input_dir),
            input_dir,
            queries.EXACT_DUPLICATE_GROUPS_SQL,
        )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (1, "b"),
            (None, "c"),
            (None, "c"),
            (None, "a"),
            (2, None),
            (3, ""),
        ],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df,
        make_documents_df(spark, [(1, "a"), (1, "b"), (None, "c"), (2, None)]),
    )
