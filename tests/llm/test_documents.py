"""Tests for joining attributes back to documents when the attribute table is too large to broadcast."""

import pytest

from curbwatch.llm.documents import DOC_KEY, join_doc_attributes, select_keyed_texts
from curbwatch.llm.membership import with_bloom_filter_flag
from tests.llm.corpus import make_documents_df
from tests.support.compare import assert_same_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(200_000)
    candidates_df = with_bloom_filter_flag(
        ids_df, ids_df.filter("id % 2 = 0"), "id"
    ).filter("maybe_listed")
    n_true_positives, n_false_positives = candidates_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert n_true_positives == 100_000
    assert n_false_positives < 100


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_saturated_bloom_filter_does_not_affect_join_results(spark, monkeypatch, how):
    monkeypatch.setattr("curbwatch.llm.membership._WORD_BITS", 1)
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(180)] + [
        (None, "no id"),
        (3, None),
        (6, "text 6"),
    ]
    texts_df = select_keyed_texts(make_documents_df(spark, rows))
    attributes_df = (
        texts_df.filter("nvl(doc_id, 0) % 3 = 0")
        .selectExpr(*DOC_KEY, "length(text) AS n_chars")
        .distinct()
    )
    assert_same_rows(
        join_doc_attributes(texts_df, attributes_df, how),
        texts_df.join(attributes_df, list(DOC_KEY), how),
    )
