"""Tests for the Pitman-Yor model: sampling against exact enumeration, scoring against unigram counts and held-out text."""

import math
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from curbwatch.llm import parcels, queries, seating
from curbwatch.llm.bigrams import merge_counts, merge_counts_by_band
from curbwatch.llm.language_model import (
    PitmanYorConfig,
    fit_language_model,
    score_documents,
)
from curbwatch.llm.tasks import rebatch_text_blocks, map_partitions
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support.compare import assert_same_rows, collect_sorted_rows

FAST_PITMAN_YOR = PitmanYorConfig(burn_in=1, n_samples=2)


def tokenize_words(text):
    return [*(text or "").encode().lower().split(), None]


def expected_unigram_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in tokenize_words(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    doc_token_freqs = (
        (doc_id, [counts[token] for token in tokenize_words(text)])
        for doc_id, text in rows
    )
    return [
        (
            i,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 0.5) / total) for c in freqs),
        )
        for i, freqs in doc_token_freqs
    ]


def table_count_distribution(n_customers, weight, discount):
    """Return the exact table count distribution by enumerating all Chinese restaurant process seatings."""
    seatings = [([1], weight)]
    for _ in range(n_customers - 1):
        new_table_seatings = [([*sizes, 1], mass * weight) for sizes, mass in seatings]
        seatings = new_table_seatings + [
            ([*sizes[:i], size + 1, *sizes[i + 1 :]], mass * (size - discount))
            for sizes, mass in seatings
            for i, size in enumerate(sizes)
        ]
    masses = np.bincount(
        [len(sizes) for sizes, _ in seatings], [mass for _, mass in seatings]
    )
    return masses / masses.sum()


def test_sampled_table_counts_match_exact_distribution():
    samples = seating.draw_tables(
        np.full(100_000, 7), np.full(100_000, 1.3), 0.8, np.random.default_rng(0)
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        table_count_distribution(7, 1.3, 0.8), abs=0.006
    )


@pytest.mark.parametrize("n_customers", [40, 3000])
def test_sampler_converges_to_expected_crp_table_count(n_customers):
    discount = 0.6
    strength = 5.0
    rng = np.random.default_rng(0)
    expected = 0
    for n_seated in range(n_customers):
        expected += (strength + discount * expected) / (strength + n_seated)
    table_counts = np.ones(1500, np.int64)
    for _ in range(200):
        weights = seating.sample_auxiliary_weights(
            table_counts, discount, strength, rng
        )
        table_counts = seating.draw_tables(
            np.full(len(table_counts), n_customers), weights, discount, rng
        )
    assert table_counts.mean() == pytest.approx(expected, rel=0.04)


def test_stirling_ratios_match_closed_form_at_discount_one_half():
    n_customers, n_tables = np.array(
        [(2, 1), (900, 77), (1024, 1023), (1025, 1), (1025, 1024), (10**7, 5000)]
    ).T
    expected = (
        4 * (n_customers - n_tables) / ((2 * n_customers - n_tables - 1) * n_tables)
    )
    assert np.exp(
        seating.log_stirling_ratio(n_customers, n_tables, 0.5)
    ) == pytest.approx(expected, rel=2e-3)


def test_score_matches_closed_form_when_seating_is_unique(spark):
    model = fit_language_model(make_documents_df(spark, [(1, "a b")]), FAST_PITMAN_YOR)
    seen_bigrams = {(None, b"a"), (b"a", b"b"), (b"b", None)}
    unigram_probs = {True: (0.5 + 2.5 / 4) / 4, False: 2.5 / 4 / 4}

    def bigram_probability(bigram):
        strengths = np.array([sweep.strength for sweep in model.chain.sweeps[-2:]])
        return np.mean(
            (
                0.2 * (bigram in seen_bigrams)
                + (strengths + 0.8) * unigram_probs[bigram[1] != b"c"]
            )
            / (strengths + 1)
        )

    texts = ["a b", "B  a", ""]
    expected = [
        math.prod(map(bigram_probability, pairwise([None, *tokenize_words(text)])))
        for text in texts
    ]
    expected.append(bigram_probability((None, b"c")) * unigram_probs[True])
    scores_df = score_documents(
        make_documents_df(spark, enumerate([*texts, "c"])), model
    )
    assert_same_rows(
        scores_df.select("doc_id", "score"), enumerate(map(math.log10, expected))
    )


def test_text_probabilities_sum_to_one(spark):
    train_rows = enumerate(["a", "a a", "", "a", "", "a", "a a", "a"] * 6)
    model = fit_language_model(make_documents_df(spark, train_rows), FAST_PITMAN_YOR)
    texts = [" ".join(f"{code:b}"[1:]).replace("0", "a") for code in range(1, 2**14)]
    scores_df = score_documents(make_documents_df(spark, enumerate(texts)), model)
    assert scores_df.selectExpr("sum(pow(10, score))").first()[0] == pytest.approx(
        1, abs=1e-3
    )


@pytest.mark.usefixtures("tiny_batches")
def test_scores_are_independent_of_partitioning_with_edge_cases_and_skew(spark):
    train_rows = [
        *EDGE_CASE_ROWS[:-2],
        *((doc_id, "la " * 200 + random_text(doc_id % 9, 30)) for doc_id in range(30)),
    ]
    rows = [*train_rows, *EDGE_CASE_ROWS[-2:]]
    config = PitmanYorConfig(burn_in=0, n_samples=1, cell_bytes=2000)
    single_partition_df, multi_partition_df = (
        score_documents(
            make_documents_df(spark, rows, n),
            fit_language_model(make_documents_df(spark, train_rows, n), config),
        )
        for n in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df)
    assert_same_rows(
        single_partition_df.drop("score", "perplexity"),
        expected_unigram_scores(train_rows, rows),
    )


def test_task_input_batch_size_is_bounded(spark, monkeypatch):
    def map_partitions_spy(df, function, schema):
        def check_batch_size(batch):
            assert batch[:-1].nbytes < 2 * 2**20
            return batch

        return map_partitions(
            df, lambda batches: function(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(parcels, "map_partitions", map_partitions_spy)
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    words_expr = "transform(sequence(1, 500), place -> pmod(xxhash64(id, place), 5000))"
    docs_df = spark.range(2000, numPartitions=1).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    scores_df = score_documents(
        docs_df,
        fit_language_model(docs_df, PitmanYorConfig(burn_in=0, n_samples=1)),
        n_passes=1,
    )
    assert_same_rows(
        scores_df.select("doc_id", "n_known"), [(doc_id, 501) for doc_id in range(2000)]
    )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


def test_small_batches_are_coalesced_into_full_blocks():
    texts = [f"{i:096}" for i in range(25)]
    blocks = rebatch_text_blocks(
        (pa.record_batch({"text": [text]}) for text in texts), 1000
    )
    assert [block["text"].to_pylist() for block in blocks] == [
        texts[:10],
        texts[10:20],
        texts[20:],
    ]


def test_merge_by_band_matches_full_merge():
    rng = np.random.default_rng(0)
    vocabulary = rng.integers(2**63, size=200, dtype=np.uint64)
    partial_counts = [
        merge_counts(
            [[*rng.choice(vocabulary, (2, 5000)), np.ones(5000, np.int64)]], n_keys=2
        )
        for _ in range(4)
    ]
    bands = list(merge_counts_by_band(partial_counts, side=2))
    assert max(band.counts.sum() for band in bands) < 5000
    for band_arrays, expected in zip(
        zip(*bands, strict=True), merge_counts(partial_counts, n_keys=2), strict=True
    ):
        assert np.array_equal(np.concatenate(band_arrays), expected)


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(make_documents_df(spark, []), FAST_PITMAN_YOR)
    assert collect_sorted_rows(
        score_documents(make_documents_df(spark, [(1, "a b")]), model)
    ) == [pytest.approx((1, 3, 0, 0, 0, 1))]


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir, sample_rows
):
    train_rows = [
        row for row in sample_rows if zlib.crc32(str(row[0]).encode()) % 5 != 1
    ]
    scores = queries.language_model_scores(spark, sample_dir).toArrow()
    unigram_scores = collect_sorted_rows(
        scores, "doc_id", "n_tokens", "n_known", "base_score"
    )
    assert_same_rows(unigram_scores, expected_unigram_scores(train_rows, sample_rows))
    assert set(scores["train_tokens"].to_pylist()) == {
        sum(len(tokenize_words(text)) for _, text in train_rows)
    }
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert len(held_out) == len(sample_rows) - len(train_rows)
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.1
