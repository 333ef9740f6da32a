"""Tests for the quality and toxicity classifiers: components against reference formulas, accuracy on held-out labels."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from curbwatch.llm import queries
from curbwatch.llm.documents import is_held_out
from curbwatch.llm.quality import (
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
    filter_by_quality_score,
    score_quality,
)
from curbwatch.llm.toxicity import (
    TrainingConfig,
    fit_toxicity_model,
    flag_by_language,
    hashed_words,
    score_toxicity,
    train,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, labels, random_text
from tests.support.compare import assert_same_rows, collect_sorted_rows

EDGE_CASE_LABELS = [(None, 1), (900, None), (904, 0), (904, 1), (12345, 0)]
CLASSIFIERS = [
    (fit_quality_model, score_quality, 1.0),
    (fit_toxicity_model, score_toxicity, 0.0),
]


def token_lists(texts):
    return [
        tokens.values.to_numpy()
        for tokens in hashed_words(TrainingConfig.n_buckets, pa.array(texts))
    ]


@pytest.mark.parametrize(
    ("query", "column", "min_recall", "min_specificity"),
    [
        (queries.quality_scores, "quality", 0.99, 0.95),
        (queries.toxicity_scores, "toxic", 0.9, 0.99),
    ],
)
def test_accuracy_on_held_out_labels(
    spark, data_dir, query, column, min_recall, min_specificity
):
    input_dir = f"{data_dir}/sf0.1"
    held_out_df = (
        query(spark, input_dir)
        .filter("held_out")
        .join(queries.read_table(spark, input_dir, "labels"), "doc_id")
    )
    positive_rates = dict(
        collect_sorted_rows(held_out_df.groupBy(column).agg(avg("predicted")))
    )
    assert positive_rates[1] >= min_recall and 1 - positive_rates[0] >= min_specificity


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_ignore_held_out_labels_and_metadata_columns(
    spark, sample_dir, tmp_path, query
):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = {
        name: F.abs(col(name) - is_held_out(4, 2).cast("int"))
        for name in ("quality", "toxic")
    }
    labels_df.withColumns(flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    metadata_columns = {
        "lang": lit("xx"),
        "source": lit("elsewhere"),
        "n_chars": lit(0),
    }
    docs_df.withColumns(metadata_columns).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    baseline, modified = (
        dict(collect_sorted_rows(query(spark, path), "doc_id", "score"))
        for path in (sample_dir, str(tmp_path))
    )
    assert baseline == pytest.approx(modified, abs=1e-6)


@pytest.mark.parametrize(("fit", "score", "unlabelled"), CLASSIFIERS)
def test_scores_edge_case_rows_with_invalid_or_missing_labels(
    spark, fit, score, unlabelled
):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    scores = collect_sorted_rows(
        score(
            docs_df,
            fit(
                docs_df,
                labels(
                    spark, [*EDGE_CASE_LABELS, (901, 0), (903, 1), (907, 0), (908, 1)]
                ),
            ),
        )
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= value <= 1 for _, value in scores
    )
    assert dict(scores)[900] == dict(scores)[901]
    assert set(
        collect_sorted_rows(score(docs_df, fit(docs_df, labels(spark, []))), "score")
    ) == {(unlabelled,)}


def test_quality_model_matches_ridge_solution_and_filters_low_quality_docs(spark):
    good_rows = [(doc_id, random_text(doc_id, 30 + doc_id)) for doc_id in range(60)]
    bad_rows = [
        (doc_id, f"{random_text(doc_id, 1).upper()}!! " * doc_id)
        for doc_id in range(60, 90)
    ]
    docs_df = make_documents_df(spark, good_rows + bad_rows, 7)
    targets = np.repeat([1, 0], [60, 30])
    model = fit_quality_model(docs_df, labels(spark, enumerate(targets.tolist())))
    features = model.features(
        document_statistics(pa.array([text for _, text in good_rows + bad_rows]))
    )
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(256),
        features.T @ (targets - targets.mean()),
    )
    assert model.weights == pytest.approx(expected, abs=1e-9)
    assert_same_rows(
        filter_by_quality_score(docs_df, model, 0.7),
        make_documents_df(spark, good_rows),
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1, 2, 3])
    features = FourierFeatures.draw(bandwidths, 20_000, 0)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_calibration_pools_by_weight():
    scores, fitted = fit_isotonic_curve(
        np.arange(6), np.array([2, 1, 0, 1, 2, 1]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert (scores.tolist(), fitted.tolist()) == (
        [0, 1, 3, 4, 5],
        [0, 0.5, 0.5, 0.5, 1],
    )


def test_document_statistics_match_hand_computed_values():
    stats, empty_stats = document_statistics(pa.array(["Go go GO go\n4you!", ""]))
    assert np.expm1(stats[:2]) == pytest.approx([5, 13 / 5])
    assert stats[2:] ** 2 == pytest.approx(
        [4 / 5, 3 / 5, 1 / 5, 3 / 5, 3 / 5, 3 / 18, 1 / 18, 0, 1 / 18, 1 / 18]
    )
    assert not empty_stats.any()


def test_wide_filters_learn_word_order():
    # "blorp snark" is a synthetic toxic phrase; the same words in reverse order are non-toxic.
    texts = [
        f"{random_text(n, 4)} {'blorp snark' if n % 2 else 'snark blorp'} {random_text(-n, 4)}"
        for n in range(1, 601)
    ]
    targets = np.arange(1, 601) % 2
    for widths, is_learnable in [((1, 2, 3), True), ((1,), False)]:
        model = train(
            token_lists(texts[:500]),
            targets[:500],
            TrainingConfig(widths=widths, min_steps=400),
        )
        accuracy = (
            (model.predict(pa.array(texts[500:])).to_numpy() >= 0.5) == targets[500:]
        ).mean()
        assert (accuracy > 0.9) == is_learnable


def test_detects_toxicity_at_end_of_long_text():
    # The toxic words are synthetic.
    texts = [
        random_text(n, 40) + " blorp snark grum" * (n % 4 == 0) for n in range(200)
    ]
    model = train(
        token_lists(texts), (np.arange(200) % 4 == 0).astype(float), TrainingConfig()
    )
    clean_score, toxic_score = model.predict(
        pa.array(
            [random_text(0, 70_000), random_text(0, 70_000) + " Blorp, snark GRUM!"]
        )
    ).to_pylist()
    assert clean_score < 0.3 < toxic_score


def test_detects_toxic_word_with_unseen_suffix():
    # The toxic words are synthetic and share the stem "blorpsnark".
    texts = [random_text(n, 40) + f" blorpsnark{n}" * (n % 4 == 0) for n in range(200)]
    model = train(
        token_lists(texts), (np.arange(200) % 4 == 0).astype(float), TrainingConfig()
    )
    clean_score, toxic_score = model.predict(
        pa.array(
            [
                f"{random_text(500, 40)} {word}"
                for word in ("sunshines", "Blorpsnarkish")
            ]
        )
    )
    assert clean_score.as_py() < 0.3 < toxic_score.as_py()


def test_gradients_match_finite_differences():
    texts = [random_text(n, 12) for n in range(4)]
    targets = np.array([0.0, 1, 0, 1])
    model = train(token_lists(texts), targets, TrainingConfig(epochs=0, min_steps=3))
    model = replace(
        model, **{name: weights.astype(float) for name, weights in vars(model).items()}
    )
    dense_grads, token_ids, token_grads = model.gradients(token_lists(texts), targets)
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, token_ids, token_grads)

    def compute_loss():
        return -np.log(
            np.abs(1 - targets - model.predict(pa.array(texts)).to_numpy())
        ).mean()

    for weights, gradient in zip(
        [*model.dense_weights, model.embeddings],
        [*dense_grads, embedding_grads],
        strict=True,
    ):
        loss_before = compute_loss()
        step = 1e-8 * np.random.default_rng(0).normal(size=weights.shape)
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-15
        )


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr("curbwatch.llm.toxicity.train", lambda texts, *_: len(texts))
    docs_df = make_documents_df(
        spark, [(doc_id, f"{doc_id:010}") for doc_id in range(50)] * 2
    )
    labels_df = labels(spark, [(doc_id, 0) for doc_id in range(50)])
    assert fit_toxicity_model(docs_df, labels_df, TrainingConfig(max_examples=20)) == 20
    assert fit_toxicity_model(docs_df, labels_df, TrainingConfig(max_bytes=75)) == 7


def test_selects_separating_threshold_per_language(spark):
    examples = [
        ("en", 0.1, 0),
        ("en", 0.9, 1),
        ("de", 0.545, 0),
        ("de", 0.8, 1),
        ("fr", 0.02, 0),
        ("fr", 0.125, 1),
    ]
    examples += [("es", 0.5, 0), (None, 0.1, 1)]
    rows = [(doc_id, lang, score) for doc_id, (lang, score, _) in enumerate(examples)]
    scores_df = spark.createDataFrame(rows, "doc_id long, lang string, score double")
    result_df = flag_by_language(
        scores_df,
        labels(spark, enumerate(label for *_, label in examples)),
        0.3,
        min_toxic=1,
    )
    assert dict(collect_sorted_rows(result_df, "lang", "threshold")) == {
        "en": 0.3,
        "de": 0.55,
        "fr": 0.12,
        "es": 0.3,
        None: 0.3,
    }
    assert collect_sorted_rows(result_df.filter("flagged"), "doc_id") == [
        (1,),
        (3,),
        (5,),
        (6,),
    ]
