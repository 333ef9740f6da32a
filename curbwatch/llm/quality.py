"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training reduces to a fixed-size
linear system aggregated per partition. Every labelled document is used, and none is collected to the driver.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, nvl, pmod, stddev_pop, xxhash64

from curbwatch.llm.arrays import (
    WHITESPACE_SPLIT_TABLE,
    HashedWords,
    offsets_to_run_ids,
    run_offsets,
    flatten_with_terminator,
)
from curbwatch.llm.documents import average_labels_by_doc, sanitized_text
from curbwatch.llm.tasks import sum_over_partitions, make_text_udf
from curbwatch.plans.lineage import materialize

_PROSE_PUNCTUATION = ".,;:'\"()-"
# Character classes whose ratios are used as statistics: uppercase, digits, prose punctuation, other symbols, newlines.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    [char for char in string.punctuation if char not in _PROSE_PUNCTUATION],
    "\n",
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
N_STATISTICS = len(_CHARACTER_CLASSES) + 7
_SHORT_WORD_BYTES = 3
# Prevents near-constant statistics from being scaled up to unit variance.
_MIN_STDDEV = 0.05
# Ridge scores are fitted to targets of 0 and 1. They are calibrated on this grid and clipped to its range.
_CALIBRATION_GRID = np.linspace(-0.5, 1.5, 2001)


@dataclass(frozen=True)
class KernelRidgeConfig:
    """Hyperparameters of the quality classifier.

    Attributes:
        n_features: The number of random Fourier features.
        bandwidth: The Gaussian kernel's width, in standard deviations of the statistics.
        penalty: The ridge penalty.
        n_folds: The number of cross-validation folds. Calibration uses out-of-fold scores.
        seed: The seed for sampling the random features.
    """

    n_features: int = 256
    bandwidth: float = 4.0
    penalty: float = 0.1
    n_folds: int = 4
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights with ``mean_label`` as intercept, and a monotonic calibration curve from score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    mean_label: float
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        scores = (
            self.features(document_statistics(texts)) @ self.weights + self.mean_label
        )
        return pa.array(np.interp(scores, self.ridge_scores, self.probabilities))

    def score(self, spark: SparkSession) -> Column:
        return make_text_udf(spark, self.predict, "double")(sanitized_text())


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, ridge: KernelRidgeConfig = KernelRidgeConfig()
) -> QualityModel:
    """Train on the documents that have a ``label`` from 0 (bad) to 1 (good) in ``labels``, using only their text.

    Null ids and labels are ignored, and multiple labels for one id are averaged. If all labels are equal, every text
    gets that score. With no labels, every text scores 1, so that nothing is filtered out without training data.
    """
    statistics_udf = make_text_udf(
        docs.sparkSession, _statistics_column, "array<double>"
    )
    fold = pmod(xxhash64(sanitized_text()), lit(ridge.n_folds))
    doc_statistics = docs.select(
        "doc_id",
        statistics_udf(sanitized_text()).alias("statistics"),
        fold.alias("fold"),
    )
    examples = materialize(
        doc_statistics.join(average_labels_by_doc(labels), "doc_id").drop("doc_id")
    )

    stddevs = [
        nvl(stddev_pop(col("statistics")[i]), lit(0.0)) for i in range(N_STATISTICS)
    ]
    mean_label, *stddevs = examples.agg(nvl(avg("label"), lit(1.0)), *stddevs).first()
    features = FourierFeatures.draw(
        ridge.bandwidth * np.maximum(stddevs, _MIN_STDDEV), ridge.n_features, ridge.seed
    )

    def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        statistics, label, folds = _example_arrays(batch)
        rows = np.column_stack([features(statistics), label - mean_label])
        return np.array(
            [
                rows[folds == fold, :-1].T @ rows[folds == fold]
                for fold in range(ridge.n_folds)
            ]
        )

    def solve(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + ridge.penalty * np.eye(ridge.n_features),
            equations[:, -1],
        )

    by_fold = sum_over_partitions(
        examples,
        build_normal_equations,
        (ridge.n_folds, ridge.n_features, ridge.n_features + 1),
    )
    total = by_fold.sum(axis=0)
    out_of_fold_weights = np.array([solve(total - equations) for equations in by_fold])

    def build_score_histogram(batch: pa.RecordBatch) -> np.ndarray:
        statistics, label, folds = _example_arrays(batch)
        scores = (features(statistics) * out_of_fold_weights[folds]).sum(
            axis=1
        ) + mean_label
        bins = np.searchsorted(_CALIBRATION_GRID[:-1], scores)
        return np.array(
            [
                np.bincount(bins, weights, len(_CALIBRATION_GRID))
                for weights in (None, label)
            ]
        )

    counts, label_sums = sum_over_partitions(
        examples, build_score_histogram, (2, len(_CALIBRATION_GRID))
    )
    curve = (
        fit_isotonic_curve(_CALIBRATION_GRID, counts, label_sums)
        if counts.any()
        else (np.zeros(1), np.ones(1))
    )
    return QualityModel(features, solve(total), mean_label, *curve)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of good quality. Null text is scored as empty."""
    return docs.select("doc_id", model.score(docs.sparkSession).alias("score"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, with all columns. Duplicate rows are all kept or all dropped."""
    return docs.filter(model.score(docs.sparkSession) >= min_score)


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm.

    Returns the ascending scores of the non-empty bins and the best non-decreasing fit to their labels.
    """
    non_empty = np.flatnonzero(counts)
    pools = []
    for count, total in zip(counts[non_empty], label_sums[non_empty], strict=True):
        n_bins = 1
        while pools and pools[-1][1] * count >= total * pools[-1][0]:
            count, total, n_bins = np.add(pools.pop(), (count, total, n_bins))
        pools.append((count, total, n_bins))
    count, total, n_bins = np.array(pools).T
    return scores[non_empty], np.repeat(total / count, n_bins.astype(int))


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of statistics per text: word count, word lengths, repetition and character class ratios.

    Ratios are square-root transformed to stabilize their variance. An empty text yields all zeros.
    """
    words = HashedWords.of(texts, WHITESPACE_SPLIT_TABLE)
    word_text_ids = offsets_to_run_ids(words.offsets)
    n_words = np.diff(words.offsets)

    def average_per_word(
        text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts)) / np.maximum(n_words, 1)

    trigrams, trigram_starts = words.ngrams(3)
    repeat_text_ids, word_repeats = _count_repeats(words.hashes, word_text_ids)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, repeat_text_ids, word_repeats)
    is_consecutive_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        word_text_ids[1:] == word_text_ids[:-1]
    )
    ratios = [
        average_per_word(word_text_ids[words.lengths <= _SHORT_WORD_BYTES]),
        average_per_word(repeat_text_ids, word_repeats),
        average_per_word(*_count_repeats(trigrams, word_text_ids[trigram_starts])),
        average_per_word(word_text_ids[1:][is_consecutive_repeat]),
        max_repeats / np.maximum(n_words, 1),
        *_character_class_ratios(texts),
    ]
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(average_per_word(word_text_ids, words.lengths)),
            *np.sqrt(ratios),
        ]
    )


def _count_repeats(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct (text, hash) pair, return the text id and the number of occurrences after the first."""
    keys = np.sort((text_ids << 40) | (hashes >> 24).view(np.int64))
    bounds = run_offsets(keys)
    return keys[bounds[:-1]] >> 40, np.diff(bounds) - 1


def _character_class_ratios(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_with_terminator(texts, b" ")
    classes = np.frombuffer(data.translate(_CLASS_OF_BYTE), np.uint8)
    positions_by_class = (
        np.flatnonzero(classes == i + 1) for i in range(len(_CHARACTER_CLASSES))
    )
    return [
        np.diff(np.searchsorted(positions, offsets)) / np.diff(offsets)
        for positions in positions_by_class
    ]


def _statistics_column(texts: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        N_STATISTICS * np.arange(len(texts) + 1), document_statistics(texts).ravel()
    )


def _example_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, N_STATISTICS)
    return statistics, batch["label"].to_numpy(), batch["fold"].to_numpy()
