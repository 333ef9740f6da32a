"""A toxicity classifier: a convolutional network over hashed word embeddings (Kim, 2014).

Filters of several widths are convolved over the full text, and each filter's top activations feed a logistic output.
Using k-max pooling (Kalchbrenner et al., 2014) distinguishes a single offensive word from sustained abuse. The network
is trained on a bounded sample of the labelled documents; scoring and per-language thresholds use all rows.

A word's vector is the sum of the embeddings of the word and its stems (following Bojanowski et al., 2017), so the model
also recognises inflected forms of an insult that never appear in the training data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    octet_length,
    struct,
    xxhash64,
)

from curbwatch.llm.arrays import HashedWords
from curbwatch.llm.documents import (
    DOC_KEY,
    join_doc_attributes,
    select_keyed_texts,
    average_labels_by_doc,
    sanitized_text,
)
from curbwatch.llm.tasks import make_text_udf
from curbwatch.plans.lookup import Lookup

# Index of the padding embedding, which is fixed at zero.
_PADDING = 0
# Stems are word prefixes of these lengths in bytes.
_STEM_BYTES = (5, 7)
# A token packs the embedding indices of a word and its stems into one long, using this many bits for each.
_FIELD_BITS = 21
_FIELD_SHIFTS = _FIELD_BITS * np.arange(1 + len(_STEM_BYTES))
_WINDOWS_PER_BLOCK = 2**15
_ADAM_DECAYS = (0.9, 0.99)
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    Attributes:
        max_examples: Maximum number of labelled documents in the training sample, selected by hash.
        max_bytes: Maximum total text size of the sample. Documents are never truncated.
        n_buckets: Number of hash buckets for word and stem embeddings, at most 2**21.
        dimensions: Embedding size. ``n_buckets * dimensions`` bounds the size of the broadcast model.
        widths: Filter widths, in words.
        filters_per_width: Number of filters of each width.
        n_maxima: Number of activations kept per filter (the k in k-max pooling).
        epochs: Number of passes over the sample.
        min_steps: Minimum number of training steps. Extra passes are run if needed to reach it.
        batch_size: Documents per step.
        learning_rate: Adam learning rate for the filters and output layer. Decays linearly to zero.
        embedding_rate: SGD learning rate for the embeddings. It is not adapted per word, so rare words barely change.
        word_dropout: Fraction of words dropped at each step.
        seed: Random seed for weight initialisation, shuffling and dropout.
    """

    max_examples: int = 20_000
    max_bytes: int = 2**26
    n_buckets: int = 2**19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    n_maxima: int = 3
    epochs: int = 3
    min_steps: int = 200
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 1.0
    word_dropout: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 < self.n_buckets <= 2**_FIELD_BITS:
            raise ValueError(
                f"n_buckets must be from 2 to 2**{_FIELD_BITS}, not {self.n_buckets}"
            )


@dataclass(frozen=True)
class ConvNet:
    """A text CNN. ``filters[f]`` is zero-padded to the maximum width, and ``output[f]`` weights its pooled activations."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        tokens = (
            text.values.to_numpy() for text in hashed_words(len(self.embeddings), texts)
        )
        return pa.array(
            self._head(np.array([self._maxima(self._padded(text)) for text in tokens]))[
                1
            ]
        )

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate the mean log loss.

        Returns the gradients of ``dense_weights``, the embedding indices in the pooled windows, and the gradients of
        those embeddings.
        """
        pooled_tokens = np.array(
            [self._pooled_windows(self._padded(text)) for text in texts]
        )
        windows = self._vectors(pooled_tokens)
        hidden, scores = self._head(np.einsum("bfkwd,fwd->bfk", windows, self.filters))
        logit_grads = (scores - labels) / len(texts)
        activation_grads = logit_grads[:, None, None] * self.output * (hidden > 0)
        dense_grads = [
            np.einsum("bfk,bfkwd->fwd", activation_grads, windows),
            activation_grads.sum(axis=(0, 2)),
            np.einsum("b,bfk->fk", logit_grads, hidden),
            logit_grads.sum(),
        ]
        return (
            dense_grads,
            _embedding_indices(pooled_tokens),
            np.einsum("bfk,fwd->bfkwd", activation_grads, self.filters),
        )

    @property
    def dense_weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def _vectors(self, tokens: np.ndarray) -> np.ndarray:
        return self.embeddings.take(_embedding_indices(tokens), axis=0).sum(axis=0)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias[:, None], 0)
        logits = (hidden * self.output).sum(
            axis=(1, 2), dtype=np.float64
        ) + self.output_bias
        return hidden, np.exp(-np.logaddexp(0, -logits))

    def _padded(self, tokens: np.ndarray) -> np.ndarray:
        """Right-pad so that every token starts a window and even an empty text has enough windows to pool."""
        return np.concatenate(
            [
                tokens,
                np.full(self.filters.shape[1] + self.output.shape[1] - 1, _PADDING),
            ]
        )

    def _responses(self, padded: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs of shape (filters, windows), one block of windows at a time."""
        n_filters, width, _ = self.filters.shape
        for start in range(0, len(padded) - width + 1, _WINDOWS_PER_BLOCK):
            vectors = self._vectors(
                padded[start : start + _WINDOWS_PER_BLOCK + width - 1]
            )
            windows = np.hstack(
                [
                    vectors[shift : len(vectors) - width + 1 + shift]
                    for shift in range(width)
                ]
            )
            yield self.filters.reshape(n_filters, -1) @ windows.T

    def _maxima(self, padded: np.ndarray) -> np.ndarray:
        block_maxima = [
            _pop_top_k(block, self.output.shape[1])[1]
            for block in self._responses(padded)
        ]
        return (
            block_maxima[0]
            if len(block_maxima) == 1
            else _pop_top_k(np.hstack(block_maxima), self.output.shape[1])[1]
        )

    def _pooled_windows(self, padded: np.ndarray) -> np.ndarray:
        starts, _ = _pop_top_k(
            np.hstack(list(self._responses(padded))), self.output.shape[1]
        )
        return padded[starts[:, :, None] + np.arange(self.filters.shape[1])]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ConvNet:
    """Train on the text of the documents that have a ``label`` in ``labels``, from 0 (harmless) to 1 (toxic).

    Null ids and labels are ignored, multiple labels for one id are averaged, and texts are deduplicated. If there are
    no labels, the model scores every text 0, so nothing is flagged without evidence.
    """
    texts = select_keyed_texts(docs)
    doc_stats = texts.select(
        "doc_id",
        *DOC_KEY,
        octet_length("text").alias("n_bytes"),
        xxhash64("text").alias("draw"),
    )
    sample = (
        doc_stats.filter(col("n_bytes") <= training.max_bytes)
        .join(average_labels_by_doc(labels), "doc_id")
        .groupBy("draw", "n_bytes")
        .agg(F.min(struct(*DOC_KEY)).alias("first"), avg("label").alias("label"))
        .orderBy("draw")
        .limit(training.max_examples)
        .withColumn("bytes_so_far", F.sum("n_bytes").over(Window.orderBy("draw")))
        .filter(col("bytes_so_far") <= training.max_bytes)
        .select("first.*", "draw", "label")
    )
    tokenize_udf = make_text_udf(
        docs.sparkSession, partial(hashed_words, training.n_buckets), "array<long>"
    )
    examples = (
        join_doc_attributes(texts, sample, "inner")
        .dropDuplicates(["draw"])
        .select("draw", "label", tokenize_udf("text"))
    )
    _, targets, tokens = examples.toArrow().sort_by("draw").columns
    return train(
        [text.values.to_numpy() for text in tokens], targets.to_numpy(), training
    )


def score_toxicity(docs: DataFrame, model: ConvNet, *carry: str) -> DataFrame:
    """Return each row's ``doc_id``, ``carry`` columns and toxicity probability ``score``. Null texts count as empty."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.predict(texts), "double"
    )
    return docs.select("doc_id", *carry, score_udf(sanitized_text()).alias("score"))


def flag_by_language(
    scores: DataFrame, labels: DataFrame, default_threshold: float, min_toxic: int = 10
) -> DataFrame:
    """Add a per-language ``threshold`` and a ``flagged`` column to rows with ``doc_id``, ``lang`` and ``score``.

    Each threshold maximises F1 on the language's labelled rows, with ties going to the closest to ``default_threshold``.
    Null languages and those with fewer than ``min_toxic`` toxic labels use the default. ``scores`` is read twice.
    """
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = (
        scores.select("doc_id", "lang", score_bin)
        .join(average_labels_by_doc(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(count("*").alias("n_rows"), F.sum("label").alias("n_toxic"))
    )
    threshold_counts = (
        histogram.withColumn(
            "cut", expr(f"explode(sequence(1, {_THRESHOLD_STEPS - 1}))")
        )
        .groupBy("lang", expr(f"cut / {_THRESHOLD_STEPS} AS threshold"))
        .agg(
            expr("sum(if(step >= cut, n_toxic, 0)) AS n_caught"),
            expr("sum(if(step >= cut, n_rows, 0)) AS n_flagged"),
            expr("sum(n_toxic) AS n_toxic"),
        )
        .filter(col("n_toxic") >= max(min_toxic, 1))
    )
    ranking_key = f"struct(n_caught / (n_flagged + n_toxic), -abs(threshold - {default_threshold}), threshold)"
    thresholds = threshold_counts.groupBy("lang").agg(
        expr(f"max_by(threshold, {ranking_key}) AS threshold")
    )
    with_thresholds = (
        Lookup.of(thresholds)
        .join_to(scores.drop("threshold"), "lang", how="left")
        .fillna(default_threshold, "threshold")
    )
    return with_thresholds.withColumn("flagged", col("score") >= col("threshold"))


def hashed_words(n_buckets: int, texts: pa.Array) -> pa.Array:
    """Convert each text to hashed word tokens, ignoring case and ASCII punctuation."""
    words = HashedWords.plain(texts)
    bucket_idx = (
        np.stack([words.hashes, *map(words.stems, _STEM_BYTES)]) % (n_buckets - 1) + 1
    )
    return pa.ListArray.from_arrays(
        words.offsets, (bucket_idx.view(np.int64) << _FIELD_SHIFTS[:, None]).sum(axis=0)
    )


def _embedding_indices(tokens: np.ndarray) -> np.ndarray:
    """Unpack tokens into word and stem embedding indices, stacked along a new first axis."""
    return np.stack([tokens >> shift for shift in _FIELD_SHIFTS]) & (2**_FIELD_BITS - 1)


def train(
    texts: list[np.ndarray], labels: np.ndarray, training: TrainingConfig
) -> ConvNet:
    rng = np.random.default_rng(training.seed)
    widths = np.repeat(training.widths, training.filters_per_width)
    filter_mask = (np.arange(widths.max()) < widths[:, None])[:, :, None]
    model = _init_network(texts, labels, filter_mask, training, rng)
    if not texts:
        return model
    n_steps = max(
        ceil(training.epochs * len(texts) / training.batch_size), training.min_steps
    )
    permutations = [
        rng.permutation(len(texts))
        for _ in range(ceil(n_steps * training.batch_size / len(texts)))
    ]
    moments = [np.zeros((2, *weights.shape)) for weights in model.dense_weights]
    for step, batch in enumerate(np.array_split(np.concatenate(permutations), n_steps)):
        dropout_texts = [
            texts[row][rng.random(len(texts[row])) >= training.word_dropout]
            for row in batch
        ]
        dense_grads, embedding_idx, embedding_grads = model.gradients(
            dropout_texts, labels[batch]
        )
        lr_scale = 1 - step / n_steps
        for weights, gradient, moment in zip(
            model.dense_weights, dense_grads, moments, strict=True
        ):
            weights -= (
                lr_scale
                * training.learning_rate
                * _adam_direction(moment, gradient, step + 1)
            )
        np.subtract.at(
            model.embeddings,
            embedding_idx,
            (lr_scale * training.embedding_rate * embedding_grads).astype(np.float32),
        )
        model.filters[:] *= filter_mask
        model.embeddings[_PADDING] = 0
    return model


def _init_network(
    texts: list[np.ndarray],
    labels: np.ndarray,
    filter_mask: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> ConvNet:
    """Initialise small random weights, setting each word's first embedding dimension to its association with toxicity.

    Pooling propagates gradients to only a few windows per text, so with fully random initialisation and few examples
    the network would fit whichever words happened to have the highest activations.
    """
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    embeddings = 0.02 * rng.standard_normal(
        (training.n_buckets, training.dimensions), np.float32
    )
    embeddings[:, 0] = _word_toxicity_bias(texts, labels, base_rate, training.n_buckets)
    embeddings[_PADDING] = 0
    filters = (
        0.3
        * rng.standard_normal((*filter_mask.shape[:2], training.dimensions), np.float32)
        * filter_mask
    )
    output_weights = 0.1 * rng.standard_normal(
        (len(filters), training.n_maxima), np.float32
    )
    log_odds = np.log(base_rate / (1 - base_rate)) if texts else -np.inf
    return ConvNet(
        embeddings,
        filters,
        np.zeros(len(filters), np.float32),
        output_weights,
        np.array(log_odds),
    )


def _word_toxicity_bias(
    texts: list[np.ndarray], labels: np.ndarray, base_rate: float, n_buckets: int
) -> np.ndarray:
    """Score how far the toxic rate of each word's texts exceeds ``base_rate``, beyond two standard errors."""
    residual_sums, doc_freq = np.zeros((2, n_buckets))
    for bucket_idx, label in zip(map(_embedding_indices, texts), labels, strict=True):
        residual_sums[bucket_idx] += label - base_rate
        doc_freq[bucket_idx] += 1
    z_scores = residual_sums / np.sqrt(base_rate * (1 - base_rate) * doc_freq + 1)
    return np.clip(z_scores - 2, 0, 2) * np.sqrt(
        np.maximum(residual_sums, 0) / (doc_freq + 1)
    )


def _adam_direction(moments: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    """Update Adam's first and second moments in place and return the bias-corrected update direction."""
    for power, decay in enumerate(_ADAM_DECAYS):
        moments[power] = decay * moments[power] + (1 - decay) * gradient ** (power + 1)
    first_moment, second_moment = (
        moment / (1 - decay**step)
        for moment, decay in zip(moments, _ADAM_DECAYS, strict=True)
    )
    return first_moment / (np.sqrt(second_moment) + 1e-8)


def _pop_top_k(activations: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns and values of each row's top ``k`` activations, highest first, and set them to -inf in place."""
    rows = np.arange(len(activations))
    columns = np.empty((len(rows), k), np.intp)
    values = np.empty((len(rows), k), activations.dtype)
    for rank in range(k):
        columns[:, rank] = max_idx = activations.argmax(axis=1)
        values[:, rank], activations[rows, max_idx] = (
            activations[rows, max_idx],
            -np.inf,
        )
    return columns, values
