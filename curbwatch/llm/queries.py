"""Queries that run each corpus operator with its production settings on the Parquet tables in a folder.

Results are compact enough to compare between runs: long outputs, such as token ids, are reduced to counts and digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from curbwatch.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_model,
    near_dedup,
    pii,
    quality,
    substring_dedup,
    toxicity,
)
from curbwatch.llm.documents import is_held_out, sanitized_text
from curbwatch.plans.lineage import materialize

VOCABULARY_FILE = "byte_bpe_50k.json"
MIN_QUALITY = 0.7
MIN_TOXICITY = 0.3
# The number of folds, and the fold that is held out from training.
CLASSIFIER_HOLDOUT = (4, 2)
LANGUAGE_MODEL_HOLDOUT = (5, 1)

# DuckDB equivalent of exact_duplicate_groups.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER best_first = 1 AS kept, text_sha256
FROM hashed
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY n_code_points DESC, doc_id NULLS LAST)
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read ``column`` from the ``labels`` table as ``label``, excluding held-out documents."""
    labels = read_table(spark, folder, "labels").filter(
        ~is_held_out(*CLASSIFIER_HOLDOUT)
    )
    return labels.select("doc_id", col(column).alias("label"))


def round_trip_tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and the decoded text."""
    vocabulary = bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return bpe.encode_documents(docs, vocabulary, decode_again=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "token_ids",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and the decoded text."""
    return round_trip_tokenize(read_table(spark, folder, "documents")).drop("token_ids")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes, returning each document's removal counts and a digest of the remainder."""
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under unigram and Pitman-Yor models trained without the 20% holdout."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(*LANGUAGE_MODEL_HOLDOUT)
    model = language_model.fit_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.chain.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates ignoring whitespace, returning each document's canonical id and normalized text digest."""
    digest = sha2(exact_dedup.remove_whitespace(sanitized_text()), 256).alias(
        "text_sha256"
    )
    return exact_dedup.find_exact_duplicates(
        read_table(spark, folder, "documents"), carry=[digest]
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, highest similarity and matching benchmark items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_overlaps(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "similarity",
        "bigint(size(matches)) AS n_items",
        "array_join(transform(matches, m -> concat_ws(':', m.item_id, m.first_word, m.end_word)), ',') AS matches",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its connected component of near-duplicates."""
    groups = near_dedup.find_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's pattern-based PII spans, plus the list of all its spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of good quality, from a classifier trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, folder, "quality")
    )
    return quality.score_quality(docs, model).select(*_prediction_columns(MIN_QUALITY))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, from a network trained without the held-out labels.

    ``predicted`` uses a global threshold, while ``flagged`` uses the ``threshold`` calibrated for each language.
    """
    docs = read_table(spark, folder, "documents")
    labels = read_training_labels(spark, folder, "toxic")
    scores = materialize(
        toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels), "lang")
    )
    scores_with_flags = toxicity.flag_by_language(scores, labels, MIN_TOXICITY)
    return scores_with_flags.select(
        *_prediction_columns(MIN_TOXICITY), "threshold", "flagged"
    )


def _prediction_columns(min_score: float) -> list[Column | str]:
    predicted = (col("score") >= min_score).cast("int")
    return [
        "doc_id",
        is_held_out(*CLASSIFIER_HOLDOUT).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
