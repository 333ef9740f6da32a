"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables, and depends only on its own input. Every stage but the last filters rows and preserves all columns, regardless
of their names. Null text is treated as empty, null ids sort last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from curbwatch.llm.decontamination import drop_contaminated
from curbwatch.llm.exact_dedup import drop_exact_duplicates
from curbwatch.llm.near_dedup import drop_near_duplicates
from curbwatch.llm.quality import fit_quality_model, filter_by_quality_score
from curbwatch.llm.queries import (
    MIN_QUALITY,
    read_table,
    round_trip_tokenize,
    read_training_labels,
)
from curbwatch.plans.lineage import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled ones. Keep all rows if none are labelled."""
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    return filter_by_quality_score(docs, model, MIN_QUALITY)


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace and including identical rows. Keep the longest, or the first on ties."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster (3-word shingle SimHash, Hamming distance <= 3)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, token count, and hashes of the token ids and the decoded text."""
    return round_trip_tokenize(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to the shared checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
