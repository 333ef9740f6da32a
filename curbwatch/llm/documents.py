"""Document keys that tolerate null and duplicate ids, and helpers to join per-document results back to input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from curbwatch.llm.membership import MAX_BLOOM_FILTER_KEYS, with_bloom_filter_flag
from curbwatch.plans.lookup import Lookup

# Composite key that identifies and orders documents. Both columns are non-null and derived from the row alone.
DOC_KEY = ("doc_rank", "text_key")
DOC_KEY_SCHEMA = "doc_rank long, text_key long"
_NULL_ID_RANK = 2**63 - 1


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def doc_key_columns() -> list[Column]:
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(_NULL_ID_RANK)).alias("doc_rank"),
        xxhash64(sanitized_text(), doc_id).alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", *doc_key_columns(), sanitized_text().alias("text"))


def join_doc_attributes(
    keyed_docs: DataFrame, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``attributes``, which must have at most one row per document, on the document key.

    Texts are shuffled only if ``attributes`` can't be broadcast.
    """
    return _join_with_bloom_filter(keyed_docs, Lookup.of(attributes), how)


def _join_with_bloom_filter(
    keyed_docs: DataFrame, lookup: Lookup, how: str
) -> DataFrame:
    """Join on the document key. In shuffle joins that filter rows, those a Bloom filter rules out skip the shuffle."""
    if (
        lookup.is_broadcast
        or how == "left"
        or lookup.rows.count() > MAX_BLOOM_FILTER_KEYS
    ):
        return lookup.join_to(keyed_docs, *DOC_KEY, how=how, hot_keys=False)
    probed = with_bloom_filter_flag(keyed_docs, lookup.rows, *DOC_KEY)
    candidates, unmatched = (
        probed.filter(col("maybe_listed") == flag).drop("maybe_listed")
        for flag in (True, False)
    )
    joined = lookup.join_to(candidates, *DOC_KEY, how=how, hot_keys=False)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def drop_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document key is not in ``excluded_keys``."""
    return join_doc_attributes(
        _wrap_rows_with_key(docs), excluded_keys.select(*DOC_KEY), "left_anti"
    ).select("row.*")


def deduplicate_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row per document marked ``kept``. ``keep_flags`` must have one keyed row per row of ``docs``."""
    key_stats = keep_flags.groupBy(*DOC_KEY).agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    dropped_or_duplicate_keys = Lookup.of(
        key_stats.filter("NOT kept OR n_rows > 1").drop("n_rows")
    )
    keyed_docs = _wrap_rows_with_key(docs)
    result = _join_with_bloom_filter(keyed_docs, dropped_or_duplicate_keys, "left_anti")
    duplicate_keys = dropped_or_duplicate_keys.reshape(lambda keys: keys.filter("kept"))
    if not duplicate_keys.rows.isEmpty():
        duplicates = _join_with_bloom_filter(keyed_docs, duplicate_keys, "left_semi")
        result = result.unionByName(
            duplicates.groupBy(*DOC_KEY).agg(min_by("row", to_json("row")).alias("row"))
        )
    return result.select("row.*")


def _wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct alongside its key, so input column names can't collide with internal ones."""
    return docs.select(*doc_key_columns(), struct("*").alias("row"))


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def average_labels_by_doc(labels: DataFrame) -> DataFrame:
    """Return the mean ``label`` per ``doc_id``, ignoring rows where either is null."""
    return (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
