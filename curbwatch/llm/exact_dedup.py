"""Exact duplicates by progressive refinement, in built-in functions only.

Documents are grouped by length, those that share a length by a hash of their first characters, and only those that
still have company are hashed in full. No step shuffles a text.
"""

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
    substring,
    xxhash64,
)

from curbwatch.llm.documents import (
    DOC_KEY,
    deduplicate_documents,
    doc_key_columns,
    sanitized_text,
)
from curbwatch.llm.membership import with_bloom_filter_flag
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import salted_join

PREFIX_CHARS = 64


def remove_whitespace(text: Column) -> Column:
    return reduce(
        lambda rest, space: replace(rest, lit(space)), string.whitespace, text
    )


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[Column] = (), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Group the rows whose texts are equal apart from ASCII white space.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` expressions over the input. Exactly one
    row of each group is kept, even among repeated rows: the one with the most code points, then the smallest id. Null,
    empty and blank texts form one group. A null id loses a tie, and is the ``keep_id`` if its row wins.
    """
    return _mark_duplicates(docs, carry, prefix_chars).select(
        "doc_id", "keep_id", "group_size", "kept", "carried.*"
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """The rows that ``exact_duplicates`` keeps, with all their columns."""
    return deduplicate_documents(docs, _mark_duplicates(docs, (), prefix_chars))


def _mark_duplicates(
    docs: DataFrame, carry: Sequence[Column], prefix_chars: int
) -> DataFrame:
    bodies = docs.select(
        "doc_id",
        *doc_key_columns(),
        length(sanitized_text()).alias("n_chars"),
        remove_whitespace(sanitized_text()).alias("body"),
        struct(*carry).alias("carried"),
    ).withColumns(
        {
            "length": octet_length("body"),
            "prefix_hash": xxhash64(substring("body", 1, prefix_chars)),
        }
    )
    hashed = _hash_candidates(
        bodies,
        _find_candidate_groups(materialize(bodies.select("length", "prefix_hash"))),
    )
    rows = materialize(
        hashed.select(
            "doc_id",
            *DOC_KEY,
            "n_chars",
            "full_hash",
            "carried",
            monotonically_increasing_id().alias("row_no"),
        )
    )

    suspects = rows.filter("full_hash IS NOT NULL")
    groups = suspects.groupBy("full_hash").agg(
        count("*").alias("size"),
        F.min(struct(-col("n_chars"), *DOC_KEY, "row_no", "doc_id")).alias("best"),
    )
    grouped = salted_join(suspects, groups, "full_hash")
    return grouped.unionByName(
        rows.filter("full_hash IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        *DOC_KEY,
        "if(best IS NULL, doc_id, best.doc_id) AS keep_id",
        "nvl(size, 1) AS group_size",
        "nvl(best.row_no = row_no, true) AS kept",
        "carried",
    )


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """The pairs of ``length`` and ``prefix_hash`` that more than one row has."""
    shared_lengths = (
        sketches.groupBy("length").count().filter("count > 1").select("length")
    )
    same_length = salted_join(sketches, shared_lengths, "length", how="left_semi")
    return same_length.groupBy("length", "prefix_hash").count().filter("count > 1")


def _hash_candidates(bodies: DataFrame, survivors: DataFrame) -> DataFrame:
    """Add ``full_hash`` to the rows of surviving groups. A row that merely shares their bits costs a needless hash."""
    probed = with_bloom_filter_flag(bodies, survivors, "length", "prefix_hash")
    return probed.withColumn(
        "full_hash", expr("if(maybe_listed, unhex(sha2(body, 256)), NULL)")
    )
