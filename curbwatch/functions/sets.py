"""Set operations on array columns of IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    arrays_overlap,
    coalesce,
    expr,
    lower,
    sort_array,
    transform,
)


def to_sorted_set(ids: Column | str) -> Column:
    """Return the distinct non-null IDs in code point order, or an empty array for null input."""
    return sort_array(array_except(coalesce(ids, array()), expr("array(string(null))")))


def join_distinct_ids(ids: Column | str) -> Column:
    """Return the sorted, distinct non-null IDs as a comma-separated string."""
    return array_join(to_sorted_set(ids), ",")


def is_empty(ids: Column | str) -> Column:
    """Check whether the array is null or has no non-null elements."""
    return array_min(ids).isNull()


def has_overlap(left: Column | str, right: Column | str) -> Column:
    """Check whether two arrays share a non-null ID. Never returns null."""
    return arrays_overlap(left, right).eqNullSafe(True)


def lowercase_ids(ids: Column | str) -> Column:
    return transform(ids, lower)
