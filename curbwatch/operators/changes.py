"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

ADDED = "added"
CHANGED = "changed"
WITHDRAWN = "withdrawn"


def diff_snapshots(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per changed key, with its ``change_type``. Withdrawn rows have the old values, others the new."""
    row_struct = f"struct({', '.join(old.columns)})"
    return (
        old.selectExpr(*key_cols, f"{row_struct} AS old")
        .join(new.selectExpr(*key_cols, f"{row_struct} AS new"), list(key_cols), "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "nvl(new, old) AS shown",
            f"if(old IS NULL, '{ADDED}', if(new IS NULL, '{WITHDRAWN}', '{CHANGED}')) AS change_type",
        )
        .select("shown.*", "change_type")
    )
