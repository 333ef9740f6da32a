"""Top-N rows per key. Spark applies the limit in each map task before the shuffle, so hot keys do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``, with a 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    return top_per_key(df, keys, [desc(column) for column in order_by], 1).drop("place")
