"""Binary search in a sorted array column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def with_rank(
    df: DataFrame,
    rank_col: str,
    array: str,
    value: str,
    max_length: int,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``rank_col``, the number of elements of ``array`` less than ``value`` (or equal to it, if ``inclusive``).

    ``max_length`` is an upper bound on the array length; null arrays are treated as empty. Each search step is a
    separate projection because a higher-order function would fall back from codegen and copy a joined array per row.
    """
    comparison_op = "<=" if inclusive else "<"
    df = df.withColumn(rank_col, lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step = f"if(get({array}, {rank_col} + {2**bit - 1}) {comparison_op} {value}, {2**bit}, 0)"
        df = df.withColumn(rank_col, expr(f"{rank_col} + {step}"))
    # The explode blocks predicate pushdown, which would double the size of a filter expression at each search step.
    return df.withColumn(rank_col, expr(f"explode(array({rank_col}))"))
