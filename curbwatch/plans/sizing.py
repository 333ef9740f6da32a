"""Task count estimation that keeps the rows per task bounded as a table grows."""

from pyspark.sql import SparkSession

from curbwatch.settings import ROWS_PER_TASK


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count for ``n_rows``, rounded up to a multiple of the core count, or None if one task suffices."""
    n_tasks = -(-n_rows // ROWS_PER_TASK.get(spark))
    n_cores = spark.sparkContext.defaultParallelism
    return -(-n_tasks // n_cores) * n_cores if n_tasks > 1 else None
