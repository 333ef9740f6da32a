"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from curbwatch.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = f"{tempfile.gettempdir()}/curbwatch-{uuid.uuid4().hex}"
        filesystem.create_temp_dir(spark, shared_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to compute them once and truncate their lineage, for repeated or iterative use."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named shared directory that exists until the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/curbwatch-{label}-{uuid.uuid4().hex}"
    filesystem.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def materialize_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Like ``materialize``, but stores a large result as compressed Parquet so readers can prune columns.

    Upstream shuffle files are no longer needed once the table is written, so immediate shuffle cleanup is enabled.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    original_cleanup_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_cleanup_setting)
    return spark.read.schema(rows.schema).parquet(path)
