"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def create_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in a directory that match a glob pattern, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file Spark listed for a scan, without passing the list through Python."""
    spark = df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files Spark listed for a scan."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on the local file system."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return absolute_path(spark, path) if fs.getUri().getScheme() == "file" else None


def publish_once(
    rows: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> None:
    """Atomically publish ``rows`` as a subdirectory. Do nothing if it already exists."""
    spark = rows.sparkSession
    fs, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    if fs.exists(target_path):
        return
    staging_path = f"{folder}/.{name}"
    rows.write.format(file_format).mode("overwrite").save(staging_path)
    if not fs.rename(_resolve_hadoop_path(spark, staging_path)[1], target_path):
        raise OSError(f"could not publish {staging_path} as {name}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON metadata file, such as a progress record."""
    write_bytes(spark, path, json.dumps(note).encode())


def read_json_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON metadata file. Return None if it is missing or invalid, e.g. truncated by a crash."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
