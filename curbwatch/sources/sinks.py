"""Batch sinks. Each write overwrites the table of the same name, so reruns never duplicate rows."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame


def get_load_dir_name(load_id: str) -> str:
    """Return the subdirectory name for a load, validating the id to prevent path traversal."""
    if not re.fullmatch(r"[\w.-]+", load_id):
        raise ValueError(
            f"a load id may hold only letters, digits, '_', '.' and '-': {load_id!r}"
        )
    return f"load={load_id}"


@dataclass(frozen=True)
class Outputs:
    """An output directory with one subdirectory per table. Its other contents are never modified."""

    folder: str
    file_format: str = "parquet"

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}"

    def write(self, table_name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a table and read it back. The ``noop`` format evaluates the rows and returns an empty DataFrame."""
        writer = df.write.format(self.file_format).mode("overwrite")
        if self.file_format == "noop":
            writer.save()
            return df.filter("false")
        writer.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        ).save(self.path(table_name))
        written_df = (
            df.sparkSession.read.format(self.file_format)
            .schema(df.schema)
            .load(self.path(table_name))
        )
        if self.file_format == "text" and not written_df.inputFiles():
            # With no partition directories to discover, the text source would treat partition columns as data columns.
            return df.filter("false")
        return written_df.selectExpr(*df.columns)

    def write_by_type(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write speed and time rows, in one pass, to ``<name>/policy_type=Speed`` and ``<name>/policy_type=Time``."""
        return self.write(table_name, df, "policy_type")
