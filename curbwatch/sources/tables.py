"""Read a deployment's stored tables with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbwatch import schemas


@dataclass(frozen=True)
class Tables:
    """A directory containing one ``<name>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    @property
    def events(self) -> DataFrame:
        return self._read("vehicle_events", schemas.EVENTS_SCHEMA)

    @property
    def policies(self) -> DataFrame:
        return self._read("policies", schemas.POLICIES_SCHEMA)

    @property
    def policy_versions(self) -> DataFrame:
        return self._read("policy_versions", schemas.POLICY_VERSIONS_SCHEMA)

    @property
    def event_messages(self) -> DataFrame:
        return self._read("event_messages", schemas.MESSAGES_SCHEMA)

    @property
    def event_files(self) -> DataFrame:
        return self._read("event_files", schemas.FILES_SCHEMA)

    @property
    def policy_files(self) -> DataFrame:
        return self._read("policy_files", schemas.FILES_SCHEMA)

    @property
    def zone_directory(self) -> DataFrame:
        return self._read("zone_directory", schemas.ZONE_DIRECTORY_SCHEMA)
