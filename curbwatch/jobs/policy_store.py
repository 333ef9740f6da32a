"""Jobs that maintain the stored policy catalogue."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch import schemas
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.changes import diff_snapshots
from curbwatch.operators.policies import (
    split_policies_by_validity,
    current_policies,
    ignored_policies,
    validate_policies,
)
from curbwatch.plans.concurrency import run_concurrently
from curbwatch.plans.lineage import materialize
from curbwatch.sources.keyed_table import KeyedTable
from curbwatch.sources.sinks import Outputs, get_load_dir_name


def publish_policy_list(policies: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the ``in_force`` entries and the ``rejected`` entries with reasons, and return all validation results."""
    validation_results = materialize(validate_policies(policies))
    run_concurrently(
        policies.sparkSession,
        lambda: outputs.write(
            "in_force", validation_results.filter("in_force").select(policies.columns)
        ),
        lambda: outputs.write(
            "rejected",
            validation_results.filter("NOT is_valid").select(
                *policies.columns, "reason"
            ),
        ),
    )
    return validation_results


def load_validated_catalogue(policies: DataFrame, outputs: Outputs) -> Catalogue:
    """Build the catalogue for a long-running job and write invalid entries to ``ignored_policies``."""
    catalogue, _ = run_concurrently(
        policies.sparkSession,
        lambda: Catalogue.of(policies),
        lambda: outputs.write(
            "ignored_policies", ignored_policies(policies, "entry_no")
        ),
    )
    return catalogue


class PolicyStore:
    """A persistent catalogue holding the full record of each policy's latest valid version from the policy feed.

    All state is stored in ``folder``, so a new instance resumes where the previous one stopped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._outputs = Outputs(folder)
        self._table = KeyedTable(
            spark, f"{folder}/catalogue", schemas.POLICY_VERSIONS_SCHEMA, ["policy_id"]
        )

    def upsert(self, load_id: str, versions: DataFrame) -> None:
        """Upsert a load of policy versions. Only newer versions replace stored ones, so an old load changes nothing."""
        rejected_name = f"rejected/{get_load_dir_name(load_id)}"
        stored_policies = self.policies()
        changes = diff_snapshots(
            stored_policies,
            current_policies(stored_policies.unionByName(versions)),
            self._table.key,
        )
        run_concurrently(
            self._spark,
            lambda: self._outputs.write(
                rejected_name, split_policies_by_validity(versions).rejected
            ),
            lambda: self._table.merge(changes, load_id),
        )

    def policies(self) -> DataFrame:
        return self._table.read()

    def rejected(self) -> DataFrame:
        """Return the rejected versions with their ``reason``, deduplicated by ``version_no``."""
        reader = self._spark.read.schema(
            f"{schemas.POLICY_VERSIONS_SCHEMA}, reason STRING"
        )
        return reader.parquet(
            self._outputs.path("rejected"), recursiveFileLookup=True
        ).dropDuplicates(["version_no"])
