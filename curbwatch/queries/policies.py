"""Queries over the policy list and the policy feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from curbwatch.analytics import rulebook
from curbwatch.functions.rules import policy_zones
from curbwatch.functions.sets import join_distinct_ids
from curbwatch.jobs.policy_store import PolicyStore, publish_policy_list
from curbwatch.operators import policies
from curbwatch.operators.catalogue import Catalogue
from curbwatch.plans.lineage import create_scratch_dir
from curbwatch.sources.feeds import build_delivery_filters
from curbwatch.sources.sinks import Outputs
from curbwatch.sources.tables import Tables

_BOUND_COLUMNS = ("rule_units", "rule_minimum", "rule_maximum")


def validate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each rule's type, units and required bound, giving a reason for each failure."""
    return policies.validate_rules(Tables(spark, folder).policies).select(
        "entry_no", "rule_no", "policy_id", "rule_id", "rule_type", "is_valid", "reason"
    )


def validate_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each entry in the policy list and report whether it is in force."""
    validation_results = publish_policy_list(
        Tables(spark, folder).policies,
        Outputs(create_scratch_dir(spark, "policy-list")),
    )
    return validation_results.select(
        "entry_no", "policy_id", "is_valid", "reason", "in_force"
    )


def normalize_rule_units(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the bounds of every rule in force to kph or milliseconds."""
    return policies.normalize_rule_units(
        policies.policies_in_force(Tables(spark, folder).policies)
    )


def policy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective time range of each valid policy version."""
    history = policies.with_governing_rule(
        policies.policy_history(Tables(spark, folder).policy_versions)
    )
    return history.select(
        "version_no",
        "policy_id",
        "revision",
        "valid_from_ms",
        "valid_to_ms",
        "policy_type",
        *_BOUND_COLUMNS,
    )


def upsert_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the full policy feed in three batches and return the stored catalogue."""
    versions = Tables(spark, folder).policy_versions
    store = PolicyStore(spark, create_scratch_dir(spark, "policy-store"))
    for batch_id, batch_filter in enumerate(build_delivery_filters(versions, 3)):
        store.upsert(str(batch_id), versions.filter(batch_filter))
    return policies.with_governing_rule(store.policies()).select(
        "policy_id",
        "version_no",
        "received_at_ms",
        "policy_name",
        "policy_type",
        size("rules").alias("n_rules"),
        "rule_id",
        *_BOUND_COLUMNS,
        join_distinct_ids(policy_zones()).alias("zone_ids"),
    )


def supersession_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the policies that each policy supersedes, directly or transitively."""
    return rulebook.supersession_chains(Catalogue.of(Tables(spark, folder).policies))


def policy_overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group policies into connected components linked by shared zones."""
    return rulebook.policy_overlap_groups(Catalogue.of(Tables(spark, folder).policies))


def policy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of speed policies that give conflicting results for the same events."""
    tables = Tables(spark, folder)
    return rulebook.policy_conflicts(tables.events, Catalogue.of(tables.policies))
