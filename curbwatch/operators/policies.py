"""Validate policies and determine which are in force."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    transform,
    when,
)

from curbwatch.functions.rules import (
    SPEED_UNITS,
    policy_validation_error,
    rule_validation_error,
    unit_conversion_factor,
)
from curbwatch.plans.ranking import last_per_key
from curbwatch.schemas import SPEED

VERSION_ORDER = ("received_at_ms", "version_no")


class PolicyValidationResult(NamedTuple):
    """Policy rows split by validity. Rejected rows include a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def explode_rules(policies: DataFrame) -> DataFrame:
    """Explode each policy into one row per ``rule``, with a 1-based ``rule_no``."""
    return policies.selectExpr("*", "posexplode(rules) AS (rule_no, rule)").withColumn(
        "rule_no", expr("rule_no + 1")
    )


def validate_rules(policies: DataFrame) -> DataFrame:
    """Validate each rule independently, returning one row per rule with ``is_valid`` and a failure ``reason``."""
    return (
        explode_rules(policies)
        .withColumn("reason", rule_validation_error())
        .selectExpr(
            "*",
            "rule.rule_id",
            "rule.policy_type AS rule_type",
            "reason IS NULL AS is_valid",
        )
    )


def split_policies_by_validity(policies: DataFrame) -> PolicyValidationResult:
    """Split policy entries or versions into valid and invalid rows."""
    validated_policies = policies.withColumn("reason", policy_validation_error())
    return PolicyValidationResult(
        validated_policies.filter("reason IS NULL").drop("reason"),
        validated_policies.filter("reason IS NOT NULL"),
    )


def ignored_policies(policies: DataFrame, position_col: str) -> DataFrame:
    """Return the distinct ``position_col``, policy ID and reason of the invalid rows in a policy list or feed."""
    return (
        split_policies_by_validity(policies)
        .rejected.select(position_col, "policy_id", "reason")
        .distinct()
    )


def policies_in_force(policies: DataFrame) -> DataFrame:
    """Return the last valid entry for each policy in a list. An invalid entry never supersedes a valid one."""
    return last_per_key(
        split_policies_by_validity(policies).accepted, ["policy_id"], ["entry_no"]
    )


def validate_policies(policies: DataFrame) -> DataFrame:
    """Add ``is_valid``, a failure ``reason`` and an ``in_force`` flag to every entry in a policy list."""
    in_force_entries = policies_in_force(policies).selectExpr(
        "entry_no", "true AS in_force"
    )
    return (
        policies.withColumn("reason", policy_validation_error())
        .join(in_force_entries, "entry_no", "left")
        .withColumns({"is_valid": isnull("reason"), "in_force": isnotnull("in_force")})
    )


def current_policies(versions: DataFrame, as_of_ms: int | None = None) -> DataFrame:
    """Return the latest valid version of each policy, optionally limited to versions received by ``as_of_ms``."""
    received_versions = (
        versions
        if as_of_ms is None
        else versions.filter(f"received_at_ms <= {as_of_ms}")
    )
    return last_per_key(
        split_policies_by_validity(received_versions).accepted,
        ["policy_id"],
        VERSION_ORDER,
    )


def policy_history(versions: DataFrame) -> DataFrame:
    """Deduplicate valid versions and add their ``revision`` and validity interval ``[valid_from_ms, valid_to_ms)``."""
    version_window = Window.partitionBy("policy_id").orderBy(*VERSION_ORDER)
    validity_exprs = {
        "revision": row_number().over(version_window),
        "valid_from_ms": col("received_at_ms"),
        "valid_to_ms": lead("received_at_ms").over(version_window),
    }
    return (
        split_policies_by_validity(versions)
        .accepted.dropDuplicates(["policy_id", "version_no"])
        .withColumns(validity_exprs)
    )


def with_governing_rule(policies: DataFrame) -> DataFrame:
    """Add the ID, units and bounds of each policy's first rule, which applies no matter which rule's zone matched."""
    return policies.selectExpr(
        "*",
        "get(rules, 0).rule_id AS rule_id",
        "get(rules, 0).units AS rule_units",
        "get(rules, 0).minimum AS rule_minimum",
        "get(rules, 0).maximum AS rule_maximum",
    )


def normalize_rule_units(policies: DataFrame) -> DataFrame:
    """Explode valid policies into one row per rule, with bounds converted to kph or milliseconds."""
    conversion_factor = unit_conversion_factor("rule.units")
    return explode_rules(policies).select(
        "policy_id",
        "rule_no",
        "rule.rule_id",
        "rule.units",
        expr(f"if(policy_type = '{SPEED}', 'kph', 'ms') AS base_units"),
        (col("rule.minimum") * conversion_factor).alias("base_minimum"),
        (col("rule.maximum") * conversion_factor).alias("base_maximum"),
    )


def normalize_speed_units(policies: DataFrame, event_units: str = "kph") -> DataFrame:
    """Convert every speed rule to the units reported by the trackers. Other rules are unchanged."""

    def convert_rule(rule: Column) -> Column:
        result = rule
        for units, kph_per_unit in SPEED_UNITS.items():
            if units != event_units:
                factor = kph_per_unit / SPEED_UNITS[event_units]
                converted = (
                    rule.withField("units", lit(event_units))
                    .withField("minimum", rule.minimum * factor)
                    .withField("maximum", rule.maximum * factor)
                )
                result = when(rule.units == units, converted).otherwise(result)
        return result

    return policies.withColumn("rules", transform("rules", convert_rule))
