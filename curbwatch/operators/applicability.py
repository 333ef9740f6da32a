"""Policy applicability checks other than zone overlap. Matching applies them only when they are enabled."""

from collections.abc import Collection
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, exists, explode, expr, lit

from curbwatch.functions.sets import to_sorted_set, is_empty, has_overlap
from curbwatch.operators.catalogue import Catalogue
from curbwatch.plans.lookup import Lookup


class Check(StrEnum):
    """Optional checks accepted by ``enforce=``, as enum members or their string values."""

    VEHICLE_TYPES = "vehicle_types"
    EFFECTIVE_PERIOD = "effective_period"
    SUPERSESSION = "supersession"
    SPEED_UNITS = "speed_units"


ALL_CHECKS = frozenset(Check)


def _matches_vehicle_type(vehicle_types: Column, prefix: str) -> Column:
    return is_empty(vehicle_types) | array_contains(
        vehicle_types, col(f"{prefix}vehicle_type")
    ).eqNullSafe(True)


def _in_effect(starts_at_ms: Column, ends_at_ms: Column, prefix: str) -> Column:
    ts_ms = col(f"{prefix}ts_ms")
    return ~((ts_ms < starts_at_ms) | (ts_ms >= ends_at_ms)).eqNullSafe(True)


def type_ok(prefix: str = "") -> Column:
    """Return whether the policy lists the vehicle's type or lists no types. ``prefix`` is the event column prefix."""
    return _matches_vehicle_type(col("matches.vehicle_types"), prefix)


def in_period(prefix: str = "") -> Column:
    """Return whether the event time is in ``[starts_at_ms, ends_at_ms)``. A null bound is treated as unbounded."""
    return _in_effect(col("starts_at_ms"), col("ends_at_ms"), prefix)


def superseded(prefix: str = "") -> Column:
    """Return whether any of the policy's ``overriders`` matches the event on zone, vehicle type and period."""
    return exists(
        "overriders",
        lambda overrider: has_overlap(f"{prefix}zones", overrider.policy_zones)
        & _matches_vehicle_type(overrider.vehicle_types, prefix)
        & _in_effect(overrider.starts_at_ms, overrider.ends_at_ms, prefix),
    ).eqNullSafe(True)


def applies(checks: Collection[Check], prefix: str = "") -> Column:
    """Return whether a zone match passes the given checks."""
    condition = lit(True)
    if Check.VEHICLE_TYPES in checks:
        condition &= type_ok(prefix)
    if Check.EFFECTIVE_PERIOD in checks:
        condition &= in_period(prefix)
    if Check.SUPERSESSION in checks:
        condition &= ~superseded(prefix)
    return condition


def with_overriders(matches: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add ``overriders``, the match criteria of the other policies that directly supersede each match's policy.

    Denormalizing them lets each match be evaluated independently, avoiding a shuffle to group an event's matches.
    """
    overriders = (
        catalogue.policies.withColumn(
            "overridden_id", explode(to_sorted_set("supersedes"))
        )
        .filter("overridden_id != policy_id")
        .groupBy(col("overridden_id").alias("policy_id"))
        .agg(
            expr(
                "collect_set(struct(policy_zones, matches.vehicle_types, starts_at_ms, ends_at_ms)) overriders"
            )
        )
    )
    return Lookup.of(overriders).join_to(matches, "policy_id", how="left")


def match_applicability(matches: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add ``type_ok``, ``in_period``, ``superseded`` and the combined ``applies`` flag to zone matches."""
    return (
        with_overriders(matches, catalogue)
        .withColumns(
            {"type_ok": type_ok(), "in_period": in_period(), "superseded": superseded()}
        )
        .withColumn("applies", expr("type_ok AND in_period AND NOT superseded"))
        .drop("overriders")
    )


def filter_vehicle_types(matches: DataFrame) -> DataFrame:
    """Keep the matches whose policy applies to the vehicle's type."""
    return matches.filter(type_ok())


def filter_effective(matches: DataFrame) -> DataFrame:
    """Keep the matches that fall in their policy's effective period."""
    return matches.filter(in_period())


def drop_superseded(matches: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Drop the matches whose policy is overridden by another that covers the same event."""
    return with_overriders(matches, catalogue).filter(~superseded()).drop("overriders")
