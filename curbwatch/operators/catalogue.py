"""A lookup table of the policies in force, prepared for joining to events by zone."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from curbwatch.functions.rules import policy_zones
from curbwatch.operators.policies import (
    normalize_speed_units,
    policies_in_force,
    with_governing_rule,
)
from curbwatch.plans.lookup import Lookup

_POLICY_COLUMNS = (
    "policy_id",
    "policy_type",
    "rules",
    "starts_at_ms",
    "ends_at_ms",
    "matches",
    "supersedes",
)

# Whether the joined zone is the first of the row's zones that the policy lists. Cheap checks short-circuit most rows.
_IS_FIRST_SHARED_ZONE = """
    array_position(probes, shared_zone) = zone_pos + 1
    AND (size(policy_zones) = 1 OR zone_pos = 0 OR get(array_intersect(probes, policy_zones), 0) = shared_zone)
"""


def _prepare_policies(policies: DataFrame) -> DataFrame:
    return with_governing_rule(
        policies.select(
            "policy_no", *_POLICY_COLUMNS, policy_zones().alias("policy_zones")
        )
    )


@dataclass(frozen=True)
class Catalogue:
    """One row per policy, with its attributes, its governing rule and ``policy_zones``, the zones of all its rules.

    ``policy_no`` is an internal surrogate key, fixed at materialization, that is cheaper to join on than the id.
    """

    lookup: Lookup

    @classmethod
    def of(cls, policies: DataFrame) -> Catalogue:
        """Build a catalogue from the latest valid record of each policy."""
        return cls.of_admitted(policies_in_force(policies))

    @classmethod
    def of_admitted(cls, policies: DataFrame) -> Catalogue:
        """Build a catalogue from policies that are already validated and deduplicated."""
        keyed_policies = policies.withColumn("policy_no", monotonically_increasing_id())
        return cls(Lookup.of(_prepare_policies(keyed_policies)))

    @property
    def policies(self) -> DataFrame:
        return self.lookup.rows

    def reshape(self, transform: Callable[[DataFrame], DataFrame]) -> Catalogue:
        """Return a new catalogue with the policies filtered or modified by ``transform``."""
        return Catalogue(self.lookup.reshape(transform))

    def of_type(self, policy_type: str) -> Catalogue:
        return self.reshape(
            lambda policies: policies.filter(col("policy_type") == policy_type)
        )

    def in_kph(self) -> Catalogue:
        return self.reshape(
            lambda policies: _prepare_policies(normalize_speed_units(policies))
        )

    def match(self, df: DataFrame, zones: Column) -> DataFrame:
        """Join each row to every policy that covers one of its zones, returning one row per pair.

        An array overlap condition would be planned as a nested loop join, so this uses an equi-join on zone id. Only
        the first ``shared_zone``, at index ``zone_pos``, is kept, which deduplicates the pairs without a shuffle.
        """
        zone_index = self.lookup.reshape(
            lambda policies: policies.selectExpr(
                "policy_no", "explode(policy_zones) AS shared_zone"
            )
        )
        exploded = df.withColumn("probes", zones).selectExpr(
            "*", "posexplode_outer(probes) AS (zone_pos, shared_zone)"
        )
        pairs = self.lookup.join_to(
            zone_index.join_to(exploded, "shared_zone"), "policy_no"
        )
        return pairs.filter(_IS_FIRST_SHARED_ZONE).drop("probes", "policy_no")
