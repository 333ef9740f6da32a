"""Relationships between policies: supersession, zone overlap and conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, explode, expr

from curbwatch.functions.sets import to_sorted_set
from curbwatch.operators.applicability import match_applicability
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.graphs import connected_components, shortest_paths
from curbwatch.operators.matching import match_policies
from curbwatch.plans.lineage import materialize
from curbwatch.schemas import SPEED


def supersession_chains(catalogue: Catalogue) -> DataFrame:
    """Compute the transitive closure of ``supersedes``, flagging cycles and dangling references."""
    edges = catalogue.policies.select(
        "policy_id", explode(to_sorted_set("supersedes"))
    ).toDF("source", "target")
    paths = shortest_paths(edges)
    known_policies = catalogue.policies.selectExpr(
        "policy_id AS target", "true AS is_known"
    )
    reverse_paths = paths.selectExpr(
        "target AS source", "source AS target", "true AS in_loop"
    )
    return (
        paths.join(known_policies, "target", "left")
        .join(reverse_paths, ["source", "target"], "left")
        .selectExpr(
            "source AS policy_id",
            "target AS superseded_id",
            "hops",
            "is_known",
            "in_loop",
        )
        .fillna(False)
    )


def policy_overlap_groups(catalogue: Catalogue) -> DataFrame:
    """Group policies into connected components by shared zones.

    Each policy is linked to the smallest policy id in each of its zones, which avoids all-pairs edges.
    """
    policy_zones = catalogue.policies.selectExpr(
        "policy_id", "explode(policy_zones) AS zone_id"
    )
    anchors = policy_zones.groupBy("zone_id").agg(expr("min(policy_id) AS anchor_id"))
    components = connected_components(
        policy_zones.join(anchors, "zone_id").selectExpr(
            "policy_id AS a", "anchor_id AS b"
        )
    )
    anchor_zone_counts = anchors.groupBy(col("anchor_id").alias("policy_id")).agg(
        expr("count(*) AS n_anchored")
    )
    members = (
        catalogue.policies.join(
            components.withColumnRenamed("node", "policy_id"), "policy_id", "left"
        )
        .join(anchor_zone_counts, "policy_id", "left")
        .selectExpr(
            "policy_id",
            "nvl(component, policy_id) AS group_id",
            "nvl(n_anchored, 0) AS n_anchored",
        )
    )
    group_totals = members.groupBy("group_id").agg(
        expr("count(*) AS n_policies"), expr("sum(n_anchored) AS n_zones")
    )
    return members.join(group_totals, "group_id").select(
        "policy_id", "group_id", "n_policies", "n_zones"
    )


def policy_conflicts(events: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Find pairs of speed policies that apply to the same events and disagree on at least one of them.

    Events are pre-aggregated by outcome: the sets of policies they violate and satisfy. Pairs are generated only from
    distinct outcomes, and only between a violated and a satisfied policy, so every generated pair is in the result.
    Vehicle ids are retained only for conflicting outcomes, which are rare.
    """
    applicable_matches = match_applicability(
        match_policies(events, catalogue.in_kph().of_type(SPEED)), catalogue
    ).filter("applies")
    outcome_counts = materialize(
        applicable_matches.groupBy("arrival_no", "vehicle_id")
        .agg(
            expr(
                "sort_array(collect_list(if(is_violating, policy_id, null))) AS broken"
            ),
            expr("sort_array(collect_list(policy_id)) AS applying"),
        )
        .filter("size(applying) > 1")
        .withColumn(
            "vehicle_id",
            expr("if(size(broken) IN (0, size(applying)), null, vehicle_id)"),
        )
        .groupBy("broken", "applying", "vehicle_id")
        .agg(expr("count(*) AS n_events"))
    )
    conflicts = materialize(
        outcome_counts.withColumn("strict", explode("broken"))
        .withColumn("lenient", explode(array_except("applying", "broken")))
        .groupBy(
            expr("least(strict, lenient) AS policy_a"),
            expr("greatest(strict, lenient) AS policy_b"),
        )
        .agg(
            expr("sum(if(strict < lenient, n_events, 0)) AS n_only_a"),
            expr("sum(if(strict > lenient, n_events, 0)) AS n_only_b"),
            expr("count(DISTINCT vehicle_id) AS n_vehicles"),
        )
    )
    shared_event_counts = (
        outcome_counts.groupBy("applying")
        .agg(expr("sum(n_events) AS n_events"))
        .withColumn("policy_a", explode("applying"))
        .join(conflicts.select("policy_a", "policy_b"), "policy_a")
        .filter("array_contains(applying, policy_b)")
        .groupBy("policy_a", "policy_b")
        .agg(expr("sum(n_events) AS n_shared"))
    )
    return shared_event_counts.join(conflicts, ["policy_a", "policy_b"])
