"""Datasets for manual violation audits: a deterministic sample and the supporting events for each violation."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from curbwatch.functions.sets import has_overlap
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.matching import build_update_feed, build_vehicle_histories
from curbwatch.operators.panes import build_panes
from curbwatch.operators.sessions import build_policy_pane_spec
from curbwatch.operators.violations import Mode, drop_redundant_updates
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup
from curbwatch.plans.ranking import top_per_key
from curbwatch.plans.slices import MergeableAggregate
from curbwatch.settings import DEFAULT_TIMING, Timing

# Block size for joining events to violations. Bounds the rows per join key regardless of a vehicle's history length.
_EVENTS_PER_BLOCK = 32


def audit_sample(violations: DataFrame, per_policy: int = 20) -> DataFrame:
    """Sample violations per policy, reproducibly, by the SHA-256 of their key. Weights sum to the total count."""
    hashed_violations = materialize(
        violations.selectExpr(
            "policy_id",
            "first_arrival_no",
            "sha2(concat(policy_id, ':', first_arrival_no), 256) AS ticket",
            "vehicle_id",
            "first_ts_ms",
            "duration_ms",
        )
    )
    sample = top_per_key(
        hashed_violations, ["policy_id"], ["ticket", "first_arrival_no"], per_policy
    ).drop("place")
    totals = hashed_violations.groupBy("policy_id").agg(
        expr("count(*) AS n_violations")
    )
    return sample.join(totals, "policy_id").selectExpr(
        "*", f"n_violations / least(n_violations, {per_policy}) weight"
    )


def violation_evidence(
    events: DataFrame,
    catalogue: Catalogue,
    margin: int = 3,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Return the vehicle's events ``during`` each violation, plus ``margin`` events ``before`` and ``after`` it.

    Violations are computed as event number ranges, and only those ranges are materialized. Events are filtered to
    offending vehicles before the join.
    """
    readings = events.select(
        "arrival_no",
        "event_id",
        "vehicle_id",
        "vehicle_type",
        "ts_ms",
        "speed",
        "zones",
    )
    histories = build_vehicle_histories(readings)
    count_agg = MergeableAggregate("sum", lit(1))

    spec = replace(
        build_policy_pane_spec(timing, "event_no"), closing={"last_no": col("event_no")}
    )
    blocks_sql = f"sequence((first_no - {margin}) div {_EVENTS_PER_BLOCK}, (last_no + {margin}) div {_EVENTS_PER_BLOCK})"
    feed = drop_redundant_updates(
        build_update_feed(
            histories.with_running(event_no=count_agg), catalogue, timing
        ),
        timing.gap_ms,
        timing,
    )
    ranges = materialize(
        build_panes(feed, spec, Mode.INTENDED.reports()).selectExpr(
            "policy_id",
            "first_arrival_no",
            "vehicle_id",
            "event_no AS first_no",
            "last_no",
        )
    )
    offenders = Lookup.of(ranges.select("vehicle_id").distinct())
    offender_histories = histories.holding(
        offenders.join_to(histories.rows, "vehicle_id", how="left_semi")
    )
    numbered_events = offender_histories.with_running(event_no=count_agg).rows
    join_keys = ["vehicle_id", "block"]
    evidence = (
        histories.spread(
            numbered_events.withColumn(
                "block", expr(f"event_no div {_EVENTS_PER_BLOCK}")
            ),
            *join_keys,
        )
        .join(
            histories.spread(
                ranges.selectExpr("*", f"explode({blocks_sql}) AS block"), *join_keys
            ),
            join_keys,
        )
        .filter(f"event_no BETWEEN first_no - {margin} AND last_no + {margin}")
    )
    return catalogue.lookup.join_to(evidence, "policy_id").select(
        "policy_id",
        "first_arrival_no",
        "arrival_no",
        "event_id",
        "vehicle_id",
        "ts_ms",
        "speed",
        expr(
            "if(event_no < first_no, 'before', if(event_no > last_no, 'after', 'during')) AS phase"
        ),
        has_overlap("zones", "policy_zones").alias("in_zone"),
    )
