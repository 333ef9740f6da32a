"""Jobs that retroactively correct stored violations and record the resulting inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch import schemas
from curbwatch.functions.readings import is_clock_ahead, is_late
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.changes import diff_snapshots
from curbwatch.operators.policies import current_policies, policies_in_force
from curbwatch.operators.restatement import RestatementScope, compute_day_spans
from curbwatch.operators.violations import detect_violations, extract_violations
from curbwatch.plans.lookup import Lookup
from curbwatch.settings import DEFAULT_TIMING, Timing
from curbwatch.sources.keyed_table import KeyedTable

_POLICY_COMPARISON_COLUMNS = (
    "policy_id",
    "policy_type",
    "policy_zones",
    "rule_units",
    "rule_minimum",
    "rule_maximum",
)


def open_violation_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the violation table under ``folder``. A new table is empty."""
    return KeyedTable(
        spark,
        f"{folder}/violation_table",
        schemas.VIOLATIONS_SCHEMA,
        schemas.VIOLATION_KEY,
        "first_ts_ms",
    )


def build_corrected_catalogue(policies: DataFrame, versions: DataFrame) -> Catalogue:
    """Build a catalogue by upserting a feed's latest valid policy versions into a policy list."""
    corrections = current_policies(versions).drop("version_no", "received_at_ms")
    unchanged_policies = (
        policies_in_force(policies)
        .drop("entry_no")
        .join(corrections, "policy_id", "left_anti")
    )
    return Catalogue.of_admitted(unchanged_policies.unionByName(corrections))


def backfill_violations(
    table: KeyedTable,
    events: DataFrame,
    old_catalogue: Catalogue,
    new_catalogue: Catalogue,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Backfill a table built with ``old_catalogue`` by applying ``new_catalogue`` retroactively.

    Only policies whose zones, type or effective bounds differ are re-evaluated. Returns the stored change log,
    which is empty on a rerun.
    """
    policy_diff = diff_snapshots(
        old_catalogue.policies.select(*_POLICY_COMPARISON_COLUMNS),
        new_catalogue.policies,
        ["policy_id"],
    )
    changed_ids = Lookup.of(policy_diff.select("policy_id"))

    def filter_to_changed_policies(df: DataFrame) -> DataFrame:
        return changed_ids.join_to(df, "policy_id", how="left_semi")

    restated = detect_violations(
        events, new_catalogue.reshape(filter_to_changed_policies), timing=timing
    )
    return table.merge(
        diff_snapshots(table.read(filter_to_changed_policies), restated, table.key),
        "backfill",
    )


def reconcile_late_events(
    table: KeyedTable,
    events: DataFrame,
    catalogue: Catalogue,
    timing: Timing = DEFAULT_TIMING,
    excluded_events: DataFrame | None = None,
) -> DataFrame:
    """Reconcile a streaming job's published violations with the events it excluded.

    ``events`` is the full feed, and ``excluded_events`` defaults to its late events. Events from clocks that run ahead
    remain excluded. Only the days around the other excluded events are recomputed. Returns the stored change log,
    which is empty on a rerun.
    """
    valid_events = events.filter(~is_clock_ahead(timing))
    missed_events = (
        valid_events.filter(is_late(timing))
        if excluded_events is None
        else excluded_events.filter(~is_clock_ahead(timing))
    )
    spans = (
        compute_day_spans(valid_events)
        .selectExpr("*", "false AS is_new")
        .union(compute_day_spans(missed_events).selectExpr("*", "true"))
    )
    scope = RestatementScope.of(spans, timing, whole_stretches=True)
    feed = scope.feed(valid_events, catalogue)
    restated = feed.spread(extract_violations(feed, timing=timing), *table.key)
    return merge_restated(table, scope, restated, "reconciliation")


def merge_restated(
    table: KeyedTable,
    scope: RestatementScope,
    restated: DataFrame,
    label: str,
    open_panes: DataFrame | None = None,
) -> DataFrame:
    """Replace the stored violations ending on the scope's stale days with ``restated`` and return the changes.

    Affected violations either started on an in-scope day or are in ``open_panes``. A violation's end time can change,
    so the table is filtered only by vehicle and start time until each violation's current version is resolved.
    """
    start_times = scope.days.rows.select("last_ms")
    if open_panes is not None:
        start_times = start_times.union(open_panes.select("first_ts_ms"))
    stored_violations = scope.within(table.read(scope.of_vehicles, start_times))
    return table.merge(
        scope.on_stale_days(diff_snapshots(stored_violations, restated, table.key)),
        label,
    )
