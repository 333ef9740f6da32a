"""Batch queries for sessions, panes, and violation detection and correction on historical data."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbwatch.functions.clock import utc_date
from curbwatch.functions.readings import is_clock_ahead, is_late
from curbwatch.jobs import corrections
from curbwatch.jobs.detection import run_detection, run_detection_as_of
from curbwatch.jobs.incremental import IncrementalDetector
from curbwatch.operators import sessions, violations
from curbwatch.operators.applicability import ALL_CHECKS
from curbwatch.plans.lineage import create_scratch_dir
from curbwatch.queries.inputs import compute_all_updates, load_events_and_catalogue
from curbwatch.settings import DEFAULT_TIMING
from curbwatch.sources.sinks import Outputs
from curbwatch.sources.tables import Tables

LOAD_DATES = (date(2025, 4, 4), date(2025, 4, 5), date(2025, 4, 6))


def match_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize matches and exits per vehicle and policy."""
    return sessions.match_sessions(compute_all_updates(spark, folder))


def speed_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Split speed sessions into panes ending at each compliant reading or exit, with their earliest readings."""
    return sessions.speed_panes(compute_all_updates(spark, folder))


def dwell_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Return visits under time policies, comparing each dwell time with the allowed duration."""
    return sessions.dwell_panes(compute_all_updates(spark, folder))


def short_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return visits that ended at or before a time policy's minimum dwell time."""
    return sessions.short_stays(compute_all_updates(spark, folder))


def _detect(spark: SparkSession, folder: str, **options) -> DataFrame:
    tables = Tables(spark, folder)
    outputs = Outputs(create_scratch_dir(spark, "detection"))
    return run_detection(tables.events, tables.policies, outputs, **options).violations


def detect_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Detect which vehicles violated a zone's speed or dwell time limit, and when."""
    return _detect(spark, folder)


def detect_violations_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Return every speed and time window that fires, whether or not it is a violation."""
    return _detect(spark, folder, mode=violations.Mode.LITERAL)


def detect_violations_enforced(spark: SparkSession, folder: str) -> DataFrame:
    """Detect violations with vehicle types, effective periods, supersession and speed units all enforced."""
    return _detect(spark, folder, enforce=ALL_CHECKS)


def detect_violations_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Detect violations using the policy versions in force at event time."""
    tables = Tables(spark, folder)
    outputs = Outputs(create_scratch_dir(spark, "detection"))
    return run_detection_as_of(
        tables.events, tables.policy_versions, outputs
    ).violations


def detect_violations_incremental(
    spark: SparkSession, folder: str, load_dates: Sequence[date] = LOAD_DATES
) -> DataFrame:
    """Process the feed in incremental batches split at ``load_dates`` (UTC) and return the stored violations."""
    events, catalogue = load_events_and_catalogue(spark, folder)
    detector = IncrementalDetector(
        spark, create_scratch_dir(spark, "incremental"), catalogue
    )
    start_filters = [
        utc_date("received_at_ms") >= load_date for load_date in load_dates
    ]
    for batch_id, (start_filter, next_start_filter) in enumerate(
        pairwise([lit(True), *start_filters, lit(False)])
    ):
        detector.apply(str(batch_id), events.filter(start_filter & ~next_start_filter))
    return detector.violations()


def backfill_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all history with the final policy versions and return the changes to the stored violations."""
    tables = Tables(spark, folder)
    events, catalogue = load_events_and_catalogue(spark, folder)
    table = corrections.open_violation_table(
        spark, create_scratch_dir(spark, "backfill")
    )
    table.replace(violations.detect_violations(events, catalogue), "detection")
    corrected_catalogue = corrections.build_corrected_catalogue(
        tables.policies, tables.policy_versions
    )
    return corrections.backfill_violations(
        table, events, catalogue, corrected_catalogue
    )


def reconcile_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile violations published from on-time events with late-arriving events, and return the changes."""
    events, catalogue = load_events_and_catalogue(spark, folder)
    table = corrections.open_violation_table(
        spark, create_scratch_dir(spark, "reconciliation")
    )
    on_time_events = events.filter(
        ~is_late(DEFAULT_TIMING) & ~is_clock_ahead(DEFAULT_TIMING)
    )
    table.replace(
        violations.detect_violations(on_time_events, catalogue), "publication"
    )
    return corrections.reconcile_late_events(table, events, catalogue)
