"""Tests that task size stays bounded as input grows, for any shuffle partition count, without changing results."""

from collections.abc import Iterator

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from curbwatch import Catalogue, PolicyTimeline
from curbwatch.analytics.zones import zone_peak_occupancy
from curbwatch.operators import arrival, panes
from curbwatch.operators.restatement import (
    DAY_TAILS_SCHEMA,
    RestatementScope,
    compute_day_spans,
)
from curbwatch.plans.lineage import materialize
from curbwatch.plans.ranking import last_per_key
from curbwatch.plans.slices import SlicedFrame
from curbwatch.queries import estimates, matches, reports, streams, violations
from curbwatch.settings import (
    COPY_BUDGET_BYTES,
    DAY_MS,
    DEFAULT_TIMING,
    MIN_HOT_KEY_ROWS,
    ROWS_PER_TASK,
)
from curbwatch.streaming.dashboard import PolicyCountStream
from curbwatch.streaming.job import BatchResult
from curbwatch.streaming.violations import SESSION_KEY
from tests.support.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def small_tasks(spark) -> Iterator[None]:
    spark.conf.set(ROWS_PER_TASK.key, "100")
    spark.conf.set(MIN_HOT_KEY_ROWS.key, "200")
    yield
    spark.conf.unset(MIN_HOT_KEY_ROWS.key)
    spark.conf.unset(ROWS_PER_TASK.key)


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("n_rows", [20_000, 100_000])
def test_max_partition_size_does_not_grow_with_input(spark, n_rows):
    spark.conf.set(ROWS_PER_TASK.key, "2000")
    skewed_df = spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, -1, id div 50) AS vehicle", "id"
    )
    lagged_df = SlicedFrame.of(skewed_df, ["vehicle"], ["id"]).with_previous("id").rows
    sizes = collect_sorted_rows(
        lagged_df.groupBy(spark_partition_id()).agg(count("prev_id").alias("size")),
        "size",
    )
    assert sum(size for (size,) in sizes) == n_rows - n_rows // 50 - 1 and max(
        sizes
    ) < (4000,)


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "query",
    [
        violations.detect_violations_as_of,
        violations.speed_panes,
        matches.match_updates_as_of,
        violations.match_sessions,
        reports.speeding_severity,
        reports.limit_what_if,
        reports.zone_peak_occupancy,
        reports.zone_visits,
        streams.stream_violations_live_policies,
        matches.match_updates,
        reports.compare_detection_modes,
        violations.detect_violations_literal,
        violations.detect_violations_incremental,
        reports.violation_evidence,
        reports.gap_sensitivity,
        violations.reconcile_late_events,
        estimates.approx_weekly_offenders,
    ],
)
def test_history_sort_partitions_scale_with_row_count(
    spark, awkward_tables, monkeypatch, query
):
    partition_counts = []
    original_with_previous = SlicedFrame.with_previous

    def spy_with_previous(self, *columns, **kwargs):
        lagged = original_with_previous(self, *columns, **kwargs)
        partition_counts.append(lagged.rows.rdd.getNumPartitions())
        return lagged

    with monkeypatch.context() as patch:
        patch.setattr(SlicedFrame, "with_previous", spy_with_previous)
        actual_rows = collect_sorted_rows(query(spark, awkward_tables.folder))
    assert max(partition_counts) >= 3
    spark.conf.unset(ROWS_PER_TASK.key)
    assert_same_rows(actual_rows, query(spark, awkward_tables.folder))


@pytest.mark.usefixtures("small_tasks")
def test_arrival_updates_are_materialized_only_for_sliced_vehicles(
    spark, awkward_tables, monkeypatch
):
    events = materialize(
        arrival.with_event_clock(awkward_tables.events, DEFAULT_TIMING)
    )
    updates = arrival.updates_on_arrival(
        events, PolicyTimeline.of(awkward_tables.policy_versions), DEFAULT_TIMING
    )
    is_early = col("arrival_no") < events.selectExpr("median(arrival_no)").first()[0]
    unsliced_df = materialize(updates.rows.drop("slice_no"))
    early, late = (
        SlicedFrame(unsliced_df.filter(condition), updates.keys, updates.order)
        for condition in (is_early, ~is_early)
    )
    early_panes = arrival.build_panes_on_arrival(early, None, DEFAULT_TIMING)
    last_panes = materialize(
        last_per_key(early_panes, SESSION_KEY, ["first_arrival_no"])
    )

    materialized_dfs = []
    monkeypatch.setattr(
        arrival,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    actual_df = arrival.build_panes_on_arrival(
        updates.holding(updates.rows.filter(~is_early)), last_panes, DEFAULT_TIMING
    )
    assert_same_rows(
        actual_df, arrival.build_panes_on_arrival(late, last_panes, DEFAULT_TIMING)
    )
    assert {
        row for df in materialized_dfs for row in collect_sorted_rows(df, "vehicle_id")
    } == {("chatty",)}


def test_cached_batch_is_smaller_than_raw_zone_data(
    spark, awkward_tables, tmp_path, monkeypatch
):
    def get_cached_bytes() -> dict[int, int]:
        return {
            rdd.id(): rdd.memSize() + rdd.diskSize()
            for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    cached_before = get_cached_bytes()
    cached_during = {}
    job = PolicyCountStream(
        spark, str(tmp_path), catalogue=Catalogue.of(awkward_tables.policies)
    )
    monkeypatch.setattr(
        job,
        "process",
        lambda batch, state: cached_during.update(get_cached_bytes()) or BatchResult(),
    )
    n_events = 20_000
    zones_expr = "transform(sequence(1, 5), zone -> md5(string(id % 9 + zone)))"
    job.apply(spark.range(n_events).selectExpr("id", f"{zones_expr} AS zones"), 0)
    assert (
        0
        < sum(
            size
            for rdd_id, size in cached_during.items()
            if rdd_id not in cached_before
        )
        < n_events * 5 * 32 / 2
    )


@pytest.mark.usefixtures("small_tasks")
def test_evidence_join_partitions_scale_with_event_count(spark, awkward_tables):
    evidence = reports.violation_evidence(spark, awkward_tables.folder)
    assert evidence.rdd.getNumPartitions() >= 3


def test_session_count_avoids_distinct_shuffle(spark, awkward_tables, capsys):
    reports.gap_sensitivity(spark, awkward_tables.folder).explain()
    assert "distinct start_ms" not in capsys.readouterr().out


def build_full_scope(events) -> RestatementScope:
    return RestatementScope.of(
        compute_day_spans(events).withColumn("is_new", lit(True)), DEFAULT_TIMING
    )


def test_load_links_only_panes_starting_just_after_midnight(
    spark, awkward_tables, monkeypatch
):
    start_times = []
    original_link_edges = panes._link_edges

    def spy_link_edges(edges, *args):
        start_times.extend(collect_sorted_rows(edges, "first_ts_ms"))
        return original_link_edges(edges, *args)

    monkeypatch.setattr(panes, "_link_edges", spy_link_edges)
    scope = build_full_scope(awkward_tables.events)
    open_panes = scope.open_panes(
        spark.createDataFrame([], f"{DAY_TAILS_SCHEMA}, generation INT")
    )
    assert not scope.resume(
        awkward_tables.events, Catalogue.of(awkward_tables.policies), open_panes
    ).isEmpty()
    assert all(start_ms % DAY_MS < DEFAULT_TIMING.gap_ms for (start_ms,) in start_times)


@pytest.mark.usefixtures("no_broadcast")
def test_large_scope_filter_evaluates_input_once(spark, awkward_tables):
    scope = build_full_scope(awkward_tables.events)
    n_computed = spark.sparkContext.accumulator(0)
    spans = materialize(compute_day_spans(awkward_tables.events))
    instrumented_df = spark.createDataFrame(
        spans.rdd.map(lambda row: n_computed.add(1) or row), spans.schema
    )
    spark.conf.set(COPY_BUDGET_BYTES.key, "0")
    try:
        assert_same_rows(scope.within(instrumented_df, "last_ms"), spans)
    finally:
        spark.conf.unset(COPY_BUDGET_BYTES.key)
    assert n_computed.value == spans.count()


@pytest.mark.usefixtures("small_tasks", "no_broadcast")
@pytest.mark.parametrize("n_rows", [20_000, 100_000])
def test_large_scope_join_partition_size_does_not_grow_with_input(spark, n_rows):
    spark.conf.set(ROWS_PER_TASK.key, "2000")
    events = spark.range(n_rows).selectExpr(
        "string(if(id % 10 = 0, -1, id div 50)) AS vehicle_id", "id + 1 AS ts_ms"
    )
    joined_df = materialize(build_full_scope(events).within(events, "ts_ms"))
    sizes = collect_sorted_rows(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(size for (size,) in sizes) == n_rows and max(sizes) < (5000,)


@pytest.mark.usefixtures("small_tasks")
def test_peak_occupancy_partitions_stay_small_with_tied_timestamps(spark, monkeypatch):
    spark.conf.set(ROWS_PER_TASK.key, "2000")
    sizes, original_spread = [], SlicedFrame.spread

    def spy_spread(self, df, *partition_cols):
        repartitioned_df = original_spread(self, df, *partition_cols)
        sizes.extend(
            size
            for (size,) in collect_sorted_rows(
                repartitioned_df.groupBy(spark_partition_id()).count(), "count"
            )
        )
        return repartitioned_df

    monkeypatch.setattr(SlicedFrame, "spread", spy_spread)
    visit_starts = spark.range(30_001).selectExpr(
        "'plaza' AS zone_id", "10 * (1 + (id + 1) % 3) AS first_ts_ms"
    )
    peaks = zone_peak_occupancy(
        visit_starts.selectExpr(
            "*", "first_ts_ms + 10 AS last_ts_ms", "10L AS duration_ms"
        )
    )
    assert collect_sorted_rows(peaks, "peak_vehicles", "peak_at_ms", "vehicle_ms") == [
        (10_001, 20, 300_010)
    ]
    assert sum(sizes) == 60_002 and max(sizes) < 5000
