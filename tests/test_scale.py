"""Tests for skew handling and scalability utilities, and the query plans they produce."""

import re
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, spark_partition_id

from curbwatch import (
    Catalogue,
    PolicyTimeline,
    detect_violations,
    detect_violations_as_of,
    match_policies,
)
from curbwatch.operators.graphs import connected_components, shortest_paths
from curbwatch.plans.lineage import CHECKPOINT_DIR, create_scratch_dir, get_shared_dir
from curbwatch.plans.lookup import Lookup
from curbwatch.plans.search import with_rank
from curbwatch.plans.slices import SlicedFrame, MergeableAggregate
from curbwatch.sources.filesystem import create_temp_dir
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import table

# Each example runs Spark jobs, so failures are reported without shrinking.
few_examples = settings(
    max_examples=5,
    phases=[Phase.generate],
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("keys", [["key"], []])
@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from("aaab"), st.none() | st.integers(-9, 9)),
        min_size=12,
        max_size=60,
    )
)
def test_sliced_windows_match_native_windows(spark, keys, values):
    df = table(
        spark,
        [{"key": key, "x": x} for key, x in values],
        "place INT, key STRING, x INT",
    )
    window = Window.partitionBy(*keys).orderBy("place")
    expected = df.select(
        "place",
        lag("x").over(window).alias("prev_x"),
        F.sum("x").over(window).alias("total"),
        F.max("x")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("peak"),
        lead("x").over(window).alias("next_x"),
    )
    sliced = SlicedFrame.of(df, keys, ["place"])
    assert sliced.is_split
    actual = (
        sliced.with_running(total=MergeableAggregate("sum", col("x")))
        .with_running(exclusive=True, peak=MergeableAggregate("max", col("x")))
        .with_previous("x")
        .with_next("x")
    )
    assert_same_rows(actual.rows.select(expected.columns), expected)


def test_skewed_vehicle_is_sliced_evenly_with_identical_timestamps(spark):
    n_rows = 600_000
    df = spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS vehicle", "0 AS ts", "id"
    )
    sliced = SlicedFrame.of(df, ["vehicle"], ["ts", "id"])
    slice_counts = sliced.rows.groupBy(*sliced.partition).count().collect()
    assert sum(row["count"] for row in slice_counts) == n_rows
    assert max(row["count"] for row in slice_counts) < n_rows / 25
    assert {row.vehicle for row in slice_counts if row.slice_no > 0} == {-1}


@pytest.mark.parametrize(
    ("inclusive", "ranks"), [(False, [0, 0, 1, 1, 3, 4]), (True, [0, 1, 1, 3, 4, 4])]
)
def test_binary_search_counts_smaller_elements(spark, inclusive, ranks):
    ranked = with_rank(spark.range(6), "rank", "array(1, 3, 3, 4)", "id", 4, inclusive)
    assert collect_sorted_rows(ranked) == list(enumerate(ranks))


def test_filter_on_deep_binary_search_keeps_plan_small(spark, capsys):
    ranked = with_rank(
        spark.range(9).selectExpr("id", "sequence(0, id) AS sorted"),
        "rank",
        "sorted",
        "id",
        100_000,
    )
    assert len(get_query_plan(ranked.filter("rank > 7"), capsys)) < 10_000
    assert collect_sorted_rows(ranked.filter("rank > 7"), "id") == [(8,)]


def test_matching_uses_broadcast_join_without_shuffle(awkward_tables, capsys):
    plan = get_query_plan(
        match_policies(awkward_tables.events, Catalogue.of(awkward_tables.policies)),
        capsys,
    )
    assert "BroadcastHashJoin" in plan
    assert not re.search("Exchange hashpartitioning|NestedLoop|Cartesian|Python", plan)


def test_detection_shuffles_events_once_with_predicate_pushdown_and_column_pruning(
    awkward_tables, capsys
):
    events = awkward_tables.events
    for violations in (
        detect_violations(events, Catalogue.of(awkward_tables.policies)),
        detect_violations_as_of(
            events, PolicyTimeline.of(awkward_tables.policy_versions)
        ),
    ):
        plan = get_query_plan(violations, capsys)
        assert (
            plan.count("Exchange hashpartitioning(vehicle_id")
            == plan.count("FileScan")
            == 1
        )
        assert "PushedFilters: [IsNotNull(vehicle_id), IsNotNull(ts_ms)]" in plan
        assert not re.search(
            "event_id|vehicle_type#|NestedLoop|Cartesian|Python|SinglePartition", plan
        )


@pytest.mark.usefixtures("no_broadcast")
def test_catalogue_over_broadcast_threshold_uses_salted_zone_join(
    awkward_tables, capsys
):
    plan = get_query_plan(
        match_policies(awkward_tables.events, Catalogue.of(awkward_tables.policies)),
        capsys,
    )
    assert re.search(r"hashpartitioning\(shared_zone#\d+, salt#", plan)
    assert "Broadcast" not in plan


def test_hot_key_is_distributed_evenly_with_large_lookup_table(spark):
    n_rows = 90_000
    facts = spark.range(n_rows).selectExpr("if(id % 3 = 0, 0, id % 1000) AS key", "id")
    large_lookup = Lookup(
        spark.range(999).selectExpr("id AS key", "-id AS value"), size_bytes=2**50
    )
    joined = large_lookup.join_to(facts, "key", how="left")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_sizes = [
            size
            for (size,) in collect_sorted_rows(
                joined.groupBy(spark_partition_id()).count(), "count"
            )
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < n_rows / 5
    assert joined.filter("NOT value <=> if(key < 999, -key, null)").isEmpty()


def test_scratch_dir_is_created_under_shared_dir(spark):
    assert create_scratch_dir(spark, "test").startswith(get_shared_dir(spark))


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_create_temp_dir_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        create_temp_dir(spark, str(tmp_path))


def test_connected_components_on_permuted_chain_star_and_self_loop(spark):
    chain = [37 * step % 101 for step in range(101)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        (205, 201),
        (205, 202),
        (202, 205),
        (300, 300),
    ]
    actual = connected_components(
        table(spark, [{"a": a, "b": b} for a, b in edges], "a INT, b INT")
    )
    assert_same_rows(
        actual, [(node, 0) for node in chain] + [(201, 201), (202, 201), (205, 201)]
    )


def test_shortest_paths_on_directed_cycle(spark):
    n_nodes = 11
    edges = table(
        spark,
        [{"source": n, "target": (n + 1) % n_nodes} for n in range(n_nodes)],
        "source INT, target INT",
    )
    expected = [
        (node, (node + hops) % n_nodes, hops)
        for node in range(n_nodes)
        for hops in range(1, n_nodes + 1)
    ]
    assert_same_rows(shortest_paths(edges), expected)
