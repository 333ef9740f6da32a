"""Tests for batch job outputs, idempotency and failure recovery."""

import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from curbwatch import Catalogue, Mode, Outputs, Timing, detect_violations
from curbwatch.functions.clock import FIRST_MS, LAST_MS
from curbwatch.jobs import corrections
from curbwatch.jobs.detection import run_detection
from curbwatch.jobs.incremental import IncrementalDetector
from curbwatch.jobs.policy_store import PolicyStore, publish_policy_list
from curbwatch.operators.changes import diff_snapshots
from curbwatch.operators.restatement import RestatementScope, compute_day_spans
from curbwatch.queries.definitions import load_sql
from curbwatch.settings import DAY_MS, HOUR_MS, MINUTE_MS
from curbwatch.sources import filesystem
from curbwatch.sources.keyed_table import KeyedTable
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.support.rows import (
    make_catalogue,
    event,
    make_events_df,
    make_policies_df,
    make_policy,
    make_rule,
    make_speed_policy,
    table,
    make_time_policy,
    versions_table,
)

DAY_MINUTES = 24 * 60


def list_subdirs(path: Path) -> list[str]:
    return sorted(entry.name for entry in path.iterdir() if entry.is_dir())


def crash(*_):
    raise OSError("made-up crash")


def test_detection_partitions_output_reports_invalid_input_and_overwrites_on_rerun(
    spark, tmp_path
):
    events = make_events_df(
        spark, event(0, 70), event(6, 70), event(7, vehicle=None), event(8, ts_ms=None)
    )
    outputs = Outputs(str(tmp_path))
    (tmp_path / "keep.txt").write_text("not the job's")

    first_run = run_detection(
        events,
        make_policies_df(
            spark, make_speed_policy(), make_time_policy(), make_policy("bad")
        ),
        outputs,
    )
    assert list_subdirs(tmp_path / "violations") == [
        "policy_type=Speed",
        "policy_type=Time",
    ]
    assert collect_sorted_rows(first_run.ignored_policies) == [(3, "bad", "no_rules")]
    assert first_run.n_unusable_events == 2

    second_run = run_detection(
        events, make_policies_df(spark, make_speed_policy()), outputs
    )
    assert list_subdirs(tmp_path / "violations") == ["policy_type=Speed"]
    assert collect_sorted_rows(second_run.violations, "policy_id") == [("p",)]
    assert (tmp_path / "keep.txt").exists()


def test_noop_output_writes_nothing(spark, tmp_path):
    outputs = Outputs(str(tmp_path), "noop")
    run_detection(
        make_events_df(spark, event(0, 70)),
        make_policies_df(spark, make_speed_policy()),
        outputs,
    )
    assert not any(tmp_path.iterdir())


def test_publish_policy_list_writes_in_force_and_rejected_policies(spark, tmp_path):
    publish_policy_list(
        make_policies_df(
            spark, make_speed_policy(), make_speed_policy(), make_policy("p")
        ),
        Outputs(str(tmp_path)),
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/in_force"), "entry_no"
    ) == [(2,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejected"), "entry_no", "reason"
    ) == [(3, "no_rules")]


def test_keyed_table_applies_merges_and_ignores_uncommitted_write(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "k INT, v STRING", ["k"])
    assert keyed_table.read().isEmpty()
    for state in ({1: "a", 2: "b"}, {1: None, 3: "c"}, {1: None, 2: "again"}):
        snapshot = table(
            spark, [{"k": k, "v": v} for k, v in state.items()], keyed_table.schema
        )
        keyed_table.merge(diff_snapshots(keyed_table.read(), snapshot, ["k"]), "step")
        assert dict(collect_sorted_rows(keyed_table.read())) == state

    keyed_table.replace(snapshot.limit(0), "cut short")
    (tmp_path / "notes" / ".3.json.crc").unlink()
    (tmp_path / "notes" / "3.json").write_text('{"lab')
    keyed_table.compact()
    assert dict(collect_sorted_rows(keyed_table.read())) == state
    assert keyed_table.labels() == ["step", "step", "step", "compaction"]


def test_policy_store_resumes_and_replaying_old_load_is_idempotent(spark, tmp_path):
    latest = make_policy("p", make_rule(rule_id="z"), make_rule(rule_id="a"))
    versions = versions_table(
        spark,
        (0, make_speed_policy()),
        (1, make_policy("q")),
        (2, latest),
        (3, make_policy("p")),
    )
    for load_id, condition in [
        ("old", "version_no <= 2"),
        ("new", "version_no > 2"),
        ("replayed", "version_no <= 2"),
    ]:
        PolicyStore(spark, str(tmp_path)).upsert(load_id, versions.filter(condition))

    store = PolicyStore(spark, str(tmp_path))
    assert collect_sorted_rows(
        store.policies().select("version_no", "rules.rule_id")
    ) == [(3, ["z", "a"])]
    assert collect_sorted_rows(store.rejected(), "version_no", "reason") == [
        (2, "no_rules"),
        (4, "no_rules"),
    ]
    with pytest.raises(ValueError, match="load id"):
        store.upsert("../elsewhere", versions)


def test_late_event_withdraws_stored_violation_after_crash_and_retry(
    spark, tmp_path, monkeypatch
):
    catalogue = make_catalogue(spark, make_time_policy())
    dwell_events = [
        event(minute, vehicle=vehicle)
        for vehicle in ("v", "other")
        for minute in (DAY_MINUTES - 3, DAY_MINUTES + 3)
    ]
    late_events = make_events_df(spark, event(DAY_MINUTES - 2, zones=[], arrival_no=9))
    IncrementalDetector(spark, str(tmp_path), catalogue).apply(
        "01", make_events_df(spark, *dwell_events)
    )

    detector = IncrementalDetector(spark, str(tmp_path), catalogue)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="crash"):
        patched.setattr(filesystem, "write_note", crash)
        detector.apply("02", late_events)
    assert detector.applied_loads() == ["01"]
    assert collect_sorted_rows(detector.violations(), "vehicle_id") == [
        ("other",),
        ("v",),
    ]

    detector.apply("02", late_events)
    detector.apply("02", late_events)
    assert detector.applied_loads() == ["01", "02"]
    assert collect_sorted_rows(detector.violations(), "vehicle_id") == [("other",)]
    written_changes = spark.read.parquet(f"{detector.table.folder}/rows/write_no=1")
    assert collect_sorted_rows(written_changes, "vehicle_id", "change_type") == [
        ("v", "withdrawn")
    ]


def test_out_of_order_and_empty_loads_match_full_detection(
    spark, tmp_path, awkward_tables
):
    detector = IncrementalDetector(
        spark, str(tmp_path), Catalogue.of(awkward_tables.policies)
    )
    for load_no, condition in enumerate(
        ["arrival_no % 40 != 0", "false", "arrival_no % 40 = 0"]
    ):
        detector.apply(str(load_no), awkward_tables.events.filter(condition))
    assert_matches_sql(
        detector.violations(), awkward_tables.folder, load_sql("detect_violations")
    )


def test_continuous_sessions_resume_across_day_boundaries(spark, tmp_path):
    catalogue = make_catalogue(spark, make_speed_policy(), make_time_policy())
    timing = Timing(gap_ms=7 * HOUR_MS)

    def make_driving_events(start_hour, end_hour):
        return [
            event(60 * hour, 70 if hour % 24 > 15 or hour > 70 else 10)
            for hour in range(start_hour, end_hour, 3)
        ]

    # The visitor's exit initially falls within the session gap of midnight. A late event then moves it too early to affect the next day.
    visitor_events = [
        event(60 * 15, 70, vehicle="visitor"),
        event(60 * 21, zones=[], vehicle="visitor"),
    ]
    loads = [
        make_driving_events(0, 48) + visitor_events,
        make_driving_events(48, 96) + [event(60 * 16, zones=[], vehicle="visitor")],
        make_driving_events(96, 120) + [event(60 * 25, 70, vehicle="visitor")],
        make_driving_events(120, 144) + [event(60 * 95, zones=[])],
    ]
    detector = IncrementalDetector(spark, str(tmp_path), catalogue, timing)
    loaded_events = []
    for load_no, load in enumerate(loads):
        load = [
            row | {"arrival_no": len(loaded_events) + offset}
            for offset, row in enumerate(load)
        ]
        loaded_events += load
        detector.apply(str(load_no), make_events_df(spark, *load))
    assert_same_rows(
        detector.violations(),
        detect_violations(
            make_events_df(spark, *loaded_events), catalogue, timing=timing
        ),
    )


def assert_correct_after_each_load(
    spark, output_dir, catalogue, loads, timing=Timing()
):
    detector, loaded_events = (
        IncrementalDetector(spark, str(output_dir), catalogue, timing),
        [],
    )
    for load_no, load in enumerate(loads):
        load = [
            row | {"arrival_no": len(loaded_events) + offset}
            for offset, row in enumerate(load)
        ]
        loaded_events += load
        detector.apply(str(load_no), make_events_df(spark, *load))
        expected = detect_violations(
            make_events_df(spark, *loaded_events), catalogue, timing=timing
        )
        assert_same_rows(detector.violations(), expected)
    return detector


def test_late_exit_splits_three_day_session_and_keeps_both_parts(spark, tmp_path):
    parked_events = [
        event(minute) for minute in range(DAY_MINUTES - 60, 2 * DAY_MINUTES + 26, 5)
    ]
    loads = [
        parked_events,
        [event(DAY_MINUTES - 28, zones=[])],
        [event(2 * DAY_MINUTES + 31)],
    ]
    detector = assert_correct_after_each_load(
        spark, tmp_path, make_catalogue(spark, make_time_policy()), loads
    )
    assert (32 * MINUTE_MS,) in collect_sorted_rows(
        detector.violations(), "duration_ms"
    )


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("seed", range(2))
def test_long_sessions_with_random_late_exits_match_full_detection_after_each_load(
    spark, tmp_path, seed
):
    rng = random.Random(seed)

    def make_random_late_event(end_day):
        zones, speed, delay_days = (
            rng.choice(options) for options in (("z", ""), (0, 70), (0, 40))
        )
        row = event(
            rng.uniform(0, end_day * DAY_MINUTES), speed, zones, rng.choice("ab")
        )
        return row | {"received_at_ms": (end_day + delay_days) * DAY_MS}

    def make_dwell_events(start_day):
        return [
            event(start_day * DAY_MINUTES + 60 * hour, 70, vehicle=vehicle)
            for vehicle in "ab"
            for hour in range(0, 120, 4)
        ]

    loads = [
        make_dwell_events(day) + [make_random_late_event(day + 5) for _ in range(2)]
        for day in (0, 5, 10)
    ]
    loads.append([make_random_late_event(5) | {"received_at_ms": 60 * DAY_MS}])
    catalogue = make_catalogue(spark, make_speed_policy(), make_time_policy())
    assert_correct_after_each_load(
        spark, tmp_path, catalogue, loads, Timing(gap_ms=5 * HOUR_MS)
    )


def test_files_read_per_daily_load_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    read_parquet = DataFrameReader.parquet
    files_read = []

    def read_and_track_files(reader, *paths):
        files_read[-1].update((df := read_parquet(reader, *paths)).inputFiles())
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_track_files)
    detector = IncrementalDetector(
        spark,
        str(tmp_path),
        make_catalogue(spark, make_time_policy()),
        Timing(timeout_ms=HOUR_MS),
    )
    for day in range(1, 8):
        files_read.append(set())
        dwell_events = [
            event(day * DAY_MINUTES + minute, arrival_no=day * DAY_MINUTES + minute)
            for minute in (2, 600, 606, DAY_MINUTES - 4)
        ]
        detector.apply(str(day), make_events_df(spark, *dwell_events).coalesce(1))
    assert len(files_read[2]) == len(files_read[-1]) > 0
    assert detector.violations().count() == 7 + 6


def test_keyed_table_compacts_automatically(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "k INT, at_ms BIGINT", ["k"], "at_ms", max_merges=2
    )
    for k in range(3):
        keyed_table.merge(
            spark.sql(
                f"SELECT {k} AS k, {k * DAY_MS}L AS at_ms, 'added' AS change_type"
            ),
            "step",
        )
    assert keyed_table.labels() == ["step", "step", "step", "compaction"]
    assert collect_sorted_rows(
        keyed_table.read(moments=spark.sql(f"SELECT {2 * DAY_MS}L")), "k"
    ) == [(2,)]
    assert keyed_table.read().count() == 3


@pytest.mark.parametrize("mode", list(Mode))
def test_jobs_handle_boundary_timestamps(spark, tmp_path, mode):
    timestamps = [FIRST_MS, FIRST_MS + 1, 0, LAST_MS - 1, LAST_MS]
    rows = [event(0, 70, ts_ms=ts_ms) for ts_ms in timestamps]
    events = make_events_df(spark, *rows)
    catalogue = make_catalogue(spark, make_speed_policy())
    expected = [
        (FIRST_MS, FIRST_MS + 1 + 10 * MINUTE_MS),
        (0, 10 * MINUTE_MS),
        (LAST_MS - 1, LAST_MS),
    ]
    assert (
        collect_sorted_rows(
            detect_violations(events, catalogue, mode), "start_ms", "end_ms"
        )
        == expected
    )
    if mode == Mode.INTENDED:
        assert_correct_after_each_load(
            spark, tmp_path, catalogue, [rows[::2], rows[1::2]]
        )


@pytest.mark.parametrize(
    ("whole_stretches", "stale_days"), [(False, [13, 14]), (True, [12, 13, 14])]
)
def test_only_days_around_new_events_are_reprocessed(
    spark, whole_stretches, stale_days
):
    minutes = [
        10 * DAY_MINUTES,
        11 * DAY_MINUTES,
        13 * DAY_MINUTES - 1,
        13 * DAY_MINUTES + 1,
        14 * DAY_MINUTES,
        15 * DAY_MINUTES,
    ]
    events = make_events_df(
        spark, *map(event, minutes), event(13 * DAY_MINUTES, vehicle="other")
    )
    spans = compute_day_spans(
        events.selectExpr("*", "arrival_no = 4 AS is_new"), "is_new"
    )
    days = RestatementScope.of(spans, Timing(), whole_stretches).days.rows
    expected = [
        ("v", stale_days[0] - 1, False),
        *(("v", day, True) for day in stale_days),
    ]
    assert collect_sorted_rows(days, "vehicle_id", "day", "stale") == expected


def test_backfill_restates_table_and_is_idempotent(spark, tmp_path, awkward_tables):
    events = awkward_tables.events
    old_catalogue = Catalogue.of(awkward_tables.policies)
    new_catalogue = corrections.build_corrected_catalogue(
        awkward_tables.policies, awkward_tables.policy_versions
    )
    violation_table = corrections.open_violation_table(spark, str(tmp_path))
    violation_table.replace(detect_violations(events, old_catalogue), "detection")

    changes = corrections.backfill_violations(
        violation_table, events, old_catalogue, new_catalogue
    )
    assert_matches_sql(changes, awkward_tables.folder, load_sql("backfill_violations"))
    assert corrections.backfill_violations(
        violation_table, events, old_catalogue, new_catalogue
    ).isEmpty()
    assert_matches_sql(
        violation_table.read(), awkward_tables.folder, load_sql("backfilled_violations")
    )


def test_late_event_reconciliation_corrects_table_and_is_idempotent(
    spark, tmp_path, awkward_tables
):
    events = awkward_tables.events
    catalogue = Catalogue.of(awkward_tables.policies)
    violation_table = corrections.open_violation_table(spark, str(tmp_path))
    violation_table.replace(
        detect_violations(
            events.filter("abs(ts_ms - received_at_ms) <= 600000"), catalogue
        ),
        "publication",
    )

    changes = corrections.reconcile_late_events(violation_table, events, catalogue)
    assert_matches_sql(
        changes, awkward_tables.folder, load_sql("reconcile_late_events")
    )
    assert corrections.reconcile_late_events(
        violation_table, events, catalogue
    ).isEmpty()
    assert_matches_sql(
        violation_table.read(), awkward_tables.folder, load_sql("reconciled_violations")
    )
