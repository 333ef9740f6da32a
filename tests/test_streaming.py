"""Tests for streaming jobs: parity with reference results across restarts and crashes, and output timing."""

import json
import math
from functools import partial

import pytest
from pyspark.sql.functions import col, expr

from curbwatch import Catalogue, Mode, Tables, Timing, schemas
from curbwatch.functions.sets import join_distinct_ids
from curbwatch.operators.violations import detect_violations
from curbwatch.queries import streams
from curbwatch.queries.definitions import load_sql
from curbwatch.settings import MINUTE_MS
from curbwatch.sources import filesystem
from curbwatch.sources.feeds import Inbox, build_delivery_filters
from curbwatch.streaming.dashboard import PolicyCountStream, VehicleStateStream
from curbwatch.streaming.ingest import IngestStream
from curbwatch.streaming.no_wait import NoWaitViolationStream
from curbwatch.streaming.notices import (
    JsonNoticeStream,
    MatchNoticeStream,
    TimeoutStream,
)
from curbwatch.streaming.replay import replay
from curbwatch.streaming.violations import (
    LivePolicyViolationStream,
    MatchUpdateStream,
    OverstayAlertStream,
    ViolationStream,
)
from tests.support import awkward, brute_force
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_sorted_rows,
)
from tests.support.rows import (
    make_catalogue,
    event,
    make_events_df,
    make_speed_policy,
    table,
    make_time_policy,
    versions_table,
)

pytestmark = pytest.mark.usefixtures("large_state")

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def run_with_mishaps(spark, tmp_path, monkeypatch):
    """Run a job, restarting it for each delivery. The second batch crashes after writing its files and is retried."""

    def crash(*_):
        raise OSError("made-up crash")

    def run(job_factory, deliveries, on_delivery=lambda delivery_no: None):
        inbox = Inbox(spark, f"{tmp_path}/inbox", deliveries[0].schema.toDDL())
        make_job = partial(job_factory, spark, f"{tmp_path}/job")
        for delivery_no, delivery_df in enumerate(deliveries):
            inbox.deliver(delivery_df, delivery_no)
            on_delivery(delivery_no)
            if delivery_no == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="made-up crash"
                ):
                    patch.setattr(filesystem, "write_note", crash)
                    make_job().catch_up(inbox.stream())
            make_job().catch_up(inbox.stream())
        make_job().finish()
        return make_job()

    return run


@pytest.fixture
def run_with_live_policies(spark, tmp_path, awkward_tables, run_with_mishaps):
    def run(job_cls):
        delivery_filters = build_delivery_filters(awkward_tables.events, 3)
        inbox = Inbox(spark, f"{tmp_path}/policies", schemas.POLICY_VERSIONS_SCHEMA)
        return run_with_mishaps(
            partial(job_cls, policy_feed=inbox.contents),
            [awkward_tables.events.filter(condition) for condition in delivery_filters],
            lambda delivery_no: inbox.deliver(
                awkward_tables.policy_versions.filter(delivery_filters[delivery_no]),
                delivery_no,
            ),
        )

    return run


def assert_matches_reference_sql(actual_df, tables, query_name):
    sql = load_sql(query_name)
    assert_matches_sql(
        actual_df.select(connect(tables.folder).sql(sql).columns), tables.folder, sql
    )


@pytest.mark.parametrize(
    ("kind", "output", "name"),
    [
        (MatchUpdateStream, "updates", "stream_match_updates"),
        (ViolationStream, "violations", "streamed_violations"),
        (OverstayAlertStream, "alerts", "stream_overstay_alerts"),
        (TimeoutStream, "notices", "stream_vehicle_timeouts"),
        (PolicyCountStream, "counts", "stream_policy_counts"),
    ],
)
@pytest.mark.usefixtures("tiny_slices")
def test_writes_rows_exactly_once(awkward_tables, run_with_mishaps, kind, output, name):
    events = awkward_tables.events
    deliveries = [
        events.filter(condition) for condition in build_delivery_filters(events, 3)
    ]
    job = run_with_mishaps(
        partial(kind, catalogue=Catalogue.of(awkward_tables.policies)), deliveries
    )
    assert_matches_reference_sql(job.read(output), awkward_tables, name)
    rejected_df = events.filter(
        "vehicle_id IS NULL OR ts_ms IS NULL OR abs(ts_ms - received_at_ms) > 600000"
    )
    assert collect_sorted_rows(
        job.read("set_aside"), "arrival_no"
    ) == collect_sorted_rows(rejected_df, "arrival_no")


def test_sessions_of_unsliced_vehicles_persist_across_batches(
    spark, tmp_path, awkward_tables
):
    job = ViolationStream(
        spark,
        str(tmp_path),
        catalogue=Catalogue.of(awkward_tables.policies),
        mode=Mode.LITERAL,
    )
    replay(job, awkward_tables.events, n_deliveries=5)
    on_time_df = awkward_tables.events.filter("abs(ts_ms - received_at_ms) <= 600000")
    assert_same_rows(
        job.read("violations").drop("closed_by"),
        detect_violations(on_time_df, job.catalogue, Mode.LITERAL),
    )


@pytest.mark.parametrize(
    ("kind", "output", "name"),
    [
        (LivePolicyViolationStream, "violations", "stream_violations_live_policies"),
        (MatchNoticeStream, "notices", "stream_match_notices"),
    ],
)
def test_writes_rows_exactly_once_with_live_policies(
    awkward_tables, run_with_live_policies, kind, output, name
):
    job = run_with_live_policies(kind)
    assert_matches_reference_sql(job.read(output), awkward_tables, name)
    invalid_versions = {
        (version["version_no"],)
        for version in awkward.policy_versions()
        if not brute_force.is_valid(version)
    }
    assert collect_sorted_rows(job.read("ignored_policies"), "version_no") == sorted(
        invalid_versions
    )


def test_vehicle_state_survives_restarts(awkward_tables, run_with_mishaps):
    events = awkward_tables.events
    deliveries = [
        events.filter(condition) for condition in build_delivery_filters(events, 3)
    ]
    job = run_with_mishaps(
        partial(VehicleStateStream, catalogue=Catalogue.of(awkward_tables.policies)),
        deliveries,
    )
    assert_matches_reference_sql(
        job.vehicles().withColumn("policy_ids", join_distinct_ids("policy_ids")),
        awkward_tables,
        "stream_vehicle_state",
    )


def assert_matches_versions_at_arrival(actual_df, events, versions):
    expected = brute_force.windows_in_arrival_order(events, versions)
    assert_same_rows(
        actual_df,
        [[window[column] for column in actual_df.columns] for window in expected],
    )


@pytest.mark.usefixtures("tiny_slices")
def test_no_wait_stream_matches_brute_force_on_edge_cases(run_with_live_policies):
    actual_df = run_with_live_policies(NoWaitViolationStream).read("violations")
    assert_matches_versions_at_arrival(
        actual_df, awkward.events(), awkward.policy_versions()
    )


def test_no_wait_stream_matches_brute_force_on_sample_data(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    actual_df = streams.stream_violations_no_wait(spark, tables.folder)
    assert_matches_versions_at_arrival(
        actual_df,
        tables.events.toArrow().to_pylist(),
        tables.policy_versions.toArrow().to_pylist(),
    )


def test_each_message_is_stored_or_quarantined_once(spark, run_with_mishaps):
    # Synthetic messages; messages 2 and 3 are intentionally invalid.
    def make_message(message_id, event_id=None, text=None):
        text = text or json.dumps(
            {"id": event_id, "vehicleId": "V", "timestamp": message_id}
        )
        return {
            "message_id": message_id,
            "received_at_ms": message_id,
            "json_text": text,
        }

    truncated = make_message(2, text='{"id": "b"')
    incomplete = make_message(3, text='{"id": "b"}')
    deliveries = [
        [
            make_message(4, "A"),
            make_message(1, "a"),
            make_message(1, "a"),
            truncated,
            incomplete,
        ],
        [make_message(1, "a"), truncated, make_message(5, "b"), make_message(6, "a")],
        [
            make_message(7, "B"),
            make_message(4, "A"),
            make_message(8) | {"json_text": None},
        ],
    ]
    job = run_with_mishaps(
        IngestStream,
        [table(spark, rows, schemas.MESSAGES_SCHEMA) for rows in deliveries],
    )
    assert collect_sorted_rows(
        job.read("events"), "arrival_no", "event_id", "vehicle_id"
    ) == [(1, "a", "v"), (5, "b", "v")]
    statuses = {
        2: "malformed",
        3: "incomplete",
        4: "resend",
        6: "resend",
        7: "resend",
        8: "malformed",
    }
    assert collect_sorted_rows(job.read("quarantine"), "message_id", "status") == list(
        statuses.items()
    )
    assert (
        job.read("quarantine").filter("message_id = 2").first().json_text
        == truncated["json_text"]
    )


def feed(job, batch_id, *events):
    numbered_events = (
        row | {"arrival_no": 100 * batch_id + index} for index, row in enumerate(events)
    )
    job.apply(make_events_df(job.spark, *numbered_events), batch_id)


def make_heartbeat_row(minute):
    """Build an event with no vehicle ID, which is rejected and only advances the stream's clock."""
    return event(minute, vehicle=None)


def test_idle_episode_closes_after_gap_and_vehicle_state_is_evicted(spark, tmp_path):
    job = ViolationStream(
        spark, str(tmp_path), catalogue=make_catalogue(spark, make_speed_policy())
    )
    feed(job, 0, event(0, 70), event(1, 10), event(2, 70), make_heartbeat_row(22))
    assert collect_sorted_rows(job.read("violations"), "start_ms", "closed_by") == [
        (0, "compliant")
    ]

    feed(job, 1, make_heartbeat_row(22.001), event(3, 70))
    assert collect_sorted_rows(job.read("violations"), "start_ms", "closed_by") == [
        (0, "compliant"),
        (0, "gap"),
    ]
    assert ("overtaken",) in collect_sorted_rows(job.read("set_aside"), "reason")

    for batch_id in range(2, 8):
        feed(job, batch_id, make_heartbeat_row(2 * MINUTES_PER_DAY + 13))
    assert all(
        job.memory().versions(name).isEmpty()
        for name in ("tails", "held_events", "last_events")
    )
    assert job.read("violations").count() == 2


@pytest.mark.parametrize(
    "kind", [ViolationStream, VehicleStateStream, NoWaitViolationStream]
)
def test_small_batch_writes_state_only_for_its_own_vehicles(spark, tmp_path, kind):
    if kind is NoWaitViolationStream:
        job = kind(
            spark,
            str(tmp_path),
            policy_feed=partial(versions_table, spark, (0, make_time_policy())),
        )
    else:
        job = kind(
            spark,
            str(tmp_path),
            catalogue=make_catalogue(spark, make_time_policy()),
            timing=Timing(tolerance_ms=0),
        )
    fleet_df = make_events_df(spark, event(1)).withColumn(
        "arrival_no", expr("explode(sequence(1L, 100000L))")
    )
    fleet_df = fleet_df.withColumns(
        {"vehicle_id": expr("string(arrival_no)"), "arrival_no": -col("arrival_no")}
    )
    job.apply(fleet_df.union(make_events_df(spark, make_heartbeat_row(2))), 0)
    feed(
        job,
        1,
        *(
            event(3 + vehicle_no / 10, vehicle=str(vehicle_no))
            for vehicle_no in range(1, 11)
        ),
    )

    state = job.memory()
    state_dfs = [
        state.versions(table_dir.name)
        for table_dir in (tmp_path / "state").glob("[!nr.]*")
    ]
    assert max(df.count() for df in state_dfs) > 100_000
    written_ids = {
        vehicle_id
        for df in state_dfs
        for (vehicle_id,) in collect_sorted_rows(
            df.filter("written_in = 1"), "vehicle_id"
        )
    }
    assert written_ids == {str(vehicle_no) for vehicle_no in range(1, 11)}


def test_twenty_batches_match_single_batch_result(spark, tmp_path, awkward_tables):
    job = ViolationStream(
        spark,
        str(tmp_path),
        catalogue=Catalogue.of(awkward_tables.policies),
        mode=Mode.LITERAL,
    )
    replay(job, awkward_tables.events, n_deliveries=20)
    assert job.memory().batch_id == 19
    assert_matches_reference_sql(
        job.read("violations"), awkward_tables, "stream_violations_literal"
    )


def test_json_notice_contains_its_event_and_policy_version(
    awkward_tables, run_with_live_policies
):
    job = run_with_live_policies(JsonNoticeStream)
    notices = job.read("notices")
    assert_matches_reference_sql(notices, awkward_tables, "stream_match_notices")
    assert collect_sorted_rows(job.read("notices_json")) == collect_sorted_rows(
        notices, "json_text"
    )

    def encode_nan(value):
        return "NaN" if value is not None and math.isnan(value) else value

    events = {row["arrival_no"]: row for row in awkward.events()}
    versions = {row["version_no"]: row for row in awkward.policy_versions()}
    for notice in notices.collect():
        source_event, version = events[notice.arrival_no], versions[notice.version_no]
        payload = json.loads(notice.json_text)
        assert payload.pop("vehicleEvent") == {
            "id": source_event["event_id"],
            "vehicleId": source_event["vehicle_id"],
            "vehicleType": source_event["vehicle_type"],
            "zones": sorted(set(source_event["zones"]) - {None}),
            "speed": encode_nan(source_event["speed"]),
            "timestamp": source_event["ts_ms"],
        }
        policy = payload.pop("policy")
        assert policy.keys() == brute_force.POLICY_JSON_SCHEMA.keys() and payload == {
            "matched": notice.matched
        }
        assert (policy["id"], policy["policyType"]) == (
            version["policy_id"],
            version["policy_type"],
        )
        assert [(rule["maximum"], set(rule["zones"])) for rule in policy["rules"]] == [
            (encode_nan(rule["maximum"]), set(rule["zones"] or ()) - {None})
            for rule in version["rules"]
        ]


def test_out_of_order_events_are_either_counted_or_rejected(spark, run_with_mishaps):
    minutes_by_delivery = [[0, 59], [20, 29, 30, 100], [74, 75]]
    deliveries = [
        make_events_df(spark, *map(event, minutes)) for minutes in minutes_by_delivery
    ]
    job = run_with_mishaps(
        partial(
            PolicyCountStream, catalogue=make_catalogue(spark, make_speed_policy())
        ),
        deliveries,
    )
    assert collect_sorted_rows(job.read("set_aside"), "ts_ms", "reason") == [
        (minute * MINUTE_MS, "overtaken") for minute in (20, 29, 74)
    ]
    window_counts = collect_sorted_rows(
        job.read("counts"), "window_start_ms", "n_matches"
    )
    assert window_counts == [(minute * MINUTE_MS, 1) for minute in (0, 30, 45, 75, 90)]


def test_input_after_finish_replaces_flushed_output(spark, tmp_path):
    job = ViolationStream(
        spark,
        str(tmp_path),
        catalogue=make_catalogue(spark, make_time_policy()),
        mode=Mode.LITERAL,
    )
    feed(job, 0, event(0))
    job.finish()
    assert collect_sorted_rows(job.read("violations"), "end_ms") == [(10 * MINUTE_MS,)]
    feed(job, 1, event(4), make_heartbeat_row(60))
    assert collect_sorted_rows(job.read("violations"), "end_ms") == [(14 * MINUTE_MS,)]


def test_restart_with_different_tolerance_writes_rows_exactly_once(spark, tmp_path):
    make_job = partial(
        MatchUpdateStream,
        spark,
        str(tmp_path),
        catalogue=make_catalogue(spark, make_speed_policy()),
    )
    feed(make_job(), 0, event(0), event(15), event(20))
    feed(make_job(timing=Timing(tolerance_ms=0)), 1, event(21))
    feed(make_job(timing=Timing(tolerance_ms=60 * MINUTE_MS)), 2, event(22))
    make_job().finish()
    assert collect_sorted_rows(make_job().read("updates"), "ts_ms") == [
        (minute * MINUTE_MS,) for minute in (0, 15, 20, 21, 22)
    ]


def test_overstay_alert_is_emitted_before_stay_ends(spark, tmp_path):
    job = OverstayAlertStream(
        spark, str(tmp_path), catalogue=make_catalogue(spark, make_time_policy())
    )
    feed(job, 0, event(0), event(5), event(10), event(16))
    assert collect_sorted_rows(job.read("alerts"), "stayed_ms") == [(5 * MINUTE_MS,)]


def test_timeout_is_emitted_without_waiting_for_next_event(spark, tmp_path):
    job = TimeoutStream(
        spark, str(tmp_path), catalogue=make_catalogue(spark, make_speed_policy())
    )
    feed(
        job,
        0,
        event(0),
        event(MINUTES_PER_DAY, vehicle="active"),
        make_heartbeat_row(2 * MINUTES_PER_DAY + 11),
    )
    assert collect_sorted_rows(job.read("notices"), "vehicle_id") == [("v",)]


def test_vehicle_state_upsert_is_idempotent(spark, tmp_path):
    job = VehicleStateStream(
        spark,
        str(tmp_path),
        catalogue=make_catalogue(spark, make_time_policy(), make_speed_policy()),
    )

    def collect_state():
        return collect_sorted_rows(
            job.vehicles().select("vehicle_id", join_distinct_ids("policy_ids"))
        )

    feed(
        job,
        0,
        event(0, vehicle="gone"),
        event(MINUTES_PER_DAY),
        event(MINUTES_PER_DAY, zones=None, vehicle="lost"),
    )
    assert collect_state() == [("gone", "p,t"), ("lost", ""), ("v", "p,t")]
    for _ in range(2):
        feed(
            job,
            1,
            event(5, zones=[]),
            event(9 * MINUTES_PER_DAY, zones=[], received_at_ms=0),
            make_heartbeat_row(2 * MINUTES_PER_DAY + 1),
        )
        assert collect_state() == [("lost", ""), ("v", "p,t")]
    with pytest.raises(RuntimeError, match="batch 5"):
        feed(job, 5, make_heartbeat_row(0))
