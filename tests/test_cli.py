"""End-to-end CLI tests, from argument parsing to written outputs."""

import json
import os
import shutil

import pytest

from curbwatch import cli, schemas
from curbwatch.functions.clock import FIRST_MS, LAST_MS
from curbwatch.settings import MINUTE_MS
from curbwatch.streaming.intake import FileStager
from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    event,
    make_events_df,
    make_policies_df,
    make_policy,
    make_speed_policy,
    table,
    versions_table,
)

POLICY_LIST_ARGS = "--policies @/policies.parquet"
RULE_DOCUMENT = {"policyType": "Speed", "units": "kph", "maximum": 60, "zones": ["Z"]}
POLICY_DOCUMENT = {"id": "P", "policyType": "Speed", "rules": [RULE_DOCUMENT]}
EVENT_DOCUMENT = {
    "id": "E",
    "vehicleId": "V",
    "zones": ["z"],
    "speed": 61,
    "timestamp": 5,
}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@`` to a temporary directory containing sample events and policies."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    late_event = event(1, 10, received_at_ms=60 * MINUTE_MS)
    make_events_df(spark, event(0, 70), event(3, 70), late_event).coalesce(
        1
    ).write.parquet(f"{tmp_path}/events")
    make_policies_df(spark, make_speed_policy(), make_policy("bad")).write.parquet(
        f"{tmp_path}/policies.parquet"
    )
    versions_table(spark, (2, make_speed_policy(maximum=5))).write.parquet(
        f"{tmp_path}/versions"
    )

    def run_command(
        command: str, output: str | None = None, *columns: str, output_dir: str = "out"
    ) -> list[tuple] | None:
        cli.main(
            f"{command} --output @/{output_dir}".replace("@", str(tmp_path)).split()
        )
        return output and collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{output_dir}/{output}"), *columns
        )

    return run_command


@pytest.mark.parametrize(
    ("line", "output", "column", "expected"),
    [
        (
            f"detect --events @/events {POLICY_LIST_ARGS} --gap 90s --enforce speed_units",
            "violations",
            "start_ms",
            [0, 180_000],
        ),
        (
            "detect-as-of --events @/events --policy-feed @/versions",
            "violations",
            "first_arrival_no",
            [2],
        ),
        (
            f"load-events --events @/events {POLICY_LIST_ARGS} --load-id monday",
            "violation_table/rows",
            "first_arrival_no",
            [1, 2],
        ),
        (
            "load-policies --policy-feed @/versions --load-id monday",
            "catalogue/rows",
            "policy_id",
            ["p"],
        ),
        (
            f"backfill --events @/events {POLICY_LIST_ARGS} --policy-feed @/versions",
            "violation_table/rows",
            "end_ms",
            [780_000],
        ),
        (
            "stream-live --source @/events --policy-feed @/versions --until caught-up",
            "violations",
            "version_no",
            [1],
        ),
        (f"validate {POLICY_LIST_ARGS}", "rejected", "reason", ["no_rules"]),
        (
            "query validate_policies --tables @",
            "validate_policies",
            "is_valid",
            [False, True],
        ),
    ],
)
def test_command_writes_expected_output(run, line, output, column, expected):
    assert run(line, output, column) == [(value,) for value in expected]


def test_reconciles_output_of_completed_stream(run):
    stream_command = (
        f"stream-violations --source @/events {POLICY_LIST_ARGS} --until end"
    )
    assert run(stream_command, "ignored_policies", "policy_id") == [("bad",)]
    reconcile_command = f"reconcile --events @/events {POLICY_LIST_ARGS} --start-from @/out/violations --set-aside @/out/set_aside"
    changes = run(
        reconcile_command,
        "violation_table/rows/write_no=1",
        "first_arrival_no",
        "change_type",
    )
    assert changes == [(1, "changed"), (2, "added")]


def test_reads_json_files_and_exports_json_lines(run, tmp_path):
    (tmp_path / "p.json").write_text(json.dumps([POLICY_DOCUMENT], indent=2))
    (tmp_path / "e.json").write_text(json.dumps([EVENT_DOCUMENT]))
    for base_command in (
        "detect --event-format json --policy-format json",
        "detect-uploads --strict",
    ):
        command = f"{base_command} --events @/e.json --policies @/p.json --gap 1s --timeout 1d"
        assert run(command, "violations", "policy_id", "vehicle_id", "end_ms") == [
            ("p", "v", 1005)
        ]
    assert run("import-events --events @/e.json", "events", "speed") == [(61,)]

    run("export --violations @/out/violations", "violations")
    (exported_file,) = tmp_path.glob("out/violations_json/policy_type=Speed/*.txt")
    assert (
        exported_file.read_text()
        == '{"policyId":"p","vehicleId":"v","start":5,"end":1005}\n'
    )


def test_stream_reads_json_directories(run, tmp_path):
    for dir_name, document in (("e", EVENT_DOCUMENT), ("p", POLICY_DOCUMENT)):
        (tmp_path / dir_name).mkdir()
        # The "cut" file intentionally contains truncated JSON.
        for file_name, text in {
            "sound": json.dumps([document]),
            "empty": "[]",
            "cut": "[{",
        }.items():
            (tmp_path / dir_name / file_name).write_text(text)
    command = "stream-no-wait --source @/e --source-format json --policy-feed @/p --policy-format json --until end"
    assert run(command, "violations", "policy_id", "vehicle_id", "confirmed") == [
        ("p", "v", True)
    ]
    for output, position_column in (
        ("set_aside", "arrival_no"),
        ("ignored_policies", "version_no"),
    ):
        assert [
            position["path"].rpartition("/")[2]
            for (position,) in run(command, output, position_column)
        ] == ["cut"]


def test_json_file_modification_time_is_used_only_when_requested(spark, run, tmp_path):
    for dir_name, documents in (("e", [EVENT_DOCUMENT]), ("p", [POLICY_DOCUMENT])):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "upload.json").write_text(json.dumps(documents))
    as_of_command = "detect-as-of --events @/e --event-format json --policy-feed @/p --policy-format json"
    assert run(as_of_command, "violations", "start_ms") == [(5,)]
    os.utime(tmp_path / "p" / "upload.json", (0, 0))
    assert (
        run(as_of_command, "violations", "start_ms")
        == run(f"{as_of_command} --by-file-times", "violations", "start_ms")
        == [(5,)]
    )

    stream_command = "stream-violations --source @/e --source-format json --policies @/p --policy-format json --until end"
    assert run(stream_command, "violations", "start_ms", output_dir="own") == [(5,)]
    assert run(
        f"{stream_command} --by-file-times",
        "set_aside",
        "reason",
        output_dir="modified",
    ) == [("late",)]


def test_replay_uploads_writes_json_lines_for_extreme_and_out_of_order_timestamps(
    run, tmp_path
):
    (tmp_path / "e").mkdir()
    (tmp_path / "p.json").write_text(json.dumps([POLICY_DOCUMENT]))
    for file_name, timestamps in (("a", [LAST_MS, 7]), ("b", [5, FIRST_MS, None, 9])):
        (tmp_path / "e" / file_name).write_text(
            json.dumps([EVENT_DOCUMENT | {"timestamp": ts_ms} for ts_ms in timestamps])
        )
    command = "replay-uploads --events @/e --policies @/p.json --gap 1s"
    for _ in range(2):
        assert run(command, "set_aside", "reason") == [("incomplete",)]
        files = tmp_path.glob("out/violations_json/policy_type=Speed/*/*.txt")
        documents = [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]
        windows = sorted((doc["start"], doc["end"]) for doc in documents)
        assert windows == [(FIRST_MS, FIRST_MS + 1000), (5, 1009), (LAST_MS, LAST_MS)]


def simulate_partial_write(df, tmp_path):
    """Copy three part files with overlapping time ranges to ``@/inbox`` in two steps: one file, then the rest.

    Yields the CLI source arguments after each step.
    """
    df.repartition(3).write.parquet(f"{tmp_path}/written")
    (tmp_path / "inbox").mkdir()
    first_part, *other_parts = sorted((tmp_path / "written").glob("part-*"))
    for files, until in (
        ([first_part], "caught-up"),
        ([*other_parts, tmp_path / "written" / "_SUCCESS"], "end"),
    ):
        for file in files:
            shutil.copy(file, tmp_path / "inbox")
        yield f"--source @/inbox --until {until}"


@pytest.mark.parametrize(
    ("command", "output", "column", "expected"),
    [
        (
            f"stream-violations {POLICY_LIST_ARGS}",
            "violations",
            "duration_ms",
            [119 * MINUTE_MS],
        ),
        (
            "stream-no-wait --policy-feed @/versions",
            "violations",
            "end_ms",
            [129 * MINUTE_MS],
        ),
        (f"stream-counts {POLICY_LIST_ARGS}", "counts", "n_matches", [15] * 8),
    ],
)
def test_micro_batch_during_partial_write_does_not_affect_results(
    spark, run, tmp_path, command, output, column, expected
):
    for source_args in simulate_partial_write(
        make_events_df(spark, *(event(minute, 70) for minute in range(120))), tmp_path
    ):
        run(f"{command} {source_args}")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/{output}"), column
    ) == [(value,) for value in expected]
    assert spark.read.parquet(f"{tmp_path}/out/set_aside").isEmpty()


def test_downstream_job_receives_all_deduplicated_events_after_partial_write(
    spark, run, tmp_path
):
    timestamps = [minute * MINUTE_MS for minute in range(120)]
    documents = [
        EVENT_DOCUMENT | {"id": str(i % 100), "timestamp": ts_ms}
        for i, ts_ms in enumerate(timestamps)
    ]
    messages = [
        {"received_at_ms": doc["timestamp"], "json_text": json.dumps(doc)}
        for doc in documents
    ]
    for source_args in simulate_partial_write(
        table(spark, messages, schemas.MESSAGES_SCHEMA), tmp_path
    ):
        run(f"stream-ingest {source_args}", output_dir="clean")
    updates = run(
        f"stream-updates --source @/clean/events {POLICY_LIST_ARGS} --until end",
        "updates",
        "ts_ms",
    )
    assert updates == [(ts_ms,) for ts_ms in timestamps[:100]]


def test_running_file_stager_waits_for_write_to_complete(spark, tmp_path):
    stager = FileStager(
        spark,
        f"{tmp_path}/intake",
        source=f"{tmp_path}/inbox",
        schema=schemas.EVENTS_SCHEMA,
    )
    write_steps = simulate_partial_write(
        make_events_df(spark, *map(event, range(30))), tmp_path
    )
    next(write_steps)
    query = stager.start(stager.files(), "0 seconds")
    try:
        assert not query.awaitTermination(3) and stager.inbox.contents().isEmpty()
        next(write_steps)
        query.processAllAvailable()
    finally:
        query.stop()
    assert stager.inbox.contents().count() == 30


def test_detection_consumes_ingested_events(spark, run, tmp_path):
    messages = [{"received_at_ms": 9, "json_text": json.dumps(EVENT_DOCUMENT)}] * 2
    table(spark, messages, schemas.MESSAGES_SCHEMA).write.parquet(
        f"{tmp_path}/messages"
    )
    cli.main(
        f"stream-ingest --source {tmp_path}/messages --until caught-up --output {tmp_path}/clean".split()
    )
    command = f"stream-updates --source @/clean/events {POLICY_LIST_ARGS} --until end"
    assert run(command, "updates", "arrival_no", "matched") == [(1, True)]


def test_rejects_duration_without_unit(capsys):
    with pytest.raises(SystemExit):
        cli.main("detect --events e --policies p --output o --gap 10".split())
    assert "not a duration" in capsys.readouterr().err
