"""Tests for reading and writing JSON."""

import json
import math

import pyarrow.parquet as pq
import pytest

from curbwatch import Outputs, detect_violations, match_updates, schemas
from curbwatch.jobs import uploads
from curbwatch.queries import streams
from curbwatch.sources.json_files import (
    MalformedFileError,
    parse_event_files,
    parse_policy_files,
    read_files,
)
from curbwatch.streaming.ingest import parse_messages
from tests.support.brute_force import POLICY_JSON_SCHEMA, iter_file_entries, lower
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import (
    table,
)

# Synthetic payloads that are intentionally malformed.
MALFORMED_EVENT_FILES = [
    "",
    "null",
    "{}",
    '{"id": "a"}',
    "[null]",
    "[1]",
    "[[]]",
    '[{"id": "a"}',
    '[{"id": "a"},]',
    '[{"id": "a"}] more',
    '[{"id": "a"}]}',
    '[{"id": "a"}][{"id": "b"}]',
    '[{"id": "a"}],"x":1',
    '[{"id": "a"}],"parsed":[{"id": "other"}]',
    '[{"id": "a"}]],"x":[1',
    "[{'id': 'a'}]",
    '[{"id": "a"}, {"id": 7}]',
    '[{"vehicleType": true}]',
    '[{"vehicleId": {"id": "a"}}]',
    '[{"zones": "a"}]',
    '[{"zones": ["a", 1]}]',
    '[{"speed": "12"}]',
    '[{"speed": "NaN"}]',
    '[{"speed": NaN}]',
    '[{"timestamp": 1.5}]',
    '[{"timestamp": ""}]',
]


def make_files_df(spark, payloads):
    return table(
        spark,
        [{"file_name": "upload.json", "json_text": payload} for payload in payloads],
        schemas.FILES_SCHEMA,
    )


def test_file_parsing_is_all_or_nothing(spark):
    valid_payloads = [
        "[]",
        ' [ {}, {"zones": ["B", null, "\\u0061", "b"], "id": "E", "speed": 3, "extra": {"id": 1}} ]\n',
    ]
    parsed = parse_event_files(
        make_files_df(spark, valid_payloads + MALFORMED_EVENT_FILES)
    )
    assert collect_sorted_rows(parsed.malformed, "file_id") == [
        (file_id,) for file_id in range(3, 3 + len(MALFORMED_EVENT_FILES))
    ]
    expected = [
        (2, 1, None, None, None, [], None, None),
        (2, 2, "e", None, None, ["a", "b"], 3.0, None),
    ]
    assert_same_rows(parsed.entries, expected)


def test_nested_policy_field_types_are_validated(spark):
    fields = [
        '"rules": [null]',
        '"rules": [{"zones": [1]}]',
        '"matches": {"vehicleTypes": [0]}',
        '"rules": {}',
    ]
    payloads = ["[{" + field + "}]" for field in fields]
    parsed = parse_policy_files(make_files_df(spark, payloads))
    assert collect_sorted_rows(parsed.entries, "rules") == [([None],)]
    assert collect_sorted_rows(parsed.malformed, "file_id") == [(2,), (3,), (4,)]


def test_reads_directory_in_name_order_and_reports_malformed_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    # The last two files are intentionally malformed.
    payloads = {
        "b é+%20.json": '[{"id": "É"}]',
        "a.json": '[{"id": "1"},\n{"id": "2"}]',
        "c.json": "",
        "d.json": "[",
    }
    for name, payload in payloads.items():
        (input_dir / name).write_text(payload, encoding="utf-8")
    outputs = Outputs(str(tmp_path / "out"))

    entries = uploads.load_event_files(
        read_files(spark, str(input_dir)), outputs
    ).entries
    assert collect_sorted_rows(entries, "file_id", "entry_no", "event_id") == [
        (1, 1, "1"),
        (1, 2, "2"),
        (2, 1, "é"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(outputs.path("events_malformed"))
    ) == [(3, "c.json"), (4, "d.json")]
    with pytest.raises(MalformedFileError, match=r"[cd]\.json"):
        uploads.load_event_files(
            read_files(spark, str(input_dir)), outputs, strict=True
        )


def test_same_name_files_in_different_subdirectories_are_distinct(spark, tmp_path):
    for subdir in ("day=1", "day=2", "extra"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "events.json").write_text(json.dumps([{"id": subdir}]))
    files = read_files(spark, str(tmp_path))
    assert collect_sorted_rows(files, "file_name") == [
        ("day=1/events.json",),
        ("day=2/events.json",),
        ("extra/events.json",),
    ]
    entries = parse_event_files(files).entries
    assert collect_sorted_rows(entries, "file_id", "event_id") == [
        (1, "day=1"),
        (2, "day=2"),
        (3, "extra"),
    ]


def test_message_with_misplaced_brace_is_malformed(spark):
    # Synthetic message that is intentionally malformed.
    payload = '{"id":"a","vehicleId":"v","timestamp":1},"speed":99'
    assert collect_sorted_rows(
        parse_messages(table(spark, [{"json_text": payload}], schemas.MESSAGES_SCHEMA)),
        "fault",
    ) == [("malformed",)]


def read_uploaded_entries(data_dir, table_name, json_schema):
    return iter_file_entries(
        pq.read_table(f"{data_dir}/sf0.01/{table_name}.parquet").to_pylist(),
        json_schema,
    )
