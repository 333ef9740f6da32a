"""Generate a small synthetic dataset of vehicle events and policies that is dense in edge cases.

Intervals between events often equal the gap or timeout threshold, or exceed it by one millisecond. The data also has
tied timestamps, speeds exactly at limits, null and NaN fields, policy updates at and between event times, and key skew
(one vehicle produces half of all rows).
"""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from curbwatch import schemas
from curbwatch.settings import DAY_MS, HOUR_MS, MINUTE_MS
from tests.support.rows import (
    make_arrow_table,
    make_policy,
    make_rule,
    make_speed_policy,
    make_time_policy,
)

# 2025-04-01, 23:00 UTC.
START_MS = 1_743_548_400_000
GAP_MS, TIMEOUT_MS = 10 * MINUTE_MS, 2 * DAY_MS

_PAUSES_MS = {
    0: 24,
    1: 4,
    MINUTE_MS: 100,
    4 * MINUTE_MS: 40,
    GAP_MS: 10,
    GAP_MS + 1: 8,
    5 * HOUR_MS: 3,
}
_SILENCES_MS = {TIMEOUT_MS: 2, TIMEOUT_MS + 1: 2}
_DELAYS_MS = {
    0: 60,
    3 * MINUTE_MS: 12,
    GAP_MS: 4,
    GAP_MS + 1: 4,
    DAY_MS: 3,
    -GAP_MS: 2,
    -GAP_MS - 1: 2,
}
_SPEEDS = (
    0.0,
    5.0,
    20.0,
    30.0,
    32.0,
    45.0,
    60.0,
    70.0,
    70.0,
    90.0,
    -1.0,
    None,
    math.nan,
)
_ZONE_LISTS = (
    ["a"],
    ["a", "b"],
    ["b", "a", "a"],
    ["b", "c"],
    ["c", None],
    ["d", "a"],
    ["d"],
    ["x"],
    [None],
    [],
    None,
)
_VEHICLE_TYPES = ("Car", "Car", "Car", "Bike", "Scooter", "car", None)
_FIELD_MUTATIONS = (
    ("zones", _ZONE_LISTS, 0.2),
    ("speed", _SPEEDS, 0.3),
    ("vehicle_type", _VEHICLE_TYPES, 0.1),
)


def events(seed: int = 0) -> list[dict]:
    """Generate vehicle events in arrival order."""
    rng = random.Random(seed)

    def weighted_choice(weights: dict) -> int:
        return rng.choices(list(weights), list(weights.values()))[0]

    rows = []
    for vehicle_id, n_events in {
        "chatty": 400,
        "v1": 90,
        "v2": 90,
        "v3": 90,
        "": 90,
        "once": 1,
        None: 5,
    }.items():
        interval_weights = (
            _PAUSES_MS if vehicle_id == "chatty" else _PAUSES_MS | _SILENCES_MS
        )
        row = {
            "vehicle_id": vehicle_id,
            "ts_ms": START_MS,
            "zones": ["a"],
            "speed": 70.0,
            "vehicle_type": "Car",
        }
        for i in range(n_events):
            row = row | {
                "ts_ms": row["ts_ms"] + weighted_choice(interval_weights),
                "event_id": f"{vehicle_id}-{i}",
            }
            for field, values, probability in _FIELD_MUTATIONS:
                if rng.random() < probability:
                    row[field] = rng.choice(values)
            for _ in range(weighted_choice({1: 30, 2: 1})):
                null_fields = weighted_choice({(): 80, ("ts_ms",): 1, ("event_id",): 1})
                rows.append(
                    row
                    | {"received_at_ms": row["ts_ms"] + weighted_choice(_DELAYS_MS)}
                    | dict.fromkeys(null_fields)
                )
    rows += [
        rows[0] | {"ts_ms": ts_ms}
        for ts_ms in (-MINUTE_MS, 0, 0, START_MS + 9_000 * DAY_MS)
    ]
    rows.sort(key=lambda row: row["received_at_ms"])
    return [row | {"arrival_no": 7 * i - 50} for i, row in enumerate(rows)]


def policies() -> list[dict]:
    return [
        make_speed_policy("replaced", 10, "ab"),
        make_speed_policy("limit", 60, "a", matches={"vehicle_types": ["Car", None]}),
        make_policy(
            "two-rules",
            make_rule("b", 70, 5),
            make_rule(["a", "c", None, "c"], 30, rule_id="second"),
            supersedes=["limit"],
        ),
        make_policy(
            "miles",
            make_rule("d", 20, units="mph"),
            starts_at_ms=START_MS + HOUR_MS,
            supersedes=["two-rules", "gone"],
        ),
        make_policy(
            "crossed",
            make_rule("c", 20, 45),
            supersedes=["crossed", "loop"],
            ends_at_ms=START_MS + DAY_MS,
        ),
        make_policy(
            "loop",
            make_rule("cb", math.nan, math.nan),
            supersedes=["crossed", None],
            matches={"vehicle_types": []},
        ),
        make_policy("unbounded", make_rule("a"), make_rule(None)),
        make_policy("nowhere", make_rule([])),
        make_time_policy(
            "stay", 12, "ab", minimum=4, matches={"vehicle_types": ["Car", "Bike"]}
        ),
        make_time_policy("no-stopping", 0, "c"),
        make_time_policy("endless", math.nan, "d", minimum=math.nan),
        make_speed_policy("replaced", 45, "b"),
        make_policy("limit", make_rule("a", 1, units="knots")),
        make_policy("null-rule", None),
        make_policy("mixed", make_rule("a", 1), kind="Time"),
        make_policy("empty"),
        make_speed_policy(None),
    ]


def policy_versions(seed: int = 0) -> list[dict]:
    """Generate the initial policies, then updates received at or near event timestamps, with some duplicate rows."""
    rng = random.Random(seed)
    event_times = [
        row["ts_ms"]
        for row in events(seed)
        if row["ts_ms"] and 0 <= row["ts_ms"] - START_MS < 30 * DAY_MS
    ]
    rows = [policy | {"received_at_ms": START_MS - DAY_MS} for policy in policies()]
    for ts_ms in sorted(rng.sample(event_times, 40)):
        for _ in range(rng.choice((1, 1, 2))):
            policy_id = rng.choice(("limit", "stay", "new"))
            zones = rng.choice(("a", "a", "ab", "c", "d"))
            version = rng.choice(
                (
                    make_speed_policy(policy_id, rng.choice((30, 60)), zones),
                    make_time_policy(policy_id, rng.choice((3, 12)), zones),
                    make_policy(policy_id),
                )
            )
            rows.append(
                version | {"received_at_ms": ts_ms + rng.choice((0, 0, 1, TIMEOUT_MS))}
            )
    versioned_rows = [row | {"version_no": i} for i, row in enumerate(rows)]
    return versioned_rows + rng.sample(versioned_rows, 5)


def write_tables(output_dir: Path, seed: int = 0) -> None:
    zone_rows = [{"zone_id": zone_id, "zone_kind": "quarter"} for zone_id in "acd"] + [
        {"zone_id": "unvisited"}
    ]
    for table_name, rows, schema in (
        ("vehicle_events", events(seed), schemas.EVENTS_SCHEMA),
        ("policies", policies(), schemas.POLICIES_SCHEMA),
        ("policy_versions", policy_versions(seed), schemas.POLICY_VERSIONS_SCHEMA),
        ("zone_directory", zone_rows, schemas.ZONE_DIRECTORY_SCHEMA),
    ):
        pq.write_table(
            make_arrow_table(rows, schema), output_dir / f"{table_name}.parquet"
        )
