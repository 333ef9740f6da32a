"""Boundary tests for reports and snapshots, using small inputs and hand-computed expected results."""

import hashlib
import math
from datetime import date
from itertools import product

import pyarrow.parquet as pq
import pytest

from curbwatch import schemas
from curbwatch.functions.clock import FIRST_MS, LAST_MS
from curbwatch.queries import matches, reports, violations
from curbwatch.settings import MINUTE_MS as MIN
from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    make_arrow_table,
    event,
    make_policy,
    make_rule,
    make_speed_policy,
    make_time_policy,
)

DAY_MINUTES = 24 * 60
FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query and collects the given columns.

    The default policy is a speed limit of 60 in zone z. Zones a to d are quarters.
    """

    def run_query(query, columns: str, events, *policies, versions=()):
        for table_name, rows, schema in (
            ("vehicle_events", events, schemas.EVENTS_SCHEMA),
            ("policies", policies or [make_speed_policy()], schemas.POLICIES_SCHEMA),
            ("policy_versions", versions, schemas.POLICY_VERSIONS_SCHEMA),
            (
                "zone_directory",
                [{"zone_id": zone, "zone_kind": "quarter"} for zone in "abcd"],
                schemas.ZONE_DIRECTORY_SCHEMA,
            ),
        ):
            pq.write_table(
                make_arrow_table(rows, schema), tmp_path / f"{table_name}.parquet"
            )
        return collect_sorted_rows(query(spark, str(tmp_path)), *columns.split())

    return run_query


def test_top_offenders_returns_top_ten_by_count_then_duration_then_id(run):
    events = [event(0, 60, vehicle=vehicle_id) for vehicle_id in "abcdefghijk"]
    events += [event(30, 60, vehicle="k"), event(1, 60, vehicle="j")]
    assert run(reports.top_offenders, "place vehicle_id", events) == list(
        enumerate("kjabcdefgh", 1)
    )


def test_repeat_offenders_excludes_violation_exactly_one_week_old(run):
    events = [event(minute, 60) for minute in (0, DAY_MINUTES, 7 * DAY_MINUTES)]
    events += [
        event(minute, 60, vehicle="w")
        for minute in (0, DAY_MINUTES, 7 * DAY_MINUTES - 1, 20 * DAY_MINUTES)
    ]
    actual = run(
        reports.repeat_offenders,
        "vehicle_id flagged_at_ms peak_count n_violations",
        events,
    )
    assert actual == [("w", (7 * DAY_MINUTES - 1) * MIN, 3, 4)]


def test_overlapping_violations_merge_into_one_incident(run):
    events = [event(0, 60), event(2, zones="b"), event(8, 60), event(30, 60)]
    columns = "first_ts_ms last_ts_ms n_speed n_time n_policies"
    actual = run(
        reports.violation_incidents,
        columns,
        events,
        make_speed_policy(),
        make_time_policy(zones="b"),
    )
    assert actual == [(0, 8 * MIN, 2, 1, 2), (30 * MIN, 30 * MIN, 1, 0, 1)]


def test_severity_excludes_closing_reading_and_reports_first_top_speed(run):
    events = [event(minute, speed) for minute, speed in enumerate([80, 5, 80, 59])]
    columns = (
        "duration_ms n_over n_under top_speed mean_speed top_arrival_no top_excess"
    )
    actual = run(
        reports.speeding_severity,
        columns,
        events,
        make_policy("p", make_rule("z", 60, 5)),
    )
    assert actual == [(3 * MIN, 2, 1, 80, 55, 1, 20)]


def test_evidence_includes_exit_and_three_readings_before_and_after(run):
    events = [
        event(minute, 60 * (minute == 4), "" if minute == 5 else "z")
        for minute in range(10)
    ]
    phases = ["before"] * 3 + ["during"] * 2 + ["after"] * 3
    actual = run(reports.violation_evidence, "arrival_no phase in_zone", events)
    assert actual == [
        (arrival_no, phase, arrival_no != 6)
        for arrival_no, phase in enumerate(phases, 2)
    ]


def test_audit_sample_keeps_twenty_lowest_hashes(run):
    sorted_by_hash = sorted(
        range(1, 22),
        key=lambda arrival_no: hashlib.sha256(f"p:{arrival_no}".encode()).digest(),
    )
    events = [event(0, 60, vehicle=str(i)) for i in range(21)]
    actual = run(reports.audit_sample, "first_arrival_no n_violations weight", events)
    assert actual == [
        (arrival_no, 21, 1.05) for arrival_no in sorted(sorted_by_hash[:20])
    ]


def test_violation_spanning_midnight_is_attributed_to_start_date(run):
    events = [
        event(DAY_MINUTES - 1, 60),
        event(DAY_MINUTES + 1, 60),
        event(0, vehicle="w"),
        event(DAY_MINUTES, vehicle="w"),
    ]
    actual = run(
        reports.daily_policy_report,
        "event_date n_matches n_violations violation_ms compliant_share",
        events,
    )
    assert actual == [(FIRST_DAY, 2, 1, 2 * MIN, 0.5), (SECOND_DAY, 2, 0, 0, 1.0)]


def test_totals_count_distinct_offenders_and_map_unknown_vehicle_type_to_other(run):
    events = [event(minute, 60, vehicle_type="car") for minute in (59.999, 120)]
    actual = run(
        reports.violation_totals,
        "policy_type vehicle_type hour_of_day n_violations n_offenders",
        events,
    )
    groups = product(("All", "Speed"), ("All", "Other"), (-1, 0, 2))
    assert actual == [(*group, 2 if group[2] == -1 else 1, 1) for group in groups]


def test_simulated_limit_changes_merge_and_split_episodes(run):
    events = [event(0, 75), event(1, 45), event(2, 75)]
    actual = run(
        reports.limit_what_if, "limit_percent n_violations violation_ms", events
    )
    assert actual == [
        (50, 1, 2 * MIN),
        (75, 1, 2 * MIN),
        (100, 2, MIN),
        (125, 2, MIN),
        (150, 0, 0),
    ]


def test_readings_exactly_one_gap_apart_share_a_session(run):
    events = [event(minute, 60) for minute in (0, 5, 15, 46)]
    actual = run(reports.gap_sensitivity, "gap_minutes n_sessions violation_ms", events)
    assert actual == [(2, 4, 0), (5, 3, 5 * MIN), (10, 2, 15 * MIN), (30, 2, 15 * MIN)]


def test_enforcing_vehicle_types_exempts_unlisted_types(run):
    events = [
        event(0, 60),
        event(1),
        event(2),
        event(0, 60, vehicle="w", vehicle_type="Bike"),
        event(0, vehicle="x"),
    ]
    car_policy = make_speed_policy(matches={"vehicle_types": ["Car"]})
    columns = (
        "policy_id n_literal n_intended n_enforced vehicles_literal vehicles_cleared"
    )
    actual = run(
        reports.compare_detection_modes,
        columns,
        events,
        car_policy,
        make_time_policy(zones="a"),
    )
    assert actual == [("p", 4, 2, 1, 3, 1), ("t", 0, 0, 0, 0, 0)]


def test_policy_version_takes_effect_at_arrival_time(run):
    versions = [
        make_speed_policy(maximum=limit, received_at_ms=minute * MIN)
        for minute, limit in ((0, 60), (10, 30), (20, 10))
    ]
    events = [event(0, 60, "zz"), event(9, 20), event(10, 30), event(11, math.nan)]
    columns = "revision n_readings violating_share mean_speed previous_share previous_mean_speed"
    actual = run(reports.policy_change_impact, columns, events, versions=versions)
    assert set(actual) == {
        (1, 2, 0.5, 40, None, None),
        (2, 1, 1.0, 30, 0.5, 40),
        (3, 0, None, None, 1.0, 30),
    }


def test_zone_visit_includes_exit_only_within_session_gap(run):
    events = [
        event(0, zones=["a", "a", None]),
        event(10, zones="a"),
        event(20, zones="b"),
        event(31, zones="a"),
    ]
    actual = run(
        reports.zone_visits,
        "first_arrival_no zone_id duration_ms n_events exited",
        events,
    )
    assert actual == [
        (1, "a", 20 * MIN, 2, True),
        (3, "b", 0, 1, False),
        (4, "a", 0, 1, False),
    ]


def test_peak_occupancy_treats_simultaneous_exit_and_entry_as_non_overlapping(run):
    events = [
        event(DAY_MINUTES - 4),
        event(DAY_MINUTES - 2, zones=""),
        event(DAY_MINUTES - 2, vehicle="w"),
        event(DAY_MINUTES + 3, vehicle="w"),
    ]
    actual = run(
        reports.zone_peak_occupancy,
        "event_date peak_vehicles peak_at_ms vehicle_ms",
        events,
    )
    assert actual == [
        (FIRST_DAY, 1, (DAY_MINUTES - 4) * MIN, 4 * MIN),
        (SECOND_DAY, 1, DAY_MINUTES * MIN, 3 * MIN),
    ]


def test_speed_profile_uses_discrete_percentiles_of_moving_vehicles(run):
    events = [event(0, speed) for speed in (*range(21), math.inf, None)]
    actual = run(
        reports.zone_speed_profile,
        "n_readings mean_speed p50_speed p85_speed top_speed",
        events,
    )
    assert actual == [(20, 10.5, 10, 17, 20)]


def test_event_is_covered_if_any_of_its_zones_has_a_policy(run):
    columns = "zone_id in_directory n_speed_policies n_events n_uncovered"
    actual = run(
        reports.zone_coverage,
        columns,
        [event(0, zones="ab"), event(1, zones="bbx")],
        make_speed_policy(zones="ay"),
    )
    known_zone_rows = [
        ("a", True, 1, 1, 0),
        ("b", True, 0, 2, 1),
        ("c", True, 0, 0, 0),
        ("d", True, 0, 0, 0),
    ]
    assert actual == [*known_zone_rows, ("x", False, 0, 1, 1), ("y", False, 1, 0, 0)]


def test_no_crossing_is_counted_across_long_gap_or_missing_zones(run):
    events = [
        event(0, 0, "am"),
        event(10, 60, "bzm"),
        event(21, 0, "a"),
        event(22, 0, ""),
        event(23, 0, "b"),
    ]
    actual = run(
        reports.zone_crossings,
        "from_zone_id to_zone_id n_crossings n_violating",
        events,
    )
    assert actual == [("a", "b", 1, 1), ("a", "z", 1, 1)]


def test_quarters_are_linked_when_exactly_one_third_of_crossings_are_speeding(run):
    def make_crossing_events(quarters, n_crossings):
        return [
            event(step, 60 * (step < 3), [quarters[step % 2], "z"], quarters)
            for step in range(n_crossings + 1)
        ]

    actual = run(
        reports.speeding_areas,
        "zone_id area_id n_zones n_fast_moves",
        make_crossing_events("ab", 6) + make_crossing_events("cd", 7),
    )
    assert actual == [("a", "a", 2, 2), ("b", "a", 2, 2)]


def test_event_one_gap_late_expires_and_future_event_does_not_advance_watermark(run):
    events = [
        event(minute, received_at_ms=20 * MIN) for minute in (20, 20, 11, 10, 31, 21)
    ]
    actual = run(reports.late_events, "arrival_no behind_ms verdict", events)
    assert actual == [
        (3, 9 * MIN, "disordered"),
        (4, 10 * MIN, "expired"),
        (5, -11 * MIN, "ahead"),
    ]


def test_telemetry_quality_allows_ten_minute_delay_and_treats_null_vehicle_id_as_empty(
    run,
):
    events = [
        event(0, 0, "a", "", event_id="e", received_at_ms=10 * MIN),
        event(0, -1, [None], None, event_id="e", received_at_ms=10 * MIN + 1),
        event(11, math.nan, "ax", None, received_at_ms=0, vehicle_type="car"),
        event(0, 1, "a", "", ts_ms=None),
    ]
    columns = "vehicle_id n_rows n_resends n_no_time n_late n_ahead n_bad_speed n_bad_type n_no_zone n_unknown_zone"
    assert run(reports.telemetry_quality, columns, events) == [
        ("", 4, 1, 1, 1, 1, 2, 1, 1, 1)
    ]


def test_first_violated_rule_can_differ_from_matched_rule(run):
    rules = make_rule("z", 60, rule_id="fast"), make_rule(
        "elsewhere", 30, 5, "mph", rule_id="slow"
    )
    events = [event(0, speed) for speed in (60, 30, 29, 5, math.nan)]
    actual = run(
        matches.first_violated_rule,
        "arrival_no violated_rule_id",
        events,
        make_policy("p", *rules),
    )
    assert dict(actual) == {1: "fast", 2: "slow", 3: None, 4: "slow", 5: None}


def test_latest_events_includes_two_day_old_event_and_excludes_future_event(run):
    now_ms = (2 * DAY_MINUTES + 1) * MIN
    events = [
        event(1),
        event(1, zones=["b", None, "a", "b"]),
        event(0.999, vehicle="gone"),
    ]
    events += [event(minute, received_at_ms=now_ms) for minute in (0, 3 * DAY_MINUTES)]
    actual = run(
        matches.latest_events, "vehicle_id arrival_no zone_ids silent_ms", events
    )
    assert actual == [("v", 2, "a,b", 2 * DAY_MINUTES * MIN)]


def test_active_match_expires_after_more_than_two_days_of_inactivity(run):
    now = 2 * DAY_MINUTES + 1
    events = [
        event(1),
        event(now, 60),
        event(0, vehicle="w"),
        event(now, vehicle="w"),
        event(0, vehicle="gone"),
    ]
    events += [
        event(now - 2, vehicle="x"),
        event(now - 1, zones=None, vehicle="x"),
        event(now, vehicle="x"),
    ]
    actual = run(matches.active_matches, "vehicle_id since_ms is_violating", events)
    assert actual == [
        ("v", MIN, True),
        ("w", now * MIN, False),
        ("x", now * MIN, False),
    ]


def test_short_stays_includes_exact_minimum_and_excludes_stay_without_exit(run):
    events = [event(0, vehicle=vehicle_id) for vehicle_id in "vwx"] + [
        event(2, zones=""),
        event(2.001, zones="", vehicle="w"),
    ]
    actual = run(
        violations.short_stays,
        "vehicle_id duration_ms end_ms minimum_ms",
        events,
        make_time_policy(minimum=2),
    )
    assert actual == [("v", 2 * MIN, 12 * MIN, 2 * MIN)]


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (matches.match_updates_as_of, 2),
        (matches.vehicle_timeouts, 1),
        (reports.repeat_offenders, 0),
        (reports.zone_visits, 3),
        (reports.late_events, 2),
    ],
)
def test_reports_handle_extreme_timestamps(run, query, n_rows):
    events = [event(0, 60, ts_ms=ts_ms) for ts_ms in (0, FIRST_MS, LAST_MS - 1)]
    assert (
        len(
            run(
                query,
                "vehicle_id",
                events,
                versions=[make_speed_policy(received_at_ms=0)],
            )
        )
        == n_rows
    )
