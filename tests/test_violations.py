"""Tests for sessions, panes and violations against hand-computed cases and a brute-force reference."""

import math

import pytest
from pyspark.sql.functions import session_window, timestamp_millis, unix_millis

from curbwatch import Catalogue, Mode, Timing, detect_violations, match_updates
from curbwatch.operators.matching import (
    feed_from_stored_updates,
    build_update_feed,
    build_vehicle_histories,
)
from curbwatch.operators.sessions import (
    label_panes,
    match_sessions,
    sessionize,
    speed_panes,
)
from curbwatch.operators.violations import (
    fired_windows,
    speed_violations,
    time_violations,
    extract_violations,
)
from curbwatch.queries.definitions import load_sql
from curbwatch.settings import HOUR_MS, MINUTE_MS
from tests.support import awkward, brute_force
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.support.rows import (
    make_catalogue,
    event,
    make_events_df,
    make_speed_policy,
    make_time_policy,
)

OUTSIDE_ZONE = "out"

# Each case: minute -> in-zone speed (or OUTSIDE_ZONE), then expected (start, end) minutes in literal and intended mode.
SPEED_CASES = {
    "slows down": ({0: 70, 1: 80, 2: 50}, [(0, 12)], [(0, 12)]),
    "never speeds": ({0: 30, 1: 40}, [(0, 10), (0, 11)], []),
    "two episodes share a start": (
        {0: 70, 1: 50, 2: 60, 3: OUTSIDE_ZONE},
        [(0, 11), (0, 13)],
        [(0, 11), (0, 13)],
    ),
    "exactly the gap merges": (
        {0: 70, 10: 70, 21: 70},
        [(0, 20), (21, 31)],
        [(0, 20), (21, 31)],
    ),
    "exit after the gap": ({0: 70, 30: OUTSIDE_ZONE}, [(0, 10), (30, 40)], [(0, 10)]),
    "exit exactly at the timeout": (
        {0: 70, 2880: OUTSIDE_ZONE},
        [(0, 10), (2880, 2890)],
        [(0, 10)],
    ),
    "exit after the timeout": ({0: 70, 2881: OUTSIDE_ZONE}, [(0, 10)], [(0, 10)]),
    "unreadable speeds comply": (
        {0: 70, 1: math.nan, 2: None},
        [(0, 11), (0, 12)],
        [(0, 11)],
    ),
}
DWELL_TIME_CASES = {
    "the exit counts toward the stay": (
        {0: 0, 4: 0, 6: OUTSIDE_ZONE},
        [(0, 16)],
        [(0, 16)],
    ),
    "short visit": ({0: 0, 1: OUTSIDE_ZONE}, [(0, 11)], []),
    "a lone exit is no stay": ({0: 0, 30: OUTSIDE_ZONE}, [(0, 10)], []),
    "re-entry, exactly at the limit": (
        {0: 0, 1: OUTSIDE_ZONE, 2: 0, 7: OUTSIDE_ZONE},
        [(0, 11), (0, 17)],
        [(0, 17)],
    ),
}


@pytest.mark.parametrize("mode", Mode)
@pytest.mark.parametrize(
    ("policy", "cases"),
    [(make_speed_policy(), SPEED_CASES), (make_time_policy(), DWELL_TIME_CASES)],
)
def test_violations_match_hand_computed_cases(spark, policy, cases, mode):
    events = [
        (
            event(minute, zones=[], vehicle=name)
            if speed == OUTSIDE_ZONE
            else event(minute, speed, vehicle=name)
        )
        for name, (readings, _, _) in cases.items()
        for minute, speed in readings.items()
    ]
    expected = [
        (name, start * MINUTE_MS, end * MINUTE_MS)
        for name, (_, literal, intended) in cases.items()
        for start, end in (literal if mode is Mode.LITERAL else intended)
    ]
    actual_df = detect_violations(
        make_events_df(spark, *events), make_catalogue(spark, policy), mode
    )
    assert_same_rows(actual_df.select("vehicle_id", "start_ms", "end_ms"), expected)


def test_fired_windows_match_brute_force(awkward_tables):
    actual_df = fired_windows(
        awkward_tables.events, Catalogue.of(awkward_tables.policies)
    )
    expected = brute_force.windows_in_time_order(awkward.events(), awkward.policies())
    assert_same_rows(
        actual_df,
        [[window[column] for column in actual_df.columns] for window in expected],
    )


@pytest.mark.parametrize(
    "timing",
    [Timing(gap_ms=12 * HOUR_MS), Timing(gap_ms=HOUR_MS, timeout_ms=3 * MINUTE_MS)],
)
def test_skipping_redundant_updates_preserves_violations(awkward_tables, timing):
    events = awkward_tables.events
    catalogue = Catalogue.of(awkward_tables.policies)
    expected_df = extract_violations(
        build_update_feed(build_vehicle_histories(events), catalogue, timing),
        timing=timing,
    )
    assert_same_rows(detect_violations(events, catalogue, timing=timing), expected_df)


@pytest.mark.usefixtures("tiny_slices")
def test_stored_updates_give_the_same_speed_and_time_violations(awkward_tables):
    events = awkward_tables.events
    catalogue = Catalogue.of(awkward_tables.policies)
    feed = feed_from_stored_updates(match_updates(events, catalogue).checkpoint())
    assert_same_rows(
        speed_violations(feed).union(time_violations(feed)),
        detect_violations(events, catalogue),
    )


@pytest.mark.usefixtures("tiny_slices")
def test_sessions_match_builtin_session_window(awkward_tables):
    feed = build_update_feed(
        build_vehicle_histories(awkward_tables.events),
        Catalogue.of(awkward_tables.policies),
    )
    expected = collect_sorted_rows(
        feed.rows.groupBy(
            "policy_id",
            "vehicle_id",
            session_window(timestamp_millis("ts_ms"), "10 minutes"),
        )
        .count()
        .select("policy_id", "vehicle_id", unix_millis("session_window.start"), "count")
    )
    summaries = match_sessions(feed).selectExpr(
        "policy_id", "vehicle_id", "start_ms", "n_matches + n_exits"
    )
    assert_same_rows(summaries, expected)
    assert_same_rows(
        sessionize(feed)
        .rows.groupBy("policy_id", "vehicle_id", "session_start_ms")
        .count(),
        expected,
    )


@pytest.mark.usefixtures("tiny_slices")
def test_every_update_is_labelled_with_its_pane(awkward_tables):
    feed = build_update_feed(
        build_vehicle_histories(awkward_tables.events),
        Catalogue.of(awkward_tables.policies),
    )
    labels = label_panes(feed).rows.select(
        "policy_id", "arrival_no", "session_start_ms", "pane_no", "is_closer"
    )
    assert_matches_sql(labels, awkward_tables.folder, load_sql("pane_labels"))


def test_keeps_later_arrival_when_earliest_timestamps_tie(spark):
    events = make_events_df(spark, event(0, 70), event(0, 80), event(1, 90))
    panes = speed_panes(
        build_update_feed(
            build_vehicle_histories(events), make_catalogue(spark, make_speed_policy())
        )
    )
    assert collect_sorted_rows(
        panes, "kept_arrival_no", "kept_speed", "n_updates", "closed_by"
    ) == [(2, 80, 3, "gap")]


@pytest.mark.usefixtures("tiny_slices")
def test_episode_with_tied_timestamps_is_one_violation_across_slices(spark):
    events = make_events_df(spark, *[event(0, 70)] * 200, event(1, 10))
    actual_df = detect_violations(events, make_catalogue(spark, make_speed_policy()))
    assert collect_sorted_rows(actual_df, "first_arrival_no", "duration_ms") == [
        (1, MINUTE_MS)
    ]


def test_timing_rejects_zero_gap():
    with pytest.raises(ValueError, match="positive"):
        Timing(gap_ms=0)
