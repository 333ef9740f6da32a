"""Tests for policy validation, versioning and event matching."""

import pytest

from curbwatch import Catalogue, Check, PolicyTimeline, match_policies, match_updates
from curbwatch.functions.rules import in_policy_zones
from curbwatch.operators import applicability
from curbwatch.operators.matching import split_by_type
from curbwatch.operators.notices import rematch_on_update
from curbwatch.operators.policies import (
    split_policies_by_validity,
    current_policies,
    normalize_speed_units,
    policies_in_force,
)
from curbwatch.operators.versions import match_updates_as_of
from curbwatch.settings import MINUTE_MS
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import (
    make_catalogue,
    event,
    make_events_df,
    make_policies_df,
    make_policy,
    make_rule,
    make_speed_policy,
    make_time_policy,
    versions_table,
)


def test_invalid_policies_are_rejected_with_first_applicable_reason(spark):
    policies_by_reason = {
        "no_id": make_policy(None),
        "no_rules": make_policy("a"),
        "invalid_rule": make_policy(
            "b", make_rule(), make_rule(units="hours", kind="Time")
        ),
        "type_mismatch": make_policy("c", make_rule(), kind=None),
    }
    accepted, rejected = split_policies_by_validity(
        make_policies_df(
            spark, *policies_by_reason.values(), make_policy("unbounded", make_rule())
        )
    )
    assert collect_sorted_rows(accepted, "policy_id") == [("unbounded",)]
    assert collect_sorted_rows(rejected, "entry_no", "reason") == list(
        enumerate(policies_by_reason, 1)
    )


def test_invalid_update_keeps_previous_version_in_force(spark):
    versions = versions_table(
        spark,
        (0, make_speed_policy()),
        (5, make_speed_policy(maximum=30)),
        (9, make_policy("p")),
    )
    assert collect_sorted_rows(current_policies(versions), "version_no") == [(2,)]
    assert collect_sorted_rows(
        current_policies(versions, as_of_ms=5 * MINUTE_MS - 1), "version_no"
    ) == [(1,)]


def test_normalize_speed_units_converts_to_mph(spark):
    policies = make_policies_df(
        spark,
        make_policy(
            "p", make_rule(maximum=160.9344), make_rule(maximum=7, units="mph")
        ),
        make_time_policy(),
    )
    rules = (
        normalize_speed_units(policies, "mph")
        .selectExpr("inline(rules)")
        .select("units", "maximum")
    )
    assert_same_rows(rules, [("mph", 100.0), ("mph", 7.0), ("minutes", 5.0)])


def test_zone_join_matches_join_on_overlap_condition(awkward_tables):
    events = awkward_tables.events.dropna(subset=["vehicle_id", "ts_ms"])
    expected = events.join(
        policies_in_force(awkward_tables.policies), in_policy_zones()
    )
    actual = match_policies(events, Catalogue.of(awkward_tables.policies))
    assert collect_sorted_rows(
        actual, "arrival_no", "policy_id"
    ) == collect_sorted_rows(expected, "arrival_no", "policy_id")


def test_match_on_later_rule_is_evaluated_against_first_rule(spark):
    catalogue = make_catalogue(
        spark,
        make_policy("p", make_rule("a", 60, rule_id="first"), make_rule("bc", 10)),
    )
    matches = match_policies(make_events_df(spark, event(0, 30, "cbb")), catalogue)
    assert collect_sorted_rows(matches, "rule_id", "is_violating") == [("first", False)]


def test_updates_are_routed_by_policy_type(spark):
    events = make_events_df(spark, event(0, 70), event(1, 20, zones=None))
    speed_updates, time_updates = split_by_type(
        match_updates(
            events, make_catalogue(spark, make_speed_policy(), make_time_policy())
        )
    )
    assert collect_sorted_rows(speed_updates, "speed", "matched", "rule_maximum") == [
        (70, True, 60),
        (20, False, None),
    ]
    assert collect_sorted_rows(time_updates, "policy_id", "matched") == [
        ("t", False),
        ("t", True),
    ]
    assert "speed" not in time_updates.columns


@pytest.fixture(scope="module")
def conditional(spark):
    """Return one vehicle's events and a catalogue of single-condition policies. The second event fails every condition."""
    catalogue = make_catalogue(
        spark,
        make_speed_policy("cars", matches={"vehicle_types": ["Car"]}),
        make_speed_policy("ending", ends_at_ms=MINUTE_MS),
        make_speed_policy("overridden"),
        make_policy(
            "miles", make_rule("y", 10, units="mph"), supersedes=["overridden"]
        ),
    )
    return (
        make_events_df(spark, event(0), event(1, zones="zy", vehicle_type="Bike")),
        catalogue,
    )


@pytest.mark.parametrize(
    ("enforce", "exits", "miles_maximum"),
    [
        ([], [], 10),
        (["vehicle_types"], ["cars"], 10),
        (["effective_period"], ["ending"], 10),
        (["supersession"], ["overridden"], 10),
        ([Check.SPEED_UNITS], [], 16.09344),
    ],
)
def test_each_check_is_enabled_by_name(conditional, enforce, exits, miles_maximum):
    updates = match_updates(*conditional, enforce=enforce).collect()
    assert [update.policy_id for update in updates if not update.matched] == exits
    assert [
        update.rule_maximum for update in updates if update.policy_id == "miles"
    ] == [pytest.approx(miles_maximum)]


def test_unknown_check_raises_value_error(conditional):
    with pytest.raises(ValueError, match="colour"):
        match_updates(*conditional, enforce=["colour"])


def test_each_check_works_as_standalone_filter(conditional):
    matches = match_policies(*conditional)
    all_matches = set(collect_sorted_rows(matches, "policy_id", "arrival_no"))
    for filtered_matches, dropped_policy_id in [
        (applicability.filter_vehicle_types(matches), "cars"),
        (applicability.filter_effective(matches), "ending"),
        (applicability.drop_superseded(matches, conditional[1]), "overridden"),
    ]:
        assert all_matches - set(
            collect_sorted_rows(filtered_matches, "policy_id", "arrival_no")
        ) == {(dropped_policy_id, 2)}


def test_policy_update_between_events_emits_notice_then_exit(spark):
    events = make_events_df(spark, event(0), event(8, zones="y"))
    timeline = PolicyTimeline.of(
        versions_table(
            spark, (3, make_speed_policy()), (5, make_speed_policy(zones="x"))
        )
    )
    assert collect_sorted_rows(
        rematch_on_update(events, timeline), "version_no", "notice_ts_ms"
    ) == [(1, 3 * MINUTE_MS)]
    assert collect_sorted_rows(
        match_updates_as_of(events, timeline), "arrival_no", "matched", "version_no"
    ) == [(2, False, 2)]
