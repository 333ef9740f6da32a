"""Tests that compare query results with their reference SQL, for queries expressible in SQL."""

from collections.abc import Callable

import pytest

from curbwatch.queries import matches, policies, reports, streams, violations
from curbwatch.queries.definitions import load_sql
from tests.support.compare import assert_matches_sql

POLICY_QUERIES = [
    policies.validate_rules,
    policies.validate_policies,
    policies.normalize_rule_units,
    policies.policy_history,
    policies.upsert_policies,
    policies.supersession_chains,
    policies.policy_overlap_groups,
]
SINGLE_EVENT_QUERIES = [
    policies.policy_conflicts,
    matches.match_policies,
    matches.first_violated_rule,
    matches.match_applicability,
    matches.zone_rule_breaches,
    matches.latest_events,
    reports.policy_change_impact,
    reports.zone_coverage,
    reports.telemetry_quality,
]
HISTORY_QUERIES = [
    matches.match_updates,
    matches.policy_exits,
    matches.match_updates_as_of,
    matches.rematch_on_update,
    matches.vehicle_timeouts,
    matches.match_notices,
    matches.active_matches,
    violations.match_sessions,
    violations.speed_panes,
    violations.dwell_panes,
    violations.short_stays,
    violations.detect_violations,
    violations.detect_violations_literal,
    violations.detect_violations_enforced,
    violations.detect_violations_as_of,
    reports.repeat_offenders,
    reports.violation_incidents,
    reports.speeding_severity,
    reports.violation_evidence,
    reports.violation_totals,
    reports.limit_what_if,
    reports.gap_sensitivity,
    reports.zone_visits,
    reports.zone_peak_occupancy,
    reports.zone_speed_profile,
    reports.zone_crossings,
    reports.speeding_areas,
    reports.late_events,
]


def assert_query_matches_sql(query: Callable, spark, data_dir: str) -> None:
    assert_matches_sql(query(spark, data_dir), data_dir, load_sql(query.__name__))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "query",
    [
        *POLICY_QUERIES,
        *SINGLE_EVENT_QUERIES,
        violations.detect_violations,
        matches.match_notices,
    ],
)
def test_query_matches_sql_on_edge_cases_without_broadcast(
    spark, awkward_tables, query
):
    assert_query_matches_sql(query, spark, awkward_tables.folder)
