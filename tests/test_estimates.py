"""Tests that compare sketch-based estimates with exact results."""

import pyarrow.parquet as pq
import pytest

from curbwatch.queries import estimates
from curbwatch.queries.definitions import load_sql
from tests.support import brute_force
from tests.support.compare import assert_same_rows, connect, collect_sorted_rows


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward_tables):
    return f"{data_dir}/sf0.01" if request.param == "sample" else awkward_tables.folder


def index_by_group(rows):
    return {(first_key, second_key): values for first_key, second_key, *values in rows}


def query_exact_results(tables_dir, query_name):
    return index_by_group(connect(tables_dir).sql(load_sql(query_name)).fetchall())


def assert_close_counts(actual, expected):
    actual = index_by_group(collect_sorted_rows(actual))
    assert actual.keys() == expected.keys()
    for group, (n_rows, estimate) in actual.items():
        assert [n_rows, pytest.approx(estimate, rel=0.05, abs=1)] == expected[group]
        assert estimate >= 1


def assert_close_quantiles(actual, expected, probabilities):
    actual = index_by_group(collect_sorted_rows(actual))
    assert actual.keys() == expected.keys()
    for group, (n_values, *quantiles) in actual.items():
        (values,) = expected[group]
        assert n_values == len(values)
        for probability, quantile in zip(probabilities, quantiles, strict=True):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.01) * n_values
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.01) * n_values
            )


def test_approx_vehicles_per_zone(spark, folder):
    assert_close_counts(
        estimates.approx_zone_vehicles(spark, folder),
        query_exact_results(folder, "exact_zone_vehicles"),
    )


def test_approx_offenders_per_trailing_week(spark, folder):
    assert_close_counts(
        estimates.approx_weekly_offenders(spark, folder),
        query_exact_results(folder, "exact_weekly_offenders"),
    )


def test_approx_speed_quantiles(spark, folder):
    actual = estimates.approx_speed_quantiles(spark, folder).toArrow()
    assert_close_quantiles(
        actual.drop("rule_maximum"),
        query_exact_results(folder, "speeds_per_policy_day"),
        (0.5, 0.85, 0.99),
    )

    policies = (
        pq.read_table(f"{folder}/policies.parquet").sort_by("entry_no").to_pylist()
    )
    limits = {
        policy["policy_id"]: policy["rules"][0]["maximum"]
        for policy in policies
        if brute_force.is_valid(policy)
    }
    reported_limits = collect_sorted_rows(actual, "policy_id", "rule_maximum")
    assert_same_rows(
        reported_limits,
        [(policy_id, limits[policy_id]) for policy_id, _ in reported_limits],
    )


def test_approx_dwell_quantiles(spark, folder):
    actual = estimates.approx_stay_quantiles(spark, folder)
    assert_close_quantiles(
        actual, query_exact_results(folder, "stays_per_policy_hour"), (0.5, 0.9, 0.99)
    )


def test_approx_heavy_hitter_vehicles(spark, folder):
    actual = index_by_group(
        collect_sorted_rows(estimates.approx_flooding_trackers(spark, folder))
    )
    for group, (daily_total, n_rows) in query_exact_results(
        folder, "rows_per_vehicle_day"
    ).items():
        if group in actual:
            assert n_rows >= 0.005 * daily_total
            assert actual.pop(group) == [
                daily_total,
                pytest.approx(n_rows, abs=0.005 * daily_total),
            ]
        else:
            assert n_rows <= 0.01 * daily_total
    assert not actual
