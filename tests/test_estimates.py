"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from math import ceil, floor

import pytest

from starmart.reports import estimates
from starmart.rules import DURATIONS
from tests.comparing import run_star_schema_sql, collect_sorted_tuples

PERIODS_SQL = "unnest([strftime(date, '%Y-%m'), year::VARCHAR, 'all']) AS period"
ACTIVITY_COUNTS_SQL = """
    count(*) AS services, count(DISTINCT id_usuario) AS requesters,
    count(DISTINCT nullif(id_sede, -1)) AS sites,
    count(DISTINCT nullif(id_mensajero, -1)) AS couriers
"""


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimate, exact) -> None:
    assert estimate.services == exact["services"]
    for name in ("requesters", "sites", "couriers"):
        assert estimate[name] == pytest.approx(exact[name], rel=0.05, abs=2)


def test_percentile_rank_error_is_within_half_percent(spark, folder):
    services = run_star_schema_sql(
        folder, f"SELECT COLUMNS('^tiempo_'), {PERIODS_SQL} FROM services"
    )
    exact = {
        (period, measure): sorted(rows[column].dropna())
        for period, rows in services.groupby("period")
        for measure, column in DURATIONS.items()
        if not period.isdigit() and rows[column].notna().any()
    }
    actual = estimates.approx_phase_percentiles(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for row in actual:
        values, n = exact[row[:2]], row.timed_services
        assert n == len(values)
        assert row.p50 <= row.p95 <= row.p99
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            min_rank = max(floor((quantile - 0.005) * n), 1)
            max_rank = min(ceil((quantile + 0.005) * n) + 1, n)
            assert (
                values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9
            )


def test_approx_active_counts_merge_across_months(spark, folder, target):
    by_period_sql = f"SELECT period, {ACTIVITY_COUNTS_SQL} FROM (SELECT *, {PERIODS_SQL} FROM services) GROUP BY period"
    exact = run_star_schema_sql(folder, by_period_sql).set_index("period")
    actual = estimates.approx_active_counts(spark, folder, target).collect()
    assert sorted(row.period for row in actual) == sorted(exact.index)
    for row in actual:
        assert_close_counts(row, exact.loc[row.period])

    two_months_sql = f"SELECT {ACTIVITY_COUNTS_SQL} FROM services WHERE year = 2024 AND month IN (2, 9)"
    merged_estimate = estimates.estimate_activity_for_months(
        spark, target, ["2024-02", "2024-09"]
    ).first()
    assert_close_counts(
        merged_estimate, run_star_schema_sql(folder, two_months_sql).iloc[0]
    )


def test_reports_all_hot_keys_and_no_low_frequency_keys(spark, folder):
    actual = collect_sorted_tuples(estimates.approx_hot_keys(spark, folder))
    for table, columns in estimates.SKEW_PRONE_COLUMNS.items():
        for column in columns:
            key_counts_sql = f"SELECT {column}, count({column}) AS n FROM {table} GROUP BY 1 HAVING n > 0"
            exact = dict(
                run_star_schema_sql(folder, key_counts_sql).itertuples(index=False)
            )
            total = sum(exact.values())
            reported = {
                row[1]: row[2:] for row in actual if row[0] == f"{table}.{column}"
            }
            assert {
                key for key, row_count in exact.items() if row_count >= 0.01 * total
            } <= reported.keys()
            for key, (estimate, total_rows) in reported.items():
                assert total_rows == total
                assert exact[key] >= 0.005 * total >= abs(estimate - exact[key])
