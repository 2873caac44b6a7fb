"""Test that approximate aggregates match the exact results within their error bounds."""

import math

import pytest

from tests.comparison import fetch_rows
from wardhouse.plans.reports import queries

pytestmark = pytest.mark.parametrize("lake", ["medium_lake", "odd_lake", "empty_lake"])


def test_cost_quantiles_are_within_rank_error_bound(spark, request, lake):
    lake_dir = request.getfixturevalue(lake)
    sql = "SELECT apr_drg_code, list_sort(list(total_costs)) FROM fact WHERE isfinite(total_costs) GROUP BY 1"
    costs_by_code = dict(fetch_rows(sql, lake_dir))
    estimates = queries.approx_cost_quantiles(spark, lake_dir).collect()
    assert {row[0]: row.cost_count for row in estimates} == {
        code: len(costs) for code, costs in costs_by_code.items()
    }
    for code, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.001) * count)
            max_rank = math.ceil((probability + 0.001) * count)
            assert estimate in costs_by_code[code][max(min_rank - 1, 0) : max_rank]


def test_distinct_profile_counts_are_within_five_percent(spark, request, lake):
    lake_dir = request.getfixturevalue(lake)
    count_exprs = "count(*), count(DISTINCT (facility_id, age_group, gender, race, apr_drg_code, days_of_stay))"
    sql = f"""
        SELECT 'year', discharge_year, {count_exprs} FROM fact GROUP BY discharge_year
        UNION ALL SELECT 'all', NULL, {count_exprs} FROM fact
    """
    exact_counts = {row[:3]: row[3] for row in fetch_rows(sql, lake_dir)}
    estimates = {
        row[:3]: row[3]
        for row in queries.approx_distinct_profiles(spark, lake_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
