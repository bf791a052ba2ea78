import pytest

from fundlens.plans import analytics, charts
from tests.compare import assert_same

CASES = [
    ("compound_returns", analytics.compound_returns, analytics.COMPOUND_RETURNS_SQL),
    ("top_funds", analytics.top_funds, analytics.TOP_FUNDS_SQL),
    ("leaderboard_horizons", analytics.leaderboard_horizons, analytics.LEADERBOARD_HORIZONS_SQL),
    ("investment_calculator", analytics.investment_calculator, analytics.INVESTMENT_CALCULATOR_SQL),
    ("calculator_grid", analytics.calculator_grid, analytics.CALCULATOR_GRID_SQL),
    ("growth_curves_all_funds", analytics.growth_curves_all_funds, analytics.GROWTH_CURVES_ALL_FUNDS_SQL),
    ("fund_search", analytics.fund_search, analytics.FUND_SEARCH_SQL),
    ("fund_coverage", analytics.fund_coverage, analytics.FUND_COVERAGE_SQL),
    ("performance_series", charts.performance_series, charts.PERFORMANCE_SERIES_SQL),
    ("benchmark_series", charts.benchmark_series, charts.BENCHMARK_SERIES_SQL),
    ("fund_growth_curve", charts.fund_growth_curve, charts.FUND_GROWTH_CURVE_SQL),
    ("index_growth_curve", charts.index_growth_curve, charts.INDEX_GROWTH_CURVE_SQL),
    ("inflation_growth_curve", charts.inflation_growth_curve, charts.INFLATION_GROWTH_CURVE_SQL),
    ("chart_curves", charts.chart_curves, charts.CHART_CURVES_SQL),
    ("top_funds_comparison", charts.top_funds_comparison, charts.TOP_FUNDS_COMPARISON_SQL),
    ("dashboard_period_views", charts.dashboard_period_views, charts.DASHBOARD_PERIOD_VIEWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_duckdb_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_catalog_is_sorted(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(analytics.fund_catalog(spark, tables), tables, analytics.FUND_CATALOG_SQL, ordered=True)
