import math

import pytest

from fundlens.plans import analytics, mart
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "mid_dir"])
def test_return_quantiles_within_rank_tolerance(spark, request, folder):
    d = request.getfixturevalue(folder)
    _, rows = duckdb_rows(d, mart.FUND_MONTHLY_PERFORMANCE_SQL)
    by_month = {}
    for r in rows:
        if r[2] is not None:
            by_month.setdefault(r[1], []).append(r[2])
    got = {r.report_month: r for r in analytics.approx_return_quantiles(spark, d).collect()}
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[month].funds == n
        for q, est in zip((0.1, 0.5, 0.9), (got[month].p10, got[month].p50, got[month].p90)):
            target = math.ceil(q * n)
            lo = values.index(est) + 1
            hi = n - values[::-1].index(est)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n or abs(target - lo) <= 0.01 * n or abs(target - hi) <= 0.01 * n


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "mid_dir"])
def test_active_funds_close_to_exact(spark, request, folder):
    d = request.getfixturevalue(folder)
    _, rows = duckdb_rows(d, "WITH " + mart.STAGED_FUND_PRICES_CTE +
                          " SELECT CAST(date_trunc('month', trade_date) AS DATE), count(DISTINCT fund_ticker)"
                          " FROM stg_fund_prices GROUP BY 1")
    exact = dict(rows)
    got = {r.report_month: r.active_funds for r in analytics.approx_active_funds(spark, d).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= (1 if n < 20 else 0.05 * n)
