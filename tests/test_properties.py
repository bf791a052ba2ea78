"""Properties that tie independent jobs together on the stored test tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlens.operators import analytics as A
from fundlens.operators import charts as C
from fundlens.operators import returns as R
from fundlens.operators import staging
from fundlens.sources.tables import SCHEMAS, Tables


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_compound_return_tracks_price_ratio(spark, request, folder):
    """Compounding the rounded monthly returns stays within the rounding bound of last / first - 1."""
    t = Tables(spark, request.getfixturevalue(folder))
    months = R.fund_returns(t.raw_fund_prices).where(F.col("nominal_return").isNotNull())
    per = months.groupBy("fund_ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.product(1 + F.col("nominal_return").cast("double")).alias("p"),
        F.min_by("prev_month_end_price", "report_month").alias("first"),
        F.max_by("month_end_price", "report_month").alias("last"),
    ).collect()
    assert per
    for r in per:
        ratio = float(r["last"]) / float(r["first"])
        # each month's factor is off by at most 0.00005 after rounding
        bound = r.p * ((1 + 0.00005 / 0.5) ** r.n - 1) + 1e-9
        assert abs(r.p - ratio) <= bound, (r.fund_ticker, r.p, ratio, bound)


def test_curve_end_equals_calculator_result(spark, small_dir):
    """For one fund charted alone, the last curve point is the calculator's nominal return in percent."""
    t = Tables(spark, small_dir)
    fact = R.fund_monthly_performance(t.raw_fund_prices, t.raw_index_prices, t.raw_macro)
    funds = [r.fund_ticker for r in fact.where("nominal_return IS NOT NULL").select("fund_ticker").distinct().collect()]
    start, end = dt.date(2020, 1, 1), dt.date(2026, 6, 30)
    requests = spark.createDataFrame([(i, f, start, end) for i, f in enumerate(funds)], SCHEMAS["chart_requests"])
    scenarios = spark.createDataFrame([(i, f, 100.0, start, end) for i, f in enumerate(funds)], SCHEMAS["scenarios"])
    inflation = R.monthly_inflation(staging.stage_macro(t.raw_macro))
    curves = C.chart_curves(C.parse_requests(requests), fact, inflation)
    last = {r.request_id: r.cumulative_pct for r in curves.where(F.col("series") != "RXIDX").where(
        F.col("series") != C.INFLATION_SERIES).groupBy("request_id").agg(
        F.max_by("cumulative_pct", "report_month").alias("cumulative_pct")).collect()}
    calc = {r.scenario_id: r for r in A.investment_calculator(fact, scenarios).collect()}
    checked = 0
    for i, r in calc.items():
        if r.months_count == 0:
            assert i not in last
            continue
        expected = (r.cumulative_nominal * 100).quantize(Decimal("0.01"))
        assert abs(last[i] - expected) <= Decimal("0.01"), (r.ticker, last[i], r.cumulative_nominal)
        checked += 1
    assert checked > 0
