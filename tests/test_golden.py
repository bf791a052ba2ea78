"""A hand-sized data set with expected values worked out by hand in exact decimals.

The tickers, prices and rates are made up for the test. Load 2 is newer than load 1.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from fundlens.operators import analytics as A
from fundlens.operators import charts as C
from fundlens.operators import returns as R
from fundlens.operators import staging
from fundlens.sources.tables import SCHEMAS

L1, L2 = dt.datetime(2024, 5, 1, 6), dt.datetime(2024, 5, 2, 6)

PRICES = [
    ("AAAA", "2023-12-29", "100", "10", L1),
    ("AAAA", "2024-01-15", "104", "10", L1),
    ("AAAA", "2024-01-31", "105", "99", L1),
    (" aaaa ", "2024-01-31", "110", "20", L2),
    ("AAAA", "2024-02-28", "99", "10", L1),
    ("AAAA", "2024-02-28", None, "77", L2),
    ("AAAA", "2024-03-29", "108.9", "10", L1),
    ("AAAA", "2024-04-30", "119.79", "10", L1),
    ("BBBB", "2023-12-29", "200", "5", L1),
    ("BBBB", "2024-01-31", "200.01", "5", L1),
    ("BBBB", "2024-03-29", "220.011", None, L1),
    ("CCCC", "2024-01-31", "50", "1", L1),
    ("CCCC", "2024-02-29", "55", "1", L1),
    ("CCCC", "2024-03-29", "60.5", "1", L1),
]
INDEX = [("RXIDX", "2023-12-29", "3000"), ("RXIDX", "2024-01-31", "3150"),
         ("RXIDX", "2024-02-29", "3087"), ("RXIDX", "2024-03-29", "3087")]
MACRO = [("2024-01-01", "16.00", "7.00", L1), ("2024-01-01", "16.00", "7.44", L2),
         ("2024-02-01", "16.00", "7.69", L1), ("2024-03-01", "16.00", "7.72", L1)]
REGISTRY = [("AAAA", "Фонд А", "A", "XX1", "1"), ("BBBB", "Фонд Б", "B", "XX2", "2")]


@pytest.fixture(scope="module")
def golden(spark):
    prices = spark.createDataFrame(
        [(s, d, None, None, None, c, None, v, t, i) for i, (s, d, c, v, t) in enumerate(PRICES)], SCHEMAS["raw_fund_prices"])
    index = spark.createDataFrame(
        [(s, d, None, None, None, c, None, None, L1, i) for i, (s, d, c) in enumerate(INDEX)], SCHEMAS["raw_index_prices"])
    macro = spark.createDataFrame([(p, k, f, "4.00", t, i) for i, (p, k, f, t) in enumerate(MACRO)], SCHEMAS["raw_macro"])
    registry = spark.createDataFrame([(*r, L1, i) for i, r in enumerate(REGISTRY)], SCHEMAS["raw_fund_info"])
    fact = R.fund_monthly_performance(prices, index, macro)
    return {"prices": prices, "index": index, "macro": macro, "registry": staging.stage_fund_info(registry),
            "fact": fact}


def _m(y, m):
    return dt.date(y, m, 1)


EXPECTED_FACT = {
    ("AAAA", _m(2023, 12)): (None, None, None, None, None, D("10")),
    ("AAAA", _m(2024, 1)): (D("0.1000"), D("0.0500"), D("0.0934"), D("0.0500"), D("16.00"), D("30")),
    ("AAAA", _m(2024, 2)): (D("-0.1000"), D("-0.0200"), D("-0.1055"), D("-0.0800"), D("16.00"), D("10")),
    ("AAAA", _m(2024, 3)): (D("0.1000"), D("0.0000"), D("0.0932"), D("0.1000"), D("16.00"), D("10")),
    ("AAAA", _m(2024, 4)): (D("0.1000"), None, None, None, None, D("10")),
    ("BBBB", _m(2023, 12)): (None, None, None, None, None, D("5")),
    ("BBBB", _m(2024, 1)): (D("0.0001"), D("0.0500"), D("-0.0059"), D("-0.0499"), D("16.00"), D("5")),
    ("BBBB", _m(2024, 3)): (D("0.1000"), D("0.0000"), D("0.0932"), D("0.1000"), D("16.00"), None),
    ("CCCC", _m(2024, 1)): (None, D("0.0500"), None, None, D("16.00"), D("1")),
    ("CCCC", _m(2024, 2)): (D("0.1000"), D("-0.0200"), D("0.0932"), D("0.1200"), D("16.00"), D("1")),
    ("CCCC", _m(2024, 3)): (D("0.1000"), D("0.0000"), D("0.0932"), D("0.1000"), D("16.00"), D("1")),
}


def test_fact_table(golden):
    got = {(r.fund_ticker, r.report_month): tuple(r)[2:] for r in golden["fact"].collect()}
    assert got == EXPECTED_FACT


def test_leaderboards(golden):
    three = A.top_funds(golden["fact"], golden["registry"], dt.date(2024, 4, 30), months=3).collect()
    assert [(r.rank, r.fund_ticker, r.cumulative_nominal, r.cumulative_real, r.months_count) for r in three] == [
        (1, "AAAA", D("0.0890"), D("0.0692"), 3)]
    two = A.top_funds(golden["fact"], golden["registry"], dt.date(2024, 4, 30), months=2).collect()
    assert [(r.fund_ticker, r.fund_name, r.cumulative_nominal, r.cumulative_real, r.months_count) for r in two] == [
        ("CCCC", None, D("0.2100"), D("0.1951"), 2), ("AAAA", "Фонд А", D("-0.0100"), D("-0.0221"), 2)]


def test_calculator(spark, golden):
    scenarios = spark.createDataFrame(
        [(1, " aaaa", 100000.0, dt.date(2024, 1, 1), dt.date(2024, 4, 30)),
         (2, "AAAA", 100000.0, dt.date(2024, 1, 15), dt.date(2024, 3, 1)),
         (3, "ZZZZ", 100.0, dt.date(2024, 1, 1), dt.date(2024, 4, 30)),
         (4, "AAAA", 0.0, dt.date(2024, 1, 1), dt.date(2024, 4, 30))],
        SCHEMAS["scenarios"])
    got = {r.scenario_id: r for r in A.investment_calculator(golden["fact"], scenarios).collect()}
    assert set(got) == {1, 2, 3}
    one, two, none = got[1], got[2], got[3]
    assert (one.ticker, one.months_count, one.cumulative_nominal, one.cumulative_real) == ("AAAA", 4, D("0.1979"), D("0.0692"))
    assert (one.nominal_final_value, one.real_final_value) == (119790.0, 106920.02)
    assert (two.months_count, two.cumulative_nominal, two.cumulative_real) == (2, D("-0.0100"), D("-0.0221"))
    assert (two.nominal_final_value, two.real_final_value) == (99000.0, 97786.74)
    assert none.months_count == 0 and none.cumulative_nominal is None and none.real_final_value is None


def test_curves(spark, golden):
    requests = spark.createDataFrame([(7, "AAAA, bbbb,,AAAA", dt.date(2024, 1, 1), dt.date(2024, 4, 30))],
                                     SCHEMAS["chart_requests"])
    inflation = R.monthly_inflation(staging.stage_macro(golden["macro"]))
    curves = C.chart_curves(C.parse_requests(requests), golden["fact"], inflation).collect()
    series = {}
    for r in sorted(curves, key=lambda r: r.report_month):
        series.setdefault(r.series, []).append(r.cumulative_pct)
    assert series["AAAA"] == [D("10.00"), D("-1.00"), D("8.90"), D("19.79")]
    assert series["BBBB"] == [D("0.01"), D("0.01"), D("10.01"), D("10.01")]
    assert series["RXIDX"] == [D("5.00"), D("2.90"), D("2.90"), D("2.90")]
    assert series["Инфляция"] == [D("0.60"), D("1.22"), D("1.85"), D("1.85")]


def test_result_independent_of_partitioning_and_order(spark, golden):
    shuffled = golden["prices"].repartition(5).orderBy("ingest_seq", ascending=False)
    again = R.fund_monthly_performance(shuffled, golden["index"].repartition(3), golden["macro"].coalesce(1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, golden["fact"].collect()))
