"""Chart jobs: per-request series and growth curves, and the dashboard's default views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import analytics as A
from fundlens.operators import charts as C
from fundlens.operators import returns as R
from fundlens.operators import staging
from fundlens.plans.analytics import (
    AS_OF_CTE, WS_CLASS, fact_of, leaderboard_sql, registry_of, resolve_as_of,
)
from fundlens.plans.mart import FACT_CTES
from fundlens.plans.sqltext import product_percent2
from fundlens.session import materialize
from fundlens.sources.tables import Tables

DASHBOARD_PERIODS = (3, 6, 12, 36)


class _Inputs:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.t = Tables(spark, tables_dir)
        self.fact = materialize(fact_of(self.t))
        self.inflation = R.monthly_inflation(staging.stage_macro(self.t.raw_macro))

    def requests(self) -> DataFrame:
        return C.parse_requests(self.t.chart_requests)


def performance_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of each chart request's funds within its date bounds."""
    i = _Inputs(spark, tables_dir)
    return C.performance_series(i.fact, i.requests())


def benchmark_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark return, key rate and monthly inflation per chart request and month."""
    i = _Inputs(spark, tables_dir)
    return C.benchmark_series(i.requests(), C.benchmark_months(i.fact, i.inflation))


def fund_growth_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running compounded return of each requested fund on its request's month axis."""
    i = _Inputs(spark, tables_dir)
    parsed = i.requests()
    perf = C.performance_series(i.fact, parsed)
    return C.fund_growth_curve(parsed, perf, C.month_axis(perf))


def index_growth_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running compounded benchmark return over each request's month axis."""
    i = _Inputs(spark, tables_dir)
    parsed = i.requests()
    perf = C.performance_series(i.fact, parsed)
    bseries = C.benchmark_series(parsed, C.benchmark_months(i.fact, i.inflation))
    return C.index_growth_curve(C.month_axis(perf), bseries)


def inflation_growth_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running compounded inflation over each request's month axis."""
    i = _Inputs(spark, tables_dir)
    parsed = i.requests()
    perf = C.performance_series(i.fact, parsed)
    bseries = C.benchmark_series(parsed, C.benchmark_months(i.fact, i.inflation))
    return C.inflation_growth_curve(C.month_axis(perf), bseries)


def chart_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund, benchmark and inflation curves of every stored chart request."""
    i = _Inputs(spark, tables_dir)
    return C.chart_curves(i.requests(), i.fact, i.inflation)


def _period_requests(i: _Inputs, as_of: dt.date, periods, all_time: bool) -> DataFrame:
    """One chart request per dashboard period, holding that period's top five funds."""
    board = A.leaderboard(i.fact, registry_of(i.t), as_of, sorted(set(periods) | ({12} if all_time else set())), 10)
    top5 = board.where(F.col("rank") <= 5)
    reqs = []
    if periods:
        bounded = top5.where(F.col("months").isin(list(periods)))
        lower = F.add_months(F.lit(as_of), -F.col("months"))
        reqs.append(C.requests_from_ranking(bounded, "months", from_date=lower))
    if all_time:
        reqs.append(C.requests_from_ranking(top5.where(F.col("months") == 12), F.lit(0)))
    out = reqs[0]
    for r in reqs[1:]:
        out = out.unionByName(r)
    return out


def top_funds_comparison(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                         months: int = 3) -> DataFrame:
    """The dashboard's default view: top five funds of the last N months beside benchmark and inflation."""
    i = _Inputs(spark, tables_dir)
    reqs = _period_requests(i, resolve_as_of(i.t, as_of), [months], all_time=False)
    return C.chart_curves(reqs, i.fact, i.inflation).select("series", "report_month", "cumulative_pct")


def dashboard_period_views(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every period view of the dashboard (3, 6, 12, 36 months and all time) in one job."""
    i = _Inputs(spark, tables_dir)
    reqs = _period_requests(i, resolve_as_of(i.t, as_of), DASHBOARD_PERIODS, all_time=True)
    curves = C.chart_curves(reqs, i.fact, i.inflation)
    return curves.select(F.col("request_id").cast("int").alias("period"), "series", "report_month", "cumulative_pct")


# --- the same results stated in DuckDB SQL ---------------------------------

_REQ_FROM_TABLE = f"""
req AS (
  SELECT request_id, from_date, to_date, unnest(tk) AS fund_ticker FROM (
    SELECT request_id, from_date, to_date,
           list_distinct(list_filter(list_transform(string_split(tickers, ','),
               lambda x: upper(regexp_replace(x, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g'))), lambda x: x <> '')) AS tk
    FROM chart_requests) t)
"""


def chart_sql(req_cte: str, extra_ctes: str = "") -> str:
    """CTEs for perf, axis, bseries and curves given a ``req`` CTE (request_id, from_date, to_date, fund_ticker)."""
    bounds = "({m} >= r.from_date OR r.from_date IS NULL) AND ({m} <= r.to_date OR r.to_date IS NULL)"
    return f"""
WITH {FACT_CTES}, {extra_ctes} {req_cte},
perf AS (
  SELECT r.request_id, f.fund_ticker, f.report_month, f.nominal_return, f.real_return, f.index_return,
         f.alpha_vs_index, f.key_rate
  FROM req r JOIN fact f ON f.fund_ticker = r.fund_ticker AND f.nominal_return IS NOT NULL
   AND {bounds.format(m="f.report_month")}),
bm AS (
  SELECT b.report_month, b.index_return, b.key_rate, mi.monthly_inflation
  FROM (SELECT report_month, max(index_return) AS index_return, max(key_rate) AS key_rate
        FROM fact WHERE index_return IS NOT NULL GROUP BY report_month) b
  LEFT JOIN monthly_inflation mi ON mi.report_month = b.report_month),
bseries AS (
  SELECT r.request_id, b.report_month, b.index_return, b.key_rate, b.monthly_inflation
  FROM (SELECT DISTINCT request_id, from_date, to_date FROM req) r JOIN bm b ON {bounds.format(m="b.report_month")}),
axis AS (SELECT DISTINCT request_id, report_month FROM perf),
fcurve AS (
  SELECT g.request_id, g.fund_ticker, g.report_month,
         {product_percent2("product(1 + CAST(coalesce(p.nominal_return, 0) AS DOUBLE)) OVER (PARTITION BY g.request_id, g.fund_ticker ORDER BY g.report_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")} AS cumulative_pct
  FROM (SELECT DISTINCT r.request_id, r.fund_ticker, a.report_month FROM req r JOIN axis a ON a.request_id = r.request_id) g
  LEFT JOIN perf p ON p.request_id = g.request_id AND p.fund_ticker = g.fund_ticker AND p.report_month = g.report_month),
icurve AS (
  SELECT a.request_id, a.report_month,
         {product_percent2("product(1 + CAST(coalesce(b.index_return, 0) AS DOUBLE)) OVER (PARTITION BY a.request_id ORDER BY a.report_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")} AS cumulative_pct
  FROM axis a LEFT JOIN bseries b ON b.request_id = a.request_id AND b.report_month = a.report_month
  WHERE a.request_id IN (SELECT request_id FROM bseries)),
infcurve AS (
  SELECT a.request_id, a.report_month,
         {product_percent2("product(1 + CAST(coalesce(b.monthly_inflation, 0) AS DOUBLE)) OVER (PARTITION BY a.request_id ORDER BY a.report_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")} AS cumulative_pct
  FROM axis a LEFT JOIN bseries b ON b.request_id = a.request_id AND b.report_month = a.report_month
  WHERE a.request_id IN (SELECT request_id FROM bseries)),
curves AS (
  SELECT request_id, fund_ticker AS series, report_month, cumulative_pct FROM fcurve
  UNION ALL SELECT request_id, 'RXIDX', report_month, cumulative_pct FROM icurve
  UNION ALL SELECT request_id, '{C.INFLATION_SERIES}', report_month, cumulative_pct FROM infcurve)
"""


_CHART = chart_sql(_REQ_FROM_TABLE)

PERFORMANCE_SERIES_SQL = _CHART + " SELECT * FROM perf"
BENCHMARK_SERIES_SQL = _CHART + " SELECT * FROM bseries"
FUND_GROWTH_CURVE_SQL = _CHART + " SELECT * FROM fcurve"
INDEX_GROWTH_CURVE_SQL = _CHART + " SELECT * FROM icurve"
INFLATION_GROWTH_CURVE_SQL = _CHART + " SELECT * FROM infcurve"
CHART_CURVES_SQL = _CHART + " SELECT * FROM curves"


def _ranked_req_cte(periods, all_time: bool) -> str:
    board = leaderboard_sql(sorted(set(periods) | ({12} if all_time else set())), 10)
    parts = []
    if periods:
        plist = ", ".join(str(p) for p in periods)
        parts.append(
            f"SELECT months AS request_id, CAST(p.as_of - to_months(months) AS DATE) AS from_date, "
            f"CAST(NULL AS DATE) AS to_date, fund_ticker FROM board, params p WHERE rank <= 5 AND months IN ({plist})"
        )
    if all_time:
        parts.append(
            "SELECT 0 AS request_id, CAST(NULL AS DATE) AS from_date, CAST(NULL AS DATE) AS to_date, fund_ticker "
            "FROM board WHERE rank <= 5 AND months = 12"
        )
    union = " UNION ALL ".join(parts)
    return f"{AS_OF_CTE}, board AS ({board}), req AS ({union})"


TOP_FUNDS_COMPARISON_SQL = chart_sql("", _ranked_req_cte([3], False)) + \
    " SELECT series, report_month, cumulative_pct FROM curves"

DASHBOARD_PERIOD_VIEWS_SQL = chart_sql("", _ranked_req_cte(DASHBOARD_PERIODS, True)) + \
    " SELECT CAST(request_id AS INTEGER) AS period, series, report_month, cumulative_pct FROM curves"

