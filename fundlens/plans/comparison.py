"""Jobs that compare funds with each other, with the benchmark and with the leaderboard.

The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import comparison as C
from fundlens.plans.analytics import STG_FUND_INFO_CTE, WS_CLASS, fact_of, registry_of
from fundlens.plans.mart import FACT_CTES
from fundlens.plans.sqltext import product_percent2, product_return4, round_ratio4, scaled
from fundlens.session import materialize
from fundlens.sources.tables import Tables


def fund_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility, deepest fall, beta and tracking error of every fund."""
    return C.fund_risk_report(fact_of(Tables(spark, tables_dir)))


def similar_funds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each registered fund, the five others whose monthly returns move most like its own."""
    t = Tables(spark, tables_dir)
    return C.similar_funds(fact_of(t), registry_of(t))


def scenario_peer_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each calculator scenario's fund among all funds over the same dates."""
    t = Tables(spark, tables_dir)
    return C.scenario_peer_rank(materialize(fact_of(t)), t.scenarios)


def leaderboard_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each month's top ten funds earned in the next month."""
    return C.leaderboard_backtest(materialize(fact_of(Tables(spark, tables_dir))))


FUND_RISK_REPORT_SQL = f"""
WITH {FACT_CTES},
m AS (SELECT *, product(1 + CAST(nominal_return AS DOUBLE)) OVER w AS value
      FROM fact WHERE nominal_return IS NOT NULL WINDOW w AS (PARTITION BY fund_ticker ORDER BY report_month)),
p AS (SELECT *, greatest(1, max(value) OVER (PARTITION BY fund_ticker ORDER BY report_month)) AS peak FROM m)
SELECT fund_ticker, count(*) AS months_count, stddev_samp(nominal_return) * sqrt(12) AS volatility,
       max((peak - value) / peak) AS max_drawdown,
       CASE WHEN min(index_return) < max(index_return)
            THEN covar_samp(nominal_return, index_return) / var_samp(index_return) END AS beta,
       stddev_samp(alpha_vs_index) * sqrt(12) AS tracking_error
FROM p GROUP BY fund_ticker HAVING count(*) > 1
"""

_X, _Y = scaled("a.nominal_return"), scaled("b.nominal_return")
SIMILAR_FUNDS_SQL = f"""
WITH {FACT_CTES}, {STG_FUND_INFO_CTE},
r AS (SELECT f.* FROM fact f JOIN stg_fund_info USING (fund_ticker) WHERE nominal_return IS NOT NULL),
pairs AS (
  SELECT a.fund_ticker, b.fund_ticker AS similar_ticker, count(*) AS n, sum({_X}) AS x, sum({_Y}) AS y,
         sum({_X} * {_Y}) AS xy, sum({_X} * {_X}) AS xx, sum({_Y} * {_Y}) AS yy
  FROM r a JOIN r b ON a.report_month = b.report_month AND a.fund_ticker <> b.fund_ticker GROUP BY ALL),
c AS (
  SELECT fund_ticker, similar_ticker, n AS shared_months,
         round((n * xy - x * y) / (sqrt(n * xx - x * x) * sqrt(n * yy - y * y)), 6) AS correlation
  FROM pairs WHERE n >= 12 AND n * xx > x * x AND n * yy > y * y)
SELECT fund_ticker, CAST(rank AS INTEGER) AS rank, similar_ticker, correlation, shared_months
FROM (SELECT *, row_number() OVER (PARTITION BY fund_ticker ORDER BY correlation DESC, similar_ticker) AS rank FROM c) t
WHERE rank <= 5
"""

SCENARIO_PEER_RANK_SQL = f"""
WITH {FACT_CTES},
m AS (SELECT scenario_id, upper(regexp_replace(ticker, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')) AS ticker, f.fund_ticker,
             count(*) AS n, {product_return4("coalesce(product(1 + CAST(f.real_return AS DOUBLE)), 1.0)")} AS real
      FROM scenarios s JOIN fact f ON f.nominal_return IS NOT NULL AND f.report_month BETWEEN s.from_date AND s.to_date
      WHERE amount > 0 GROUP BY ALL),
p AS (SELECT o.scenario_id, o.ticker, o.n AS months_count, o.real AS cumulative_real, m.fund_ticker, m.real
      FROM m o JOIN m ON o.ticker = o.fund_ticker AND m.scenario_id = o.scenario_id AND 5 * m.n >= 4 * o.n)
SELECT scenario_id, ticker, months_count, cumulative_real, count(*) AS peers,
       1 + count(*) FILTER (real > cumulative_real) AS rank,
       first(fund_ticker ORDER BY real DESC, fund_ticker) AS best_ticker, max(real) AS best_cumulative_real
FROM p GROUP BY ALL
"""


def _mean(c: str) -> str:
    return f"CASE WHEN count({c}) > 0 THEN {round_ratio4(f'sum({scaled(c)})', f'10000 * count({c})')} END"


def _grown(c: str) -> str:
    return product_percent2(f"coalesce(product(1 + CAST({c} AS DOUBLE)) OVER (ORDER BY report_month), 1.0)")


LEADERBOARD_BACKTEST_SQL = f"""
WITH {FACT_CTES},
months AS (SELECT CAST(unnest(generate_series(min(report_month) + INTERVAL 1 MONTH, max(report_month), INTERVAL 1 MONTH)) AS DATE) AS h
           FROM fact),
scores AS (
  SELECT h, fund_ticker, product(1 + CAST(real_return AS DOUBLE)) AS grown
  FROM months JOIN fact ON report_month BETWEEN h - INTERVAL 13 MONTH AND h - INTERVAL 1 MONTH
  WHERE nominal_return IS NOT NULL AND real_return IS NOT NULL GROUP BY ALL HAVING 5 * count(*) >= 48),
leaders AS (
  SELECT h, fund_ticker FROM scores
  QUALIFY row_number() OVER (PARTITION BY h ORDER BY CAST(grown - 1 AS DECIMAL(28,10)) DESC, fund_ticker) <= 10),
held AS (
  SELECT h AS report_month, count(*) AS leaders, count(nominal_return) AS held, {_mean("nominal_return")} AS leaders_return
  FROM leaders l LEFT JOIN fact f ON f.fund_ticker = l.fund_ticker AND f.report_month = h GROUP BY h),
every AS (SELECT report_month, {_mean("nominal_return")} AS funds_return, max(index_return) AS index_return FROM fact GROUP BY report_month)
SELECT report_month, leaders, held, leaders_return, funds_return, index_return, {_grown("leaders_return")} AS leaders_pct,
       {_grown("funds_return")} AS funds_pct, {_grown("index_return")} AS index_pct
FROM held LEFT JOIN every USING (report_month)
"""
