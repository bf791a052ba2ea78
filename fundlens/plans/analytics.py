"""Jobs answering ranking, comparison and investment questions from the fact table.

``as_of`` defaults to the newest trade date with a close in the stored quotes:
the jobs report "as of the latest data" and never read the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import analytics as A
from fundlens.operators import returns as R
from fundlens.operators import search, staging
from fundlens.plans.mart import FACT_CTES, STAGE_FUND_INFO_SQL
from fundlens.plans.sqltext import product_percent2, product_return4
from fundlens.sources.tables import Tables


def fact_of(t: Tables) -> DataFrame:
    return R.fund_monthly_performance(t.raw_fund_prices, t.raw_index_prices, t.raw_macro)


def registry_of(t: Tables) -> DataFrame:
    return staging.stage_fund_info(t.raw_fund_info)


def latest_trade_date(raw_prices: DataFrame) -> dt.date | None:
    """Newest trade date that has a close: one scalar aggregate, no shuffle of rows."""
    row = raw_prices.where(F.col("close").isNotNull()).agg(F.max(F.col("tradedate").cast("date"))).first()
    return row[0]


def resolve_as_of(t: Tables, as_of: dt.date | None) -> dt.date:
    return as_of if as_of is not None else latest_trade_date(t.raw_fund_prices)


def compound_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fund's compounded nominal and real return over its whole history."""
    return A.compound_returns(fact_of(Tables(spark, tables_dir)))


def top_funds(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, months: int = 12,
              limit: int = 10) -> DataFrame:
    """Best funds by compounded real return over the last N months, with 80% coverage."""
    t = Tables(spark, tables_dir)
    return A.top_funds(fact_of(t), registry_of(t), resolve_as_of(t, as_of), months, limit)


def leaderboard_horizons(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                         limit: int = 10) -> DataFrame:
    """The leaderboard for 3, 6, 12 and 36 months in one pass."""
    t = Tables(spark, tables_dir)
    return A.leaderboard(fact_of(t), registry_of(t), resolve_as_of(t, as_of), A.HORIZONS, limit)


def investment_calculator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final nominal and real value of every stored calculator scenario."""
    t = Tables(spark, tables_dir)
    return A.investment_calculator(fact_of(t), t.scenarios)


def calculator_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 12-month investment of 100,000 started in every month of every fund."""
    return A.calculator_grid(fact_of(Tables(spark, tables_dir)))


def growth_curves_all_funds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running compounded nominal and real return of every fund over its history."""
    return A.growth_curves_all_funds(fact_of(Tables(spark, tables_dir)))


def fund_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry funds sorted by ticker."""
    return A.fund_catalog(registry_of(Tables(spark, tables_dir)))


def fund_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First eight registry funds per stored search term."""
    t = Tables(spark, tables_dir)
    catalog = registry_of(t).select("fund_ticker", F.col("fund_name_ru").alias("fund_name"))
    return search.fund_search(t.search_terms, catalog)


def fund_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month span, filled months and registration of every fund in the fact table."""
    t = Tables(spark, tables_dir)
    return A.fund_coverage(fact_of(t), registry_of(t))


# --- the same results stated in DuckDB SQL ---------------------------------

WS_CLASS = r"[ \t\n\x0B\f\r]"

AS_OF_CTE = """
params AS (SELECT max(CAST(tradedate AS DATE)) AS as_of FROM raw_fund_prices WHERE close IS NOT NULL)
"""

STG_FUND_INFO_CTE = f"stg_fund_info AS ({STAGE_FUND_INFO_SQL})"

COMPOUND_RETURNS_SQL = f"""
WITH {FACT_CTES}
SELECT fund_ticker, count(*) AS months_count, min(report_month) AS first_month, max(report_month) AS last_month,
       {product_return4("product(1 + CAST(nominal_return AS DOUBLE))")} AS cumulative_nominal,
       {product_return4("product(1 + CAST(real_return AS DOUBLE))")} AS cumulative_real
FROM fact WHERE nominal_return IS NOT NULL AND real_return IS NOT NULL
GROUP BY fund_ticker
"""


def leaderboard_sql(horizons, limit: int = 10) -> str:
    """Leaderboards for the given horizons, as of the newest trade date with a close."""
    values = ", ".join(f"({n})" for n in horizons)
    return f"""
WITH {FACT_CTES}, {AS_OF_CTE}, {STG_FUND_INFO_CTE},
horizons AS (SELECT * FROM (VALUES {values}) h(months)),
win AS (SELECT months, CAST(date_trunc('month', as_of) AS DATE) AS last_m,
               CAST(date_trunc('month', as_of) - to_months(months) AS DATE) AS first_m
        FROM horizons, params),
per AS (
  SELECT w.months, f.fund_ticker, count(*) AS months_count,
         product(1 + CAST(nominal_return AS DOUBLE)) AS pn, product(1 + CAST(real_return AS DOUBLE)) AS pr
  FROM fact f JOIN win w ON f.report_month BETWEEN w.first_m AND w.last_m
  WHERE nominal_return IS NOT NULL AND real_return IS NOT NULL
  GROUP BY w.months, f.fund_ticker
  HAVING 5 * count(*) >= 4 * w.months),
ranked AS (SELECT *, row_number() OVER (PARTITION BY months ORDER BY CAST(pr - 1 AS DECIMAL(28,10)) DESC, fund_ticker) AS rk
           FROM per)
SELECT CAST(r.months AS INTEGER) AS months, CAST(rk AS INTEGER) AS rank, r.fund_ticker, s.fund_name_ru AS fund_name,
       {product_return4("pn")} AS cumulative_nominal, {product_return4("pr")} AS cumulative_real, months_count
FROM ranked r LEFT JOIN stg_fund_info s ON s.fund_ticker = r.fund_ticker
WHERE rk <= {limit}
"""


LEADERBOARD_HORIZONS_SQL = leaderboard_sql(A.HORIZONS)

TOP_FUNDS_SQL = f"""
SELECT rank, fund_ticker, fund_name, cumulative_nominal, cumulative_real, months_count
FROM ({leaderboard_sql([12])}) t
"""

_SCENARIO_MEASURES = f"""
       months_count,
       CASE WHEN months_count > 0 THEN {product_return4("pn")} END AS cumulative_nominal,
       CASE WHEN months_count > 0 THEN {product_return4("coalesce(pr, 1.0)")} END AS cumulative_real,
       CASE WHEN months_count > 0 THEN CAST(round(CAST(amount * pn AS DECIMAL(38,7)), 2) AS DOUBLE) END AS nominal_final_value,
       CASE WHEN months_count > 0 THEN CAST(round(CAST(amount * coalesce(pr, 1.0) AS DECIMAL(38,7)), 2) AS DOUBLE) END AS real_final_value
"""

INVESTMENT_CALCULATOR_SQL = f"""
WITH {FACT_CTES},
sc AS (SELECT scenario_id, upper(regexp_replace(ticker, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')) AS ticker,
              amount, from_date, to_date
       FROM scenarios WHERE amount > 0),
m AS (SELECT s.scenario_id, count(f.report_month) AS months_count,
             product(1 + CAST(f.nominal_return AS DOUBLE)) AS pn, product(1 + CAST(f.real_return AS DOUBLE)) AS pr
      FROM sc s LEFT JOIN fact f ON f.fund_ticker = s.ticker AND f.nominal_return IS NOT NULL
                                AND f.report_month BETWEEN s.from_date AND s.to_date
      GROUP BY s.scenario_id)
SELECT s.scenario_id, s.ticker, s.amount, s.from_date, s.to_date, {_SCENARIO_MEASURES}
FROM sc s JOIN m USING (scenario_id)
"""

CALCULATOR_GRID_SQL = f"""
WITH {FACT_CTES},
g AS (
  SELECT fund_ticker, report_month AS start_month, 100000.0 AS amount,
         count(nr) OVER w AS months_count,
         product(1 + CAST(nr AS DOUBLE)) OVER w AS pn,
         product(1 + CAST(rr AS DOUBLE)) OVER w AS pr
  FROM (SELECT *, CASE WHEN nominal_return IS NOT NULL THEN nominal_return END AS nr,
               CASE WHEN nominal_return IS NOT NULL THEN real_return END AS rr,
               year(report_month) * 12 + month(report_month) AS mi
        FROM fact) t
  WINDOW w AS (PARTITION BY fund_ticker ORDER BY mi RANGE BETWEEN CURRENT ROW AND 11 FOLLOWING))
SELECT fund_ticker, start_month, {_SCENARIO_MEASURES}
FROM g
"""

GROWTH_CURVES_ALL_FUNDS_SQL = f"""
WITH {FACT_CTES}
SELECT fund_ticker, report_month,
       {product_percent2("product(1 + CAST(nominal_return AS DOUBLE)) OVER w")} AS cumulative_pct,
       {product_percent2("coalesce(product(1 + CAST(real_return AS DOUBLE)) OVER w, 1.0)")} AS cumulative_real_pct
FROM fact WHERE nominal_return IS NOT NULL
WINDOW w AS (PARTITION BY fund_ticker ORDER BY report_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FUND_CATALOG_SQL = f"""
WITH {STG_FUND_INFO_CTE}
SELECT fund_ticker, fund_name_ru AS fund_name, isin, list_level FROM stg_fund_info ORDER BY fund_ticker
"""

FUND_SEARCH_SQL = f"""
WITH {STG_FUND_INFO_CTE},
q AS (SELECT term_id, upper(regexp_replace(term, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')) AS q FROM search_terms),
hits AS (
  SELECT term_id, fund_ticker, fund_name_ru AS fund_name,
         row_number() OVER (PARTITION BY term_id ORDER BY fund_ticker) AS pos
  FROM q JOIN stg_fund_info f
    ON length(q) > 0 AND (contains(f.fund_ticker, q) OR contains(upper(f.fund_name_ru), q)))
SELECT term_id, CAST(pos AS INTEGER) AS position, fund_ticker, fund_name FROM hits WHERE pos <= 8
"""

FUND_COVERAGE_SQL = f"""
WITH {FACT_CTES}, {STG_FUND_INFO_CTE}
SELECT f.fund_ticker, min(report_month) AS first_month, max(report_month) AS last_month,
       count(*) AS months_with_rows, count(nominal_return) AS months_with_return,
       CAST(date_diff('month', min(report_month), max(report_month)) + 1 - count(*) AS BIGINT) AS gap_months,
       bool_or(s.fund_ticker IS NOT NULL) AS registered
FROM fact f LEFT JOIN stg_fund_info s ON s.fund_ticker = f.fund_ticker
GROUP BY f.fund_ticker
"""


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of fund returns per month: approximate 10th, 50th and 90th percentiles."""
    prices = staging.stage_fund_prices(Tables(spark, tables_dir).raw_fund_prices)
    return A.return_quantiles(R.fund_monthly_return(R.month_end_price(prices)))


def approx_active_funds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of funds with a staged quote per month."""
    return A.active_funds(staging.typed_fund_prices(Tables(spark, tables_dir).raw_fund_prices))
