"""Jobs that stage the raw tables and build the monthly fact table.

Every job takes a session and the folder holding the tables, and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL
over views named like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import returns as R
from fundlens.operators import staging
from fundlens.plans.sqltext import round_ratio4, scaled
from fundlens.session import run_dir
from fundlens.sources.tables import Tables
from fundlens.sources.warehouse import Warehouse

BENCHMARK = R.BENCHMARK


def stage_fund_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed registry, newest load per normalised ticker."""
    return staging.stage_fund_info(Tables(spark, tables_dir).raw_fund_info)


def stage_fund_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fund quotes with a close, newest load per ticker and day."""
    return staging.stage_fund_prices(Tables(spark, tables_dir).raw_fund_prices)


def stage_index_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed index levels, newest load per index and day, NULL closes kept."""
    return staging.stage_index_prices(Tables(spark, tables_dir).raw_index_prices)


def stage_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed monthly rates, newest load per month."""
    return staging.stage_macro(Tables(spark, tables_dir).raw_macro)


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw quotes, newest load per normalised ticker and stored day, NULL closes included."""
    return staging.dedup_raw_prices(Tables(spark, tables_dir).raw_fund_prices)


def month_end_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fund's close on its last trading day of every month."""
    return R.month_end_price(staging.stage_fund_prices(Tables(spark, tables_dir).raw_fund_prices))


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money traded and trading days per fund and month."""
    return R.monthly_volume(staging.stage_fund_prices(Tables(spark, tables_dir).raw_fund_prices))


def fund_monthly_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fund return against the previous observed month end."""
    t = Tables(spark, tables_dir)
    return R.fund_monthly_return(R.month_end_price(staging.stage_fund_prices(t.raw_fund_prices)))


def month_end_index(spark: SparkSession, tables_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Benchmark level on the last observed day of every month."""
    staged = staging.stage_index_prices(Tables(spark, tables_dir).raw_index_prices, index_ticker=benchmark)
    return R.month_end_index(staged, benchmark)


def index_monthly_return(spark: SparkSession, tables_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Benchmark monthly return against the previous observed month end."""
    return R.benchmark_returns(Tables(spark, tables_dir).raw_index_prices, benchmark)


def monthly_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly inflation rate de-annualised from year-on-year inflation."""
    return R.monthly_inflation(staging.stage_macro(Tables(spark, tables_dir).raw_macro))


def join_monthly_context(spark: SparkSession, tables_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Fund monthly returns with traded value, benchmark return, inflation and key rate."""
    t = Tables(spark, tables_dir)
    ctx = R.join_monthly_context(
        R.fund_returns(t.raw_fund_prices),
        R.benchmark_returns(t.raw_index_prices, benchmark),
        R.macro_context(t.raw_macro),
    )
    return ctx.select(
        "fund_ticker", "report_month", "nominal_return", "total_monthly_volume_rub",
        "index_return", "monthly_inflation", "key_rate",
    )


def real_return_and_alpha(spark: SparkSession, tables_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Fisher real return and plain excess return for every fund month."""
    t = Tables(spark, tables_dir)
    ctx = R.monthly_context(t.raw_fund_prices, t.raw_index_prices, t.raw_macro, benchmark)
    return ctx.select(
        "fund_ticker", "report_month", "nominal_return", "monthly_inflation", "index_return",
        "real_return", "alpha_vs_index",
    )


def fact_table(spark: SparkSession, tables_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """The fund-by-month fact table computed from the stored raw tables."""
    t = Tables(spark, tables_dir)
    return R.fund_monthly_performance(t.raw_fund_prices, t.raw_index_prices, t.raw_macro, benchmark)


def fund_monthly_performance(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuild the fact table, replace the stored one in one step, and return it."""
    wh = Warehouse(spark, tables_dir, warehouse_root or run_dir(spark, "mart"))
    wh.publish("fct_fund_monthly_performance", fact_table(spark, tables_dir))
    return wh.snapshot("fct_fund_monthly_performance")


# --- the same results stated in DuckDB SQL ---------------------------------

STAGE_FUND_INFO_SQL = """
SELECT fund_ticker, fund_name_ru, fund_short_name, isin, list_level FROM (
  SELECT upper(trim(secid, ' ')) AS fund_ticker, trim(secname, ' ') AS fund_name_ru,
         trim(shortname, ' ') AS fund_short_name, trim(isin, ' ') AS isin,
         CAST(listlevel AS INTEGER) AS list_level,
         row_number() OVER (PARTITION BY upper(trim(secid, ' ')) ORDER BY ingested_at DESC, ingest_seq DESC) AS rn
  FROM raw_fund_info) t
WHERE rn = 1
"""

STAGED_FUND_PRICES_CTE = """
stg_fund_prices AS (
  SELECT fund_ticker, trade_date, close_price, volume_rub FROM (
    SELECT upper(trim(secid, ' ')) AS fund_ticker, CAST(tradedate AS DATE) AS trade_date,
           CAST(close AS DECIMAL(12,4)) AS close_price, CAST(value AS DECIMAL(16,2)) AS volume_rub,
           row_number() OVER (PARTITION BY upper(trim(secid, ' ')), CAST(tradedate AS DATE)
                              ORDER BY ingested_at DESC, ingest_seq DESC) AS rn
    FROM raw_fund_prices WHERE close IS NOT NULL) t
  WHERE rn = 1)
"""

STAGE_FUND_PRICES_SQL = f"WITH {STAGED_FUND_PRICES_CTE} SELECT * FROM stg_fund_prices"

STAGED_INDEX_PRICES_CTE = """
stg_index_prices AS (
  SELECT index_ticker, trade_date, close_price, volume_rub FROM (
    SELECT upper(trim(secid, ' ')) AS index_ticker, CAST(tradedate AS DATE) AS trade_date,
           CAST(close AS DECIMAL(12,4)) AS close_price, CAST(value AS DECIMAL(16,2)) AS volume_rub,
           row_number() OVER (PARTITION BY upper(trim(secid, ' ')), CAST(tradedate AS DATE)
                              ORDER BY ingested_at DESC, ingest_seq DESC) AS rn
    FROM raw_index_prices) t
  WHERE rn = 1)
"""

STAGE_INDEX_PRICES_SQL = f"WITH {STAGED_INDEX_PRICES_CTE} SELECT * FROM stg_index_prices"

STAGED_MACRO_CTE = """
stg_macro AS (
  SELECT report_month, inflation_rate, key_rate, target_inflation FROM (
    SELECT CAST(period AS DATE) AS report_month,
           CAST(inflation_yoy AS DECIMAL(5,2)) AS inflation_rate,
           CAST(key_rate AS DECIMAL(5,2)) AS key_rate,
           CAST(target_inflation AS DECIMAL(5,2)) AS target_inflation,
           row_number() OVER (PARTITION BY CAST(period AS DATE) ORDER BY ingested_at DESC, ingest_seq DESC) AS rn
    FROM raw_macro) t
  WHERE rn = 1)
"""

STAGE_MACRO_SQL = f"WITH {STAGED_MACRO_CTE} SELECT * FROM stg_macro"

DEDUP_LATEST_SQL = """
SELECT fund_ticker, tradedate, open, high, low, close, volume, value, ingested_at, ingest_seq FROM (
  SELECT upper(trim(secid, ' ')) AS fund_ticker, *,
         row_number() OVER (PARTITION BY upper(trim(secid, ' ')), tradedate ORDER BY ingested_at DESC, ingest_seq DESC) AS rn
  FROM raw_fund_prices) t
WHERE rn = 1
"""

_P, _Q = scaled("month_end_price"), scaled("prev_month_end_price")
_IP, _IQ = scaled("month_end_index"), scaled("prev_month_end_index")
_NR, _MI = scaled("nominal_return"), scaled("monthly_inflation")

FACT_CTES = f"""
{STAGED_FUND_PRICES_CTE},
{STAGED_INDEX_PRICES_CTE},
{STAGED_MACRO_CTE},
fund_months AS (
  SELECT fund_ticker, CAST(date_trunc('month', trade_date) AS DATE) AS report_month,
         max(trade_date) AS last_trade_date, arg_max(close_price, trade_date) AS month_end_price,
         CAST(sum(volume_rub) AS DECIMAL(26,2)) AS total_monthly_volume_rub, count(*) AS trading_days
  FROM stg_fund_prices GROUP BY 1, 2),
fund_returns AS (
  SELECT *, CASE WHEN prev_month_end_price IS NOT NULL THEN {round_ratio4(f"{_P} - {_Q}", _Q)} END AS nominal_return
  FROM (SELECT *, lag(month_end_price) OVER (PARTITION BY fund_ticker ORDER BY report_month) AS prev_month_end_price
        FROM fund_months) t),
index_months AS (
  SELECT CAST(date_trunc('month', trade_date) AS DATE) AS report_month, max(trade_date) AS last_trade_date,
         arg_max_null(close_price, trade_date) AS month_end_index
  FROM stg_index_prices WHERE index_ticker = '{BENCHMARK}' GROUP BY 1),
index_returns AS (
  SELECT *, CASE WHEN prev_month_end_index IS NOT NULL AND month_end_index IS NOT NULL
                 THEN {round_ratio4(f"{_IP} - {_IQ}", _IQ)} END AS index_return
  FROM (SELECT *, lag(month_end_index) OVER (ORDER BY report_month) AS prev_month_end_index FROM index_months) t),
monthly_inflation AS (
  SELECT report_month, inflation_rate,
         CAST(round(pow(CAST(100 + inflation_rate AS DOUBLE) / 100, 1.0 / 12) - 1, 4) AS DECIMAL(6,4)) AS monthly_inflation,
         key_rate
  FROM stg_macro),
context AS (
  SELECT f.fund_ticker, f.report_month, f.nominal_return, f.total_monthly_volume_rub,
         i.index_return, m.monthly_inflation, m.key_rate
  FROM fund_returns f
  LEFT JOIN index_returns i ON i.report_month = f.report_month
  LEFT JOIN monthly_inflation m ON m.report_month = f.report_month),
fact AS (
  SELECT fund_ticker, report_month, nominal_return, index_return,
         CASE WHEN nominal_return IS NOT NULL AND monthly_inflation IS NOT NULL
              THEN {round_ratio4(f"{_NR} - {_MI}", f"10000 + {_MI}")} END AS real_return,
         CAST(nominal_return - index_return AS DECIMAL(18,4)) AS alpha_vs_index,
         key_rate, total_monthly_volume_rub, monthly_inflation
  FROM context)
"""

FUND_MONTHLY_PERFORMANCE_SQL = f"""
WITH {FACT_CTES}
SELECT fund_ticker, report_month, nominal_return, index_return, real_return, alpha_vs_index,
       key_rate, total_monthly_volume_rub
FROM fact
"""

MONTH_END_PRICE_SQL = f"""
WITH {STAGED_FUND_PRICES_CTE}
SELECT fund_ticker, CAST(date_trunc('month', trade_date) AS DATE) AS report_month,
       max(trade_date) AS last_trade_date, arg_max(close_price, trade_date) AS month_end_price
FROM stg_fund_prices GROUP BY 1, 2
"""

MONTHLY_VOLUME_SQL = f"""
WITH {STAGED_FUND_PRICES_CTE}
SELECT fund_ticker, CAST(date_trunc('month', trade_date) AS DATE) AS report_month,
       CAST(sum(volume_rub) AS DECIMAL(26,2)) AS total_monthly_volume_rub, count(*) AS trading_days
FROM stg_fund_prices GROUP BY 1, 2
"""

FUND_MONTHLY_RETURN_SQL = f"""
WITH {FACT_CTES}
SELECT fund_ticker, report_month, month_end_price, prev_month_end_price, nominal_return FROM fund_returns
"""

MONTH_END_INDEX_SQL = f"""
WITH {FACT_CTES}
SELECT report_month, last_trade_date, month_end_index FROM index_months
"""

INDEX_MONTHLY_RETURN_SQL = f"""
WITH {FACT_CTES}
SELECT report_month, month_end_index, prev_month_end_index, index_return FROM index_returns
"""

MONTHLY_INFLATION_SQL = f"""
WITH {FACT_CTES}
SELECT report_month, inflation_rate, monthly_inflation FROM monthly_inflation
"""

JOIN_MONTHLY_CONTEXT_SQL = f"""
WITH {FACT_CTES}
SELECT fund_ticker, report_month, nominal_return, total_monthly_volume_rub, index_return,
       monthly_inflation, key_rate
FROM context
"""

REAL_RETURN_AND_ALPHA_SQL = f"""
WITH {FACT_CTES}
SELECT fund_ticker, report_month, nominal_return, monthly_inflation, index_return, real_return, alpha_vs_index
FROM fact
"""
