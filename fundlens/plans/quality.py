"""Jobs for data checks, load audits and incremental-load planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import incremental as I
from fundlens.operators import quality as Q
from fundlens.operators import staging
from fundlens.plans.mart import STAGED_FUND_PRICES_CTE, STAGED_INDEX_PRICES_CTE, STAGED_MACRO_CTE
from fundlens.plans.analytics import STG_FUND_INFO_CTE, WS_CLASS
from fundlens.session import run_dir
from fundlens.sources.tables import Tables
from fundlens.sources.warehouse import Warehouse


def staged_tables(t: Tables) -> dict[str, DataFrame]:
    return {
        "stg_fund_info": staging.stage_fund_info(t.raw_fund_info),
        "stg_fund_prices": staging.stage_fund_prices(t.raw_fund_prices),
        "stg_macro": staging.stage_macro(t.raw_macro),
    }


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the five declared not-null staged columns."""
    return Q.null_counts(staged_tables(Tables(spark, tables_dir)))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values of the registry ticker and the macro month."""
    return Q.repeated_values(staged_tables(Tables(spark, tables_dir)))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged price rows whose fund is not in the staged registry."""
    s = staged_tables(Tables(spark, tables_dir))
    return Q.missing_parents(s["stg_fund_prices"], s["stg_fund_info"]).select(
        "fund_ticker", "trade_date", "close_price", "volume_rub"
    )


def quality_report(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Run the eight declared checks, publish their report and the run's status, and return the report."""
    wh = Warehouse(spark, tables_dir, warehouse_root or run_dir(spark, "quality"))
    wh.publish("quality_report", Q.quality_report(staged_tables(Tables(spark, tables_dir))))
    report = wh.snapshot("quality_report")
    failed = F.when(F.bool_and("passed"), "succeeded").otherwise("failed")
    wh.publish("run_status", report.agg(failed.alias("status")))
    return report


def registry_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced funds without a registry row and registered funds without prices."""
    s = staged_tables(Tables(spark, tables_dir))
    return Q.registry_orphans(s["stg_fund_prices"], s["stg_fund_info"])


def superseded_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table: rows kept, dropped for a NULL close, superseded, and exact repeats."""
    t = Tables(spark, tables_dir)
    metrics = Q.union_all([
        Q.row_audit("raw_fund_prices", t.raw_fund_prices, staging.stage_fund_prices(t.raw_fund_prices), True),
        Q.row_audit("raw_index_prices", t.raw_index_prices, staging.stage_index_prices(t.raw_index_prices), False),
        Q.row_audit("raw_macro", t.raw_macro, staging.stage_macro(t.raw_macro), False),
        Q.row_audit("raw_fund_info", t.raw_fund_info, staging.stage_fund_info(t.raw_fund_info), False),
    ])
    return Q.superseded_rows_audit(metrics)


def price_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund days restated by a later load."""
    return Q.price_corrections(Tables(spark, tables_dir).raw_fund_prices)


def macro_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose inflation was revised between loads."""
    return Q.macro_revisions(Tables(spark, tables_dir).raw_macro)


def price_cast_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lenient staging: write untypable quotes to a quarantine table and stage the rest.

    Returns the quarantine table. The staged passing rows are written beside it
    (``stg_fund_prices``), so the build goes on without the bad rows.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or run_dir(spark, "price-quarantine")
    passing, failing = Q.split_castable_prices(t.raw_fund_prices)
    failing.write.mode("overwrite").parquet(f"{out}/quarantine")
    staging.stage_fund_prices(passing).write.mode("overwrite").parquet(f"{out}/stg_fund_prices")
    return spark.read.parquet(f"{out}/quarantine")


def distinct_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry tickers that drive the per-ticker price sync."""
    return I.distinct_tickers(Tables(spark, tables_dir).raw_fund_info)


def ingest_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored trade date and row count per raw ticker."""
    return I.ingest_checkpoints(Tables(spark, tables_dir).raw_fund_prices)


def next_run_date(raw_prices: DataFrame) -> dt.date:
    """The day after the newest stored trade date: the default date of the next run."""
    last = raw_prices.agg(F.max(F.col("tradedate").cast("date"))).first()[0]
    return last + dt.timedelta(days=1)


def incremental_load_plan(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per registry ticker, the range of days the next price fetch asks for."""
    t = Tables(spark, tables_dir)
    as_of = as_of or next_run_date(t.raw_fund_prices)
    return I.incremental_load_plan(t.raw_fund_info, t.raw_fund_prices, as_of)


# --- the same results stated in DuckDB SQL ---------------------------------

STAGED = f"{STAGED_FUND_PRICES_CTE}, {STAGED_MACRO_CTE}, {STG_FUND_INFO_CTE}"

CHECK_NOT_NULL_SQL = f"""
WITH {STAGED}
SELECT 'stg_fund_info' AS table_name, 'fund_ticker' AS column_name, count_if(fund_ticker IS NULL) AS failures FROM stg_fund_info
UNION ALL SELECT 'stg_fund_prices', 'fund_ticker', count_if(fund_ticker IS NULL) FROM stg_fund_prices
UNION ALL SELECT 'stg_fund_prices', 'trade_date', count_if(trade_date IS NULL) FROM stg_fund_prices
UNION ALL SELECT 'stg_fund_prices', 'close_price', count_if(close_price IS NULL) FROM stg_fund_prices
UNION ALL SELECT 'stg_macro', 'report_month', count_if(report_month IS NULL) FROM stg_macro
"""

CHECK_UNIQUE_SQL = f"""
WITH {STAGED}
SELECT 'stg_fund_info' AS table_name, 'fund_ticker' AS column_name, fund_ticker AS value, count(*) AS occurrences
FROM stg_fund_info WHERE fund_ticker IS NOT NULL GROUP BY fund_ticker HAVING count(*) > 1
UNION ALL
SELECT 'stg_macro', 'report_month', strftime(report_month, '%Y-%m-%d'), count(*)
FROM stg_macro WHERE report_month IS NOT NULL GROUP BY report_month HAVING count(*) > 1
"""

CHECK_RELATIONSHIPS_SQL = f"""
WITH {STAGED}
SELECT fund_ticker, trade_date, close_price, volume_rub FROM stg_fund_prices p
WHERE fund_ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_fund_info i WHERE i.fund_ticker = p.fund_ticker)
"""

QUALITY_REPORT_SQL = f"""
WITH {STAGED},
r AS (
  SELECT table_name, column_name, 'not_null' AS check_name, failures FROM ({CHECK_NOT_NULL_SQL.replace('WITH ' + STAGED, '')}) n
  UNION ALL SELECT 'stg_fund_info', 'fund_ticker', 'unique',
    (SELECT count(*) FROM (SELECT fund_ticker FROM stg_fund_info WHERE fund_ticker IS NOT NULL GROUP BY 1 HAVING count(*) > 1) x)
  UNION ALL SELECT 'stg_macro', 'report_month', 'unique',
    (SELECT count(*) FROM (SELECT report_month FROM stg_macro WHERE report_month IS NOT NULL GROUP BY 1 HAVING count(*) > 1) x)
  UNION ALL SELECT 'stg_fund_prices', 'fund_ticker', 'relationships',
    (SELECT count(*) FROM stg_fund_prices p WHERE fund_ticker IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM stg_fund_info i WHERE i.fund_ticker = p.fund_ticker)))
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""

REGISTRY_ORPHANS_SQL = f"""
WITH {STAGED}
SELECT fund_ticker, 'no_registry' AS side, count(*) AS price_days, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM stg_fund_prices p WHERE NOT EXISTS (SELECT 1 FROM stg_fund_info i WHERE i.fund_ticker = p.fund_ticker)
GROUP BY fund_ticker
UNION ALL
SELECT fund_ticker, 'no_prices', 0, CAST(NULL AS DATE), CAST(NULL AS DATE)
FROM stg_fund_info i WHERE NOT EXISTS (SELECT 1 FROM stg_fund_prices p WHERE p.fund_ticker = i.fund_ticker)
"""

SUPERSEDED_ROWS_AUDIT_SQL = f"""
WITH {STAGED}, {STAGED_INDEX_PRICES_CTE},
a AS (
  SELECT 'raw_fund_prices' AS table_name, (SELECT count(*) FROM raw_fund_prices) AS raw_rows,
         (SELECT count_if(close IS NULL) FROM raw_fund_prices) AS null_close_rows,
         (SELECT count(*) FROM stg_fund_prices) AS kept_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_fund_prices) d) AS distinct_rows
  UNION ALL SELECT 'raw_index_prices', (SELECT count(*) FROM raw_index_prices), 0,
         (SELECT count(*) FROM stg_index_prices), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_index_prices) d)
  UNION ALL SELECT 'raw_macro', (SELECT count(*) FROM raw_macro), 0,
         (SELECT count(*) FROM stg_macro), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_macro) d)
  UNION ALL SELECT 'raw_fund_info', (SELECT count(*) FROM raw_fund_info), 0,
         (SELECT count(*) FROM stg_fund_info), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_fund_info) d))
SELECT table_name, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(null_close_rows AS BIGINT) AS null_close_rows,
       CAST(kept_rows AS BIGINT) AS kept_rows, CAST(raw_rows - null_close_rows - kept_rows AS BIGINT) AS superseded_rows,
       CAST(raw_rows - distinct_rows AS BIGINT) AS exact_duplicate_rows
FROM a
"""

PRICE_CORRECTIONS_SQL = f"""
WITH {STAGED_FUND_PRICES_CTE},
r AS (SELECT upper(trim(secid, ' ')) AS fund_ticker, CAST(tradedate AS DATE) AS trade_date,
             CAST(close AS DECIMAL(12,4)) AS close_price, ingested_at, ingest_seq
      FROM raw_fund_prices WHERE close IS NOT NULL),
g AS (SELECT fund_ticker, trade_date, count(DISTINCT close_price) AS versions,
             arg_min(close_price, (ingested_at, ingest_seq)) AS first_close, count(*) AS loads
      FROM r GROUP BY 1, 2 HAVING count(DISTINCT close_price) >= 2)
SELECT g.fund_ticker, g.trade_date, g.versions, g.first_close, s.close_price AS final_close, g.loads
FROM g JOIN stg_fund_prices s ON s.fund_ticker = g.fund_ticker AND s.trade_date = g.trade_date
"""

MACRO_REVISIONS_SQL = f"""
WITH {STAGED_MACRO_CTE},
r AS (SELECT CAST(period AS DATE) AS report_month, CAST(inflation_yoy AS DECIMAL(5,2)) AS rate, ingested_at, ingest_seq
      FROM raw_macro),
g AS (SELECT report_month, count(DISTINCT rate) AS versions,
             arg_min(rate, (ingested_at, ingest_seq)) FILTER (WHERE rate IS NOT NULL) AS first_rate, count(*) AS loads
      FROM r GROUP BY 1 HAVING count(DISTINCT rate) >= 2)
SELECT g.report_month, g.versions, g.first_rate, s.inflation_rate AS final_rate, g.loads
FROM g JOIN stg_macro s ON s.report_month = g.report_month
"""

_NUM = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

PRICE_CAST_QUARANTINE_SQL = f"""
SELECT secid, tradedate, close, value, ingested_at, ingest_seq, reason FROM (
  SELECT *, CASE
    WHEN NOT coalesce(regexp_matches(tradedate, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_cast(tradedate AS DATE) IS NOT NULL, false)
      THEN 'bad_date'
    WHEN NOT coalesce(regexp_matches(close, '{_NUM}') AND try_cast(trim(close) AS DECIMAL(12,4)) IS NOT NULL, false)
      THEN 'bad_close'
    WHEN value IS NOT NULL AND NOT coalesce(regexp_matches(value, '{_NUM}') AND try_cast(trim(value) AS DECIMAL(16,2)) IS NOT NULL, false)
      THEN 'bad_value' END AS reason
  FROM raw_fund_prices WHERE close IS NOT NULL) t
WHERE reason IS NOT NULL
"""

DISTINCT_TICKERS_SQL = f"""
SELECT DISTINCT upper(regexp_replace(secid, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')) AS ticker
FROM raw_fund_info WHERE secid IS NOT NULL
  AND upper(regexp_replace(secid, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')) <> ''
"""

INGEST_CHECKPOINTS_SQL = """
SELECT upper(secid) AS ticker, max(CAST(tradedate AS DATE)) AS last_date, count(*) AS rows
FROM raw_fund_prices GROUP BY upper(secid)
"""

INCREMENTAL_LOAD_PLAN_SQL = f"""
WITH t AS ({DISTINCT_TICKERS_SQL}), c AS ({INGEST_CHECKPOINTS_SQL}),
p AS (SELECT max(CAST(tradedate AS DATE)) + 1 AS as_of FROM raw_fund_prices),
x AS (SELECT t.ticker, c.last_date, coalesce(c.last_date + 1, DATE '2018-01-01') AS from_date,
             p.as_of - 1 AS to_date, p.as_of FROM t LEFT JOIN c ON c.ticker = t.ticker, p)
SELECT ticker, last_date, CAST(from_date AS DATE) AS from_date, CAST(to_date AS DATE) AS to_date,
       CASE WHEN from_date > as_of THEN 'skip' WHEN last_date IS NOT NULL THEN 'incremental' ELSE 'backfill' END AS mode
FROM x
"""
