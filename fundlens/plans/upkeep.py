"""Jobs that keep the stored prices complete and small, and tell what later loads changed.

The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import incremental as I
from fundlens.operators import upkeep as U
from fundlens.plans.analytics import WS_CLASS
from fundlens.plans.loads import sync_fund_prices
from fundlens.plans.mart import FACT_CTES
from fundlens.session import run_dir
from fundlens.sources.tables import Tables
from fundlens.sources.warehouse import Warehouse

#: Returns published before this moment are compared with today's.
CUTOFF = dt.datetime(2026, 7, 15, tzinfo=dt.timezone.utc)


def price_gap_plan(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                   warehouse_root: str | None = None) -> DataFrame:
    """Sync the quotes, then plan fetches for market days missing inside each registered fund's history."""
    wh = Warehouse(spark, tables_dir, warehouse_root or run_dir(spark, "price-gaps"))
    sync_fund_prices(wh, as_of)
    return U.price_gaps(wh.raw("raw_fund_prices"), I.distinct_tickers(Tables(spark, tables_dir).raw_fund_info))


def raw_price_compaction(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace the raw fund prices, appended batches included, by the rows still needed, and return them."""
    wh = Warehouse(spark, tables_dir, warehouse_root or run_dir(spark, "compaction"))
    return wh.rewrite("raw_fund_prices", U.compacted_prices)


def fact_restatements(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Fund months whose returns have changed since the cutoff."""
    t = Tables(spark, tables_dir)
    return U.fact_restatements(t.raw_fund_prices, t.raw_index_prices, t.raw_macro, cutoff)


#: Gaps in the stored prices alone, without a sync before.
PRICE_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT upper(regexp_replace(secid, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')) AS ticker,
                     CAST(tradedate AS DATE) AS day FROM raw_fund_prices),
tickers AS (SELECT DISTINCT upper(regexp_replace(secid, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')) AS ticker FROM raw_fund_info),
spans AS (SELECT ticker, min(day) AS a, max(day) AS b FROM days JOIN tickers USING (ticker) GROUP BY ticker),
grid AS (SELECT ticker, c.day, d.day IS NULL AS missing
         FROM spans JOIN (SELECT DISTINCT day FROM days) c ON c.day BETWEEN a AND b LEFT JOIN days d USING (ticker, day)),
runs AS (SELECT *, count(*) FILTER (NOT missing) OVER (PARTITION BY ticker ORDER BY day) AS run FROM grid)
SELECT ticker, min(day) AS from_date, max(day) AS to_date, count(*) AS missing_days FROM runs WHERE missing GROUP BY ticker, run
"""

RAW_PRICE_COMPACTION_SQL = """
WITH r AS (
  SELECT *, close IS NOT NULL AND row_number() OVER (
              PARTITION BY upper(trim(secid, ' ')), tradedate, close IS NULL ORDER BY ingested_at DESC, ingest_seq DESC) = 1 AS staged,
         row_number() OVER (PARTITION BY upper(secid) ORDER BY tradedate DESC, ingested_at DESC, ingest_seq DESC) = 1 AS latest
  FROM (SELECT DISTINCT * FROM raw_fund_prices) t)
SELECT * EXCLUDE (staged, latest) FROM r WHERE staged OR latest
"""


def _build(where: str) -> str:
    """The fact table from the rows of all raw tables that meet a condition."""
    tables = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE {where})" for t in ("raw_fund_prices", "raw_index_prices", "raw_macro"))
    return f"(WITH {tables}, {FACT_CTES} SELECT * FROM fact)"


_CUTOFF = f"TIMESTAMPTZ '{CUTOFF.isoformat()}'"
FACT_RESTATEMENTS_SQL = f"""
SELECT n.fund_ticker, n.report_month, o.fund_ticker IS NOT NULL AS was_known,
       o.nominal_return AS old_nominal_return, n.nominal_return AS new_nominal_return,
       o.real_return AS old_real_return, n.real_return AS new_real_return,
       o.alpha_vs_index AS old_alpha_vs_index, n.alpha_vs_index AS new_alpha_vs_index
FROM {_build("true")} n LEFT JOIN {_build(f"ingested_at < {_CUTOFF}")} o USING (fund_ticker, report_month)
WHERE n.report_month < date_trunc('month', {_CUTOFF})
  AND (o.fund_ticker IS NULL OR (o.nominal_return, o.real_return, o.alpha_vs_index)
       IS DISTINCT FROM (n.nominal_return, n.real_return, n.alpha_vs_index))
"""
