"""Incremental maintenance of the staged quotes and the fact table.

Both are stored as bucketed tables (``fundlens.sources.bucketed``), whose merges
read and rewrite only the partitions that change.

``merge_fact`` is the incremental fact computation. Its state is the stored
staged quotes and the stored fact table, both bucketed by fund: new quotes are
merged into the staged table, funds with new quotes are recomputed from their
buckets of it (never from raw history), and for months whose benchmark or
inflation changed, the stored rows of every other fund get their
benchmark-dependent columns recomputed from the stored nominal return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions import numeric as N
from fundlens.functions.text import fund_ticker
from fundlens.operators import returns as R
from fundlens.operators import staging
from fundlens.operators.dedup import latest_per_key
from fundlens.session import materialize
from fundlens.sources.bucketed import YEAR, BucketedTable

STAGED_PRICES_DDL = "fund_ticker string, trade_date date, close_price decimal(12,4), volume_rub decimal(16,2)"
FACT_DDL = (
    "fund_ticker string, report_month date, nominal_return decimal(18,4), index_return decimal(18,4), "
    "real_return decimal(18,4), alpha_vs_index decimal(18,4), key_rate decimal(5,2), "
    "total_monthly_volume_rub decimal(26,2)"
)
PRICE_KEYS = ["fund_ticker", "trade_date"]
FACT_KEYS = ["fund_ticker", "report_month"]
LOAD_ORDER = ["ingested_at", "ingest_seq"]
STAGED_STATE_COLUMNS = [*staging.FUND_PRICE_COLUMNS, *LOAD_ORDER]


def staged_table(spark: SparkSession, path: str) -> BucketedTable:
    """Stored staged quotes with the load order that decides between two quotes of a day."""
    return BucketedTable(spark, path, f"{STAGED_PRICES_DDL}, ingested_at timestamp, ingest_seq bigint", PRICE_KEYS)


def fact_table(spark: SparkSession, path: str) -> BucketedTable:
    return BucketedTable(spark, path, FACT_DDL, FACT_KEYS)


# --- staged prices -------------------------------------------------------------

def staged_state(raw_prices: DataFrame) -> DataFrame:
    """Staged quotes with their load order kept, the state incremental merges compare against."""
    keys = ["fund_ticker", "trade_date"]
    return latest_per_key(staging.typed_fund_prices(raw_prices), keys).select(*STAGED_STATE_COLUMNS)


def merge_staged_prices(table: BucketedTable, new_raw: DataFrame) -> int:
    """Merge newly loaded raw quotes into the staged table; returns how many rows changed.

    The table carries the load order of each kept row, so a quote that arrives
    late but was loaded earlier never replaces a newer one. NULL closes are ignored.
    """
    return table.merge(staged_state(new_raw), order=LOAD_ORDER)


# --- fact table ----------------------------------------------------------------

def newest_context(table: str, raw: DataFrame) -> DataFrame:
    """Raw index or macro rows that no newer load supersedes: one per index and day, or per month."""
    if table == "raw_macro":
        keys = {"_month": N.typed("period", "date", True)}
    else:
        keys = {"_ticker": fund_ticker("secid"), "_day": N.typed("tradedate", "date", True)}
    return latest_per_key(raw.withColumns(keys), list(keys)).select(*raw.columns)


def _context(raw_index: DataFrame, raw_macro: DataFrame, benchmark: str) -> DataFrame:
    """Month-grain context: index_return, monthly_inflation, key_rate (full outer by month)."""
    idx = R.benchmark_returns(raw_index, benchmark).select("report_month", "index_return")
    mac = R.macro_context(raw_macro)
    return idx.join(mac, "report_month", "full")


def _moved_months(new_ctx: DataFrame, old_ctx: DataFrame) -> DataFrame:
    both = new_ctx.alias("n").join(old_ctx.alias("o"), "report_month", "full")
    return both.where(
        ~F.struct("n.index_return", "n.monthly_inflation", "n.key_rate").eqNullSafe(
            F.struct("o.index_return", "o.monthly_inflation", "o.key_rate"))
    ).select("report_month")


def merge_fact(fact: BucketedTable, staged: BucketedTable, new_prices: DataFrame, all_index: DataFrame,
               all_macro: DataFrame, old_index: DataFrame, old_macro: DataFrame, benchmark: str = R.BENCHMARK) -> int:
    """Bring the stored staged quotes and fact table up to date with newly loaded rows.

    1. New quotes are merged into the stored staged table (newest wins).
    2. Funds that received a quote are recomputed from the staged table, read
       only from their buckets. Their whole history is read, because a return
       may look back across years.
    3. Where the benchmark or inflation of a month changed, the stored rows of
       the other funds get their dependent columns recomputed, read only from
       the years of these months.
    Only fact rows whose values differ are rewritten. Applying the same rows
    again recomputes the same values and writes nothing, so a replayed batch
    is harmless. Returns the number of fact rows changed.
    """
    merge_staged_prices(staged, new_prices)
    touched = materialize(new_prices.where(F.col("close").isNotNull())
                          .select(fund_ticker("secid").alias("fund_ticker")).distinct())

    new_ctx = _context(all_index, all_macro, benchmark)
    moved = materialize(_moved_months(new_ctx, _context(old_index, old_macro, benchmark)))
    years = [r[0] for r in moved.select(F.year("report_month")).distinct().collect()]
    index_returns = new_ctx.select("report_month", "index_return").where(F.col("index_return").isNotNull())
    macro = new_ctx.select("report_month", "monthly_inflation", "key_rate").where(
        F.col("monthly_inflation").isNotNull() | F.col("key_rate").isNotNull())
    recomputed = R.fact_from_staged(staged.of_funds(touched).select(*staging.FUND_PRICE_COLUMNS), index_returns, macro)

    others = (fact.partitions().where(F.col(YEAR).isin(years)).join(touched, "fund_ticker", "left_anti")
              .join(R.month_grain(moved), "report_month", "left_semi"))
    refreshed = R.with_real_and_alpha(
        others.select("fund_ticker", "report_month", "nominal_return", "total_monthly_volume_rub").join(
            R.month_grain(new_ctx), "report_month", "left"
        )
    ).select(*R.FACT_COLUMNS)
    return fact.merge(recomputed.unionByName(refreshed))
