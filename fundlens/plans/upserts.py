"""Incremental merges: keep stored staged prices and the fact table current.

Both jobs take a cutoff timestamp: the stored table reflects the raw rows
loaded before it, and the merge brings in the rows loaded at or after it. The
cutoff defaults to the newest load time of the fund quotes, i.e. the merge
applies the latest load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import merge as M
from fundlens.operators import returns as R
from fundlens.operators import staging
from fundlens.session import run_dir
from fundlens.sources.bucketed import BUCKETS
from fundlens.sources.tables import Tables


def newest_load(raw: DataFrame) -> dt.datetime:
    return raw.agg(F.max("ingested_at")).first()[0]


def _before(df: DataFrame, cutoff) -> DataFrame:
    return df.where(F.col("ingested_at") < F.lit(cutoff))


def _since(df: DataFrame, cutoff) -> DataFrame:
    return df.where(F.col("ingested_at") >= F.lit(cutoff))


def staged_prices_upsert(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None,
                         root: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Stored staged quotes as of the cutoff, then merged with the rows loaded since.

    ``buckets`` sets how many fund buckets the stored table is split into; raise
    it with the data so that a touched partition stays small.
    """
    t = Tables(spark, tables_dir)
    raw = t.raw_fund_prices
    cutoff = cutoff or newest_load(raw)
    root = root or run_dir(spark, "staged-prices-upsert")
    table = M.staged_table(spark, f"{root}/stg_fund_prices")
    table.replace(M.staged_state(_before(raw, cutoff)), buckets)
    M.merge_staged_prices(table, _since(raw, cutoff))
    return table.read().select(*staging.FUND_PRICE_COLUMNS)


def fact_upsert(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None,
                root: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Stored fact table as of the cutoff, then merged with the effect of the rows loaded since.

    The stored state is the staged quotes and the fact table as of the cutoff,
    both bucketed by fund; the merge touches only funds with new quotes and
    months whose benchmark or inflation changed.
    """
    t = Tables(spark, tables_dir)
    prices, index, macro = t.raw_fund_prices, t.raw_index_prices, t.raw_macro
    cutoff = cutoff or newest_load(prices)
    root = root or run_dir(spark, "fact-upsert")
    staged = M.staged_table(spark, f"{root}/stg_fund_prices")
    fact = M.fact_table(spark, f"{root}/fct_fund_monthly_performance")
    staged.replace(M.staged_state(_before(prices, cutoff)), buckets)
    old_index, old_macro = _before(index, cutoff), _before(macro, cutoff)
    fact.replace(R.fact_from_staged(staged.read().select(*staging.FUND_PRICE_COLUMNS),
                                    R.benchmark_returns(old_index), R.macro_context(old_macro)), buckets)
    M.merge_fact(fact, staged, _since(prices, cutoff), index, macro, old_index, old_macro)
    return fact.read()
