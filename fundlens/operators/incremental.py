"""Incremental loading: which days each registry ticker still needs.

The checkpoint of a ticker is the latest trade date stored for it, counted
over every raw row (NULL closes advance it too). One grouped aggregate covers
all tickers; there is no per-ticker query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.text import clean_ticker

FALLBACK_START = dt.date(2018, 1, 1)


def distinct_tickers(raw_fund_info: DataFrame) -> DataFrame:
    """Distinct non-empty registry tickers, outer white space stripped, upper-cased."""
    t = clean_ticker("secid")
    return raw_fund_info.where(F.col("secid").isNotNull()).select(t.alias("ticker")).where(
        F.col("ticker") != F.lit("")
    ).distinct()


def ingest_checkpoints(raw_prices: DataFrame) -> DataFrame:
    """Latest stored trade date and raw row count per upper-cased (untrimmed) ticker."""
    return raw_prices.groupBy(F.upper("secid").alias("ticker")).agg(
        F.max(F.col("tradedate").cast("date")).alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
    )


def incremental_load_plan(raw_fund_info: DataFrame, raw_prices: DataFrame, as_of: dt.date,
                          fallback: dt.date = FALLBACK_START) -> DataFrame:
    """Next fetch per registry ticker: resume after the checkpoint, backfill, or skip.

    The checkpoint key is the raw ticker upper-cased but not trimmed, so a
    ticker stored with padding never matches its clean registry form and is
    backfilled again.
    """
    tickers = distinct_tickers(raw_fund_info)
    checkpoints = ingest_checkpoints(raw_prices).select("ticker", "last_date")
    plan = tickers.join(checkpoints, "ticker", "left")
    start = F.coalesce(F.date_add("last_date", 1), F.lit(fallback))
    mode = (
        F.when(start > F.lit(as_of), F.lit("skip"))
        .when(F.col("last_date").isNotNull(), F.lit("incremental"))
        .otherwise(F.lit("backfill"))
    )
    return plan.select(
        "ticker", "last_date", start.alias("from_date"), F.date_sub(F.lit(as_of), 1).alias("to_date"),
        mode.alias("mode"),
    )
