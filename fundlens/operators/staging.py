"""Typed, deduplicated views of the raw tables.

Each raw table is append-only text with a load timestamp. Staging types it and
keeps the most recently loaded row per key (load time, then position in the
load). Casts are strict by default: text that does not parse, or overflows its
type, fails the job, as a bad feed should. ``strict=False`` turns bad values
into NULLs instead; the quarantine job reports which rows those are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import numeric as N
from fundlens.functions.text import fund_ticker, trim_spaces
from fundlens.operators.dedup import latest_per_key

FUND_INFO_COLUMNS = ["fund_ticker", "fund_name_ru", "fund_short_name", "isin", "list_level"]
FUND_PRICE_COLUMNS = ["fund_ticker", "trade_date", "close_price", "volume_rub"]
INDEX_PRICE_COLUMNS = ["index_ticker", "trade_date", "close_price", "volume_rub"]
MACRO_COLUMNS = ["report_month", "inflation_rate", "key_rate", "target_inflation"]


def typed_fund_info(raw: DataFrame, strict: bool = True) -> DataFrame:
    return raw.select(
        fund_ticker("secid").alias("fund_ticker"),
        trim_spaces("secname").alias("fund_name_ru"),
        trim_spaces("shortname").alias("fund_short_name"),
        trim_spaces("isin").alias("isin"),
        N.typed("listlevel", "int", strict).alias("list_level"),
        "ingested_at",
        "ingest_seq",
    )


def stage_fund_info(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Registry: one row per normalised ticker, newest load wins."""
    return latest_per_key(typed_fund_info(raw, strict), ["fund_ticker"]).select(*FUND_INFO_COLUMNS)


def typed_fund_prices(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Fund quotes with a close, typed. NULL closes are dropped before anything else,
    so a newer empty quote never hides an older price."""
    return raw.where(F.col("close").isNotNull()).select(
        fund_ticker("secid").alias("fund_ticker"),
        N.typed("tradedate", "date", strict).alias("trade_date"),
        N.typed("close", N.PRICE, strict).alias("close_price"),
        N.typed("value", N.VALUE, strict).alias("volume_rub"),
        "ingested_at",
        "ingest_seq",
    )


def stage_fund_prices(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Fund quotes: one row per ticker and trade date, newest non-NULL close wins."""
    return latest_per_key(typed_fund_prices(raw, strict), ["fund_ticker", "trade_date"]).select(
        *FUND_PRICE_COLUMNS
    )


def typed_index_prices(raw: DataFrame, strict: bool = True) -> DataFrame:
    return raw.select(
        fund_ticker("secid").alias("index_ticker"),
        N.typed("tradedate", "date", strict).alias("trade_date"),
        N.typed("close", N.PRICE, strict).alias("close_price"),
        N.typed("value", N.VALUE, strict).alias("volume_rub"),
        "ingested_at",
        "ingest_seq",
    )


def stage_index_prices(raw: DataFrame, strict: bool = True, index_ticker: str | None = None) -> DataFrame:
    """Index levels: one row per index and trade date, newest row wins even with a NULL close.

    Passing ``index_ticker`` keeps one index; the filter is on the grouping key,
    so it runs before the shuffle.
    """
    typed = typed_index_prices(raw, strict)
    if index_ticker is not None:
        typed = typed.where(F.col("index_ticker") == F.lit(index_ticker))
    return latest_per_key(typed, ["index_ticker", "trade_date"]).select(*INDEX_PRICE_COLUMNS)


def typed_macro(raw: DataFrame, strict: bool = True) -> DataFrame:
    return raw.select(
        N.typed("period", "date", strict).alias("report_month"),
        N.typed("inflation_yoy", N.RATE, strict).alias("inflation_rate"),
        N.typed("key_rate", N.RATE, strict).alias("key_rate"),
        N.typed("target_inflation", N.RATE, strict).alias("target_inflation"),
        "ingested_at",
        "ingest_seq",
    )


def stage_macro(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Monthly rates: one row per month, newest load wins even when its rates are NULL."""
    return latest_per_key(typed_macro(raw, strict), ["report_month"]).select(*MACRO_COLUMNS)


def dedup_raw_prices(raw: DataFrame) -> DataFrame:
    """Raw quotes, newest row per normalised ticker and stored trade date, NULL closes included."""
    keyed = raw.select(
        fund_ticker("secid").alias("fund_ticker"),
        "tradedate", "open", "high", "low", "close", "volume", "value", "ingested_at", "ingest_seq",
    )
    return latest_per_key(keyed, ["fund_ticker", "tradedate"])
