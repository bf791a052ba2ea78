"""Month-end prices, monthly returns and the fund-by-month fact table.

Plan shape for the fact table (the flagship):

1. raw quotes -> typed, NULL closes dropped -> newest row per (ticker, day),
   aggregated map-side first (one exchange on ticker and day);
2. repartition the deduplicated daily rows by ticker (second and last exchange
   of daily rows); the monthly aggregate and the ``lag`` window both reuse
   that partitioning, so no further shuffle happens per fund;
3. benchmark and macro series are reduced to one row per calendar month and
   broadcast into the fund months. Their size is bounded by the number of
   months in the history (twelve a year), not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import numeric as N
from fundlens.operators import staging

BENCHMARK = "RXIDX"

FACT_COLUMNS = [
    "fund_ticker", "report_month", "nominal_return", "index_return", "real_return",
    "alpha_vs_index", "key_rate", "total_monthly_volume_rub",
]


def month_of(c) -> "F.Column":
    """First day of the month of a date, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def month_grain(df: DataFrame) -> DataFrame:
    """Broadcast a table that holds at most one row per calendar month.

    Only month-keyed tables go through here; their size is bounded by the
    length of the history (about 110 rows for nine years), whatever the number
    of funds or quotes.
    """
    return F.broadcast(df)


# --- funds -----------------------------------------------------------------

def fund_month_stats(staged_prices: DataFrame) -> DataFrame:
    """Per fund and month: last trade date, its close, traded value and trading days.

    ``staged_prices`` is the output of ``stage_fund_prices`` (one row per fund
    and day, so the last day of a month is unique). ``max_by`` over fixed-width
    types runs as a hash aggregate.
    """
    return (
        staged_prices.repartition("fund_ticker")
        .groupBy("fund_ticker", month_of("trade_date").alias("report_month"))
        .agg(
            F.max("trade_date").alias("last_trade_date"),
            F.max_by("close_price", "trade_date").alias("month_end_price"),
            F.sum("volume_rub").alias("total_monthly_volume_rub"),
            F.count(F.lit(1)).alias("trading_days"),
        )
    )


def month_end_price(staged_prices: DataFrame) -> DataFrame:
    return fund_month_stats(staged_prices).select("fund_ticker", "report_month", "last_trade_date", "month_end_price")


def monthly_volume(staged_prices: DataFrame) -> DataFrame:
    return fund_month_stats(staged_prices).select(
        "fund_ticker", "report_month", "total_monthly_volume_rub", "trading_days"
    )


def with_fund_return(month_ends: DataFrame, strict: bool = True) -> DataFrame:
    """Add the previous observed month-end price and the monthly return.

    The previous month is the fund's previous row, however far back: after a
    gap the return spans several calendar months. The window is partitioned by
    fund, and a fund has at most twelve rows a year.
    """
    w = Window.partitionBy("fund_ticker").orderBy("report_month")
    prev = F.lag("month_end_price").over(w)
    return month_ends.withColumn("prev_month_end_price", prev).withColumn(
        "nominal_return", N.period_return("month_end_price", "prev_month_end_price", strict)
    )


def fund_monthly_return(month_ends: DataFrame, strict: bool = True) -> DataFrame:
    return with_fund_return(month_ends, strict).select(
        "fund_ticker", "report_month", "month_end_price", "prev_month_end_price", "nominal_return"
    )


# --- benchmark -------------------------------------------------------------

def month_end_index(staged_index: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Benchmark level on the last observed day of each month, NULL if that close is NULL."""
    return (
        staged_index.where(F.col("index_ticker") == F.lit(benchmark))
        .groupBy(month_of("trade_date").alias("report_month"))
        .agg(
            F.max("trade_date").alias("last_trade_date"),
            F.max_by("close_price", "trade_date").alias("month_end_index"),
        )
    )


def index_monthly_return(index_ends: DataFrame, strict: bool = True) -> DataFrame:
    """Benchmark return against the previous observed month; NULL levels propagate.

    One row per month, so the un-partitioned window holds about 110 rows.
    """
    w = Window.orderBy("report_month")
    prev = F.lag("month_end_index").over(w)
    return index_ends.select(
        "report_month",
        "month_end_index",
        prev.alias("prev_month_end_index"),
    ).withColumn("index_return", N.period_return("month_end_index", "prev_month_end_index", strict))


def benchmark_returns(raw_index: DataFrame, benchmark: str = BENCHMARK, strict: bool = True) -> DataFrame:
    staged = staging.stage_index_prices(raw_index, strict, index_ticker=benchmark)
    return index_monthly_return(month_end_index(staged, benchmark), strict)


# --- macro -----------------------------------------------------------------

def monthly_inflation(staged_macro: DataFrame) -> DataFrame:
    """Year-on-year inflation de-annualised to a monthly rate, per staged month."""
    return staged_macro.select(
        "report_month", "inflation_rate", N.monthly_from_annual("inflation_rate").alias("monthly_inflation")
    )


def macro_context(raw_macro: DataFrame, strict: bool = True) -> DataFrame:
    """report_month, monthly_inflation and key_rate: one row per month."""
    staged = staging.stage_macro(raw_macro, strict)
    return staged.select(
        "report_month", N.monthly_from_annual("inflation_rate").alias("monthly_inflation"), "key_rate"
    )


# --- joined ----------------------------------------------------------------

def fund_returns(raw_prices: DataFrame, strict: bool = True) -> DataFrame:
    """Per fund and month: month-end price, previous price, return, volume, trading days."""
    stats = fund_month_stats(staging.stage_fund_prices(raw_prices, strict))
    return with_fund_return(stats, strict)


def join_monthly_context(fund_months: DataFrame, index_returns: DataFrame, macro: DataFrame) -> DataFrame:
    """Attach benchmark return, monthly inflation and key rate by calendar month.

    Left joins: a fund month without a match keeps NULLs and is never dropped
    or repeated (both month tables have one row per month).
    """
    idx = month_grain(index_returns.select("report_month", "index_return"))
    mac = month_grain(macro.select("report_month", "monthly_inflation", "key_rate"))
    return fund_months.join(idx, "report_month", "left").join(mac, "report_month", "left")


def with_real_and_alpha(ctx: DataFrame) -> DataFrame:
    return ctx.withColumn(
        "real_return", N.fisher_real_return("nominal_return", "monthly_inflation")
    ).withColumn("alpha_vs_index", N.excess_return("nominal_return", "index_return"))


def monthly_context(raw_prices: DataFrame, raw_index: DataFrame, raw_macro: DataFrame,
                    benchmark: str = BENCHMARK, strict: bool = True) -> DataFrame:
    """Fund months with every measure the fact table and its parts need."""
    funds = fund_returns(raw_prices, strict)
    ctx = join_monthly_context(funds, benchmark_returns(raw_index, benchmark, strict), macro_context(raw_macro, strict))
    return with_real_and_alpha(ctx)


def fact_from_staged(staged_prices: DataFrame, index_returns: DataFrame, macro: DataFrame,
                     strict: bool = True) -> DataFrame:
    """The fact table from staged quotes and the month-grain benchmark and macro context."""
    funds = with_fund_return(fund_month_stats(staged_prices), strict)
    return with_real_and_alpha(join_monthly_context(funds, index_returns, macro)).select(*FACT_COLUMNS)


def fund_monthly_performance(raw_prices: DataFrame, raw_index: DataFrame, raw_macro: DataFrame,
                             benchmark: str = BENCHMARK, strict: bool = True) -> DataFrame:
    """The fund-by-month fact table.

    One row per fund and month in which the fund has a staged price,
    registered or not; nominal, benchmark, real and excess returns, key rate
    and traded value.
    """
    return monthly_context(raw_prices, raw_index, raw_macro, benchmark, strict).select(*FACT_COLUMNS)
