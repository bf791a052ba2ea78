"""Keeping stored prices complete and small: gaps to fetch again, rows that may go, returns that changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import numeric as N
from fundlens.functions.text import clean_ticker, fund_ticker
from fundlens.operators import returns as R
from fundlens.operators import staging
from fundlens.operators.dedup import LOAD_ORDER


def price_gaps(raw_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Unbroken runs of market days that a ticker lacks between its first and last stored day.

    Market days are all days with a stored row of any fund. They are numbered once,
    and a gap shows as a jump between the numbers of neighbouring stored days, so no
    ticker-by-day grid is built. The calendar has one row per day and is broadcast.
    """
    days = raw_prices.select(clean_ticker("secid").alias("ticker"), F.col("tradedate").cast("date").alias("day")).distinct()
    line = Window.orderBy("day")
    calendar = days.select("day").distinct().select(
        "day", F.row_number().over(line).alias("number"), F.lag("day").over(line).alias("before"), F.lead("day").over(line).alias("after"))
    own = Window.partitionBy("ticker").orderBy("number")
    stored = days.join(tickers, "ticker", "left_semi").join(F.broadcast(calendar), "day")
    return stored.select(
        "ticker", F.lag("after").over(own).alias("from_date"), F.col("before").alias("to_date"),
        (F.col("number") - F.lag("number").over(own) - 1).cast("bigint").alias("missing_days")).where("missing_days > 0")


def compacted_prices(raw_prices: DataFrame) -> DataFrame:
    """The raw rows that staging and load checkpoints still need, every column as stored.

    These are the newest row with a close per staged ticker and day, and the newest
    row of the latest day per upper-cased stored ticker. Both are picked by partial
    aggregates; rows of the same load time and position are copies and stay once.
    """
    row = F.struct(*LOAD_ORDER, *[c for c in raw_prices.columns if c not in LOAD_ORDER])
    day = F.col("tradedate").cast("date")
    staged = raw_prices.where(F.col("close").isNotNull()).groupBy(fund_ticker("secid"), day).agg(F.max(row).alias("r"))
    latest = raw_prices.groupBy(F.upper("secid")).agg(F.max(F.struct(day.alias("day"), row.alias("r")))["r"].alias("r"))
    kept = staged.select("r.*").unionByName(latest.select("r.*"))
    return kept.dropDuplicates(list(LOAD_ORDER)).select(*raw_prices.columns)


RETURNS = ("nominal_return", "real_return", "alpha_vs_index")


def fact_restatements(raw_prices: DataFrame, raw_index: DataFrame, raw_macro: DataFrame, cutoff: dt.datetime,
                      benchmark: str = R.BENCHMARK) -> DataFrame:
    """Fund months before the cutoff's month whose returns differ from what was known at the cutoff.

    Prices are read once: the same aggregates pick a day's newest close and the
    newest one loaded before ``cutoff``, and each month carries both month ends. Only
    the month-grain benchmark and inflation tables are built twice.
    """
    known = F.col("ingested_at") < F.lit(cutoff)
    load = F.struct(*LOAD_ORDER, "close_price")
    days = staging.typed_fund_prices(raw_prices).groupBy("fund_ticker", "trade_date").agg(
        F.max(load)["close_price"].alias("new"), F.max(F.when(known, load))["close_price"].alias("old"))
    months = days.repartition("fund_ticker").groupBy("fund_ticker", R.month_of("trade_date").alias("report_month")).agg(
        F.max_by("new", "trade_date").alias("new"),
        F.max_by("old", F.when(F.col("old").isNotNull(), F.col("trade_date"))).alias("old"))
    before = Window.partitionBy("fund_ticker").orderBy("report_month").rowsBetween(Window.unboundedPreceding, -1)
    rows = months.select("fund_ticker", "report_month", F.col("old").isNotNull().alias("was_known"), *[
        N.period_return(side, F.last(side, ignorenulls=True).over(before)).alias(f"{side}_nominal_return") for side in ("old", "new")])
    for side, index, macro in (("old", raw_index.where(known), raw_macro.where(known)), ("new", raw_index, raw_macro)):
        context = R.benchmark_returns(index, benchmark).select("report_month", "index_return").join(
            R.macro_context(macro).select("report_month", "monthly_inflation"), "report_month", "full")
        nominal = f"{side}_nominal_return"
        rows = (rows.join(R.month_grain(context), "report_month", "left")
                .withColumn(f"{side}_real_return", N.fisher_real_return(nominal, "monthly_inflation"))
                .withColumn(f"{side}_alpha_vs_index", N.excess_return(nominal, "index_return"))
                .drop("index_return", "monthly_inflation"))
    same = F.col("was_known")
    for name in RETURNS:
        same &= F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    return rows.where((F.col("report_month") < F.trunc(F.lit(cutoff.date()), "month")) & ~same).select(
        "fund_ticker", "report_month", "was_known", *[f"{side}_{name}" for name in RETURNS for side in ("old", "new")])
