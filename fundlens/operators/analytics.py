"""Leaderboards, compound returns, calculator scenarios and per-fund curves.

All operators start from the fact table (``fund_monthly_performance``). A fund
has at most twelve fact rows a year, so per-fund windows are small; grouping
by fund is always preceded by Spark's partial aggregation, which keeps a fund
that is far larger than the others from concentrating in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import numeric as N
from fundlens.functions.text import clean_ticker

HORIZONS = (3, 6, 12, 36)


def _both_returns(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("nominal_return").isNotNull() & F.col("real_return").isNotNull())


def compound_returns(fact: DataFrame) -> DataFrame:
    """Per fund, compounded nominal and real return over months with both known."""
    per_fund = _both_returns(fact).groupBy("fund_ticker").agg(
        F.count(F.lit(1)).alias("months_count"),
        F.min("report_month").alias("first_month"),
        F.max("report_month").alias("last_month"),
        N.compounded("nominal_return").alias("_pn"),
        N.compounded("real_return").alias("_pr"),
    )
    return per_fund.select(
        "fund_ticker", "months_count", "first_month", "last_month",
        N.product_return("_pn").alias("cumulative_nominal"),
        N.product_return("_pr").alias("cumulative_real"),
    )


def window_bounds(as_of: dt.date, months: int):
    """First and last report month of an N-month leaderboard window (N + 1 months)."""
    last = F.trunc(F.lit(as_of), "month")
    return F.add_months(last, -months), last


def _name_top(top: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach registry names to a short ranked list.

    The registry is first reduced to the listed tickers with a semi join whose
    broadcast side is the ranked list itself (at most ``limit`` rows per
    horizon), so the registry is never broadcast whole.
    """
    names = registry.select("fund_ticker", F.col("fund_name_ru").alias("fund_name"))
    listed = names.join(F.broadcast(top.select("fund_ticker").distinct()), "fund_ticker", "left_semi")
    return top.join(listed, "fund_ticker", "left")


def top_funds(fact: DataFrame, registry: DataFrame, as_of: dt.date, months: int = 12, limit: int = 10) -> DataFrame:
    """Rank funds by compounded real return over the last N months (N + 1 report months).

    A fund needs 80% coverage (5 x months >= 4 x N). Ties on the exact return
    are broken by ticker. ``registry`` is the staged fund registry.
    """
    if months < 1 or limit < 1:
        raise ValueError("months and limit must be positive")
    return leaderboard(fact, registry, as_of, [months], limit).drop("months")


def leaderboard(fact: DataFrame, registry: DataFrame, as_of: dt.date, horizons: Sequence[int] = HORIZONS,
                limit: int = 10) -> DataFrame:
    """Leaderboards for several horizons from one pass over the fact table.

    Each fact row is tagged with every horizon whose window contains its month
    (at most ``len(horizons)`` tags), then funds are aggregated per horizon and
    the top ``limit`` per horizon are kept with a group-limited window, which
    Spark also applies before the shuffle.
    """
    first_last = {n: window_bounds(as_of, n) for n in horizons}
    last = F.trunc(F.lit(as_of), "month")
    tags = F.array(*[F.when(F.col("report_month") >= first_last[n][0], F.lit(n)) for n in horizons])
    rows = (
        _both_returns(fact)
        .where(F.col("report_month") <= last)
        .where(F.col("report_month") >= F.add_months(last, -max(horizons)))
        .select("fund_ticker", "nominal_return", "real_return", F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("months"))
    )
    per_fund = rows.groupBy("months", "fund_ticker").agg(
        F.count(F.lit(1)).alias("months_count"),
        N.compounded("nominal_return").alias("_pn"),
        N.compounded("real_return").alias("_pr"),
    ).where(F.lit(5) * F.col("months_count") >= F.lit(4) * F.col("months"))
    ranked_by = Window.partitionBy("months").orderBy(F.desc(N.snapped("_pr")), F.asc("fund_ticker"))
    top = per_fund.withColumn("rank", F.row_number().over(ranked_by)).where(F.col("rank") <= limit)
    named = _name_top(top, registry)
    return named.select(
        F.col("months").cast("int").alias("months"),
        F.col("rank").cast("int").alias("rank"),
        "fund_ticker",
        "fund_name",
        N.product_return("_pn").alias("cumulative_nominal"),
        N.product_return("_pr").alias("cumulative_real"),
        "months_count",
    )


def _scenario_measures(amount_col: str = "amount") -> list:
    has = F.col("months_count") > 0
    pr = F.coalesce(F.col("_pr"), F.lit(1.0))
    return [
        "months_count",
        F.when(has, N.product_return("_pn")).alias("cumulative_nominal"),
        F.when(has, N.product_return(pr)).alias("cumulative_real"),
        F.when(has, N.money(amount_col, "_pn")).alias("nominal_final_value"),
        F.when(has, N.money(amount_col, pr)).alias("real_final_value"),
    ]


def fund_month_history(fact: DataFrame) -> DataFrame:
    """One row per fund: its months with a nominal return, sorted, as an array.

    The array holds at most one entry per calendar month of history (the fact
    table has one row per fund and month), so its size is bounded by the
    calendar whatever the data volume.
    """
    rows = fact.where(F.col("nominal_return").isNotNull())
    return rows.groupBy("fund_ticker").agg(
        F.array_sort(F.collect_list(F.struct("report_month", "nominal_return", "real_return"))).alias("months")
    )


def _product(months, field: str):
    """Product of (1 + field) over an array of months, in month order (deterministic)."""
    return F.aggregate(months, F.lit(1.0), lambda acc, m: acc * (F.lit(1.0) + m[field].cast("double")))


def investment_calculator(fact: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compound each scenario's fund returns between its dates and value the amount.

    Scenarios with a non-positive amount are rejected. Months are fact rows of
    the ticker with a nominal return and ``from_date <= report_month <= to_date``.
    Each scenario joins the single history row of its fund and compounds the
    months in range there, so the result needs no regrouping by scenario.
    Scenarios that crowd onto one fund are spread by adaptive execution; the
    fund side of the join is one row.
    """
    sc = scenarios.where(F.col("amount") > 0).select(
        "scenario_id", clean_ticker("ticker").alias("ticker"), "amount", "from_date", "to_date"
    )
    history = fund_month_history(fact)
    joined = sc.join(history, sc["ticker"] == history["fund_ticker"], "left")
    in_range = F.filter(
        F.coalesce(F.col("months"), F.array().cast(history.schema["months"].dataType)),
        lambda m: (m["report_month"] >= F.col("from_date")) & (m["report_month"] <= F.col("to_date")),
    )
    with_real = F.filter(in_range, lambda m: m["real_return"].isNotNull())
    per = joined.select(
        "scenario_id", "ticker", "amount", "from_date", "to_date",
        F.size(in_range).cast("bigint").alias("months_count"),
        _product(in_range, "nominal_return").alias("_pn"),
        F.when(F.size(with_real) > 0, _product(with_real, "real_return")).alias("_pr"),
    )
    return per.select("scenario_id", "ticker", "amount", "from_date", "to_date", *_scenario_measures())


def _month_index(c: str):
    return F.year(c) * 12 + F.month(c)


def calculator_grid(fact: DataFrame, amount: float = 100000.0, months: int = 12) -> DataFrame:
    """A 12-month investment started in every month of every fund.

    Evaluated with a sliding range window over each fund's months (start month
    plus the next ``months - 1`` calendar months) instead of a self-join.
    """
    w = Window.partitionBy("fund_ticker").orderBy(_month_index("report_month")).rangeBetween(0, months - 1)
    nominal = F.when(F.col("nominal_return").isNotNull(), F.col("nominal_return"))
    real = F.when(F.col("nominal_return").isNotNull(), F.col("real_return"))
    per = fact.select(
        "fund_ticker",
        F.col("report_month").alias("start_month"),
        F.count(nominal).over(w).alias("months_count"),
        F.product(N.growth_factor(nominal)).over(w).alias("_pn"),
        F.product(N.growth_factor(real)).over(w).alias("_pr"),
        F.lit(float(amount)).alias("_amount"),
    )
    return per.select("fund_ticker", "start_month", *_scenario_measures("_amount"))


def growth_curves_all_funds(fact: DataFrame) -> DataFrame:
    """Running compounded nominal and real return in percent over each fund's history."""
    rows = fact.where(F.col("nominal_return").isNotNull())
    w = Window.partitionBy("fund_ticker").orderBy("report_month").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "fund_ticker",
        "report_month",
        N.product_percent(F.product(N.growth_factor("nominal_return")).over(w)).alias("cumulative_pct"),
        N.product_percent(F.coalesce(F.product(N.growth_factor("real_return")).over(w), F.lit(1.0))).alias(
            "cumulative_real_pct"
        ),
    )


def fund_catalog(registry: DataFrame) -> DataFrame:
    """Registry funds with name, ISIN and listing level, sorted by ticker."""
    return registry.select(
        "fund_ticker", F.col("fund_name_ru").alias("fund_name"), "isin", "list_level"
    ).orderBy("fund_ticker")


def fund_coverage(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Per fund: month span, months with rows and with returns, missing months, registration."""
    per = fact.groupBy("fund_ticker").agg(
        F.min("report_month").alias("first_month"),
        F.max("report_month").alias("last_month"),
        F.count(F.lit(1)).alias("months_with_rows"),
        F.count("nominal_return").alias("months_with_return"),
    )
    span = (F.months_between("last_month", "first_month").cast("bigint") + F.lit(1))
    reg = registry.select("fund_ticker", F.lit(True).alias("_reg"))
    return per.join(reg, "fund_ticker", "left").select(
        "fund_ticker", "first_month", "last_month", "months_with_rows", "months_with_return",
        (span - F.col("months_with_rows")).alias("gap_months"),
        F.coalesce("_reg", F.lit(False)).alias("registered"),
    )


QUANTILES = (0.1, 0.5, 0.9)


def return_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month, the exact fund count and approximate 10th/50th/90th percentile of nominal return.

    ``percentile_approx`` keeps a mergeable quantile sketch per month, built
    partially on the map side; its rank error is about 1/accuracy of the count.
    """
    rows = fact.where(F.col("nominal_return").isNotNull())
    per = rows.groupBy("report_month").agg(
        F.count(F.lit(1)).alias("funds"),
        F.percentile_approx("nominal_return", list(QUANTILES), accuracy).alias("_q"),
    )
    return per.select(
        "report_month", "funds",
        *[F.col("_q")[i].cast(N.RETURN).alias(name) for i, name in enumerate(("p10", "p50", "p90"))],
    )


def active_funds(typed_prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month, an estimate of how many distinct funds have a staged quote.

    Staging only collapses repeated (fund, day) rows, so counting distinct
    funds over the typed quotes with a close gives the same set; the HyperLogLog
    sketch is built map-side and no deduplication shuffle is needed.
    """
    from fundlens.operators.returns import month_of

    return typed_prices.groupBy(month_of("trade_date").alias("report_month")).agg(
        F.approx_count_distinct("fund_ticker", rsd).alias("active_funds")
    )
