"""Comparing funds: risk, funds that move alike, rank among peers, and what following the leaderboard earned."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import numeric as N
from fundlens.operators import analytics as A

#: Funds in a tile of the correlation matrix; one task compares two tiles.
TILE = 512
#: Funds among which one task ranks scenarios.
PEER_TILE = 16_384


def fund_risk_report(fact: DataFrame) -> DataFrame:
    """Volatility, deepest fall, beta and tracking error of every fund with at least two returns.

    The deepest fall follows the fund's value month by month, so it needs a window per
    fund (at most twelve rows a year); the other measures are plain aggregates.
    """
    rows = fact.where(F.col("nominal_return").isNotNull())
    so_far = Window.partitionBy("fund_ticker").orderBy("report_month").rowsBetween(Window.unboundedPreceding, 0)
    valued = rows.withColumn("value", F.product(N.growth_factor("nominal_return")).over(so_far))
    peak = F.greatest(F.lit(1.0), F.max("value").over(so_far))
    nominal, alpha = F.col("nominal_return").cast("double"), F.col("alpha_vs_index").cast("double")
    index = F.col("index_return").cast("double")
    per = valued.withColumn("fall", (peak - F.col("value")) / peak).groupBy("fund_ticker").agg(
        F.count(F.lit(1)).alias("months_count"),
        (F.stddev_samp(nominal) * F.sqrt(F.lit(12.0))).alias("volatility"),
        F.max("fall").alias("max_drawdown"),
        F.when(F.min("index_return") < F.max("index_return"), F.covar_samp(nominal, index) / F.var_samp(index)).alias("beta"),
        F.when(F.count("alpha_vs_index") > 1, F.stddev_samp(alpha) * F.sqrt(F.lit(12.0))).alias("tracking_error"))
    return per.where("months_count > 1")


# --- funds that move alike -------------------------------------------------------

def _matrix(rows: pd.DataFrame, first: int, months: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether each fund has each month, and its return in ten-thousandths."""
    known, returns = np.zeros((len(rows), months)), np.zeros((len(rows), months))
    for i, (at, values) in enumerate(zip(rows["at"], rows["returns"])):
        known[i, np.asarray(at) - first] = 1
        returns[i, np.asarray(at) - first] = values
    return known, returns


def _closest(one: pd.DataFrame, other: pd.DataFrame, least_months: int, best: int) -> pd.DataFrame:
    """For each fund of ``one``, the ``best`` closest of ``other``, both sorted by ticker.

    All sums are products of whole-number matrices and so exact in double precision.
    """
    all_months = np.concatenate([np.asarray(a) for a in [*one["at"], *other["at"]]])
    first, months = int(all_months.min()), int(np.ptp(all_months)) + 1
    (k1, r1), (k2, r2) = _matrix(one, first, months), _matrix(other, first, months)
    n, x, y, xy = k1 @ k2.T, r1 @ k2.T, k1 @ r2.T, r1 @ r2.T
    spread = (n * ((r1 ** 2) @ k2.T) - x ** 2, n * (k1 @ (r2 ** 2).T) - y ** 2)
    counts = (n >= least_months) & (spread[0] > 0) & (spread[1] > 0)
    counts &= one["fund_ticker"].to_numpy()[:, None] != other["fund_ticker"].to_numpy()
    with np.errstate(divide="ignore", invalid="ignore"):
        exact = np.clip((n * xy - x * y) / (np.sqrt(spread[0]) * np.sqrt(spread[1])), -1, 1)
        rounded = np.where(counts, np.copysign(np.floor(np.abs(exact) * 1e6 + 0.5) / 1e6, exact), -2.0)
    order = np.argsort(-rounded, axis=1, kind="stable")[:, :best]  # equal ones stay in ticker order
    fund, place = np.nonzero(np.take_along_axis(counts, order, 1))
    found = order[fund, place]
    return pd.DataFrame({"fund_ticker": one["fund_ticker"].to_numpy()[fund], "similar_ticker": other["fund_ticker"].to_numpy()[found],
                         "correlation": rounded[fund, found] + 0.0, "shared_months": n[fund, found].astype(np.int64)})


def similar_funds(fact: DataFrame, registry: DataFrame, best: int = 5, least_months: int = 12, tile: int = TILE) -> DataFrame:
    """The registered funds whose monthly returns correlate most with each registered fund's.

    All pairs are compared: funds are dealt to tiles of about ``tile``, and every two
    tiles meet in one task, which returns only the best few per fund.
    """
    month = F.year("report_month") * 12 + F.month("report_month")
    scaled = (F.col("nominal_return") * 10_000).cast("long")
    funds = (fact.where(F.col("nominal_return").isNotNull()).join(registry.select("fund_ticker"), "fund_ticker", "left_semi")
             .groupBy("fund_ticker").agg(F.collect_list(F.struct(month.alias("at"), scaled.alias("returns"))).alias("m"))
             .where(F.size("m") >= least_months)
             .select("fund_ticker", F.col("m.at").alias("at"), F.col("m.returns").alias("returns")))
    tiles = max(1, -(-registry.count() // tile))
    own, other = F.pmod(F.xxhash64("fund_ticker"), F.lit(tiles)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    dealt = (funds.withColumn("tile", own).withColumn("other", other)
             .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("fund_ticker")
        low, high = (rows[rows["tile"] == rows[side].iloc[0]] for side in ("low", "high"))
        if not len(low) or not len(high):
            return pd.DataFrame(columns=["fund_ticker", "similar_ticker", "correlation", "shared_months"])
        found = [_closest(low, high, least_months, best)]
        if rows["low"].iloc[0] != rows["high"].iloc[0]:
            found.append(_closest(high, low, least_months, best))
        return pd.concat(found)

    close = dealt.groupBy("low", "high").applyInPandas(
        compare, "fund_ticker string, similar_ticker string, correlation double, shared_months bigint")
    ranked = Window.partitionBy("fund_ticker").orderBy(F.desc("correlation"), "similar_ticker")
    return close.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best).select(
        "fund_ticker", "rank", "similar_ticker", "correlation", "shared_months")


# --- peers of a scenario ---------------------------------------------------------

def _whole_months() -> list[Column]:
    """First and last report month between a scenario's dates."""
    first = F.trunc("from_date", "month")
    return [F.when(first < F.col("from_date"), F.add_months(first, 1)).otherwise(first).alias("first_month"),
            F.trunc("to_date", "month").alias("last_month")]


def ten_thousandths(product: np.ndarray) -> np.ndarray:
    """Compound returns of growth products in whole ten-thousandths, rounded like ``product_return``."""
    exact = product - 1.0
    size = np.abs(exact) * 1e4
    rounded = np.floor(size + 0.5)
    for i in np.flatnonzero(np.abs(size - np.floor(size) - 0.5) < 1e-5):  # too near a tie for doubles
        snapped = Decimal(repr(float(abs(exact[i])))).quantize(Decimal("1e-10"), ROUND_HALF_UP)
        rounded[i] = int(snapped.quantize(Decimal("1e-4"), ROUND_HALF_UP).scaleb(4))
    return np.copysign(rounded, exact).astype(np.int64)


def _place_among(funds: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """For each asked span, months and return: how many of ``funds`` are peers, how many did better, and the best.

    Products grow month by month from each first month on, so a longer span costs one factor more.
    """
    found: list[tuple] = []
    if len(funds) and len(asked):
        funds = funds.sort_values("fund_ticker")
        tickers, at, real = funds["fund_ticker"].to_numpy(), np.concatenate(funds["at"].tolist()), np.concatenate(funds["returns"].tolist())
        begin, fund = int(at.min()), np.repeat(np.arange(len(funds)), funds["at"].map(len))
        shape = (int(at.max()) - begin + 1, len(funds))
        known, factor = np.zeros(shape, np.int64), np.ones(shape)
        known[at - begin, fund], factor[at - begin, fund] = 1, np.where(np.isnan(real), 1.0, 1.0 + real)
        for first, starts in asked.groupby("first"):
            product, held, month = np.ones(len(funds)), np.zeros(len(funds), np.int64), max(0, first - begin)
            for last, spans in starts.groupby("last"):
                while month < min(last - begin + 1, len(factor)):
                    product *= factor[month]
                    held += known[month]
                    month += 1
                value = ten_thousandths(product)
                for months, own in spans.groupby("months_count"):
                    peers = np.flatnonzero(5 * held >= 4 * months)
                    if len(peers):
                        best, ordered = peers[value[peers].argmax()], np.sort(value[peers])
                        higher = len(peers) - np.searchsorted(ordered, own["value"].to_numpy(), "right")
                        found += [(first, last, months, v, len(peers), h, value[best], tickers[best]) for v, h in zip(own["value"], higher)]
    return pd.DataFrame(found, columns=["first", "last", "months_count", "value", "peers", "higher", "best_value", "best_ticker"])


def scenario_peer_rank(fact: DataFrame, scenarios: DataFrame, tile: int = PEER_TILE) -> DataFrame:
    """Each scenario's rank by real return among the funds with enough months between its dates.

    Funds are dealt to tiles of about ``tile``. A tile is told the spans and returns
    that scenarios ask for and answers with counts, so the returns of all funds
    over all spans never leave their task. First months are dealt to twelve parts.
    """
    def month(c: str) -> Column:
        return F.year(c) * 12 + F.month(c)

    own = (A.investment_calculator(fact, scenarios).where("months_count > 0")
           .select("scenario_id", "ticker", "months_count", "cumulative_real", *_whole_months())
           .select("scenario_id", "ticker", "months_count", "cumulative_real", month("first_month").alias("first"),
                   month("last_month").alias("last"), (F.col("cumulative_real") * 10_000).cast("long").alias("value")))
    group = ["first", "last", "months_count", "value"]
    rows = fact.where(F.col("nominal_return").isNotNull())
    tiles = max(1, -(-rows.select("fund_ticker").distinct().count() // tile))
    held = F.struct(month("report_month").alias("at"), F.col("real_return").cast("double").alias("returns"))
    funds = (rows.groupBy("fund_ticker").agg(F.collect_list(held).alias("m"))
             .select("fund_ticker", F.col("m.at").alias("at"), F.col("m.returns").alias("returns"),
                     F.pmod(F.xxhash64("fund_ticker"), F.lit(tiles)).cast("int").alias("tile"),
                     F.explode(F.sequence(F.lit(0), F.lit(11))).alias("part")))
    asked = (own.select(*group).distinct().withColumn("part", F.col("first") % 12)
             .withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))))
    placed = (funds.groupBy("tile", "part").cogroup(asked.groupBy("tile", "part"))
              .applyInPandas(lambda some, spans: _place_among(some, spans),
                             "first int, last int, months_count long, value long, peers long, higher long, best_value long, best_ticker string")
              .groupBy(*group).agg(F.sum("peers").alias("peers"), (F.sum("higher") + 1).alias("rank"),
                                   F.min(F.struct((-F.col("best_value")).alias("less"), "best_ticker")).alias("best")))
    return own.join(placed, group).select(
        "scenario_id", "ticker", "months_count", "cumulative_real", "peers", "rank", F.col("best.best_ticker").alias("best_ticker"),
        (-F.col("best.less").cast("decimal(18,0)") / F.lit(10_000)).cast(N.RETURN).alias("best_cumulative_real"))


# --- following the leaderboard ---------------------------------------------------

def _mean_return(c: str) -> Column:
    """Mean of 4-place returns, exact until it is rounded."""
    return F.round(F.sum(c).cast(N.RETURN) / F.count(c).cast("decimal(10,0)"), 4).cast(N.RETURN)


def leaderboard_backtest(fact: DataFrame, months: int = 12, limit: int = 10) -> DataFrame:
    """What each month's leaders earned in the next month, beside all funds and the benchmark.

    A fund month counts in the leaderboards of this and the next ``months`` months, so
    every leaderboard comes out of one aggregation; each keeps its first ``limit`` funds.
    """
    held_in = F.explode(F.transform(F.sequence(F.lit(1), F.lit(months + 1)), lambda k: F.add_months("report_month", k.cast("int"))))
    returns = fact.groupBy("report_month").agg(_mean_return("nominal_return").alias("funds_return"), F.max("index_return").alias("index_return"))
    last = fact.agg(F.max("report_month").alias("last_month"))
    scores = (A._both_returns(fact).select("fund_ticker", "real_return", held_in.alias("month"))
              .groupBy("month", "fund_ticker").agg(F.count(F.lit(1)).alias("n"), N.compounded("real_return").alias("grown"))
              .where(F.lit(5) * F.col("n") >= F.lit(4 * months)).join(F.broadcast(last), F.col("month") <= F.col("last_month")))
    order = Window.partitionBy("month").orderBy(F.desc(N.snapped("grown")), "fund_ticker")
    leaders = scores.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit).select(
        F.col("month").alias("report_month"), "fund_ticker")
    held = (leaders.join(fact.select("report_month", "fund_ticker", "nominal_return"), ["report_month", "fund_ticker"], "left")
            .groupBy("report_month").agg(F.count(F.lit(1)).alias("leaders"), F.count("nominal_return").alias("held"),
                                         _mean_return("nominal_return").alias("leaders_return"))
            .join(returns, "report_month", "left"))
    line = Window.orderBy("report_month")  # one row per month

    def grown(c: str) -> Column:
        return N.product_percent(F.coalesce(F.product(N.growth_factor(c)).over(line), F.lit(1.0)))

    return held.select("report_month", "leaders", "held", "leaders_return", "funds_return", "index_return",
                       grown("leaders_return").alias("leaders_pct"), grown("funds_return").alias("funds_pct"),
                       grown("index_return").alias("index_pct"))
