"""Fund-comparison charts: series per request and cumulative growth curves.

A chart request names funds (comma-separated, as typed) and optional date
bounds. Its month axis is the set of months in which any named fund has a
return; every named fund gets a point on every axis month, holding its value
through gaps, and the benchmark and inflation lines compound over axis months
only.

Everything is keyed by ``request_id``, so any number of requests are charted in
one job. Month-grain tables (benchmark and inflation by month) are bounded by
the calendar and are broadcast; the fact table is joined on ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import numeric as N
from fundlens.functions.text import ticker_list
from fundlens.operators.returns import BENCHMARK, month_grain

INFLATION_SERIES = "Инфляция"

PERFORMANCE_COLUMNS = [
    "request_id", "fund_ticker", "report_month", "nominal_return", "real_return", "index_return",
    "alpha_vs_index", "key_rate",
]


def parse_requests(requests: DataFrame) -> DataFrame:
    """(request_id, from_date, to_date, tickers): requests with at least one valid ticker."""
    parsed = requests.select("request_id", "from_date", "to_date", ticker_list("tickers").alias("tickers"))
    return parsed.where(F.size("tickers") > 0)


def request_tickers(parsed: DataFrame) -> DataFrame:
    """One row per request and distinct listed ticker."""
    return parsed.select("request_id", "from_date", "to_date", F.explode("tickers").alias("fund_ticker"))


def _in_bounds(month, lower, upper):
    return (lower.isNull() | (month >= lower)) & (upper.isNull() | (month <= upper))


def performance_series(fact: DataFrame, parsed: DataFrame) -> DataFrame:
    """Fact rows of each request's funds with a nominal return, within its bounds.

    Requests that crowd onto one fund are spread by adaptive execution; a fund
    has at most one fact row per month.
    """
    wanted = request_tickers(parsed).withColumnRenamed("fund_ticker", "_wanted")
    rows = fact.where(F.col("nominal_return").isNotNull())
    joined = wanted.join(rows, wanted["_wanted"] == rows["fund_ticker"]).where(
        _in_bounds(F.col("report_month"), F.col("from_date"), F.col("to_date"))
    )
    return joined.select(*PERFORMANCE_COLUMNS)


def benchmark_months(fact: DataFrame, inflation: DataFrame) -> DataFrame:
    """Months with a benchmark return in the fact table, with key rate and monthly inflation.

    ``inflation`` holds report_month and monthly_inflation, one row per month.
    The result has one row per month.
    """
    months = fact.where(F.col("index_return").isNotNull()).groupBy("report_month").agg(
        F.max("index_return").alias("index_return"), F.max("key_rate").alias("key_rate")
    )
    return months.join(month_grain(inflation.select("report_month", "monthly_inflation")), "report_month", "left")


def benchmark_series(parsed: DataFrame, bench_months: DataFrame) -> DataFrame:
    """Benchmark months within each request's bounds.

    A range join against the month table, which is broadcast: it has one row
    per calendar month of history.
    """
    b = month_grain(bench_months)
    joined = parsed.select("request_id", "from_date", "to_date").join(
        b, _in_bounds(b["report_month"], F.col("from_date"), F.col("to_date")), "inner"
    )
    return joined.select("request_id", "report_month", "index_return", "key_rate", "monthly_inflation")


def month_axis(perf: DataFrame) -> DataFrame:
    """Distinct (request_id, report_month) over a request's performance rows."""
    return perf.select("request_id", "report_month").distinct()


def _running_percent(df: DataFrame, keys, factor) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("report_month").rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("cumulative_pct", N.product_percent(F.product(factor).over(w)))


def fund_growth_curve(parsed: DataFrame, perf: DataFrame, axis: DataFrame) -> DataFrame:
    """Every listed fund on every axis month of its request: running compound return in percent.

    The point set is exactly the output (listed funds x axis months of the same
    request); a fund's own months are joined onto it and missing months count
    as a factor of one, so the curve starts at 0 and holds through gaps.
    """
    grid = request_tickers(parsed).select("request_id", "fund_ticker").join(axis, "request_id", "inner")
    own = perf.select("request_id", "fund_ticker", "report_month", "nominal_return")
    points = grid.join(own, ["request_id", "fund_ticker", "report_month"], "left")
    factor = N.growth_factor(F.coalesce(F.col("nominal_return"), F.lit(0).cast(N.RETURN)))
    curve = _running_percent(points, ["request_id", "fund_ticker"], factor)
    return curve.select("request_id", "fund_ticker", "report_month", "cumulative_pct")


def _context_curve(axis: DataFrame, bseries: DataFrame, column: str) -> DataFrame:
    has_bench = bseries.select("request_id").distinct()
    own = bseries.select("request_id", "report_month", column)
    points = axis.join(has_bench, "request_id", "left_semi").join(own, ["request_id", "report_month"], "left")
    factor = N.growth_factor(F.coalesce(F.col(column), F.lit(0).cast(N.RETURN)))
    curve = _running_percent(points, ["request_id"], factor)
    return curve.select("request_id", "report_month", "cumulative_pct")


def index_growth_curve(axis: DataFrame, bseries: DataFrame) -> DataFrame:
    """Running compound benchmark return over each request's axis months only."""
    return _context_curve(axis, bseries, "index_return")


def inflation_growth_curve(axis: DataFrame, bseries: DataFrame) -> DataFrame:
    """Running compound monthly inflation over each request's axis months only."""
    return _context_curve(axis, bseries, "monthly_inflation")


def chart_curves(parsed: DataFrame, fact: DataFrame, inflation: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Fund, benchmark and inflation curves on each request's shared month axis."""
    perf = performance_series(fact, parsed)
    axis = month_axis(perf)
    bseries = benchmark_series(parsed, benchmark_months(fact, inflation))
    funds = fund_growth_curve(parsed, perf, axis).select(
        "request_id", F.col("fund_ticker").alias("series"), "report_month", "cumulative_pct"
    )
    index = index_growth_curve(axis, bseries).select(
        "request_id", F.lit(benchmark).alias("series"), "report_month", "cumulative_pct"
    )
    infl = inflation_growth_curve(axis, bseries).select(
        "request_id", F.lit(INFLATION_SERIES).alias("series"), "report_month", "cumulative_pct"
    )
    return funds.unionByName(index).unionByName(infl)


def requests_from_ranking(top: DataFrame, request_id, from_date=None, to_date=None) -> DataFrame:
    """Turn ranked funds into chart requests: one request per ``request_id`` value.

    ``top`` holds fund_ticker and the request key column(s); the bounds are
    column expressions (or None for an open bound).
    """
    rid = F.col(request_id) if isinstance(request_id, str) else request_id
    lo = F.lit(None).cast("date") if from_date is None else from_date
    hi = F.lit(None).cast("date") if to_date is None else to_date
    rows = top.select(rid.alias("request_id"), lo.alias("from_date"), hi.alias("to_date"), "fund_ticker")
    return rows.groupBy("request_id", "from_date", "to_date").agg(
        F.array_sort(F.collect_set("fund_ticker")).alias("tickers")
    )
