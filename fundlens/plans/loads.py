"""Loading jobs: decode payloads, refresh the registry, append new rows, run the daily refresh.

Payloads are the stored responses of the remote sources (the listing, the
paged daily history and the macro SOAP service). Each loader turns them into
raw text rows exactly as the source sent them; typing and deduplication are
staging's job, so a load can be replayed without harm.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.text import clean_ticker
from fundlens.operators import incremental as I
from fundlens.operators import quality as Q
from fundlens.operators import returns as R
from fundlens.operators import staging
from fundlens.operators.dedup import latest_per_key
from fundlens.session import materialize, run_dir
from fundlens.sources import fetching
from fundlens.sources import history as H
from fundlens.sources import payloads as P
from fundlens.sources.tables import PRICE_COLUMNS, Tables
from fundlens.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)
BENCHMARK = R.BENCHMARK
HISTORY_START = "2018-01-01"


def utc_day(ts):
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")
    return F.date_add(F.lit(dt.date(1970, 1, 1)), days)


# --- decoders as jobs --------------------------------------------------------

def decode_json_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the 'history' block of every history page."""
    return P.decode_json_block(Tables(spark, tables_dir).history_payloads, "history")


def filter_funds_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund flag of every listed security."""
    return P.filter_funds_by_keyword(Tables(spark, tables_dir).listing_payloads)


def load_fund_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry records decoded from the listing payloads."""
    return P.load_fund_list(Tables(spark, tables_dir).listing_payloads)


def load_fund_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fund price rows decoded from every stored fund history page."""
    return P.load_fund_prices(Tables(spark, tables_dir).history_payloads)


def load_index_prices(spark: SparkSession, tables_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Raw index rows decoded from every stored index history page."""
    return P.load_index_prices(Tables(spark, tables_dir).history_payloads, benchmark)


def load_macro_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text rows of every monthly record in the macro responses."""
    return P.macro_records(Tables(spark, tables_dir).macro_payloads)


def source_paged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay of every stored history fetch: pages read, records, complete or failed."""
    return H.source_paged_history(Tables(spark, tables_dir).history_payloads)


def payload_problems(t: Tables) -> DataFrame:
    return Q.union_all([
        P.payload_problems("listing_payloads", t.listing_payloads, "json", "securities"),
        P.payload_problems("history_payloads", t.history_payloads, "json", "history"),
        P.payload_problems("macro_payloads", t.macro_payloads, "xml"),
    ])


def source_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the listing and history records carry on each fetch day, and in what form."""
    t, day = Tables(spark, tables_dir), utc_day(F.col("fetched_at"))
    return Q.union_all([P.field_profile("listing_payloads", t.listing_payloads, "securities", day),
                        P.field_profile("history_payloads", t.history_payloads, "history", day)])


def payload_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write payloads that cannot yield records to a quarantine table and return it."""
    out = out_dir or run_dir(spark, "payload-quarantine")
    payload_problems(Tables(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# --- registry ----------------------------------------------------------------

def new_registry_snapshot(listing_payloads: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame | None:
    """Registry rows from the newest fetch day whose listing yields a fund; None if no day does.

    A day's payloads together form that day's listing. Rows share one load
    time (the day's last fetch unless given) and ``ingest_seq`` follows
    (payload_id, pos), so a fund listed twice keeps its last record.
    """
    recs = P.load_fund_list(listing_payloads, keep=("payload_id", "fetched_at")).withColumn(
        "_day", utc_day(F.col("fetched_at"))
    )
    chosen = recs.agg(F.max("_day").alias("d")).first()
    if chosen["d"] is None:
        return None
    day_rows = recs.where(F.col("_day") == F.lit(chosen["d"]))
    stamp = loaded_at if loaded_at is not None else day_rows.agg(F.max("fetched_at")).first()[0]
    return day_rows.select(
        "secid", "secname", "shortname", "isin", "listlevel",
        F.lit(stamp).cast("timestamp").alias("ingested_at"), P.load_position().alias("ingest_seq"),
    )


def refreshed_registry(listing_payloads: DataFrame, current: DataFrame,
                       loaded_at: dt.datetime | None = None) -> DataFrame:
    snap = new_registry_snapshot(listing_payloads, loaded_at)
    return current if snap is None else snap


def registry_refresh(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace the stored registry in one step and return it; the old one stays when no day yields a fund."""
    wh = Warehouse(spark, tables_dir, warehouse_root or run_dir(spark, "registry"))
    snap = new_registry_snapshot(Tables(spark, tables_dir).listing_payloads)
    if snap is not None:
        wh.publish("raw_fund_info", snap)
    return wh.raw("raw_fund_info")


def registry_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers added, removed or changed by the next registry refresh."""
    t = Tables(spark, tables_dir)
    old = staging.stage_fund_info(t.raw_fund_info)
    new = staging.stage_fund_info(refreshed_registry(t.listing_payloads, t.raw_fund_info))
    cols = [c for c in staging.FUND_INFO_COLUMNS if c != "fund_ticker"]
    o = old.select("fund_ticker", F.struct(*cols).alias("_o"))
    n = new.select("fund_ticker", F.struct(*cols).alias("_n"))
    both = o.join(n, "fund_ticker", "full")
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(~F.col("_o").eqNullSafe(F.col("_n")), F.lit("changed"))
    )
    return both.select("fund_ticker", change.alias("change")).where(F.col("change").isNotNull())


def registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each fund's registry entry, with the first and last listing day that shows it.

    Days on which a fund is missing don't end a version. The window over a fund's
    days has one row per day at most.
    """
    records = P.load_fund_list(Tables(spark, tables_dir).listing_payloads, keep=("payload_id", "fetched_at"))
    typed = staging.typed_fund_info(records.select("*", F.col("fetched_at").alias("ingested_at"), P.load_position().alias("ingest_seq")))
    # typed_fund_info drops the day; a day's listing is one load, so the day takes the place of the load time.
    days = typed.withColumn("ingested_at", utc_day(F.col("ingested_at"))).withColumnRenamed("ingested_at", "day")
    entries = latest_per_key(days, ["fund_ticker", "day"], ["ingest_seq"])
    values = [c for c in staging.FUND_INFO_COLUMNS if c != "fund_ticker"]
    line = Window.partitionBy("fund_ticker").orderBy("day")
    entry = F.struct(*values)
    changed = ~entry.eqNullSafe(F.lag(entry).over(line))
    versions = entries.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(line))
    return versions.groupBy("fund_ticker", "version", *values).agg(
        F.min("day").alias("first_seen"), F.max("day").alias("last_seen")).select("fund_ticker", "first_seen", "last_seen", *values)


# --- price loads -------------------------------------------------------------

def _latest_complete(outcomes: DataFrame, key: str) -> DataFrame:
    """Per ``key``, the fetch fetched last, kept only when it is complete."""
    best = outcomes.groupBy(key).agg(
        F.max(F.struct("fetched_at", *H.FETCH_KEY, "complete")).alias("_b")
    ).select(key, *[F.col(f"_b.{c}").alias(c) for c in (*H.FETCH_KEY, "complete", "fetched_at")])
    return best.where("complete")


def _history_rows(history_payloads: DataFrame, fetches: DataFrame, market: str, loaded_at, ticker: str | None):
    pages = H.pages_of_complete_fetches(history_payloads, fetches)
    if market == "shares":
        recs = P.load_fund_prices(pages)
    else:
        recs = P.load_index_prices(pages, ticker)
    return recs.select(
        *PRICE_COLUMNS, F.lit(loaded_at).cast("timestamp").alias("ingested_at"), P.load_position().alias("ingest_seq")
    )


def _stamp(fetches: DataFrame, loaded_at):
    if loaded_at is not None:
        return loaded_at
    return fetches.agg(F.max("fetched_at")).first()[0]


def planned_fetches(plan: DataFrame, history_payloads: DataFrame) -> DataFrame:
    """Per planned ticker, its matching fetch when that is complete."""
    shares = history_payloads.where(F.col("market") == F.lit("shares"))
    outcomes = H.fetch_outcomes(H.page_reads(shares)).withColumn("ticker", clean_ticker("requested_secid"))
    wanted = plan.where(F.col("mode") != F.lit("skip")).select("ticker", F.date_format("from_date", "yyyy-MM-dd").alias("from_date"))
    return _latest_complete(outcomes.join(wanted, ["ticker", "from_date"], "inner"), "ticker")


def fund_sync_rows(registry: DataFrame, raw_prices: DataFrame, history_payloads: DataFrame, as_of: dt.date,
                   loaded_at: dt.datetime | None = None) -> DataFrame:
    """New raw fund rows: per planned ticker, the matching complete fetch's records.

    A ticker with no matching fetch, or whose fetch failed, contributes nothing.
    """
    chosen = planned_fetches(I.incremental_load_plan(registry, raw_prices, as_of), history_payloads)
    return _history_rows(history_payloads, chosen, "shares", _stamp(chosen, loaded_at), None)


def benchmark_fetch(history_payloads: DataFrame, benchmark: str = BENCHMARK, start: str = HISTORY_START) -> DataFrame:
    """The benchmark's latest fetch from ``start`` when that is complete, else no row."""
    index_pages = history_payloads.where(F.col("market") == F.lit("index"))
    outcomes = H.fetch_outcomes(H.page_reads(index_pages)).where(
        (F.col("requested_secid") == F.lit(benchmark)) & (F.col("from_date") == F.lit(start))
    ).withColumn("_k", F.lit(1))
    return _latest_complete(outcomes, "_k")


def index_load_rows(history_payloads: DataFrame, benchmark: str = BENCHMARK, start: str = HISTORY_START,
                    loaded_at: dt.datetime | None = None) -> DataFrame:
    """The benchmark's full history from the latest complete fetch from ``start``."""
    chosen = benchmark_fetch(history_payloads, benchmark, start)
    return _history_rows(history_payloads, chosen, "index", _stamp(chosen, loaded_at), benchmark)


def macro_load_rows(macro_payloads: DataFrame) -> DataFrame:
    """Macro rows of every response: one load per response, stamped with its fetch time."""
    return _macro_rows(P.macro_records(macro_payloads, keep=("payload_id", "fetched_at")))


def _macro_rows(records: DataFrame) -> DataFrame:
    return records.select(
        "period", "key_rate", "inflation_yoy", "target_inflation",
        F.col("fetched_at").alias("ingested_at"), F.col("pos").cast("bigint").alias("ingest_seq"),
    )


def run_date(history_payloads: DataFrame) -> dt.date:
    """Default run date: the UTC day of the newest stored history fetch."""
    return history_payloads.agg(F.max(utc_day(F.col("fetched_at")))).first()[0]


@dataclass
class Load:
    """What one run appended: the stored rows and their number."""

    rows: DataFrame
    count: int


def append_load(wh: Warehouse, table: str, rows: DataFrame) -> Load:
    """Append a load to a raw table and log how many rows were written."""
    stored = wh.store(table, rows)
    load = Load(stored, stored.count())
    LOG.info("%s: %d rows written", table, load.count)
    return load


def sync_fund_prices(wh: Warehouse, as_of: dt.date | None = None) -> Load:
    """Append the new quotes of the registry's tickers to the raw fund prices.

    The plan starts from the stored rows, earlier appends included, so a repeated
    run resumes where the last one ended.
    """
    t = Tables(wh.spark, wh.base_dir)
    as_of = as_of or run_date(t.history_payloads)
    rows = fund_sync_rows(t.raw_fund_info, wh.raw("raw_fund_prices"), t.history_payloads, as_of)
    return append_load(wh, "raw_fund_prices", rows)


def load_benchmark(wh: Warehouse) -> Load:
    """Append the benchmark's whole history since 2018 to the raw index prices."""
    return append_load(wh, "raw_index_prices", index_load_rows(Tables(wh.spark, wh.base_dir).history_payloads))


def load_macro(wh: Warehouse) -> Load:
    """Append every stored macro response to the raw macro table, one load each."""
    return append_load(wh, "raw_macro", macro_load_rows(Tables(wh.spark, wh.base_dir).macro_payloads))


def fund_price_sync(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                    warehouse_root: str | None = None) -> DataFrame:
    """Append the new fund quotes and return the rows of this run."""
    return sync_fund_prices(Warehouse(spark, tables_dir, warehouse_root or run_dir(spark, "fund-prices")), as_of).rows


def index_price_load(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Append the benchmark's history and return the rows of this run."""
    return load_benchmark(Warehouse(spark, tables_dir, warehouse_root or run_dir(spark, "index-prices"))).rows


def macro_load(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Append the macro responses and return the rows of this run."""
    return load_macro(Warehouse(spark, tables_dir, warehouse_root or run_dir(spark, "macro"))).rows


# --- fetching ------------------------------------------------------------------

def live_source_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response that a client with three attempts a page gets for the logged requests."""
    t = Tables(spark, tables_dir)
    return fetching.replayed_responses(t.source_requests, t.source_answers)


def failed_fetch_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every failed history fetch, the later one that made good its date range."""
    t = Tables(spark, tables_dir)
    return fetching.with_recovery(fetching.fetch_outcomes(t.source_requests, t.source_answers))


# --- the report of a run ---------------------------------------------------------

def _registry_outcome(wh: Warehouse, listing_payloads: DataFrame) -> DataFrame:
    snap = new_registry_snapshot(listing_payloads)
    written = wh.spark.read.parquet(wh.publish("raw_fund_info", snap)).count() if snap is not None else 0
    return wh.spark.range(1).select(F.lit("registry").alias("target"), F.lit("loaded").alias("status"),
                                    F.lit(written).alias("rows_written"))


def _fund_outcomes(wh: Warehouse, history_payloads: DataFrame, as_of: dt.date) -> DataFrame:
    plan = materialize(I.incremental_load_plan(wh.raw("raw_fund_info"), wh.raw("raw_fund_prices"), as_of))
    chosen = materialize(planned_fetches(plan, history_payloads))
    load = append_load(wh, "raw_fund_prices", _history_rows(history_payloads, chosen, "shares", _stamp(chosen, None), None))
    # A stored row's position names the payload it came from, and this its ticker.
    pages = history_payloads.select("payload_id", clean_ticker("requested_secid").alias("ticker"))
    written = (load.rows.groupBy(P.page_and_place()[0]).agg(F.count(F.lit(1)).alias("n"))
               .join(pages, "payload_id").groupBy("ticker").agg(F.sum("n").alias("n")))
    status = F.when(F.col("mode") == "skip", "current").when(F.col("complete"), "loaded").otherwise("failed")
    return (plan.join(chosen.select("ticker", "complete"), "ticker", "left").join(written, "ticker", "left")
            .select(F.col("ticker").alias("target"), status.alias("status"), F.coalesce("n", F.lit(0)).alias("rows_written")))


def _benchmark_outcome(wh: Warehouse, history_payloads: DataFrame) -> DataFrame:
    status = "failed" if benchmark_fetch(history_payloads).isEmpty() else "loaded"
    return wh.spark.range(1).select(F.lit(BENCHMARK).alias("target"), F.lit(status).alias("status"),
                                    F.lit(load_benchmark(wh).count).alias("rows_written"))


def _macro_outcomes(wh: Warehouse, macro_payloads: DataFrame) -> DataFrame:
    rows = materialize(P.macro_records(macro_payloads, keep=("payload_id", "fetched_at")))
    load = append_load(wh, "raw_macro", _macro_rows(rows))
    written = rows.groupBy("payload_id").agg(F.count(F.lit(1)).alias("n"))
    if load.count != rows.count():
        raise RuntimeError(f"raw_macro: {load.count} rows stored of {rows.count()}")
    parsed = macro_payloads.select("payload_id", P.macro_response("body")["parsed"].alias("parsed"))
    return parsed.join(written, "payload_id", "left").select(
        F.col("payload_id").cast("string").alias("target"), F.when(F.col("parsed"), "loaded").otherwise("failed").alias("status"),
        F.coalesce("n", F.lit(0)).alias("rows_written"))


def load_run_report(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                    warehouse_root: str | None = None) -> DataFrame:
    """Run the day's four loads and tell for every target whether it was loaded and how many rows it got.

    A target is the registry, a ticker, the benchmark or a macro response. One that
    fails writes nothing and stops no other. ``current`` tickers had nothing to fetch.
    """
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, tables_dir, warehouse_root or run_dir(spark, "load-run"))
    as_of = as_of or run_date(t.history_payloads)
    outcomes = {  # in this order: the plan of the quotes starts from the new registry
        "raw_fund_info": _registry_outcome(wh, t.listing_payloads),
        "raw_fund_prices": _fund_outcomes(wh, t.history_payloads, as_of),
        "raw_index_prices": _benchmark_outcome(wh, t.history_payloads),
        "raw_macro": _macro_outcomes(wh, t.macro_payloads),
    }
    return Q.union_all([rows.select(F.lit(table).alias("table_name"), "target", "status", F.col("rows_written").cast("bigint"))
                        for table, rows in outcomes.items()])


# --- the daily run -----------------------------------------------------------

class RefreshFailed(RuntimeError):
    pass


def run_daily_refresh(spark: SparkSession, tables_dir: str, warehouse_root: str, as_of: dt.date | None = None,
                      loaded_at: dt.datetime | None = None, fail_on_checks: bool = False) -> dict:
    """Refresh registry, load fund, index and macro rows, rebuild the fact table, check it.

    Steps run in order and each commits before the next starts; an exception
    stops the run with earlier steps kept. Returns row counts, the published
    paths and whether every quality check passed.
    """
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, tables_dir, warehouse_root)
    as_of = as_of or run_date(t.history_payloads)
    stamp = loaded_at or dt.datetime.combine(as_of, dt.time(6, 0))
    out = {"as_of": as_of}

    snap = new_registry_snapshot(t.listing_payloads, stamp)
    if snap is not None:
        out["registry"] = wh.publish("raw_fund_info", snap)
    registry = wh.raw("raw_fund_info")

    out["fund_rows"] = wh.append(
        "raw_fund_prices", fund_sync_rows(registry, wh.raw("raw_fund_prices"), t.history_payloads, as_of, stamp)
    )
    out["index_rows"] = wh.append("raw_index_prices", index_load_rows(t.history_payloads, loaded_at=stamp))
    out["macro_rows"] = wh.append("raw_macro", macro_load_rows(t.macro_payloads))

    fact = R.fund_monthly_performance(wh.raw("raw_fund_prices"), wh.raw("raw_index_prices"), wh.raw("raw_macro"))
    out["fact"] = wh.publish("fct_fund_monthly_performance", fact)

    staged = {
        "stg_fund_info": staging.stage_fund_info(registry),
        "stg_fund_prices": staging.stage_fund_prices(wh.raw("raw_fund_prices")),
        "stg_macro": staging.stage_macro(wh.raw("raw_macro")),
    }
    out["quality_report"] = wh.publish("quality_report", Q.quality_report(staged))
    report = wh.snapshot("quality_report")
    out["checks_passed"] = report.where(~F.col("passed")).isEmpty()
    status = "succeeded" if out["checks_passed"] else "failed"
    out["run_status"] = wh.publish("run_status", spark.createDataFrame(
        [(as_of, status)], "run_date date, status string"))
    if fail_on_checks and not out["checks_passed"]:
        raise RefreshFailed(f"quality checks failed; report at {out['quality_report']}")
    return out


def daily_refresh(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                  warehouse_root: str | None = None) -> DataFrame:
    """Run the daily refresh into a warehouse folder and return the rebuilt fact table."""
    root = warehouse_root or run_dir(spark, "warehouse")
    run_daily_refresh(spark, tables_dir, root, as_of)
    return Warehouse(spark, tables_dir, root).snapshot("fct_fund_monthly_performance")


# --- scans and sinks as jobs -----------------------------------------------------

RAW_TABLES = ("raw_fund_info", "raw_fund_prices", "raw_index_prices", "raw_macro")


def scan_summary(name: str, df: DataFrame) -> DataFrame:
    """One row describing a raw table scan: rows, loads and load-time span."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ingested_at").alias("loads"),
        F.min("ingested_at").alias("first_loaded_at"),
        F.max("ingested_at").alias("last_loaded_at"),
    ).select(F.lit(name).alias("table_name"), "rows", "loads", "first_loaded_at", "last_loaded_at")


def scan_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the four raw tables with their fixed text schemas and summarise each."""
    t = Tables(spark, tables_dir)
    return Q.union_all([scan_summary(n, getattr(t, n)) for n in RAW_TABLES])


def sink_append_raw(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Append decoded index and macro loads (and an empty fund batch) to raw tables.

    Returns per table the rows written by this run and the rows stored after
    it; the empty batch writes nothing.
    """
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, tables_dir, warehouse_root or run_dir(spark, "append-raw"))
    written = {
        "raw_index_prices": wh.append("raw_index_prices", index_load_rows(t.history_payloads)),
        "raw_macro": wh.append("raw_macro", macro_load_rows(t.macro_payloads)),
        "raw_fund_prices": wh.append("raw_fund_prices", t.raw_fund_prices.limit(0)),
    }
    parts = [
        wh.raw(name).agg(F.count(F.lit(1)).alias("rows_stored")).select(
            F.lit(name).alias("table_name"), F.lit(n).cast("bigint").alias("rows_written"), "rows_stored")
        for name, n in written.items()
    ]
    return Q.union_all(parts)


def sink_replace_snapshot(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace the registry snapshot with the refreshed one in one step; keep it when nothing qualifies."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, tables_dir, warehouse_root or run_dir(spark, "registry"))
    snap = new_registry_snapshot(t.listing_payloads)
    if snap is not None:
        wh.publish("raw_fund_info", snap)
    return wh.raw("raw_fund_info")


def sink_materialize_mart(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuild the fact table from the raw tables and store it as a new version."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, tables_dir, warehouse_root or run_dir(spark, "mart"))
    wh.publish("fct_fund_monthly_performance",
               R.fund_monthly_performance(t.raw_fund_prices, t.raw_index_prices, t.raw_macro))
    return wh.snapshot("fct_fund_monthly_performance")


SCAN_RAW_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows, count(DISTINCT ingested_at) AS loads, "
    f"min(ingested_at) AS first_loaded_at, max(ingested_at) AS last_loaded_at FROM {n}"
    for n in RAW_TABLES
)
