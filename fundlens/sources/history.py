"""The paged daily-history source: replaying stored pages.

A fetch asks for one ticker's history between two dates and receives pages of
up to 100 records at offsets 0, 100, 200, ... Reading stops after the first
page with fewer than 100 records. A fetch whose reading hits a missing or
unparsable page has failed, and nothing of it may be loaded: a partial history
would advance the ticker's checkpoint past the days that were lost.

Replay works on the stored pages with a per-fetch window (a fetch has a few
dozen pages at most), so any number of fetches are checked in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.sources.payloads import json_block, with_parsed_body

PAGE_SIZE = 100
FETCH_KEY = ["requested_secid", "market", "from_date", "till_date"]


def page_reads(history_payloads: DataFrame) -> DataFrame:
    """Per stored page offset of every fetch: the copy read and whether reading reaches it.

    Columns: fetch key, page_start, payload_id (the copy fetched last), parsed,
    records, reached (all earlier pages were read and full) and stops (reached
    and not full, so reading ends here).
    """
    block = json_block(F.col("parsed"), "history")
    pages = with_parsed_body(history_payloads).select(
        *FETCH_KEY, "page_start", "fetched_at", "payload_id",
        F.col("parsed").isNotNull().alias("parsed"),
        F.when(block.isNull(), F.lit(0)).otherwise(F.size(block)).alias("records"),
    )
    latest = pages.groupBy(*FETCH_KEY, "page_start").agg(
        F.max(F.struct("fetched_at", "payload_id", "parsed", "records")).alias("_c")
    ).select(*FETCH_KEY, "page_start", "_c.payload_id", "_c.fetched_at", "_c.parsed", "_c.records")

    full = F.col("parsed") & (F.col("records") >= PAGE_SIZE)
    index = (F.col("page_start") / PAGE_SIZE).cast("int")
    w = Window.partitionBy(*FETCH_KEY).orderBy("page_start").rowsBetween(Window.unboundedPreceding, -1)
    full_before = F.coalesce(F.sum(full.cast("int")).over(w), F.lit(0))
    reached = (F.col("page_start") % PAGE_SIZE == 0) & (full_before == index)
    return latest.withColumn("full", full).withColumn("reached", reached).withColumn(
        "stops", F.col("reached") & ~F.col("full")
    )


def fetch_outcomes(pages: DataFrame) -> DataFrame:
    """One row per fetch: pages_read, records (0 unless complete) and complete."""
    agg = pages.groupBy(*FETCH_KEY).agg(
        F.count_if(F.col("reached") & F.col("full")).alias("_full_pages"),
        F.max(F.col("stops").cast("int")).alias("_has_stop"),
        F.max(F.when(F.col("stops"), F.col("parsed").cast("int"))).alias("_stop_parsed"),
        F.sum(F.when(F.col("reached") & F.col("parsed"), F.col("records"))).alias("_records"),
        F.max("fetched_at").alias("fetched_at"),
    )
    complete = (F.col("_has_stop") == 1) & (F.col("_stop_parsed") == 1)
    pages_read = F.when(complete, F.col("_full_pages") + 1).otherwise(F.col("_full_pages"))
    return agg.select(
        *FETCH_KEY,
        pages_read.cast("int").alias("pages_read"),
        F.when(complete, F.col("_records")).otherwise(F.lit(0)).cast("bigint").alias("records"),
        complete.alias("complete"),
        "fetched_at",
    )


def source_paged_history(history_payloads: DataFrame) -> DataFrame:
    """Replay every stored fetch and tell complete fetches from failed ones."""
    return fetch_outcomes(page_reads(history_payloads)).drop("fetched_at")


def pages_of_complete_fetches(history_payloads: DataFrame, fetches: DataFrame) -> DataFrame:
    """Payload rows of the pages read by the given complete fetches (fetch key columns)."""
    pages = page_reads(history_payloads).where("reached")
    read = pages.join(fetches.select(*FETCH_KEY), FETCH_KEY, "left_semi").select("payload_id")
    return history_payloads.join(read, "payload_id", "left_semi")
