"""Fetching from the remote sources: pages in order, up to three attempts each, pauses in between.

A request asks one source for one range. History sources answer in pages of up to
100 records; the first page with fewer ends the fetch. An attempt succeeds when
its status is 200 to 299 and its body is whole: JSON, or XML from the macro source.
After three attempts without success the fetch has failed and asks no more.

``fetch_live`` does this on the executors with an injected transport.
``replayed_pages`` gives the same outcome from logged answers, without waiting:
it picks what such a client would have read, and leaves out answers it would
never have asked for.
"""

from __future__ import annotations

import json
import time
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.text import clean_ticker
from fundlens.sources.history import PAGE_SIZE
from fundlens.sources.payloads import json_block, macro_response, with_parsed_body

ATTEMPTS = 3
#: Sources that answer in pages.
PAGED = ("shares", "index")
REQUEST_COLUMNS = ["request_id", "source", "ticker", "from_date", "till_date"]
PAGES = "page_start int, attempts int, succeeded boolean, records int"

#: (request, page offset, attempt) -> (HTTP status, body); raises or gives None for no answer.
Transport = Callable[[dict, int, int], tuple[int | None, str | None]]


# --- replay ----------------------------------------------------------------------

def _checked(answers: DataFrame) -> DataFrame:
    """Per answer, whether its body is whole JSON or XML, and its number of history records."""
    good = F.col("status").between(200, 299) & F.col("body").isNotNull()
    markup = good & F.startswith(F.ltrim("body"), F.lit("<"))
    parsed = with_parsed_body(answers.withColumns({"body": F.when(good & ~markup, F.col("body")), "_xml": F.when(markup, F.col("body"))}))
    return parsed.select(
        "request_id", "page_start", "attempt", F.col("parsed").isNotNull().alias("json"),
        F.coalesce(F.size(json_block(F.col("parsed"), "history")), F.lit(0)).alias("records"),
        F.coalesce(macro_response("_xml")["parsed"], F.lit(False)).alias("xml"))


def replayed_pages(requests: DataFrame, answers: DataFrame, attempts: int = ATTEMPTS) -> DataFrame:
    """Pages that each request asks for: (request_id, source, page_start, attempts, succeeded, records).

    ``attempts`` counts those made; a missing answer is a failed attempt. Bodies are
    checked where they are read, and only a few numbers per page are shuffled. A
    request has a few dozen pages at most, so its window is small.
    """
    asked = _checked(answers.where(F.col("attempt").between(1, attempts) & (F.col("page_start") % PAGE_SIZE == 0)))
    first = asked.groupBy("request_id", "page_start").agg(
        F.min(F.when(F.col("json"), F.struct("attempt", "records"))).alias("json"),
        F.min(F.when(F.col("xml"), F.struct("attempt", F.lit(0).alias("records")))).alias("xml"))
    sources = requests.select("request_id", "source")
    answer = F.when(F.col("source") == "macro", F.col("xml")).otherwise(F.col("json"))
    stored = first.join(sources, "request_id").select("request_id", "source", "page_start", answer.alias("answer"))
    # Every request starts behind an imagined full page, so its first page is a follower like the others.
    before = F.struct(F.lit(0).alias("attempt"), F.lit(PAGE_SIZE).alias("records"))
    stored = stored.unionByName(sources.select("request_id", "source", F.lit(-PAGE_SIZE).alias("page_start"), before.alias("answer")))
    full = F.coalesce((F.col("answer.records") >= PAGE_SIZE) & (F.col("source").isin(*PAGED) | (F.col("page_start") < 0)), F.lit(False))
    line = Window.partitionBy("request_id").orderBy("page_start")
    full_before = F.coalesce(F.sum(F.col("full").cast("int")).over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = stored.withColumn("full", full).select(
        "*", (full_before * PAGE_SIZE == F.col("page_start") + PAGE_SIZE).alias("reached"), F.lead("page_start").over(line).alias("next")
    ).where("reached")

    def page(start: Column, answer_: Column) -> Column:
        return F.struct(start.cast("int").alias("page_start"), F.coalesce(answer_["attempt"], F.lit(attempts)).alias("attempts"),
                        answer_.isNotNull().alias("succeeded"), F.coalesce(answer_["records"], F.lit(0)).alias("records"))

    follower = F.col("page_start") + PAGE_SIZE
    own = F.when(F.col("page_start") >= 0, page(F.col("page_start"), F.col("answer")))
    silent = F.when(F.col("full") & ~F.col("next").eqNullSafe(follower),
                    page(follower, F.lit(None).cast("struct<attempt: int, records: int>")))
    pages = F.filter(F.array(own, silent), lambda p: p.isNotNull())
    return reached.select("request_id", "source", F.explode(pages).alias("p")).select("request_id", "source", "p.*")


def replayed_responses(requests: DataFrame, answers: DataFrame, attempts: int = ATTEMPTS) -> DataFrame:
    """What the client receives: a row per request and page, with the body of the attempt that succeeded.

    A page that failed has no body. ``complete`` tells whether the whole fetch
    succeeded; nothing of an incomplete one may be loaded.
    """
    pages = replayed_pages(requests, answers, attempts).drop("source")
    complete = F.min("succeeded").over(Window.partitionBy("request_id"))
    read = answers.select("request_id", "page_start", F.col("attempt").alias("attempts"), F.lit(True).alias("succeeded"), "body")
    return (requests.select(*REQUEST_COLUMNS).join(pages.withColumn("complete", complete), "request_id")
            .join(read, ["request_id", "page_start", "attempts", "succeeded"], "left")
            .select(*REQUEST_COLUMNS, "page_start", "attempts", "succeeded", "records", "complete", "body"))


# --- recovery --------------------------------------------------------------------

def fetch_outcomes(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """History fetches with ``failed_page``, the page that ended them; NULL for complete ones."""
    history = requests.where(F.col("source").isin(*PAGED))
    failed = replayed_pages(history, answers).groupBy("request_id").agg(
        F.min(F.when(~F.col("succeeded"), F.col("page_start"))).alias("failed_page"))
    return history.join(failed, "request_id").select(
        "request_id", "source", clean_ticker("ticker").alias("ticker"), F.to_date("from_date").alias("from_date"),
        F.to_date("till_date").alias("till_date"), "failed_page", "requested_at")


def with_recovery(fetches: DataFrame) -> DataFrame:
    """Failed fetches with the first later complete one that covers their range, if there is any.

    Fetches of a ticker are read from the newest to the oldest in one sorted pass. It
    keeps only ranges that no older complete fetch covers: at most one per calendar
    day, however often a ticker is fetched. Of fetches made at one time, the least id counts.
    """
    columns = ["request_id", "source", "ticker", "from_date", "till_date", "failed_page"]
    schema = fetches.select(*columns).schema.add("recovered_by", "long").add("recovered_at", "timestamp")

    def sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = time_ = None
        held: list[tuple] = []   # (from, till, id, time), the oldest last
        fresh: list[tuple] = []  # complete fetches of the time being read
        for frame in frames:
            found = []
            for row in frame.itertuples(index=False):
                if (row.source, row.ticker) != key:
                    key, held, fresh, time_ = (row.source, row.ticker), [], [], row.requested_at
                elif row.requested_at != time_:
                    for new in fresh:
                        held = [old for old in held if old[0] < new[0] or old[1] > new[1]]
                        held.append(new)
                    fresh, time_ = [], row.requested_at
                if pd.isna(row.failed_page):
                    fresh.append((row.from_date, row.till_date, row.request_id, row.requested_at))
                    continue
                cover = next((h for h in reversed(held) if h[0] <= row.from_date and h[1] >= row.till_date), None)
                found.append((*row[:5], int(row.failed_page), *(cover[2:] if cover else (None, None))))
            result = pd.DataFrame(found, columns=schema.names)
            yield result.astype({"recovered_by": "Int64"}).assign(recovered_at=pd.to_datetime(result["recovered_at"]))

    order = ["source", "ticker", F.desc("requested_at"), F.desc("request_id")]
    return (fetches.select(*columns, "requested_at").repartition("source", "ticker").sortWithinPartitions(*order)
            .mapInPandas(sweep, schema))


# --- live ------------------------------------------------------------------------

def _records(source: str, status: int | None, body: str | None) -> int | None:
    """Number of history records in a usable answer, None for one that has to be asked again."""
    if status is None or not 200 <= status < 300 or body is None:
        return None
    try:
        if source == "macro":
            ET.fromstring(body)
            return 0
        data = json.loads(body)
    except (ValueError, ET.ParseError):
        return None
    blocks = [b["history"] for b in (data if isinstance(data, list) else [data]) if isinstance(b, dict) and "history" in b]
    return len(blocks[0] or []) if blocks else 0


def _fetched(request: dict, transport: Transport, attempts: int, pause_s: float, retry_wait_s: float) -> Iterator[tuple]:
    """(page_start, attempts, succeeded, records, body) of each page until the fetch ends."""
    start = 0
    while True:
        for attempt in range(1, attempts + 1):
            try:
                status, body = transport(request, start, attempt) or (None, None)
            except OSError:  # no connection, or none in time
                status, body = None, None
            records = _records(request["source"], status, body)
            if records is not None:
                break
            if attempt < attempts:
                time.sleep(retry_wait_s)
        yield start, attempt, records is not None, records or 0, body if records is not None else None
        if records is None or records < PAGE_SIZE or request["source"] not in PAGED:
            return
        start += PAGE_SIZE
        time.sleep(pause_s)


def fetch_live(requests: DataFrame, transport: Transport, attempts: int = ATTEMPTS, pause_s: float = 0.2,
               retry_wait_s: float = 5.0, connections: int = 4) -> DataFrame:
    """Fetch every request on the executors; columns as ``replayed_responses`` gives them.

    Requests are dealt to ``connections`` tasks, which bounds how many questions the
    services get at once. A failed request stops no other.
    """
    fields = requests.select(*REQUEST_COLUMNS).schema
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for request in frame.to_dict("records"):
                pages = list(_fetched(request, transport, attempts, pause_s, retry_wait_s))
                made = pd.DataFrame(pages, columns=["page_start", "attempts", "succeeded", "records", "body"])
                yield made.assign(**request, complete=bool(pages[-1][2]))[[*fields.names, "page_start", "attempts", "succeeded",
                                                                           "records", "complete", "body"]]

    return (requests.select(*REQUEST_COLUMNS).repartition(connections, "request_id")
            .mapInPandas(run, f"{columns}, {PAGES}, complete boolean, body string"))
