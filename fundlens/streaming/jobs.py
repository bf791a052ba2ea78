"""Structured Streaming versions of the incremental jobs.

Each job reads its input tables as file streams and keeps its progress in a
checkpoint folder under the cluster's shared folder, so a stopped job resumes
where it left off. Results are written so that a replayed micro-batch changes
nothing:

* decoded history rows are appended to the raw price tables, one load per
  micro-batch, named for its number so that a replayed one is stored once;
* newest-wins prices and per-ticker checkpoints keep their per-key state in
  Spark's state store (a streaming aggregate, no watermark, so late rows are
  never dropped) and upsert the keys each batch touched into a bucketed table;
* the fact table keeps the staged quotes (bucketed by fund) and the newest
  index and macro rows (one per day or month) as its state, and merges the
  effect of every batch into the stored fact table.

Each job runs with an ``availableNow`` trigger by default: it processes all
input present at start and stops, which suits a scheduled run; pass another
trigger to run continuously. ``files_per_batch`` bounds one micro-batch's input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import merge as M
from fundlens.operators import returns as R
from fundlens.operators import staging
from fundlens.session import run_dir
from fundlens.sources import payloads as P
from fundlens.sources.bucketed import BUCKETS, BucketedTable
from fundlens.sources.tables import PRICE_COLUMNS, SCHEMAS
from fundlens.sources.warehouse import COMMITTED, HadoopFiles, Warehouse
from fundlens.streaming.sources import stream_table

#: Input files that one micro-batch of a table takes at most.
FILES_PER_BATCH = 1000

HISTORY_COLUMNS = ["payload_id", "pos", "market", "secid", "tradedate", "open", "high", "low", "close",
                   "volume", "value"]
#: Name of the loads that the history stream appends.
HISTORY_LOADS = "history-stream"


def _run(writer, trigger: dict | None):
    q = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not (trigger or {}).get("processingTime"):
        q.awaitTermination()
    return q


def stream_history_decode(spark: SparkSession, tables_dir: str, root: str | None = None,
                          trigger: dict | None = None, benchmark: str = R.BENCHMARK,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append the records of history pages to the raw price tables as the pages arrive, each page once.

    ``root`` is the warehouse that holds the raw tables' loads. A row's load time is
    the fetch time of its page. Returns all rows that the stream has appended so far.
    """
    root = root or run_dir(spark, "stream-history")

    def sink(batch: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch.sparkSession, tables_dir, root)
        keep = ("payload_id", "fetched_at")
        for table, records in (("raw_fund_prices", P.load_fund_prices(batch, keep)),
                               ("raw_index_prices", P.load_index_prices(batch, benchmark, keep))):
            rows = records.select(*PRICE_COLUMNS, F.col("fetched_at").alias("ingested_at"), P.load_position().alias("ingest_seq"))
            warehouse.store(table, rows, f"{HISTORY_LOADS}-{batch_id:010d}")

    pages = stream_table(spark, tables_dir, "history_payloads", files_per_batch)
    _run(pages.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(sink), trigger)
    warehouse = Warehouse(spark, tables_dir, root)
    funds, index = (warehouse.stored(table, HISTORY_LOADS).select("*", *P.page_and_place(), F.lit(market).alias("market"))
                    for table, market in (("raw_fund_prices", "shares"), ("raw_index_prices", "index")))
    return funds.unionByName(index).select(*HISTORY_COLUMNS)


def _upsert_sink(table: BucketedTable):
    def sink(batch: DataFrame, batch_id: int) -> None:
        BucketedTable(batch.sparkSession, table.path, table.ddl, table.keys).merge(batch)
    return sink


def stream_latest_prices(spark: SparkSession, tables_dir: str, root: str | None = None,
                         trigger: dict | None = None, files_per_batch: int = FILES_PER_BATCH,
                         buckets: int = BUCKETS) -> DataFrame:
    """Keep the staged newest-wins quote table current as raw quotes stream in."""
    root = root or run_dir(spark, "stream-latest-prices")
    table = BucketedTable(spark, f"{root}/stg_fund_prices", M.STAGED_PRICES_DDL, M.PRICE_KEYS)
    table.create(buckets)
    typed = staging.typed_fund_prices(stream_table(spark, tables_dir, "raw_fund_prices", files_per_batch))
    newest = typed.groupBy("fund_ticker", "trade_date").agg(
        F.max(F.struct("ingested_at", "ingest_seq", "close_price", "volume_rub")).alias("_w")
    ).select("fund_ticker", "trade_date", "_w.close_price", "_w.volume_rub")
    writer = (newest.writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint")
              .foreachBatch(_upsert_sink(table)))
    _run(writer, trigger)
    return table.read()


def stream_checkpoints(spark: SparkSession, tables_dir: str, root: str | None = None,
                       trigger: dict | None = None, files_per_batch: int = FILES_PER_BATCH,
                       buckets: int = BUCKETS) -> DataFrame:
    """Keep each raw ticker's latest stored trade date and row count current."""
    root = root or run_dir(spark, "stream-checkpoints")
    table = BucketedTable(spark, f"{root}/checkpoints", "ticker string, last_date date, rows bigint", ["ticker"])
    table.create(buckets)
    raw = stream_table(spark, tables_dir, "raw_fund_prices", files_per_batch)
    per = raw.groupBy(F.upper("secid").alias("ticker")).agg(
        F.max(F.col("tradedate").cast("date")).alias("last_date"), F.count(F.lit(1)).alias("rows")
    )
    writer = (per.writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint")
              .foreachBatch(_upsert_sink(table)))
    _run(writer, trigger)
    return table.read()


_KINDS = {"raw_fund_prices": "fund", "raw_index_prices": "index", "raw_macro": "macro"}


def stream_monthly_fact(spark: SparkSession, tables_dir: str, root: str | None = None,
                        trigger: dict | None = None, benchmark: str = R.BENCHMARK,
                        files_per_batch: int = FILES_PER_BATCH, buckets: int = BUCKETS) -> DataFrame:
    """Keep the fact table current as fund, index and macro rows stream in, corrections included.

    State between batches: the staged quotes and the fact table, both bucketed
    by fund, plus the newest index row of each day and macro row of each month,
    whose number is bounded by the calendar however many batches there were.
    Each batch merges its quotes into the staged table, recomputes only
    the funds that received quotes and the months whose benchmark or inflation
    moved, and rewrites only the changed fact rows.
    """
    root = root or run_dir(spark, "stream-fact")
    fact_path, staged_path = f"{root}/fct_fund_monthly_performance", f"{root}/stg_fund_prices"
    M.fact_table(spark, fact_path).create(buckets)
    M.staged_table(spark, staged_path).create(buckets)
    streams = [
        stream_table(spark, tables_dir, t, files_per_batch).withColumn("_kind", F.lit(k)) for t, k in _KINDS.items()
    ]
    rows = streams[0]
    for s in streams[1:]:
        rows = rows.unionByName(s, allowMissingColumns=True)

    def context(batch: DataFrame, batch_id: int, table: str) -> tuple[DataFrame, DataFrame]:
        """The newest index or macro rows as known before and after a batch."""
        session, folder, schema = batch.sparkSession, f"{root}/newest/{table}", SCHEMAS[table]
        files = HadoopFiles(session)
        earlier = [v for v in files.children(folder)
                   if int(v.partition("-")[0]) < batch_id and files.exists(f"{folder}/{v}/{COMMITTED}")]
        before = session.read.schema(schema).parquet(f"{folder}/{earlier[-1]}") if earlier else session.createDataFrame([], schema)
        new = batch.where(F.col("_kind") == F.lit(_KINDS[table])).select(*schema.fieldNames())
        if new.isEmpty():
            return before, before
        path = f"{folder}/{batch_id:010d}-{uuid.uuid4().hex}"  # a replayed batch writes its own version again
        M.newest_context(table, before.unionByName(new)).write.parquet(path)
        return before, session.read.schema(schema).parquet(path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.persist()
        try:
            old_index, all_index = context(batch, batch_id, "raw_index_prices")
            old_macro, all_macro = context(batch, batch_id, "raw_macro")
            new_prices = batch.where(F.col("_kind") == F.lit("fund")).select(*SCHEMAS["raw_fund_prices"].fieldNames())
            M.merge_fact(M.fact_table(session, fact_path), M.staged_table(session, staged_path), new_prices,
                         all_index, all_macro, old_index, old_macro, benchmark)
        finally:
            batch.unpersist()

    writer = rows.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(sink)
    _run(writer, trigger)
    return M.fact_table(spark, fact_path).read()
