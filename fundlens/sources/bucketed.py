"""Stored tables that change by merges, partitioned by a bucket of the fund and by year.

Every write puts its files into a new ``batch=N`` folder beside the earlier
ones. A small commit file then names the folder that holds each partition, and
readers follow the newest commit file. A write that stops halfway therefore
changes nothing, and a merge replaces all its partitions in one step. The
commit file also keeps the bucket count, so every later merge uses the same one.

A table has one writer at a time. Folders that no commit uses any more stay on
disk for readers that started earlier; ``unused_folders`` lists them for cleaning.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.sources.warehouse import HadoopFiles

BUCKETS = 16
BUCKET, YEAR = "fund_bucket", "part_year"
PARTITIONS = [BUCKET, YEAR]


class BucketedTable:
    """A merged table at ``path``.

    ``keys`` identify a row: the fund column, then the date column if there is one.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str]):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys
        self.ddl, self.schema = schema, f"{schema}, {BUCKET} int, {YEAR} int"
        self.columns = T.StructType.fromDDL(schema).names
        self.files = HadoopFiles(spark)

    # commits ------------------------------------------------------------------

    def _commits(self) -> list[str]:
        return [c for c in self.files.names(f"{self.path}/_commits") if c.endswith(".json")]

    def exists(self) -> bool:
        return bool(self._commits())

    def _state(self) -> dict:
        """Newest commit: its number, the bucket count, and the folder of each partition."""
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"no committed table at {self.path}")
        return json.loads(self.files.read_text(f"{self.path}/_commits/{commits[-1]}"))

    def _write(self, rows: DataFrame, state: dict) -> None:
        """Write ``rows`` as a new batch; its partitions replace those of the same name."""
        number = state["number"] + 1
        batch = f"batch={number:08d}-{uuid.uuid4().hex[:8]}"
        # Rebalancing joins small partitions and deals large ones to several tasks.
        (rows.select(*self.columns, *PARTITIONS).hint("rebalance", *PARTITIONS)
         .write.partitionBy(*PARTITIONS).parquet(f"{self.path}/{batch}"))
        written = self.files.matching(f"{self.path}/{batch}/{BUCKET}=*/{YEAR}=*")
        folders = state["folders"] | {"/".join(p.split("/")[-2:]): batch for p in written}
        self.files.publish_text(f"{self.path}/_commits/{number:08d}.json",
                                json.dumps({"number": number, "buckets": state["buckets"], "folders": folders}))

    def unused_folders(self) -> list[str]:
        """Partition folders that the newest commit does not use."""
        used = {f"{batch}/{part}" for part, batch in self._state()["folders"].items()}
        found = self.files.matching(f"{self.path}/batch=*/{BUCKET}=*/{YEAR}=*")
        return [p for p in found if "/".join(p.split("/")[-3:]) not in used]

    # reading and writing ------------------------------------------------------

    def _tagged(self, rows: DataFrame, buckets: int) -> DataFrame:
        year = F.coalesce(F.year(self.keys[1]), F.lit(0)) if len(self.keys) > 1 else F.lit(0)
        return (rows.select(*self.columns)
                .withColumn(BUCKET, F.pmod(F.xxhash64(self.keys[0]), F.lit(buckets)).cast("int"))
                .withColumn(YEAR, year.cast("int")))

    def partitions(self) -> DataFrame:
        """The stored rows with their partition columns, for filters that prune partitions."""
        folders = [f"{self.path}/{batch}/{part}" for part, batch in self._state()["folders"].items()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.columns, *PARTITIONS)

    def read(self) -> DataFrame:
        return self.partitions().select(*self.columns)

    def replace(self, rows: DataFrame, buckets: int = BUCKETS) -> None:
        """Write the whole table anew, with ``buckets`` fund buckets from now on."""
        number = self._state()["number"] if self.exists() else 0
        self._write(self._tagged(rows, buckets), {"number": number, "buckets": buckets, "folders": {}})

    def create(self, buckets: int = BUCKETS) -> None:
        """Start an empty table unless there is one."""
        if not self.exists():
            self.replace(self.spark.createDataFrame([], self.schema), buckets)

    def of_funds(self, funds: DataFrame) -> DataFrame:
        """Stored rows of the given funds (one column, the fund), read from their buckets alone."""
        buckets = self._state()["buckets"]
        name = self.keys[0]
        bucket = F.pmod(F.xxhash64(name), F.lit(buckets)).cast("int")
        found = [r[0] for r in funds.select(bucket).distinct().collect()]  # at most the bucket count
        return (self.partitions().where(F.col(BUCKET).isin(found))
                .join(funds.select(name), name, "left_semi").select(*self.columns))

    def _touched(self, rows: DataFrame) -> DataFrame:
        """The stored partitions that ``rows`` fall into; only names of partitions reach the driver."""
        found = [r[0] for r in rows.select(F.concat_ws("/", *PARTITIONS)).distinct().collect()]
        return self.partitions().where(F.concat_ws("/", *PARTITIONS).isin(found))

    def merge(self, rows: DataFrame, order: list[str] | None = None) -> int:
        """Add or replace rows by key and return how many changed.

        A stored row gives way to one with a higher ``order``, or without
        ``order`` to any that differs. Only partitions that rows fall into are
        read and only those with a change are written, so merging the same rows
        again writes nothing. ``rows`` hold each key once.
        """
        state = self._state()
        work = f"{self.path}-merge-{uuid.uuid4().hex}"
        values = order or [c for c in self.columns if c not in self.keys]
        try:
            self._tagged(rows, state["buckets"]).write.parquet(f"{work}/rows")
            given = self.spark.read.schema(self.schema).parquet(f"{work}/rows")
            old = self._touched(given).select(*self.keys, F.struct(*values).alias("stored"))
            new = F.struct(*values)
            wins = new > F.col("stored") if order else ~new.eqNullSafe(F.col("stored"))
            (given.join(old, self.keys, "left").where(F.col("stored").isNull() | wins).drop("stored")
             .write.parquet(f"{work}/changed"))
            changed = self.spark.read.schema(self.schema).parquet(f"{work}/changed")
            count = changed.count()
            if count:
                kept = self._touched(changed).join(changed.select(*self.keys), self.keys, "left_anti")
                self._write(kept.unionByName(changed), state)
            return count
        finally:
            self.files.delete_own(work)
