"""Table storage for the daily refresh: append-only raw tables and versioned snapshots.

* Raw tables are the stored base tables plus appended load batches. A batch is
  one directory written by one Spark job; it becomes visible when the job
  commits (Spark's ``_SUCCESS`` marker), so a failed load leaves nothing behind
  for readers.
* A raw table can be rewritten: the new base is written beside the old files, and
  one small file switches over. Batches that arrive meanwhile are kept.
* Snapshots (registry, fact table, quality report) are written as a new
  version directory; readers take the newest committed version. Replacing a
  snapshot is therefore one step, and the previous version stays readable
  while the next one is written.

Paths go through Hadoop's FileSystem API, so the same code runs on a local
folder or on cluster storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.sources.tables import SCHEMAS, table_path

COMMITTED = "_SUCCESS"


class HadoopFiles:
    """Names and small files of a folder that Spark can reach, local or not."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self.conf)

    def exists(self, p: str) -> bool:
        return self._fs(p).exists(self._path(p))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs(p).listStatus(self._path(p)) if s.isDirectory())

    def names(self, p: str) -> list[str]:
        """Names in a folder, sorted; none if it does not exist."""
        return sorted(s.getPath().getName() for s in self._fs(p).listStatus(self._path(p))) if self.exists(p) else []

    def matching(self, pattern: str) -> list[str]:
        return [s.getPath().toString() for s in self._fs(pattern).globStatus(self._path(pattern)) or []]

    def read_text(self, p: str) -> str:
        stream = self._fs(p).open(self._path(p))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, p: str, text: str) -> None:
        """Write a small file that appears whole or not at all; it must be new."""
        folder, _, name = p.rpartition("/")
        draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
        stream = self._fs(p).create(self._path(draft), False)
        stream.write(bytearray(text, "utf-8"))
        stream.close()
        if self.exists(p) or not self._fs(p).rename(self._path(draft), self._path(p)):
            self.delete_own(draft)
            raise FileExistsError(f"{p} was written by another job")

    def delete_own(self, p: str) -> None:
        """Remove a directory this process created in the same run."""
        self._fs(p).delete(self._path(p), True)


class Warehouse:
    """Raw tables over a read-only base folder, with appends and snapshots under ``root``."""

    def __init__(self, spark: SparkSession, base_dir: str, root: str):
        self.spark = spark
        self.base_dir = base_dir
        self.root = root.rstrip("/")
        self.fs = HadoopFiles(spark)

    # raw tables -------------------------------------------------------------

    def _batches(self, table: str, name: str = "") -> list[str]:
        folder = f"{self.root}/raw/{table}"
        return [f"{folder}/{b}" for b in self.fs.children(folder)
                if b.startswith(f"load-{name}") and self.fs.exists(f"{folder}/{b}/{COMMITTED}")]

    def _rewrites(self, table: str) -> list[str]:
        return self.fs.names(f"{self.root}/raw/{table}/rewrites")

    def _files(self, table: str) -> list[str]:
        """Folders that make up a raw table: its base and the batches that came after it."""
        rewrites = self._rewrites(table)
        if not rewrites:
            return [table_path(self.base_dir, table), *self._batches(table)]
        folder = f"{self.root}/raw/{table}"
        newest = json.loads(self.fs.read_text(f"{folder}/rewrites/{rewrites[-1]}"))
        return [f"{folder}/{newest['base']}", *[b for b in self._batches(table) if b.rpartition("/")[2] not in newest["holds"]]]

    def raw(self, table: str) -> DataFrame:
        """Base rows plus every committed appended batch."""
        if table == "raw_fund_info":
            return self.snapshot("raw_fund_info")
        return self.spark.read.schema(SCHEMAS[table]).parquet(*self._files(table))

    def stored(self, table: str, name: str) -> DataFrame:
        """Rows of the committed batches whose names begin with ``name``, also after a rewrite."""
        batches = self._batches(table, f"{name}-")
        return self.spark.read.schema(SCHEMAS[table]).parquet(*batches) if batches else self.spark.createDataFrame([], SCHEMAS[table])

    def store(self, table: str, rows: DataFrame, name: str = "") -> DataFrame:
        """Append a batch and return its stored rows. An empty batch leaves no trace.

        A named batch is appended once: later calls return the rows that are there.
        """
        if name and self._batches(table, f"{name}-"):
            return self.stored(table, name)
        batch = f"{self.root}/raw/{table}/load-{name}{'-' if name else ''}{uuid.uuid4().hex}"
        cols = [F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields]
        rows.select(*cols).write.parquet(batch)
        # Read from the committed files, so retried tasks never count twice.
        stored = self.spark.read.schema(SCHEMAS[table]).parquet(batch)
        if stored.isEmpty():
            self.fs.delete_own(batch)
            return self.spark.createDataFrame([], SCHEMAS[table])
        return stored

    def append(self, table: str, rows: DataFrame) -> int:
        """Append a batch; returns its row count."""
        return self.store(table, rows).count()

    def rewrite(self, table: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace a raw table, base and batches together, by ``change`` of it, and return it.

        Readers see the old rows until the switch. Of two rewrites at a time, the later one fails.
        """
        folder, base, number = f"{self.root}/raw/{table}", f"base-{uuid.uuid4().hex}", len(self._rewrites(table)) + 1
        files, batches = self._files(table), self._batches(table)
        change(self.spark.read.schema(SCHEMAS[table]).parquet(*files)).write.parquet(f"{folder}/{base}")
        held = [b.rpartition("/")[2] for b in batches]
        self.fs.publish_text(f"{folder}/rewrites/{number:08d}", json.dumps({"base": base, "holds": held}))
        return self.raw(table)

    # snapshots --------------------------------------------------------------

    def _versions(self, name: str) -> list[str]:
        folder = f"{self.root}/{name}"
        return [v for v in self.fs.children(folder) if v.startswith("v=") and self.fs.exists(f"{folder}/{v}/{COMMITTED}")]

    def snapshot(self, name: str) -> DataFrame:
        """Newest committed version; the base table when there is none yet."""
        versions = self._versions(name)
        if versions:
            path = f"{self.root}/{name}/{versions[-1]}"
            reader = self.spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else self.spark.read
            return reader.parquet(path)
        if name in SCHEMAS:
            return self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.base_dir, name))
        raise FileNotFoundError(f"no committed version of {name}")

    def publish(self, name: str, df: DataFrame) -> str:
        """Write a new version of a snapshot; it replaces the old one when the write commits."""
        existing = self.fs.children(f"{self.root}/{name}")
        numbers = [int(v[2:]) for v in existing if v.startswith("v=") and v[2:].isdigit()]
        version = f"v={max(numbers, default=0) + 1:08d}"
        path = f"{self.root}/{name}/{version}"
        df.write.parquet(path)
        return path
