"""Streaming reads of the stored tables and the per-run folders streaming jobs keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.sources.tables import SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int) -> DataFrame:
    """A stored table read as a stream of its files, with the table's fixed schema.

    A table stored as a folder streams file by file (new files are picked up as
    they land); a table stored as one file is read by filtering its folder.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)
