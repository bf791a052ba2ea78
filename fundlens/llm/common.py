"""Helpers shared by the corpus operators: tables, words, groups and linked components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.session import shared_dir
from fundlens.sources.tables import table_path

#: A word is a run of anything but ASCII white space; ``bytes.split()`` cuts UTF-8 alike.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute once and keep the rows in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fold(key: Column, folds: int) -> Column:
    """A reproducible fold of a row: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, most: int, salt: str = "") -> DataFrame:
    """At most ``most`` keys' rows, those with the smallest hash; only keys are sorted, never whole texts."""
    chosen = rows.select(key).distinct().orderBy(F.xxhash64(F.lit(salt), key), key).limit(most)
    return rows.join(F.broadcast(chosen), key, "left_semi")


def utf8(texts: Iterable[str | None]) -> list[bytes]:
    """Texts as UTF-8, null as empty."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup the batches of rows sorted by ``key`` so that no key is cut in two."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        values = frame[key].to_numpy()
        before_last = np.flatnonzero(values != values[-1])
        cut = int(before_last[-1]) + 1 if len(before_last) else 0
        if held and values[0] != held[-1][key].iloc[-1]:
            yield pd.concat(held, ignore_index=True)
            held = []
        if cut:
            yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
            held = []
        held.append(frame.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def pairs_within(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All index pairs (i < j) of equal neighbours in a sorted array, one distance at a time."""
    if not len(group):
        return
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    end = np.repeat(np.r_[starts[1:], len(group)], np.diff(np.r_[starts, len(group)]))
    left, step = np.arange(len(group)), 1
    while True:
        left = left[left + step < end[left]]
        if not len(left):
            return
        yield left, left + step
        step += 1


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by fewer ones, (node, smallest node reachable), with the same components."""
    nodes, flat = np.unique(np.r_[a, b], return_inverse=True)
    left, right = flat[: len(a)], flat[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if (root == before).all():
            break
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def split_cells(members: DataFrame, cell: list[str], member: str, most: int) -> DataFrame:
    """Deal the members of shared cells to tasks of bounded size without losing a pair.

    A cell of up to ``most`` members becomes one task. A larger one is cut into
    parts of about that size, and every two parts meet in a task of their own.
    Adds ``task`` (long) and ``part`` (int); pairs need comparing where the
    parts differ or ``alone`` is true. Cells with one member vanish.
    """
    sizes = (members.groupBy(*cell).agg(F.count(F.lit(1)).alias("cell_size"))
             .where("cell_size > 1")
             .withColumn("parts", F.ceil(F.col("cell_size") / F.lit(most)).cast("int")))
    part = F.pmod(F.xxhash64(F.col(member)), F.col("parts")).cast("int")
    return (members.join(sizes, cell)
            .withColumn("part", part)
            .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
            .withColumn("alone", F.col("other") == F.col("part"))
            .withColumn("task", F.xxhash64(*cell, F.least("part", "other"), F.greatest("part", "other")))
            .drop("cell_size", "parts", "other"))


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest node reachable over links: (node, component), without nodes that are smallest themselves.

    Each round points every node at its smallest neighbour, follows the pointers
    to their roots and keeps only the links between different roots, so a few
    rounds settle even long chains. All rounds run on the executors.
    """
    edges = checkpointed(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                         .where("high <> low").distinct())
    labels = None
    while not edges.isEmpty():
        roots = checkpointed(edges.groupBy("high").agg(F.min("low").alias("root"))
                             .withColumnRenamed("high", "node"))
        while True:
            above = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
            jumped = checkpointed(roots.join(above, "root", "left")
                                  .select("node", F.coalesce("next", "root").alias("root"),
                                          F.col("next").isNotNull().alias("moved")))
            roots = jumped.select("node", "root")
            if jumped.where("moved").isEmpty():
                break
        if labels is None:
            labels = roots
        else:
            later = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = (labels.join(later, "root", "left")
                      .select("node", F.coalesce("next", "root").alias("root"))
                      .unionByName(roots.join(labels.select("node"), "node", "left_anti")))
        high = roots.select(F.col("node").alias("high"), F.col("root").alias("high_root"))
        low = roots.select(F.col("node").alias("low"), F.col("root").alias("low_root"))
        joined = (edges.join(high, "high", "left").join(low, "low", "left")
                  .select(F.coalesce("high_root", "high").alias("x"), F.coalesce("low_root", "low").alias("y")))
        edges = checkpointed(joined.select(F.greatest("x", "y").alias("high"), F.least("x", "y").alias("low"))
                             .where("high <> low").distinct())
    if labels is None:
        return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return labels.select("node", F.col("root").alias("component"))
