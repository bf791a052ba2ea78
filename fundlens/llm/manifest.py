"""Merkle manifest of a dataset: one hash that vouches for every row, and a proof for each of them.

Rows are hashed into leaves, leaves of a group into a subroot, and subroots into
the root. Whoever holds the root can check a single row with the hashes beside
its way up, without the other rows.

The tree is rolled up in blocks of 4,096 consecutive nodes. Inside a block, the
base-16 digits of a node's rank are grouped away one after the other, from the
last to the first, and each step nests the children's structs in their parent.
Exploding the nested block again hands every leaf its siblings. Only the few rows
that stand for whole blocks are joined, so no task holds more than its blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.common import checkpointed, corpus_table, fold

#: Children of a node; also the base of the rank digits.
BRANCHES = 16
#: Digits grouped away inside one block, so that a block has 16 ** 3 nodes.
DIGITS = 3
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STEPS = "array<struct<before: string, after: string>>"


def joint_hash(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts' UTF-8 text, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_hash(*values: Column) -> Column:
    """Hash of a row: every value as text behind its length in bytes, null as a dash."""
    texts = [v.cast("string") for v in values]
    return joint_hash(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                        for t in texts])


def folded(node: Column, proof: str = "proof") -> Column:
    """The root that a leaf leads to with its siblings."""
    return F.aggregate(proof, node, lambda held, step: joint_hash(step["before"], held, step["after"]))


def proof_hash(proof: str = "proof") -> Column:
    """Hash of all siblings of a proof, from the leaf's level up."""
    return joint_hash(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds ``rank`` (from 0) within ``family`` and the family's ``size``.

    Rows are dealt by ranges of (family, order), so a large family is spread over
    many tasks; a family's rank in a task follows from the counts of the tasks before.
    """
    line = ["family", *order]
    nodes = checkpointed(nodes)  # choosing the ranges would otherwise hash all texts once more
    dealt = nodes.repartitionByRange(*[F.col(c).asc_nulls_first() for c in line]) \
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in line])
    placed = checkpointed(dealt.withColumn("place", F.monotonically_increasing_id())) \
        .withColumn("task", F.shiftright("place", 33))
    family, earlier = Window.partitionBy("family"), Window.partitionBy("family").orderBy("task")
    runs = placed.groupBy("family", "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "family", "task", F.sum("n").over(family).alias("size"),
        (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"))
    return placed.join(runs, ["family", "task"]).withColumn("rank", F.col("place") + F.col("shift")).drop("place", "task", "shift")


def climbed(nodes: DataFrame, top: Callable[[DataFrame], DataFrame], digits: int = DIGITS) -> DataFrame:
    """Every node with its ``proof`` up to the root.

    ``nodes`` has family, size, rank, hash and ``held``, a value that is handed
    through. Levels are hashed as long as a family has more than one node. ``top``
    takes the families' last nodes (family, hash) and gives them ``proof`` and ``above``,
    another value that every node of the family receives.
    """
    block = BRANCHES ** digits
    rows = nodes.select("family", "size", F.floor(F.col("rank") / block).alias("block"),
                        F.struct("rank", "hash", "held").alias("node")).repartition("family", "block")
    hashed = [F.col("size") > BRANCHES ** level for level in range(digits)]  # else the only node goes up as it is
    for more in hashed:
        parent = F.floor(F.col("node.rank") / BRANCHES).alias("rank")
        rows = (rows.groupBy("family", "size", "block", parent).agg(F.sort_array(F.collect_list("node")).alias("children"))
                .select("family", "size", "block", F.struct(
                    "rank", F.when(more, joint_hash(F.array_join("children.hash", ""))).otherwise(F.col("children")[0]["hash"])
                    .alias("hash"), "children").alias("node")))
    if (nodes.agg(F.max("size")).first()[0] or 0) <= block:
        rows = rows.join(top(rows.select("family", "node.hash")).select("family", "proof", "above"), "family")
    else:
        higher = rows.select("family", F.ceil(F.col("size") / block).alias("size"), F.col("block").alias("rank"),
                             "node.hash", F.col("block").alias("held"))
        rows = rows.join(climbed(higher, top, digits).select("family", F.col("held").alias("block"), "proof", "above"),
                         ["family", "block"])
    for more in reversed(hashed):
        siblings = F.col("siblings")
        step = F.array(F.struct(F.array_join(F.slice(siblings, 1, F.col("at")), "").alias("before"),
                                F.array_join(F.slice(siblings, F.col("at") + 2, BRANCHES), "").alias("after")))
        rows = (rows.select("family", "size", "proof", "above", F.col("node.children.hash").alias("siblings"),
                            F.posexplode("node.children").alias("at", "node"))
                .select("family", "size", F.when(more, F.concat(step, "proof")).otherwise(F.col("proof")).alias("proof"),
                        "above", "node"))
    return rows.select("family", "node.hash", "node.held", "proof", "above")


def merkle_manifest(leaves: DataFrame, group: str, key: str, leaf: str = "leaf", digits: int = DIGITS) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``proof`` to every leaf.

    Leaves of a group are ordered by ``key``, nulls first, and equal keys by their
    hash; groups by their text's bytes, null first. ``proof`` lists the steps from
    the leaf to the root, each with the hashes joined before and after the node;
    ``folded`` follows them. A group with one leaf has that leaf as its subroot.
    An empty table gives no rows. Other columns are kept.
    """
    family = F.coalesce(F.concat(F.lit("."), F.col(group).cast("string")), F.lit(""))
    columns = leaves.columns
    nodes = ranked(leaves.select(family.alias("family"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("held"),
                                 F.col(key).alias("key"), F.col(leaf).alias("hash")), "key", "hash")

    def join_families(subroots: DataFrame) -> DataFrame:
        last = ranked(subroots.select(F.lit("").alias("family"), F.col("family").alias("held"), "hash"), "held")
        whole = climbed(last, lambda root: root.select(
            "family", F.array().cast(STEPS).alias("proof"), F.col("hash").alias("above")), digits)
        return whole.select(F.col("held").alias("family"), "proof",
                            F.struct(F.col("hash").alias("subroot"), F.col("above").alias("root")).alias("above"))

    return climbed(nodes, join_families, digits).select("held.*", "above.subroot", "above.root", "proof")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether its proof still holds after tampering.

    A fifth of the documents has its capitals A-Z lowered after the manifest was made.
    """
    docs = corpus_table(spark, tables_dir, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(fold(F.col("doc_id"), 5) == 0, row_hash(*columns, F.translate("text", CAPITALS, CAPITALS.lower())))
    leaves = docs.select("doc_id", "source", row_hash(*columns, F.col("text")).alias("leaf"), changed.alias("changed"))
    proven = merkle_manifest(leaves, "source", "doc_id").withColumn("folded_root", folded(F.coalesce("changed", "leaf")))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_hash().alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
