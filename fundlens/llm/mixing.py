"""Mix sources to target weights with Sainte-Lague apportionment.

Targets come from source weights, and no source may be taken more than a given
number of times. Each source's tokens are cut into equal blocks; blocks go to
sources by highest quotients, and each source's blocks go to its shards in the
same way, so every shard gets an integer quota. Within a shard the documents
stand in a seeded order, and the quota takes the first blocks of that order,
beginning again when the shard is used up. At most one document of a shard is
taken in part.

Everything is DataFrame expressions; only counts per source and shard are gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.common import WORD_PATTERN, checkpointed, corpus_table

#: Most shards of one source, which bounds the rows that one apportionment sees.
MAX_SHARDS = 4096


def apportion(parties: DataFrame, party: str, votes: str, seats: str, group: str | None = None) -> DataFrame:
    """Share out ``seats`` by the highest quotients votes / (1, 3, 5, ...); adds ``quota``.

    Rounding every party's exact share is already such an apportionment, only
    of a slightly different number of seats. The missing or surplus seats
    number at most half the parties, so just the next few quotients of each
    party are ranked, however many seats there are. Ties go to the smaller
    ``party`` number; parties without votes get nothing.
    """
    whole = Window.partitionBy(group) if group else Window.partitionBy(F.lit(1))
    share = F.col(votes) / F.greatest(F.col("all_votes"), F.lit(1e-300))
    rounded = (parties
               .withColumn("all_votes", F.sum(votes).over(whole))
               .withColumn("all_parties", F.count(F.lit(1)).over(whole))
               .withColumn("first_quota", F.round(share * F.col(seats)).cast("long"))
               .withColumn("missing", F.when(F.col("all_votes") > 0, F.col(seats)).otherwise(0)
                           - F.sum("first_quota").over(whole))
               .withColumn("step", F.explode(F.sequence(
                   F.lit(1), (F.ceil(share * F.col("all_parties") / 2) + 1).cast("int")))))
    number = F.when(F.col("missing") > 0, F.col("first_quota") + F.col("step")) \
        .otherwise(F.col("first_quota") - F.col("step") + 1)
    quotient = F.when((number >= 1) & (F.col(votes) > 0), F.col(votes) / (2 * number - 1))
    best = F.when(F.col("missing") > 0, -F.col("quotient")).otherwise(F.col("quotient"))
    order = (Window.partitionBy(group) if group else Window.partitionBy(F.lit(1))) \
        .orderBy(best.asc_nulls_last(), F.when(F.col("missing") > 0, F.col(party)).otherwise(-F.col(party)), "step")
    changed = F.col("quotient").isNotNull() & (F.col("place") <= F.abs("missing"))
    keys = [c for c in parties.columns]
    return (rounded.withColumn("quotient", quotient).withColumn("place", F.row_number().over(order))
            .groupBy(*keys, "first_quota", "missing").agg(F.sum(changed.cast("long")).alias("changed"))
            .select(*keys, (F.col("first_quota") + F.signum("missing").cast("long") * F.col("changed")).alias("quota")))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``rank`` and ``target`` to (source, source_size).

    Sources in code-point order (null last) take the weights in turn and share
    ``share`` times all sizes. A target stops at ``most`` times its source's
    size, and the excess is shared again by weight until none is above. Sorted
    by size per weight, the stopped sources come first, so running sums find
    them without repetition.
    """
    one = Window.partitionBy(F.lit(1))
    by_room = one.orderBy("room", "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("rank", F.row_number().over(one.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * F.lit(float(most)))
              .withColumn("room", F.col("cap") / F.col("weight")))
    before = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    levelled = (ranked.withColumn("level", (F.sum("source_size").over(one) * F.lit(float(share)) - before) / left)
                .withColumn("stopped", F.col("room") <= F.col("level")))
    level = F.max(F.when(~F.col("stopped"), F.col("level"))).over(one)
    return levelled.select("source", "source_size", "rank",
                           F.when(F.col("stopped"), F.col("cap")).otherwise(level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block_words: int = 16, shard_words: int = 50_000, seed: int = 42, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    Returns (id, size, source_size, target, taken), one row per input row.
    Size counts words; null and blank texts have none and give none. Null
    sources form one source. ``taken`` is at most ``most`` times the size, and
    the same seed gives the same mix.
    """
    sized = checkpointed(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD_PATTERN)).cast("long").alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(1))) / block_words).cast("long")
    sources = checkpointed(apportion(
        source_targets(sizes, weights, share, most).withColumn("blocks", blocks), "rank", "target", "blocks"))
    sources = sources.withColumn("shards", F.least(
        F.lit(MAX_SHARDS), F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))).cast("int"))

    seeded = F.xxhash64(F.lit(seed), F.col("id"))
    placed = (sized.withColumnRenamed("source", "own")
              .join(sources, F.col("own").eqNullSafe(F.col("source")))
              .select("id", "size", "source_size", "target", "rank", "quota", seeded.alias("lot"),
                      F.pmod(F.xxhash64(seeded), F.col("shards")).cast("int").alias("shard")))
    shards = (placed.groupBy("rank", "shard", F.col("quota").alias("blocks"))
              .agg(F.sum("size").alias("shard_size")))
    quotas = (apportion(shards, "shard", "shard_size", "blocks", group="rank")
              .select("rank", "shard", "shard_size",
                      F.least(F.col("quota") * block_words, F.floor(F.col("shard_size") * F.lit(float(most))))
                      .alias("words")))
    line = Window.partitionBy("rank", "shard").orderBy("lot", "id").rowsBetween(Window.unboundedPreceding, 0)
    rounds = F.floor(F.col("words") / F.greatest(F.col("shard_size"), F.lit(1)))
    rest = F.col("words") - rounds * F.col("shard_size")
    start = F.sum("size").over(line) - F.col("size")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return (placed.drop("quota").join(quotas, ["rank", "shard"])
            .select(F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: weights 5, 2, 1 in turn, 150 % of all words, each source at most twice."""
    return mix_sources(corpus_table(spark, tables_dir, "documents"))
