"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, sf_dir) that returns a DataFrame.
``run`` writes every stage's rows as Parquet in the shared checkpoint folder
and reads them again as the next stage's documents, so a lost executor never
costs more than the current stage.

Null texts count as empty and leave in the first stage, as do texts without
letters. An empty table gives no sequences. Of repeated texts one stays. Ids are
expected to be unique.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm import fingerprints, language, mixing, packing, repeats
from fundlens.llm.common import checkpointed, corpus_table
from fundlens.session import shared_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Least calibrated probability of a language for a document to stay.
LEAST_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; none where no language could be learned."""
    model = language.train_language_model(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    if not model.languages:
        return docs.select(*COLUMNS)
    found = language.identify_languages(docs.select(*COLUMNS), model)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    found = fingerprints.near_duplicates(docs, shingle_words=3, distance=3)
    return docs.join(found.where("doc_id = component_id").select("doc_id").distinct(), "doc_id").select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; documents of which no word is left go."""
    left = repeats.remove_repeats(docs, keep=["lang", "source"]).where("n_removed < n_bytes").where(r"text rlike '\\S'")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def whole_copies(mixed: DataFrame) -> DataFrame:
    """Adds ``copies``: how often to take each document whole, so that every source keeps to its words.

    A document taken in part gets the further copy with a chance equal to that
    part. The parts of a source are added up from short to long documents, and
    each whole number that the sum passes gives a copy, so rounding errors even
    out whatever the lengths. There is at most one such document in a shard.
    """
    source = ["source_size", "target"]
    mixed = checkpointed(mixed.where("taken > 0").withColumn("part", F.col("taken") % F.col("size") / F.col("size"))
                         .withColumn("copies", F.floor(F.col("taken") / F.col("size")).cast("int")))
    start = F.pmod(F.xxhash64(*source), F.lit(1_000_003)) / 1_000_003
    line = Window.partitionBy(*source).orderBy("size", F.xxhash64("doc_id"), "doc_id")
    after, before = (start + F.coalesce(F.sum("part").over(line.rowsBetween(Window.unboundedPreceding, last)), F.lit(0.0))
                     for last in (0, -1))
    cut = mixed.where("part > 0").withColumn("copies", (F.col("copies") + F.floor(after) - F.floor(before)).cast("int"))
    return mixed.where("part = 0").unionByName(cut).drop("part")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix does, to whole documents."""
    copies = whole_copies(mixing.mix_sources(docs)).select("doc_id", "copies")
    return (docs.join(copies.where("copies > 0"), "doc_id")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences in pieces: token ids, and where each piece lies.

    A document that the mix took twice is packed twice; ``copy`` tells them apart.
    Texts are encoded where they lie, once for their lengths and once for the
    ids, and only the ids of different texts are shuffled.
    """
    key = F.struct("doc_id", "n_chars", F.xxhash64("text").alias("print"))
    pieces = packing.token_pieces(docs.select(key.alias("key"), "text"), id_col="key").select("key.*", "piece", "start", "length", "ids")
    # Texts of one id are numbered from short to long, each as often as it occurs.
    line = Window.partitionBy("doc_id").orderBy("n_chars", "print")
    last = F.sum(F.when(F.col("piece") == 0, F.col("times")).otherwise(0)).over(line)
    copies = (pieces.groupBy("doc_id", "n_chars", "print", "piece", "start", "length").agg(F.count(F.lit(1)).alias("times"))
              .withColumn("last", last)
              .withColumn("copy", F.explode(F.expr("sequence(int(last - times + 1), int(last))"))))
    keys = ["doc_id", "copy", "piece"]
    places = packing.pack_pieces(checkpointed(copies.select(*keys, "start", "length", "print")), keys)
    texts = ["doc_id", "print", "piece"]
    return (places.join(pieces.select(*texts, "ids").dropDuplicates(texts), texts)
            .select(*keys, "start", "length", "sequence_id", "offset", "ids"))


STAGES = [
    ("language ID", keep_identified),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("mixing sources to target weights", mix_to_targets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
