"""The whole pipeline on tables with nulls, repeats and near copies."""

from pyspark.sql import functions as F

import corpus_pipeline
from fundlens.llm import mixing
from tests.llm.rows import documents


def test_sequences_are_full_and_gapless(spark, odd_dir):
    rows = corpus_pipeline.run(spark, odd_dir).collect()
    sequences: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 4096 + 2
    assert len({(r.doc_id, r.copy, r.piece) for r in rows}) == len(rows)


def test_tables_without_languages_and_without_rows(spark, tmp_path):
    for name, texts in (("none", []), ("unlabelled", ["some words", "other words here", None])):
        documents(spark, texts, langs=[None] * len(texts)).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
    docs = spark.read.parquet(f"{tmp_path}/unlabelled/documents.parquet")
    assert corpus_pipeline.keep_identified(spark, docs, "").count() == 3


def test_long_documents_of_a_shrinking_source_keep_to_its_target(spark):
    # Source 02 has the least weight and a fifth of all words, in documents longer than a shard.
    number = F.when(F.col("id") < 60, 2).otherwise(F.col("id") % 6 * 3)
    docs = spark.range(300).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', 60000 + cast(id as int))").alias("text"), F.lit("en").alias("lang"),
        F.format_string("%02d", number).alias("source"), F.lit(120_000).cast("long").alias("n_chars"))
    small = spark.range(1000, 1018).select(
        F.col("id").alias("doc_id"), F.lit("w").alias("text"), F.lit("en").alias("lang"),
        F.format_string("%02d", F.col("id") - 1000).alias("source"), F.lit(1).cast("long").alias("n_chars"))
    docs = docs.unionByName(small)
    target = mixing.mix_sources(docs).join(docs.where("source = '02'"), "doc_id").agg(F.max("target")).first()[0]
    mixed = corpus_pipeline.mix_to_targets(spark, docs, "").where("source = '02'")
    words = mixed.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    assert target < 0.3 * 60 * 60_000
    assert abs(words - target) < 1.5 * 60_060


def test_texts_and_ids_are_shuffled_no_more_than_needed(spark):
    docs = documents(spark, ["some words", "other words here"], langs=["en", "en"]).withColumn("n_chars", F.length("text").cast("long"))
    cut, packed = (stage(spark, docs.select(*corpus_pipeline.COLUMNS), "")._jdf.queryExecution().executedPlan().toString()
                   for stage in (corpus_pipeline.cut_repeats, corpus_pipeline.pack_sequences))
    assert "Exchange" not in cut.split("MapInPandas")[0]  # what is left of the texts stays where it is
    assert "Exchange" not in packed.split("MapInPandas")[-1]  # texts are encoded where they lie


def test_texts_that_share_an_id_are_packed_apart(spark):
    texts = ["w " * 5000, "short", "short", "another text"]
    docs = documents(spark, texts, langs=["en"] * 4).withColumns({"doc_id": F.lit(3).cast("long"), "n_chars": F.length("text").cast("long")})
    rows = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("copy", "piece").collect()
    assert [(r.copy, r.piece) for r in rows] == [(1, 0), (2, 0), (3, 0), (4, 0), (4, 1)]
    assert rows[0].ids == rows[1].ids != rows[2].ids
    assert all(len(r.ids) == 4 * r.length for r in rows)
