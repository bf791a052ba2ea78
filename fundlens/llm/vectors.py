"""Near-duplicate embeddings by iterative quantisation.

Learned rotations turn vectors into balanced binary codes. Several hash
tables, each on its own choice of code bits, bring codes that agree there
together; the original vectors then decide. Their number follows from the
number of vectors, the wanted recall at the threshold and the bits in which
vectors of this table differ there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import (
    checkpointed, components, corpus_table, pairs_within, spanning_links, split_cells, whole_groups,
)

#: Most members of a table's bucket that one task compares; larger buckets are split.
BUCKET_MEMBERS = 400


def learn_codes(sample: np.ndarray, bits: int = 512, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection (dimensions, at least ``bits``): principal directions under several learned rotations.

    Each rotation starts at random and is then fitted to its own signs.
    """
    centre = sample.mean(axis=0)
    directions = np.linalg.svd(sample - centre, full_matrices=False)[2][:bits].T
    projected = (sample - centre) @ directions
    random, found = np.random.default_rng(0), []
    for _ in range(math.ceil(bits / directions.shape[1])):
        rotation = np.linalg.qr(random.normal(size=(directions.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
            rotation = (u @ v).T
        found.append(directions @ rotation)
    return centre, np.hstack(found)


def differing_bits(sample: np.ndarray, centre: np.ndarray, projection: np.ndarray, cosine: float,
                   pairs: int = 2000) -> np.ndarray:
    """Code bits that tell sampled vectors from neighbours made up at exactly ``cosine``."""
    random = np.random.default_rng(2)
    own = sample[random.integers(0, len(sample), pairs)]
    aside = random.normal(size=(pairs, projection.shape[1])) @ projection.T
    aside -= (aside * own).sum(axis=1, keepdims=True) * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    near = cosine * own + math.sqrt(1 - cosine**2) * aside
    return (((own - centre) @ projection >= 0) != ((near - centre) @ projection >= 0)).sum(axis=1)


def hash_tables(differing: np.ndarray, vectors: int, bits: int, recall: float) -> np.ndarray:
    """Code bits of each hash table (tables, bits a table), enough tables for the mean recall.

    Tables draw from the same code, so a pair with d differing bits agrees in a
    table of k bits with chance C(bits - d, k) / C(bits, k). Of all k, the one
    with the least work counts: rows in the tables and chance companions.
    Without bits there is one table, which compares all vectors.
    """
    agree, least, best = np.ones(len(differing)), math.inf, (1, 0)
    for chosen in range(min(bits, math.ceil(math.log2(max(2, vectors))) + 2) + 1):
        tables, row = 1, 1 + vectors / 2**chosen
        while tables * row < least and ((1 - agree) ** tables).mean() > 1 - recall:
            tables += 1 + tables // 50
        if tables * row < least:
            least, best = tables * row, (tables, chosen)
        agree = agree * np.maximum(0, bits - differing - chosen) / max(1, bits - chosen)
    random = np.random.default_rng(1)
    return np.array([random.choice(bits, best[1], replace=False) for _ in range(best[0])], int)


def learn_tables(sample: np.ndarray, vectors: int, cosine: float,
                 recall: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, projection and hash tables for so many vectors, from a sample in random order.

    Vectors that a rotation was fitted to lie farther from its borders than
    others, so a fifth of the sample is kept for counting differing bits.
    """
    kept = len(sample) // 5
    centre, projection = learn_codes(sample[kept:])
    differing = differing_bits(sample[:max(1, kept)], centre, projection, cosine)
    return centre, projection, hash_tables(differing, vectors, projection.shape[1], recall)


def table_keys(codes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Bucket of each packed code in each table."""
    bits, keys = np.unpackbits(codes, axis=1), np.zeros((len(codes), len(tables)), np.int64)
    for place in tables.T:
        keys = 2 * keys + bits[:, place]
    return keys


def link_vectors(rows: DataFrame, cosine: float = 0.95, recall: float = 0.995, max_sample: int = 10_000,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links of every vector: (id, n_links, component_id, kept).

    ``n_links`` counts the other vectors with at least ``cosine``, copies
    included; the component is the smallest id reachable over links. Vectors
    that are null, empty or zero, or hold null or non-finite components, link
    with nothing, nor do vectors of different lengths. The rotations are learned
    on at most ``max_sample`` vectors, those with the smallest hash of their id;
    all vectors are indexed.
    """
    value = F.col(vector_col)
    finite = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    plain = F.transform(value, lambda x: x.cast("double") + F.lit(0.0))
    own = rows.select(F.col(id_col).alias("id"), F.when(usable, plain).alias("vector"))
    own = checkpointed(own.withColumn("print", F.xxhash64("vector")))
    distinct = checkpointed(own.where("vector is not null").groupBy("print", "vector")
                            .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    kind = own.schema["id"].dataType.simpleString()
    width = distinct.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return own.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                          F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    def unit(vectors: pd.Series) -> np.ndarray:
        """Rows of length one, padded to the widest vector."""
        result = np.zeros((len(vectors), width))
        for i, v in enumerate(vectors):
            result[i, : len(v)] = v
        result /= np.abs(result).max(axis=1, keepdims=True)
        return result / np.linalg.norm(result, axis=1, keepdims=True)

    sample = distinct.orderBy(F.xxhash64("first")).limit(max_sample).select("vector").toPandas()["vector"]
    centre, projection, tables = learn_tables(unit(sample), distinct.count(), cosine, recall)

    def unpacked(codes: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)

    @F.pandas_udf("binary")
    def code(vectors: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in np.packbits((unit(vectors) - centre) @ projection >= 0, axis=1)])

    @F.pandas_udf("array<long>")
    def buckets(codes: pd.Series) -> pd.Series:
        return pd.Series(list(table_keys(unpacked(codes), tables)))

    coded = checkpointed(distinct.withColumn("code", code("vector")))
    members = split_cells(checkpointed(coded.select("first", F.posexplode(buckets("code")).alias("table", "bucket"))),
                          ["table", "bucket"], "first", BUCKET_MEMBERS)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "task"):
            vectors, sizes = unit(frame["vector"]), frame["vector"].map(len).to_numpy()
            first, copies = frame["first"].to_numpy(), frame["copies"].to_numpy()
            keys, table = table_keys(unpacked(frame["code"]), tables), frame["table"].to_numpy()
            part, alone = frame["part"].to_numpy(), frame["alone"].to_numpy()
            links, found_a, found_b = np.zeros(len(frame), np.int64), [first[:0]], [first[:0]]
            for i, j in pairs_within(frame["task"].to_numpy()):
                apart = ((part[i] != part[j]) | alone[i]) & (sizes[i] == sizes[j])
                i, j = i[apart], j[apart]
                near = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= cosine
                i, j = i[near], j[near]
                # A pair that an earlier table holds too has been counted there.
                new = (keys[i] == keys[j]).argmax(axis=1) == table[i]
                i, j = i[new], j[new]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                found_a.append(first[i])
                found_b.append(first[j])
            a, b = spanning_links(np.concatenate(found_a), np.concatenate(found_b))
            used = links > 0
            yield pd.DataFrame({"node": np.concatenate([first[used], a]),
                                "links": np.concatenate([links[used], np.zeros(len(a), np.int64)]),
                                "root": np.concatenate([first[used], b])})

    found = checkpointed(members.join(coded, "first")
                         .select("task", "table", "part", "alone", "first", "code", "copies", "vector")
                         .repartition("task").sortWithinPartitions("task")
                         .mapInPandas(compare, f"node {kind}, links long, root {kind}"))
    counts = found.groupBy(F.col("node").alias("first")).agg(F.sum("links").alias("links"))
    roots = components(found, "node", "root").withColumnRenamed("node", "first")
    classes = (distinct.join(counts, "first", "left").join(roots, "first", "left")
               .select("print", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "first").alias("component_id")))
    return (own.join(classes, ["print", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and verdict of every stored embedding at cosine 0.95."""
    return link_vectors(corpus_table(spark, tables_dir, "embeddings"))
