"""Near-duplicate documents by SimHash fingerprints.

Each document becomes a 64-bit fingerprint of its word shingles; fingerprints
that differ in few bits are linked, and linked documents form components.

The search embeds a fingerprint as the bit counts of its 32 two-bit segments.
The Manhattan distance between two such embeddings never exceeds the number of
differing bits, so only embeddings within the distance need an exact look.
The range join runs on a grid: with the segments in ``distance + k`` blocks, two
embeddings within the distance agree in at least k blocks, and every choice of
k blocks gives one family of grid cells. A larger k makes smaller cells but more
families, so k grows with the number of fingerprints; the links stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import (
    checkpointed, components, corpus_table, pairs_within, spanning_links, split_cells, utf8, whole_groups,
)

SEED = 42
#: Fewest and most blocks in which two close embeddings are made to agree.
AGREEING_BLOCKS = (3, 12)
#: Comparisons that cost about as much as dealing a fingerprint to one more cell.
COMPARISONS_PER_CELL = 50
#: Most members of a grid cell that one task compares; larger cells are split.
CELL_MEMBERS = 500
#: Texts of which a task holds all shingle hashes at the same time.
TEXTS_AT_ONCE = 100

#: For each byte value, its eight bits as eight separate counters in one integer.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words (or of all words if there are fewer)."""
    tokens = text.lower().split()
    if not tokens:
        return []
    runs = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    digest = xxhash.xxh64_intdigest
    return [digest(b" ".join(run), SEED) for run in runs]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fingerprint of each run of ``counts`` hashes: the bits set in over half of them."""
    result = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return result
    sizes = counts[filled]
    starts = np.cumsum(sizes) - sizes
    # Byte counters hold up to 255, so long runs are summed piece by piece.
    pieces = -(-sizes // 255)
    first_piece = np.cumsum(pieces) - pieces
    inner = np.arange(pieces.sum()) - np.repeat(first_piece, pieces)
    cuts = np.repeat(starts, pieces) + 255 * inner
    octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    bits = np.empty((len(filled), 64), bool)
    for i in range(8):
        sums = np.add.reduceat(_SPREAD[octets[:, i]], cuts).view(np.uint8).reshape(-1, 8)
        total = np.add.reduceat(sums.astype(np.int64), first_piece, axis=0)
        bits[:, 8 * i: 8 * i + 8] = 2 * total > sizes[:, None]
    result[filled] = np.packbits(bits, axis=1).view(">u8").ravel()
    return result


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(id, fingerprint long) of every whole text; texts without words get zero."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                hashes = [np.array(shingle_hashes(text, shingle_words), np.uint64)
                          for text in utf8(frame["text"].iloc[at: at + TEXTS_AT_ONCE])]
                counts = np.fromiter(map(len, hashes), np.int64, len(hashes))
                found.append(majority_bits(np.concatenate(hashes), counts))
            if found:
                yield pd.DataFrame({"id": frame["id"], "fingerprint": np.concatenate(found).view(np.int64)})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def _block_masks(blocks: int) -> list[int]:
    """Masks over the 64 bits that cut the 32 segments into blocks."""
    edges = [round(i * 32 / blocks) for i in range(blocks + 1)]
    return [((1 << 2 * (hi - lo)) - 1) << 2 * lo for lo, hi in zip(edges, edges[1:])]


def agreeing_blocks(fingerprints: int, distance: int) -> int:
    """The number of agreeing blocks with the least work for so many fingerprints.

    Two random segments have the same bit count with a chance of 3/8.
    """
    def work(k: int) -> float:
        met = fingerprints / 2 * 0.375 ** (32 * k / (distance + k))
        return comb(distance + k, k) * (1 + met / COMPARISONS_PER_CELL)

    low, high = AGREEING_BLOCKS
    return min(range(low, high + 1), key=work)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links that connect all distinct fingerprints within ``distance`` bits.

    ``prints``: (fingerprint, first), one row per fingerprint with the id that
    stands for it. Returns (a, b) of those ids: not every close pair, but
    enough to join the same components.
    """
    agreeing = agreeing_blocks(prints.count(), distance)
    chosen = [sum(c) for c in combinations(_block_masks(distance + agreeing), agreeing)]
    pairs = F.lit(0x5555555555555555)
    print_ = F.col("fingerprint")
    odd, even = print_.bitwiseAND(pairs), F.shiftrightunsigned(print_, 1).bitwiseAND(pairs)
    counts = F.shiftleft(odd.bitwiseAND(even), 1).bitwiseOR(odd.bitwiseXOR(even))  # adds without overflow
    cells = F.array(*[F.struct(F.lit(i).alias("family"), F.col("counts").bitwiseAND(F.lit(_signed(m))).alias("cell"))
                      for i, m in enumerate(chosen)])
    members = (prints.withColumn("counts", counts)
               .select("first", "fingerprint", F.inline(cells)))
    dealt = split_cells(members, ["family", "cell"], "fingerprint", CELL_MEMBERS)
    kind = prints.schema["first"].dataType.simpleString()

    def segments(values: np.ndarray) -> np.ndarray:
        low = np.uint64(0x5555555555555555)
        held = (values & low) + ((values >> np.uint64(1)) & low)
        return np.stack([(held >> np.uint64(s)) & np.uint64(3) for s in range(0, 64, 2)], axis=1).astype(np.int8)

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "task"):
            value = frame["fingerprint"].to_numpy().view(np.uint64)
            embedded, first = segments(value), frame["first"].to_numpy()
            part, alone = frame["part"].to_numpy(), frame["alone"].to_numpy()
            found_a, found_b = [first[:0]], [first[:0]]
            for i, j in pairs_within(frame["task"].to_numpy()):
                apart = (part[i] != part[j]) | alone[i]
                i, j = i[apart], j[apart]
                near = np.abs(embedded[i] - embedded[j]).sum(axis=1) <= distance
                i, j = i[near], j[near]
                close = np.bitwise_count(value[i] ^ value[j]) <= distance
                found_a.append(first[i[close]])
                found_b.append(first[j[close]])
            a, b = spanning_links(np.concatenate(found_a), np.concatenate(found_b))
            yield pd.DataFrame({"a": a, "b": b})

    return (dealt.select("task", "part", "alone", "first", "fingerprint")
            .repartition("task").sortWithinPartitions("task")
            .mapInPandas(verify, f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked: (id, fingerprint, component_id).

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits. Null and blank texts share fingerprint zero and
    link like any other. An empty table gives an empty result.
    """
    own = checkpointed(fingerprint_documents(docs, shingle_words, id_col, text_col))
    firsts = checkpointed(own.groupBy("fingerprint").agg(F.min(id_col).alias("first")))
    linked = components(fingerprint_links(firsts, distance), "a", "b")
    roots = (firsts.join(linked.withColumnRenamed("node", "first"), "first", "left")
             .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return own.join(roots, "fingerprint").select(id_col, "fingerprint", "component_id")


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(corpus_table(spark, tables_dir, "documents"), shingle_words=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
