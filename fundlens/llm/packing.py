"""Pack tokenised documents into fixed-length sequences by the sum-of-squares rule.

Each piece goes where the sum over residual gaps of the squared number of open
sequences with that gap becomes smallest. That keeps many different gaps open,
so later pieces find one they fill exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import checkpointed, corpus_table
from fundlens.llm.tokens import lower_case_encoder, tokenizer_file

END_ID = 1
#: Pieces that one task packs; only their lengths are held.
GROUP_PIECES = 8_000
#: Texts whose ids a task holds at once.
STEP_TEXTS = 500


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text and an end id, cut only where they exceed ``capacity``.

    Returns (id, piece, start, length, ids), ids as little-endian unsigned
    32-bit numbers. Null and blank texts have the end id alone. ``tokenizer``
    is the path of the lower-casing BPE file.
    """
    with open(tokenizer or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        specification = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = lower_case_encoder(specification.value)
        for frame in frames:
            for first in range(0, len(frame), STEP_TEXTS):
                some, rows = frame.iloc[first: first + STEP_TEXTS], []
                for key, text in zip(some["id"], some["text"]):
                    ids = np.append(encoder(text or ""), end_id).astype("<u4")
                    rows += [(key, i, at, len(part := ids[at: at + capacity]), part.tobytes())
                             for i, at in enumerate(range(0, len(ids), capacity))]
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInPandas(run, f"id {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("id", id_col))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order."""
    open_ = np.zeros(capacity + 1, np.int64)  # how many sequences have each gap; 0 and full don't count
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    gaps = np.arange(capacity + 1)
    for i, length in enumerate(lengths.tolist()):
        after = 2 * open_[: capacity + 1 - length] + 1
        after[0] = 0
        here = open_[length:]
        change = np.where(here > 0, after - 2 * here + 1, np.iinfo(np.int64).max)
        change[-1] = after[-1]  # a new sequence
        gap = int(gaps[length + np.argmin(change)])
        if gap == capacity:
            at, made = made, made + 1
        else:
            at = waiting[gap].pop()
            open_[gap] -= 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > length:
            waiting[gap - length].append(at)
            open_[gap - length] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, keys: list[str], length_col: str = "length", capacity: int = 4096) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Pieces are dealt at random to groups of about ``GROUP_PIECES``, each packed
    by one task from the longest piece to the shortest. ``keys`` tell the pieces
    apart and fix the order of equal lengths.
    """
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    schema = pieces.schema

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values([length_col, *keys], ascending=[False, *[True] * len(keys)], kind="stable")
        sequence, offset = sum_of_squares(frame[length_col].to_numpy(), capacity)
        group = int(frame["pack_group"].iloc[0])
        return frame.drop(columns="pack_group").assign(sequence_id=group * (1 << 32) + sequence, offset=offset)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return (pieces.withColumn("pack_group", F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int"))
            .groupBy("pack_group").applyInPandas(pack, f"{columns}, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    pieces = checkpointed(token_pieces(corpus_table(spark, tables_dir, "documents"))
                          .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack_pieces(pieces, ["doc_id", "piece"])
