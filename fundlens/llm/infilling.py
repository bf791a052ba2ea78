"""Fill-in-the-middle examples: a text's middle moves to its end, so that models learn to fill gaps.

A text is held as UTF-8, and the byte offsets at which it may be cut form a
compressed set. The set answers "where does the k-th unit end" without a list of
all offsets: plain ASCII needs a few bytes whatever the length of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import corpus_table, utf8

#: Markers before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Offsets that one container of a boundary set spans.
SPAN = 1 << 16


class Runs:
    """Neighbouring offsets, as the start of each run and the number of offsets before it."""

    def __init__(self, low: np.ndarray, starts: np.ndarray):
        self.low, self.before = low[starts].astype(np.uint16), starts.astype(np.uint16)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.low[run]) + rank - int(self.before[run])


class Sparse:
    """Few offsets, as a sorted array."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class Bitmap:
    """Many scattered offsets, as one bit each and the number of bits before every 64."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(SPAN, bool)
        bits[low] = True
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int32) - np.bitwise_count(self.words)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, "right")) - 1
        bits = np.unpackbits(self.words[word: word + 1].view(np.uint8), bitorder="little")
        return word * 64 + int(np.flatnonzero(bits)[rank - int(self.before[word])])


class BoundarySet:
    """Sorted offsets in containers of 65,536, each in the smallest of three forms.

    It is built from the offsets inside each span, in order. ``select`` finds the
    container by the number of offsets before it, then the offset inside.
    """

    def __init__(self, spans: Iterable[np.ndarray]):
        self.containers, self.bases, before = [], [], [0]
        for number, low in enumerate(spans):
            if len(low):
                self.containers.append(self._container(low))
                self.bases.append(number * SPAN)
                before.append(before[-1] + len(low))
        self.before, self.size = np.array(before[:-1]), before[-1]

    @staticmethod
    def _container(low: np.ndarray) -> Runs | Sparse | Bitmap:
        starts = np.flatnonzero(np.r_[True, np.diff(low) != 1])
        if 4 * len(starts) < min(2 * len(low), SPAN // 8):
            return Runs(low, starts)
        return Sparse(low) if 2 * len(low) <= SPAN // 8 else Bitmap(low)

    def __len__(self) -> int:
        return self.size

    def select(self, rank: int) -> int:
        """The offset with ``rank`` smaller ones."""
        at = int(np.searchsorted(self.before, rank, "right")) - 1
        return self.bases[at] + self.containers[at].select(rank - int(self.before[at]))


def boundaries(text: bytes, unit: str = "character") -> BoundarySet:
    """Where a UTF-8 text may be cut: before each unit and at its end.

    A ``word`` includes the ASCII white space behind it, the first one also that before it.
    """
    data = np.frombuffer(text, np.uint8)

    def starts(part: np.ndarray, before: np.ndarray) -> np.ndarray:
        if unit == "character":
            return (part & 0xC0) != 0x80
        blank, blank_before = ((x == 32) | ((x >= 9) & (x <= 13)) for x in (part, before))
        return ~blank & blank_before

    def spans() -> Iterator[np.ndarray]:
        led = unit == "word" and bool(text[:1].isspace())  # then the first word starts with the text
        for base in range(0, len(data) + 1, SPAN):
            part = data[base: base + SPAN]
            found = starts(part, data[base - 1: base - 1 + len(part)] if base else np.append(part[:1], part[:-1]))
            if led and found.any():
                found[np.argmax(found)], led = False, False
            if not base and len(data):
                found[0] = True
            low = np.flatnonzero(found)
            yield np.append(low, len(data) - base) if len(data) - base < SPAN else low

    return BoundarySet(spans())


def drawn(key: str, seed: int) -> list[int]:
    """Four reproducible 32-bit numbers for a document."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[i: i + 4]) for i in range(0, 16, 4)]


def rearranged(key: str, text: bytes, unit: str, seed: int, percent: int, suffix_first: int) -> tuple:
    """(units, form, units of the prefix, units of the middle, output) of one text."""
    where = boundaries(text, unit)
    units = len(where) - 1
    first, second, whole, order = drawn(key, seed)
    if not text or whole % 100 >= percent or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units, "plain", None, None, text.decode("utf-8", "surrogatepass")
    low, high = sorted((first % (units + 1), second % (units + 1)))
    start, end = where.select(low), where.select(high)
    prefix, middle, suffix = (part.decode("utf-8", "surrogatepass") for part in (text[:start], text[start:end], text[end:]))
    if order % 100 < suffix_first:
        return units, "spm", low, high - low, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units, "psm", low, high - low, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, unit: str = "character", seed: int = 1, percent: int = 90, suffix_first: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One training example per row: (id, units, form, prefix_units, middle_units, output).

    The two cuts are drawn from the id alone. ``percent`` of the texts are
    rearranged, ``suffix_first`` percent of these with the suffix in front (``spm``,
    else ``psm``). Null texts count as empty. Empty texts and those that hold a
    marker stay ``plain``; their prefix and middle are null. A null id draws like an
    empty one, and repeated rows give repeated examples.
    """
    columns = "key string, units long, form string, prefix_units long, middle_units long, output string"
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"),
                         F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = [rearranged(key, text, unit, seed, percent, suffix_first)
                    for key, text in zip(frame["key"], utf8(frame["text"]))]
            made = pd.DataFrame(made, columns=["units", "form", "prefix_units", "middle_units", "output"], index=frame.index)
            yield pd.concat([frame[["id", "key"]], made.astype({"prefix_units": "Int64", "middle_units": "Int64"})], axis=1)

    return source.mapInPandas(run, f"id {kind}, {columns}").drop("key").withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The original text of an example."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's example and of the text restored from it."""
    made = fill_in_middle(corpus_table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"), F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
