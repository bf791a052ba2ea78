"""Remove long byte strings that an earlier document already holds.

The suffixes of all texts are put in order only through their first ``depth``
bytes, by most-significant-digit radix passes; suffixes still together after
the last pass are exactly the repeated windows of that length.

The first digit of a suffix is the smallest hashed gram in its window. Equal
windows have equal digits, and one gram speaks for about sixteen neighbouring
suffixes, so a text sends a few grams instead of a row per byte. Suffixes whose
gram no other document has can't repeat and drop out there. The others travel
as short contexts, and each task takes the remaining digits, eight bytes a pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import checkpointed, corpus_table, utf8

GRAM = 20
#: Bytes handled in one step; a longer text is handled in overlapping parts.
STEP_BYTES = 1 << 19


def parts(texts: list[bytes], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """Steps of (text number, offset in the text) per part, with the parts' ends, and their joined bytes."""
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - depth + 1), STEP_BYTES):
            part = text[at: at + STEP_BYTES + depth - 1]
            if len(part) < depth:
                continue
            if size + len(part) > 2 * STEP_BYTES:
                yield joined(held)
                held, size = [], 0
            held.append((i, at, part))
            size += len(part)
    if held:
        yield joined(held)


def joined(held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, bytes]:
    ends = np.cumsum([len(p[2]) for p in held])
    return np.array([(i, at) for i, at, _ in held]), ends, b"".join(p[2] for p in held)


def words_at(data: bytes) -> np.ndarray:
    """The eight bytes from every position, as one big-endian number each."""
    return np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))


def first_digits(data: bytes, ends: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """Grams that stand for runs of suffixes: (part, gram position, first suffix, last suffix, hash)."""
    eight = words_at(data).astype(np.uint64)
    n = len(data) - GRAM + 1
    mixed = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= eight[8: 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(31)
    mixed += eight[GRAM - 8: GRAM - 8 + n]
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    low = np.uint64((1 << 21) - 1)  # the position, so that the leftmost of equal grams wins
    least = (mixed & ~low) | np.arange(n, dtype=np.uint64)
    width, have = depth - GRAM + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    at = (least & low).astype(np.int64)
    part = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[: len(at)]
    inside = np.arange(len(at)) + depth <= ends[part]
    suffix = np.flatnonzero(inside)
    at, part = at[suffix], part[suffix]
    opens = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (part[1:] != part[:-1])]) if len(at) else suffix
    closes = np.r_[opens[1:], len(at)] - 1 if len(at) else suffix
    return part[opens], at[opens], suffix[opens], suffix[closes], mixed[at[opens]].view(np.int64)


def radix_groups(data: bytes, starts: np.ndarray, group: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order windows by ``depth`` bytes within ``group``: indices of the repeated ones, and their equal groups."""
    eight, index = words_at(data), np.arange(len(starts))
    for at in [*range(0, depth - 7, 8), *([depth - 8] if depth % 8 else [])]:
        digit = eight[starts[index] + at].astype(np.uint64)
        order = np.lexsort((digit, group))
        index, group, digit = index[order], group[order], digit[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])] if len(group) else np.zeros(0, bool)
        group = np.cumsum(new)
        several = np.bincount(group)[group] > 1 if len(group) else new
        index, group = index[several], group[several]
    return index, group


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by the spans."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > reach[:-1]]
    return starts[new], reach[np.r_[np.flatnonzero(new)[1:] - 1, len(starts) - 1]]


def later_windows(frames: Iterator[pd.DataFrame], depth: int) -> Iterator[tuple[pd.DataFrame, int]]:
    """Spans (id, start, end) of windows that a smaller id holds, from contexts sorted by gram and id.

    Smaller ids come first, so of the gram still open only contexts with a window
    not met before are kept for the next step: a passage that very many texts
    share is held once. Their number is returned with each step's spans. Steps
    grow with it, so that kept contexts are not sorted again for every few new ones.
    """
    kept, held, fresh = None, [], 0
    for frame in frames:
        held.append(frame)
        fresh += len(frame)
        if kept is not None and fresh < len(kept):
            continue
        spans, kept = ordered_step(kept, held, depth)
        held, fresh = [], 0
        yield spans, len(kept)
    if held:
        spans, kept = ordered_step(kept, held, depth)
        yield spans, len(kept)


def ordered_step(kept: pd.DataFrame | None, held: list[pd.DataFrame], depth: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Spans of the repeated windows in ``held``, and the contexts that later ones of the last gram must meet."""
    frame = pd.concat([*([] if kept is None else [kept]), *held], ignore_index=True)
    done = 0 if kept is None else len(kept)
    if frame.empty:
        return pd.DataFrame({"id": [], "start": [], "end": []}, dtype=np.int64), frame
    sizes = frame["context"].map(len).to_numpy()
    begin = np.cumsum(sizes) - sizes
    windows = sizes - depth + 1
    row = np.repeat(np.arange(len(frame)), windows)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    gram, ids = frame["gram"].to_numpy(), frame["id"].to_numpy()
    number = np.cumsum(np.r_[True, gram[1:] != gram[:-1]])
    group = number[row] * depth + frame["lead"].to_numpy()[row] - inner
    index, equal = radix_groups(b"".join(frame["context"]), begin[row] + inner, group, depth)
    opens = np.flatnonzero(np.r_[True, equal[1:] != equal[:-1]]) if len(index) else index
    counts = np.diff(np.r_[opens, len(index)])
    # Rows ascend by id within a gram, so the first window of equal ones has the smallest id.
    earliest = np.repeat(np.minimum.reduceat(index, opens), counts) if len(index) else index
    new = np.ones(len(row), bool)
    new[index[index != earliest]] = False
    own = row[index]
    later = np.sort(index[(ids[own] > ids[row[earliest]]) & (own >= done)])
    # Neighbouring suffixes of one context make one span.
    cut = np.flatnonzero(np.r_[True, (later[1:] != later[:-1] + 1) | (row[later[1:]] != row[later[:-1]])][: len(later)])
    stop = later[np.r_[cut[1:], len(later)][: len(cut)] - 1]
    own, place = row[later[cut]], frame["start"].to_numpy()
    spans = pd.DataFrame({"id": ids[own], "start": place[own] + inner[later[cut]], "end": place[own] + inner[stop] + depth})
    needed = np.bincount(row[new], minlength=len(frame)) > 0
    return spans, frame[needed & (gram == gram[-1])]


def repeated_spans(docs: DataFrame, depth: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, spans) of every row; spans are arrays of starts and ends in bytes of the UTF-8 text.

    They cover every byte of each ``depth``-byte string that also starts in a
    document with a smaller id. Strings are compared as given, not as left by
    other removals, and never reach over two documents. Null texts count as
    empty; rows that share an id count as one document. Ids are whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Exact copies are settled by two 64-bit hashes and length, before any window is looked at.
    prints = [F.xxhash64("text").alias("p"), F.xxhash64("text", F.lit(depth)).alias("q"), F.octet_length("text").alias("n")]
    printed = checkpointed(texts.select("id", *prints))
    originals = printed.groupBy("p", "q", "n").agg(F.min("id").alias("original"))
    known = checkpointed(printed.join(originals, ["p", "q", "n"]).groupBy("id")
                         .agg((F.min("original") < F.col("id")).alias("copy")))
    # All three uses of this join read the texts from one and the same exchange.
    base = texts.join(known, "id")
    first = base.where("not copy")

    def grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["id"].to_numpy()
            for places, ends, data in parts(utf8(frame["text"]), depth):
                part, _, _, _, gram = first_digits(data, ends, depth)
                found = np.unique(np.stack([gram, ids[places[part, 0]]], axis=1), axis=0)
                yield pd.DataFrame({"gram": found[:, 0], "id": found[:, 1]})

    def shared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Grams of several documents, from rows sorted by gram; marks those with very many."""
        last, count, held = None, 0, None
        for frame in frames:
            gram, ids = frame["gram"].to_numpy(), frame["id"].to_numpy()
            opens = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
            sizes = np.diff(np.r_[opens, len(gram)])
            before = np.zeros(len(opens), np.int64)
            before[0] = count if gram[0] == last else 0
            sizes_now = before + sizes
            keep = np.repeat(sizes_now > 1, sizes)
            if held is not None and before[0] == 1:
                yield pd.DataFrame({"id": [held], "gram": [last]})
            yield pd.DataFrame({"id": ids[keep], "gram": gram[keep]})
            last, count, held = gram[-1], int(sizes_now[-1]), ids[-1]
            if count > 1:
                held = None

    several = (first.select("id", "text").mapInPandas(grams, "gram long, id long").repartition("gram").sortWithinPartitions("gram")
               .mapInPandas(shared, "id long, gram long")
               .groupBy("id").agg(F.collect_list("gram").alias("grams")))

    def contexts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, wanted = frame["id"].to_numpy(), frame["grams"].tolist()
            for places, ends, data in parts(utf8(frame["text"]), depth):
                part, at, low, high, gram = first_digits(data, ends, depth)
                owner = places[part, 0]
                own = np.unique(owner)
                sought = np.concatenate([np.asarray(wanted[i], np.int64) * 31 + i for i in own.tolist()])
                hit = np.flatnonzero(np.isin(gram * 31 + owner, sought))
                begin = np.r_[0, ends[:-1]][part[hit]]
                yield pd.DataFrame({
                    "gram": gram[hit], "id": ids[owner[hit]], "start": low[hit] - begin + places[part[hit], 1],
                    "lead": (at - low)[hit].astype(np.int32),
                    "context": [data[a:b] for a, b in zip(low[hit].tolist(), (high[hit] + depth).tolist())]})

    def order(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (spans for spans, _ in later_windows(frames, depth))

    found = (first.join(several, "id").select("id", "text", "grams")
             .mapInPandas(contexts, "gram long, id long, start long, lead int, context binary")
             .repartition("gram").sortWithinPartitions("gram", "id")
             .mapInPandas(order, "id long, start long, end long"))
    spans = found.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    none = F.array().cast("array<long>")
    whole = F.col("copy") & (F.octet_length("text") >= depth)
    return base.join(spans, "id", "left").select(
        F.col("id").alias(id_col), "text",
        F.when(whole, F.array(F.lit(0).cast("long"))).otherwise(F.coalesce("starts", none)).alias("starts"),
        F.when(whole, F.array(F.octet_length("text").cast("long"))).otherwise(F.coalesce("ends", none)).alias("ends"))


def cut_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """What is left of a text without the (merged) spans."""
    return b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)]))


def remove_repeats(docs: DataFrame, depth: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   keep: Sequence[str] = ()) -> DataFrame:
    """(id, text, n_bytes, n_removed, n_spans, kept_sha256): each text without its repeated spans.

    A character that a span cuts in two is dropped from ``text``; the checksum
    covers the exact remaining bytes. ``keep`` names further columns of ``docs``
    to return; they join the texts where these lie, which saves a shuffle later.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, text, starts, ends in zip(frame["id"], utf8(frame["text"]), frame["starts"], frame["ends"]):
                starts, ends = merge_spans(np.asarray(starts, np.int64), np.asarray(ends, np.int64))
                left = cut_spans(text, starts, ends)
                rows.append((key, left.decode("utf-8", "ignore"), len(text), len(text) - len(left), len(starts),
                             hashlib.sha256(left).hexdigest()))
            result = pd.DataFrame(rows, columns=["id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
            yield result.assign(**{name: frame[name] for name in keep})

    spans = repeated_spans(docs, depth, id_col, text_col).withColumnRenamed(id_col, "id")
    if keep:
        spans = spans.join(docs.select(F.col(id_col).cast("long").alias("id"), *keep), "id")
    kept = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return (spans.mapInPandas(run, "id long, text string, n_bytes long, n_removed long, n_spans long, "
                                   f"kept_sha256 string{kept}")
            .withColumnRenamed("id", id_col))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to strings of 50 bytes that an earlier document holds."""
    return remove_repeats(corpus_table(spark, tables_dir, "documents")).drop("text")
