"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find what follows the usual notation. A character tagger, trained on
labelled stretches of the corpus, adds what people write otherwise: "name (at)
host dot com", numbers without their country code, cards with a mistyped digit.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import bounded_sample, corpus_table
from fundlens.llm.tagger import Tagger, character_codes, train_tagger

KINDS = ("email", "ip", "card", "phone")
#: (start, end, place in KINDS), in code points, end exclusive.
Span = tuple[int, int, int]

# Possessive runs behind a guard match the same as plain ones, in linear time.
_PATTERNS = (
    regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
)
_NEEDED = ("@", ".", "", "+")
_DIGITS = re.compile("[^0-9]+")
_OUTER = " \t\n\r.,;:!?\"'«»„“”|*#"

#: Characters per window, and how many of them on each side only give context.
WINDOW, MARGIN = 1024, 48
#: Characters per training window.
LESSON = 128


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def patterned(text: str) -> list[Span]:
    """Spans in the usual notation, leftmost and without overlaps per kind, by start and kind."""
    found = []
    for kind, (pattern, needed) in enumerate(zip(_PATTERNS, _NEEDED)):
        for match in pattern.finditer(text) if needed in text else ():
            start, end = match.span()
            if kind == 1:
                good = all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match.group().split("."))
            elif kind >= 2:
                digits = _DIGITS.sub("", match.group()) if end - start < 80 or kind == 3 else ""
                good = 14 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 10 <= len(digits) <= 15
            else:
                good = True
            if good:
                found.append((start, end, kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


# --- labelled stretches --------------------------------------------------------

_CARD_LIKE = re.compile(r"(?<![0-9A-Za-z])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])")


def labels_of(text: str) -> np.ndarray:
    """A label per code point: 0, or 1 and the kind. Card-like numbers count whatever their check digit."""
    labels = np.zeros(len(text), np.uint8)
    for match in _CARD_LIKE.finditer(text):
        labels[match.start(): match.end()] = 3
    for start, end, kind in patterned(text):
        labels[start:end] = kind + 1
    return labels


def stretches(docs: DataFrame, max_documents: int = 600, per_document: int = 4) -> list[tuple[str, np.ndarray]]:
    """Labelled stretches of ``LESSON`` characters from at most ``max_documents`` texts.

    Half of a text's stretches lie around digits or at signs, the rest anywhere.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, text in zip(frame["key"], frame["text"]):
                rng, labels = random.Random(key), labels_of(text)
                marked = [m.start() for m in re.finditer("[0-9@]+", text)]
                places = rng.sample(marked, min(len(marked), per_document // 2))
                places += [rng.randrange(len(text)) for _ in range(per_document - len(places))]
                for place in places:
                    start = max(0, min(place - rng.randrange(LESSON), len(text) - LESSON))
                    rows.append((text[start: start + LESSON], labels[start: start + LESSON].tobytes()))
            yield pd.DataFrame(rows, columns=["text", "labels"])

    texts = docs.where("text <> ''").select(F.xxhash64("text").alias("key"), "text")
    rows = bounded_sample(texts, "key", max_documents, "stretch").mapInPandas(cut, "text string, labels binary").collect()
    return sorted(((r.text, np.frombuffer(r.labels, np.uint8)) for r in rows), key=lambda r: r[0])


def invented(rng: random.Random) -> tuple[str, int]:
    """A made-up item and its label; 0 for numbers and codes that are nobody's data."""
    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def word(low: int = 3, high: int = 9) -> str:
        return "".join(rng.choices("aaabcdeeefghiiklmnnoooprrssttuvwy", k=rng.randrange(low, high)))

    def number(shape: str) -> str:
        return "".join(rng.choice("0123456789") if c == "9" else c for c in shape)

    kind = rng.choice([0, 0, 0, 1, 1, 2, 3, 4, 4])
    if kind == 1:
        name = word() + rng.choice(["", ".", "_", "-"]) + rng.choice([word(), digits(2)])
        at, dot = rng.choice([("@", "."), (" @ ", "."), (" (at) ", " (dot) "), (" (at) ", " (dot) "), ("[at]", "[dot]"),
                              (" [at] ", " [dot] "), (" at ", " dot "), ("(at)", ".")])
        return name + at + word() + dot + rng.choice(["com", "org", "net", "de", "fr", "es", "example"]), 1
    if kind == 2:
        if rng.random() < 0.4:
            return ":".join(f"{rng.randrange(65536):x}" for _ in range(8)), 2
        return ".".join(str(rng.randrange(256)) for _ in range(4)), 2
    if kind == 3:
        return number(rng.choice(["9999 9999 9999 9999", "9999-9999-9999-9999", "9" * 16, "9999 999999 99999"])), 3
    if kind == 4:
        return number(rng.choice(["+9 (999) 999-9999", "(999) 999-9999", "999-999-9999", "8 (999) 999-99-99", "+99 99 9999 9999",
                                  "0099 99 9999 9999", "+99 999 999 999", "8 999 999 99 99", "+99999999999"])), 4
    return rng.choice([
        lambda: str(rng.randrange(1900, 2100)), lambda: number("2099-09-09"), lambda: number("09.09.2099"), lambda: number("99:99"),
        lambda: number("9,999.99"), lambda: number("9.9.9"), lambda: digits(rng.randrange(1, 7)), lambda: number("1999-2099"),
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice([8, 32, 40]))), lambda: word() + digits(2),
        lambda: number("999 999"), lambda: f"@{word()}", lambda: f"at {word()}", lambda: f"{word()}.{word(2, 4)}", lambda: digits(24),
        lambda: number("ISBN 999-9-99-999999-9"), lambda: number("99.9%"), lambda: f"{word()} (at) {word()}"])(), 0


def lessons(found: list[tuple[str, np.ndarray]], most: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Codes and labels of training windows: the given stretches, most of them with invented items put in."""
    rng = random.Random(seed)
    found = found or [(" ".join(["and the"] * 16), np.zeros(127, np.uint8))]
    codes, truth = np.zeros((most, LESSON), np.uint8), np.zeros((most, LESSON), np.uint8)
    for i in range(most):
        text, labels = found[i % len(found)]
        for _ in range(rng.choice([0, 1, 1, 2])):
            gaps = [m.start() for m in re.finditer(" ", text) if not labels[m.start()]]
            at = rng.choice(gaps) if gaps else len(text)
            item, label = invented(rng)
            before, behind = rng.choice([(" ", ""), (" ", ""), (" ", "."), (" ", ","), (" (", ")"), (": ", ""), ("\n", "\n"), (" ", "!!")])
            text = text[:at] + before + item + behind + text[at:]
            labels = np.concatenate([labels[:at], np.zeros(len(before), np.uint8), np.full(len(item), label, np.uint8),
                                     np.zeros(len(behind), np.uint8), labels[at:]])
        start = rng.randrange(max(1, len(text) - LESSON + 1))
        part = character_codes(text[start: start + LESSON])
        codes[i, : len(part)], truth[i, : len(part)] = part, labels[start: start + LESSON]
    return codes, truth


def train_privacy_tagger(docs: DataFrame, max_documents: int = 600, windows: int = 4800) -> Tagger:
    """Learn from stretches of at most ``max_documents`` texts with invented items among their words."""
    return train_tagger(*lessons(stretches(docs, max_documents), windows), labels=len(KINDS) + 1)


# --- finding -------------------------------------------------------------------

def windows_of(sizes: list[int]) -> list[tuple[int, int, int]]:
    """Overlapping windows (text, start, end) over texts of these lengths."""
    step = WINDOW - 2 * MARGIN
    return [(i, start, min(size, start + WINDOW)) for i, size in enumerate(sizes)
            for start in range(0, max(1, size - 2 * MARGIN), step) if size]


def tagged(texts: list[str], tagger: Tagger, at_once: int = 768) -> list[list[Span]]:
    """Spans that the tagger finds, per text.

    A span is taken from the window in whose inner part its middle lies, so it is
    seen with its context. Where windows disagree, spans of one kind are joined and
    the longer of two kinds stays.
    """
    spans: list[list[Span]] = [[] for _ in texts]
    codes = [character_codes(t) for t in texts]
    windows = sorted(windows_of([len(c) for c in codes]), key=lambda w: w[2] - w[1])
    for first in range(0, len(windows), at_once):
        group = windows[first: first + at_once]
        block = np.zeros((len(group), max(end - start for _, start, end in group)), np.uint8)
        for row, (i, start, end) in zip(block, group):
            row[: end - start] = codes[i][start:end]
        labels = np.zeros((len(group), block.shape[1] + 2), np.uint8)
        labels[:, 1:-1] = tagger.decode(np.ascontiguousarray(block.T)).T
        window, place = np.nonzero(labels[:, 1:] != labels[:, :-1])
        for at, start, end in zip(window.tolist(), place.tolist(), [*place.tolist()[1:], 0]):
            kind = int(labels[at, start + 1])
            if kind:  # runs until the row's next change
                i, base, last = group[at]
                middle = (start + end) // 2
                if (middle >= MARGIN or not base) and (middle < WINDOW - MARGIN or last == len(codes[i])):
                    spans[i].append((base + start, min(base + end, last), kind - 1))
    return [reconciled(s) if len(s) > 1 else s for s in spans]


def reconciled(spans: Iterable[Span]) -> list[Span]:
    """Spans without overlaps: those of one kind joined, of two kinds the longer one."""
    kept: list[Span] = []
    for start, end, kind in sorted(spans):
        if kept and start < kept[-1][1]:
            last = kept[-1]
            if kind == last[2]:
                kept[-1] = (last[0], max(end, last[1]), kind)
            elif end - start > last[1] - last[0]:
                kept[-1] = (start, end, kind)
        else:
            kept.append((start, end, kind))
    return kept


_WRITTEN_OUT = re.compile(
    r"[\w.%+-]+ ?(?:@|[(\[{] ?at ?[)\]}]|\bat\b) ?[\w-]+(?: ?(?:\.|[(\[{] ?dot ?[)\]}]|\bdot\b) ?[\w-]+)+", re.IGNORECASE)


def plausible(item: str, kind: int) -> bool:
    """Whether an item that the tagger found can be of its kind at all."""
    digits = sum(c.isdigit() for c in item)
    if kind == 0:
        return bool(_WRITTEN_OUT.fullmatch(item))
    if kind == 1:
        return digits > 3 and (item.count(".") == 3 or item.count(":") > 1)
    return (13 <= digits <= 19) if kind == 2 else (7 <= digits <= 15)


def whole_words(text: str, span: Span) -> Span:
    """The span without outer signs, grown over letters, digits and an opening bracket that it cuts off."""
    start, end, kind = span
    while start < end and text[start] in _OUTER:
        start += 1
    while end > start and text[end - 1] in _OUTER:
        end -= 1
    while start < end and start and text[start].isalnum() and text[start - 1].isalnum():
        start -= 1
    while start < end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
        end += 1
    if 0 < start < end and text[start - 1] == "(" and text.find(")", start, end) > 0 > text.find("(", start, end):
        start -= 1
    return start, end, kind


def personal_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """Per text, the patterned spans, and all spans by start and kind."""
    result = []
    for text, more in zip(texts, tagged(texts, tagger)):
        base = patterned(text)
        added = [(start, end, kind) for start, end, kind in reconciled(whole_words(text, span) for span in more)
                 if plausible(text[start:end], kind) and all(end <= s or e <= start for s, e, _ in base)]
        result.append((base, sorted([*base, *added], key=lambda s: (s[0], s[2]))))
    return result


def find_personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, patterned, spans) of every row; both are arrays of (kind, start, end) in code points.

    ``spans`` holds the patterned ones and what the tagger adds beside them. Null and
    empty texts have none; repeated rows and null ids are answered like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = "array<struct<kind: string, start: long, end: long>>"

    def named(found: list[Span]) -> list[dict]:
        return [{"kind": KINDS[kind], "start": start, "end": end} for start, end, kind in found]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: list[tuple[list[Span], list[Span]]] = []
            sizes = frame["text"].str.len().cumsum() // 700_000
            for _, texts in frame["text"].groupby(sizes, sort=True):
                found += personal_spans(texts.tolist(), shared.value)
            yield pd.DataFrame({"id": frame["id"], "patterned": [named(b) for b, _ in found], "spans": [named(s) for _, s in found]})

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(run, f"id {kind}, patterned {spans}, spans {spans}").withColumnRenamed("id", id_col)


def listed(spans: str) -> F.Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: patterned spans per kind, their checksum, and all spans."""
    docs = corpus_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, train_privacy_tagger(docs))
    kinds = F.col("patterned.kind")
    counts = [F.size(F.filter(kinds, lambda k: k == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("patterned").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
