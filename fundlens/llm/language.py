"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed letter bigrams and trigrams. The model is
trained with follow-the-regularised-leader and elastic-net penalties, which
leaves most weights at zero, and its scores are calibrated with a temperature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.common import corpus_table, fold

#: Hash buckets of character n-grams.
BUCKETS = 1 << 15
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all bigrams and trigrams, text after text, and their number per text.

    Everything but letters counts as one space. Texts without a letter have none.
    """
    lowered = [f" {t.lower()} " if isinstance(t, str) else "  " for t in texts]
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    held = letter.copy()
    held[1:] |= letter[:-1]  # a letter, or the first sign after one
    text = np.repeat(np.arange(len(lowered), dtype=np.int32), sizes)[held]
    codes = np.where(letter, codes, np.uint32(32))[held]
    mixed = codes * np.uint32(0x9E3779B1)
    pair = (mixed[:-1] ^ (codes[1:] * np.uint32(0x85EBCA77))) * np.uint32(0xC2B2AE3D)
    triple = (pair[:-1] ^ (codes[2:] * np.uint32(0x27D4EB2F))) * np.uint32(0x165667B1)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    two, three = text[:-1] == text[1:], text[:-2] == text[2:]
    owners = np.concatenate([text[:-1][two], text[:-2][three]])
    buckets = np.concatenate([(pair >> shift)[two], (triple >> shift)[three]]).astype(np.int64)
    order = np.argsort(owners, kind="stable")
    return buckets[order], np.bincount(owners, minlength=len(lowered))


def split_texts(texts: Iterable[str | None], most_chars: int = 250_000) -> Iterator[tuple[list[int], list[str | None]]]:
    """Runs of (text numbers, parts) of about ``most_chars`` characters, to bound the arrays of a step.

    Longer texts are cut at white space where there is any, so only the few grams
    across a cut are lost.
    """
    numbers: list[int] = []
    run: list[str | None] = []
    size = 0
    for number, text in enumerate(texts):
        rest = text if isinstance(text, str) else None
        while True:
            part = rest
            if rest is not None and len(rest) > most_chars:
                cut = rest.rfind(" ", most_chars // 2, most_chars)
                part = rest[: cut if cut > 0 else most_chars]
            numbers.append(number)
            run.append(part)
            size += len(part or "")
            if size >= most_chars:
                yield numbers, run
                numbers, run, size = [], [], 0
            if part is rest or len(part) == len(rest):
                break
            rest = rest[len(part):]
    if run:
        yield numbers, run


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, over all given texts, and the number of texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, texts, seen = np.zeros(BUCKETS, np.int64), 0, np.zeros(BUCKETS, bool)
        for frame in frames:
            last = 0
            for numbers, run in split_texts(frame["text"]):
                buckets, counts = gram_buckets(run)
                for number, own in zip(numbers, np.split(buckets, np.cumsum(counts)[:-1])):
                    if number != last:
                        total += seen
                        seen[:] = False
                        last = number
                    seen[own] = True
            total += seen
            seen[:] = False
            texts += len(frame)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": np.append(used, -1), "n": np.append(total[used], texts)})

    rows = (docs.select("text").mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(BUCKETS + 1)
    frequency[rows["bucket"]] = rows["n"]  # bucket -1, the last place, counts the texts
    return frequency[:-1], int(frequency[-1])


@dataclass
class LanguageModel:
    """Languages, weights of each bucket (inverse document frequency included), and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and calibrated probability of each whole text; no letters: ``und``, 0."""
        sums, grams = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for numbers, run in split_texts(texts) if self.languages else ():
            buckets, counts = gram_buckets(run)
            filled = np.flatnonzero(counts)
            if len(filled):
                starts, owners = (np.cumsum(counts) - counts)[filled], np.array(numbers)[filled]
                np.add.at(sums, owners, np.stack([np.add.reduceat(w[buckets], starts) for w in self.weights], axis=1))
                np.add.at(grams, owners, counts[filled])
        label, score, filled = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.flatnonzero(grams)
        if len(filled):
            chance = softmax((sums[filled] / grams[filled, None] + self.bias) / self.temperature)
            for i, best in zip(filled.tolist(), chance.argmax(axis=1).tolist()):
                label[i] = self.languages[best]
            score[filled] = chance.max(axis=1)
        return label, score


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def follow_the_regularised_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
                                  epochs: int = 4, rate: float = 1.0, lasso: float = 0.01,
                                  ridge: float = 0.01) -> np.ndarray:
    """Weights (classes, BUCKETS + 1) of a multinomial model; the last feature is the bias.

    ``rows`` are sparse (features, values). The proximal step sets a weight to
    zero until its summed gradient exceeds ``lasso``.
    """
    sums, squares = np.zeros((classes, BUCKETS + 1)), np.zeros((classes, BUCKETS + 1))

    def weights(at):
        z = sums[:, at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - lasso, 0)
        return -shrunk / ((1 + np.sqrt(squares[:, at])) / rate + ridge)

    random = np.random.default_rng(0)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            features, values = rows[i]
            now = weights(features)
            error = softmax((now @ values)[None])[0]
            error[labels[i]] -= 1
            gradient = error[:, None] * values
            before = squares[:, features]
            squares[:, features] = before + gradient ** 2
            sums[:, features] += gradient - (np.sqrt(squares[:, features]) - np.sqrt(before)) / rate * now
    return weights(slice(None))


def train_language_model(docs: DataFrame, max_documents: int = 3000, scale: float = 20.0) -> LanguageModel:
    """Learn from (key, text, lang); rows without text or language are ignored.

    Document frequencies count every given row. The weights are fitted on at
    most ``max_documents`` whole rows, those with the smallest hash of ``key``,
    and the temperature on every fifth of them, which the weights never see. Each
    language has an equal share of these rows, at least 20, so rare ones are learned too.
    """
    labelled = docs.where("text is not null and lang is not null")
    frequency, total = document_frequencies(labelled)
    inverse = np.log((total + 1) / (frequency + 1)) + 1

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            held = []
            for text in frame["text"]:
                total = sum(np.bincount(gram_buckets(run)[0], minlength=BUCKETS) for _, run in split_texts([text]))
                used = np.flatnonzero(total)
                held.append((used.tolist(), (total[used] / max(1, total.sum())).tolist()))
            yield pd.DataFrame({"lang": frame["lang"], "at": [h[0] for h in held], "tf": [h[1] for h in held]})

    share = max(20, max_documents // max(1, labelled.select("lang").distinct().count()))
    keys = labelled.select("key", "lang", F.xxhash64(F.lit("fit"), "key").alias("draw"))
    for group in (["lang", F.pmod("draw", F.lit(256))], ["lang"]):  # a common language is thinned out in parts first
        order = Window.partitionBy(*group).orderBy("draw", "key")
        keys = keys.withColumn("place", F.row_number().over(order)).where(F.col("place") <= share)
    chosen = labelled.join(F.broadcast(keys.select("key", "lang").distinct()), ["key", "lang"], "left_semi")
    sample = [r for r in chosen.select("text", "lang").mapInPandas(features, "lang string, at array<int>, tf array<double>")
              .collect() if r["at"]]
    sample.sort(key=lambda r: (r["at"], r["lang"]))  # the same model whatever order the rows come in
    languages = sorted({r["lang"] for r in sample})
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0), 1.0)
    rows = [(np.array([*r["at"], BUCKETS]), np.append(np.array(r["tf"]) * inverse[r["at"]] * scale, 1.0)) for r in sample]
    labels = np.array([languages.index(r["lang"]) for r in sample])
    held_out = np.arange(len(rows)) % 5 == 4
    fitted = [row for row, out in zip(rows, held_out) if not out]
    weights = follow_the_regularised_leader(fitted, labels[~held_out], len(languages))
    temperature = 1.0
    if held_out.any():
        scores = np.stack([weights[:, at] @ x for (at, x), out in zip(rows, held_out) if out])
        right = labels[held_out]
        # Smoothed by one imagined error, so that a faultless sample doesn't ask for certainty.
        target = np.full(scores.shape, 1 / (len(right) + 2) / len(languages))
        target[np.arange(len(right)), right] += 1 - target.sum(axis=1)
        options = np.geomspace(0.05, 20, 61)
        loss = [-(target * np.log(softmax(scores / t) + 1e-300)).sum() for t in options]
        temperature = float(options[int(np.argmin(loss))])
    return LanguageModel(languages, (weights[:, :-1] * inverse * scale).astype(np.float32), weights[:, -1], temperature)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to every row, from the whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    kept = docs.select(*[F.col(f"`{f.name}`") for f in fields])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            label, score = shared.value.predict(frame[text_col])
            yield frame.assign(lang_pred=label, score=score)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return kept.mapInPandas(run, f"{columns}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the training."""
    docs = corpus_table(spark, tables_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    model = train_language_model(docs.where("not held_out").select(F.col("doc_id").alias("key"), "text", "lang"))
    return (identify_languages(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))
