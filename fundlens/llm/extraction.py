"""Main text of web pages by a linear-chain conditional random field.

A page is a chain of leaf blocks, each part of the main text or not. Features
are a block's ancestors, length, links and signs; the best labelling of the
whole chain is found by Viterbi decoding.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.blocks import block_features, labelled_page, page_blocks
from fundlens.llm.common import bounded_sample, corpus_table


@dataclass
class BlockField:
    """Weights for "main text" of each feature, and scores of label pairs [before][after]."""

    weights: dict[str, float]
    steps: list[list[float]]

    def decode(self, rows: list[list[str]]) -> list[bool]:
        """The best labelling of a chain of blocks, by Viterbi."""
        get, ((a, b), (c, d)) = self.weights.get, self.steps
        no = yes = 0.0
        back = []
        for row in rows:
            score = sum(get(name, 0.0) for name in row)
            from_yes_to_no, from_yes_to_yes = yes + c > no + a, yes + d > no + b
            back.append((from_yes_to_no, from_yes_to_yes))
            no, yes = max(no + a, yes + c), max(no + b, yes + d) + score
        labels, now = [], yes > no
        for pointers in reversed(back):
            labels.append(now)
            now = pointers[now]
        return labels[::-1]


def train_field(pages: list[tuple[list[list[str]], list[bool]]], rounds: int = 120, rate: float = 0.3,
                ridge: float = 1e-4) -> BlockField:
    """Maximise the likelihood of labelled chains; expectations come from forward and backward sums.

    All chains run side by side, one block at a time, padded to the longest.
    """
    pages = [p for p in pages if p[0]]
    names = sorted({name for rows, _ in pages for row in rows for name in row})
    number = {name: i for i, name in enumerate(names)}
    longest, n = max(len(rows) for rows, _ in pages), len(pages)
    place = [(i * longest + t, number[name]) for i, (rows, _) in enumerate(pages) for t, row in enumerate(rows)
             for name in row]
    cell, feature = np.array(place).T
    real, truth = np.zeros((n, longest), bool), np.zeros((n, longest), int)
    for i, (rows, labels) in enumerate(pages):
        real[i, : len(rows)], truth[i, : len(rows)] = True, labels
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    moments = [np.zeros(len(names) + 4), np.zeros(len(names) + 4)]
    pairs = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:, :-1][pairs], truth[:, 1:][pairs]), 1)
    for turn in range(1, rounds + 1):
        score = np.zeros((n, longest, 2))
        score[..., 1] = np.bincount(cell, weights[feature], n * longest).reshape(n, longest)
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(steps + (score[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.where(real, np.exp(ahead[..., 1] + behind[..., 1] - total[:, None]), 0)
        both = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None] - total[:, None, None, None])
        slope = np.bincount(feature, (truth - chance).ravel()[cell], len(names)) / n - ridge * weights
        change = np.append(slope, (seen - both[pairs].sum(axis=0)).ravel() / n)
        moments = [0.9 * moments[0] + 0.1 * change, 0.99 * moments[1] + 0.01 * change ** 2]
        move = rate * moments[0] / (1 - 0.9 ** turn) / (np.sqrt(moments[1] / (1 - 0.99 ** turn)) + 1e-8)
        weights, steps = weights + move[:-4] / np.sqrt(turn), steps + move[-4:].reshape(2, 2) / np.sqrt(turn)
    return BlockField(dict(zip(names, weights.tolist())), steps.tolist())


def training_chains(sentences: list[str], pages: int = 800) -> list[tuple[list[list[str]], list[bool]]]:
    """Features and labels of pages in common layouts, filled with the given sentences."""
    rng, chains = random.Random(0), []
    for _ in range(pages):
        blocks = page_blocks(labelled_page(sentences, rng))
        chains.append((block_features(blocks), [b.main for b in blocks]))
    return chains


def main_text(html: str | None, field: BlockField) -> str:
    blocks = page_blocks(html) if isinstance(html, str) else []
    return "\n".join(b.text for b, main in zip(blocks, field.decode(block_features(blocks))) if main)


def extract_main_text(pages: DataFrame, max_sample: int = 300, id_col: str = "page_id",
                      html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) of every page, from its whole HTML.

    The field is trained on labelled pages that combine common layouts with
    sentences from at most ``max_sample`` given pages, those with the smallest
    hash of their id. Blocks are joined by line ends, white space inside a block
    becomes one space. Null, empty and text-free pages give an empty text.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [b.text[at: at + 150] for html in frame["html"] for b in page_blocks(html)[:20]
                     for at in range(0, min(len(b.text), 600), 150)]
            yield pd.DataFrame({"text": pd.Series(found, dtype=object)})

    source = pages.select(F.col(id_col).alias("id"), F.col("url"), F.col(html_col).alias("html"))
    chosen = bounded_sample(source.where("html is not null"), "id", max_sample)
    sentences = sorted(r["text"] for r in chosen.select("html").mapInPandas(cut, "text string").collect())
    field = pages.sparkSession.sparkContext.broadcast(train_field(training_chains(sentences or ["Some text."])))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = [main_text(html, field.value) for html in frame["html"]]
            yield pd.DataFrame({"id": frame["id"], "url": frame["url"].astype(object), "text": pd.Series(text, dtype=object),
                                "n_chars": [len(t) for t in text]})

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(run, f"id {kind}, url string, text string, n_chars long").withColumnRenamed("id", id_col)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(corpus_table(spark, tables_dir, "pages"))
