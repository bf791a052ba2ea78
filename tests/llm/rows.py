"""Small corpora, made up for the tests, with odd rows and clashing column names."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], langs: list[str | None] | None = None,
              sources: list[str | None] | None = None, extra: str = "") -> DataFrame:
    """Documents numbered from 0; ``extra`` names one more, clashing column."""
    rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}", len(t or ""))
            for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, DOCUMENT)
    return frame.selectExpr("*", f"'x' as {extra}") if extra else frame


def reachable(nodes: list[int], linked) -> dict[int, int]:
    """Smallest node reachable from each node, by plain search over ``linked(a, b)``."""
    result: dict[int, int] = {}
    for start in sorted(nodes):
        if start in result:
            continue
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in result:
                result[node] = start
                todo += [other for other in nodes if other not in result and linked(node, other)]
    return result
