"""Document counts against plain loops, and monotonic trees."""

import random

import numpy as np

from fundlens.llm.quality import COUNTS, boost_trees, judge_quality, text_statistics
from tests.llm.rows import documents, prose


def plain(text: str | None) -> tuple[int, ...]:
    words = (text or "").encode().split()
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    hit = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or "") if words else 0,
            len(lines) - len(set(lines)), len(hit))


def odd_texts() -> list[str | None]:
    rng = random.Random(1)
    part = prose(rng, 12)
    return [None, "", " \n\n ", "é ü#", part + " x " + part, "a b " * 9, f"{part}\n{part}\n \n{part}", "x y z",
            *(prose(rng, n, 3) for n in (7, 8, 9, 40, 90)), prose(rng, 300)]


def test_counts(spark):
    texts = odd_texts()
    for text in texts:
        assert text_statistics((text or "").encode())[: len(COUNTS)] == plain(text)
    trees = boost_trees(np.zeros((0, 10)), np.zeros(0), [0] * 10)
    rows = {r.doc_id: r for r in judge_quality(documents(spark, texts, extra="quality"), trees).collect()}
    for i, text in enumerate(texts):
        expected = plain(text)
        assert tuple(rows[i][c] for c in COUNTS) == expected
        assert rows[i].base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(0)
    rows = rng.random((800, 3))
    good = ((rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + rng.normal(0, 0.1, 800)) < 0.6).astype(float)
    trees = boost_trees(rows[:600], good[:600], [-1, 0, 0])
    assert np.mean((trees.chance(rows[600:]) > 0.5) == good[600:]) > 0.85
    line = np.repeat(rows[:20], 50, axis=0)
    line[:, 0] = np.tile(np.linspace(0, 1, 50), 20)
    assert (np.diff(trees.chance(line).reshape(20, 50), axis=1) <= 1e-12).all()
