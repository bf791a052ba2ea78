"""Repeated byte strings against a table of all windows."""

import hashlib
import random

import numpy as np
import pandas as pd

from fundlens.llm import repeats
from tests.llm.rows import documents, prose


def plain(texts: list[str | None], depth: int = 50) -> dict[int, tuple]:
    first: dict[bytes, int] = {}
    result = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - depth + 1):
            if first.setdefault(data[at: at + depth], i) < i:
                gone[at: at + depth] = b"\1" * depth
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        result[i] = (len(data), sum(gone), spans, hashlib.sha256(left).hexdigest())
    return result


def test_removals_match_a_full_table(spark, monkeypatch):
    monkeypatch.setattr(repeats, "STEP_BYTES", 3000)
    rng = random.Random(8)
    passages = [prose(rng, n) for n in (12, 15, 60)] + ["é" * 40, "-" * 70, "ab" * 60, "x" * 49, "y" * 50]
    texts: list[str | None] = [None, "", "x" * 49, "x" * 49, "y" * 50, "y" * 50, "z" * 9000, "z" * 60]
    for _ in range(150):
        pieces = [prose(rng, rng.randrange(1, 40)) for _ in range(4)]
        for _ in range(rng.randrange(3)):
            pieces.insert(rng.randrange(5), rng.choice(passages))
        texts.append(rng.choice([" ", "\n", ""]).join(pieces))
    texts += rng.sample(texts[8:], 10) + [texts[20][5:], texts[21] + "!", " ".join(texts[30:60])]
    rng.shuffle(texts)
    rows = repeats.remove_repeats(documents(spark, texts, extra="original")).collect()
    assert {r.doc_id: tuple(r)[2:] for r in rows} == plain(texts)


def test_empty_table(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def test_a_passage_of_very_many_texts_is_held_once():
    line = b"a passage of sixty bytes that every one of these texts holds."
    frames = [pd.DataFrame({"gram": 7, "id": np.arange(at, at + 100), "start": 0, "lead": 5, "context": [line] * 100})
              for at in range(0, 5000, 100)]
    steps = list(repeats.later_windows(iter(frames), 50))
    assert max(kept for _, kept in steps) == 1
    spans = pd.concat([s for s, _ in steps])
    assert spans["id"].tolist() == list(range(1, 5000))
    assert set(zip(spans["start"], spans["end"])) == {(0, len(line))}
