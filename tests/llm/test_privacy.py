"""Personal data: patterns against plain ones, the tagger on items and texts it never saw.

All addresses and numbers in these tests are made up.
"""

import random
import re

import numpy as np
import pytest

from fundlens.llm import privacy
from fundlens.llm.tagger import Tagger
from tests.llm.rows import documents

PLAIN = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
WORDS = "the of and meeting street order paid on Monday was sent with thanks river garden".split()


def plainly(text: str) -> list[tuple[int, int, int]]:
    def good(kind: int, item: str) -> bool:
        digits = [int(c) for c in item if "0" <= c <= "9"]
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return (kind == 0 or kind == 1 and all(int(p) < 256 for p in item.split("."))
                or kind == 2 and 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0 or kind == 3 and 10 <= len(digits) <= 15)

    return sorted(((m.start(), m.end(), kind) for kind, pattern in enumerate(PLAIN)
                   for m in re.finditer(pattern, text) if good(kind, m.group())), key=lambda s: (s[0], s[2]))


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(WORDS, k=words)).capitalize() + "."


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(5)
    texts = [sentence(rng, rng.randrange(5, 60)) for _ in range(300)]
    return privacy.train_privacy_tagger(documents(spark, texts))


def test_patterns_match_like_plain_ones():
    rng = random.Random(7)
    for alphabet in ("a1@.-", "12.", "1234567890 -", "+1 ().-9", "ab1@+. é-"):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randrange(40)))
            assert privacy.patterned(text) == plainly(text), text
    for text in ("4111 1111 1111 1111", "0" * 20 + ".1.1.1", "a@b.c._x@d.e", "1" * 300_000, "x" * 300_000 + "@", "+1" * 90_000):
        found = privacy.patterned(text)
        assert len(text) > 100 or found == plainly(text)


def test_tagger_finds_what_patterns_miss(tagger):
    rng, texts, truth = random.Random(8), [], []
    for item, kind in [("jane.doe (at) mailhost (dot) org", 0), ("(020) 794-6095", 3), ("8 (912) 345-67-89", 3),
                       ("4111 1111 1111 1112", 2), ("1999-2004", None), ("12:45", None), ("2021-03-04", None)] * 30:
        before = sentence(rng, rng.randrange(1, 400)) + " "
        texts.append(before + item + " " + sentence(rng, 12))
        truth.append((len(before), len(before) + len(item), kind))
    found = [spans for _, spans in privacy.personal_spans(texts, tagger)]
    wanted = [i for i, t in enumerate(truth) if t[2] is not None]
    assert sum(truth[i] in found[i] for i in wanted) > 0.85 * len(wanted)
    assert sum(bool(found[i]) for i in range(len(texts)) if i not in wanted) < 0.05 * len(texts)
    clean = [sentence(rng, 300) for _ in range(50)]
    assert not any(spans for _, spans in privacy.personal_spans(clean, tagger))


def test_spans_do_not_depend_on_where_windows_lie(tagger):
    item = "+49 30 1234 5678"
    for shift in range(privacy.WINDOW - 2 * privacy.MARGIN - 20, privacy.WINDOW + 20, 7):
        text = ("the river " * 300)[:shift] + " " + item + " and the garden" * 60
        found = privacy.tagged([text], tagger)[0]
        assert len(found) == 1 and text[found[0][0]: found[0][1]].strip() == item


def test_skipped_windows_hold_nothing(tagger):
    codes, _ = privacy.lessons([], 400, seed=3)
    scores = tagger.scores(np.ascontiguousarray(codes.T))
    skipped = ~tagger._may_leave_zero(scores)
    assert skipped.any() and not tagger._viterbi(scores)[:, skipped].any()


def test_gradients_are_slopes():
    tagger, random_ = Tagger.fresh(3, 4), np.random.default_rng(0)
    for name, part in vars(tagger).items():
        setattr(tagger, name, part.astype(float))
    codes, truth = random_.integers(0, 4, (7, 3)).astype(np.uint8), random_.integers(0, 3, (7, 3))
    _, slopes = tagger.gradients(codes, truth)
    for part, slope in zip(tagger.parts(), slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        middle, sides = part[at], []
        for step in (1e-3, -1e-3):
            part[at] = middle + step
            sides.append(tagger.gradients(codes, truth)[0])
        part[at] = middle
        assert abs((sides[0] - sides[1]) / 2e-3 - slope[at]) < 2e-3


def test_odd_rows(spark, tagger):
    texts = [None, "", "mail me: a@b.example", "mail me: a@b.example", "x" * 100_000, "\x00😀 +1 (017) 555-7713"]
    docs = documents(spark, texts, extra="spans").selectExpr("nullif(doc_id, 5) as doc_id", "text", "spans")
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in privacy.find_personal_data(docs, tagger).collect()}
    assert rows == {0: [], 1: [], 2: [("email", 9, 20)], 3: [("email", 9, 20)], 4: [], None: [("phone", 3, 20)]}
    assert privacy.find_personal_data(docs.limit(0), tagger).count() == 0


def test_stored_documents(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = privacy.document_personal_data(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plainly(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[2] == k for s in base) for k in range(4)]
        assert {f"{privacy.KINDS[k]}:{start}:{end}" for start, end, k in base} <= set(r.spans.split(","))
