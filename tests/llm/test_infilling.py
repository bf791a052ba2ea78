"""Fill-in-the-middle examples: cuts against plain slicing, and the way back to the text."""

import hashlib
import random

import numpy as np
import pytest

from fundlens.llm import infilling
from tests.llm.rows import documents, prose


def spans(offsets: np.ndarray) -> list[np.ndarray]:
    return [offsets[offsets >> 16 == i] & 65535 for i in range(int(offsets.max(initial=0) >> 16) + 1)]


@pytest.mark.parametrize("share", [0.0001, 0.02, 0.5, 0.9999, 1])
def test_every_offset_is_found(share):
    offsets = np.flatnonzero(np.random.default_rng(1).random(300_000) < share)
    kept = infilling.BoundarySet(spans(offsets))
    assert len(kept) == len(offsets)
    for rank in {0, len(offsets) - 1, *range(0, len(offsets), 997)} if len(offsets) else ():
        assert kept.select(rank) == offsets[rank]


def test_all_forms_of_containers_occur():
    even, few, all_ = np.arange(0, 65536, 2), 65536 + np.arange(0, 9000, 90), 131072 + np.arange(65536)
    kept = infilling.BoundarySet(spans(np.concatenate([even, few, all_])))
    assert [type(c).__name__ for c in kept.containers] == ["Bitmap", "Sparse", "Runs"]
    assert [kept.select(k) for k in (32767, 32768, len(kept) - 1)] == [65534, 65536, 196607]


def test_words_keep_the_space_behind_them():
    def parts(text):
        data, found = text.encode(), infilling.boundaries(text.encode(), "word")
        cuts = [found.select(k) for k in range(len(found))]
        return [data[a:b].decode() for a, b in zip(cuts, cuts[1:])]

    assert parts(" one  twö\nthree ") == [" one  ", "twö\n", "three "]
    long = "é" * 32_767 + " x yz " + " " * 70_000 + "end"
    assert parts(long) == ["é" * 32_767 + " ", "x ", "yz " + " " * 70_000, "end"]
    assert parts("  ") == ["  "] and parts("one") == ["one"] and parts("") == []


def test_examples_follow_the_draws_and_lead_back_to_the_text(spark):
    rng = random.Random(3)
    texts = [None, "", "a", "holds <M> itself", "é" * 70_000, "plain " * 20_000, "日本 text 😀 <P", "same", "same",
             *(prose(rng, rng.randrange(1, 60)) + rng.choice(["", "é", "<", "S>"]) for _ in range(200))]
    made = infilling.fill_in_middle(documents(spark, texts, extra="output"))
    rows = made.withColumn("back", infilling.restored(made.output, made.form)).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        draw = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(draw[i: i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        assert (r.units, r.back) == (len(text), text)
        if not text or h[2] % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
            assert (r.form, r.prefix_units, r.middle_units, r.output) == ("plain", None, None, text)
            continue
        parts = {"P": text[:a], "M": text[a:b], "S": text[b:]}
        order = "SPM" if h[3] % 100 < 20 else "PSM"
        assert (r.form, r.prefix_units, r.middle_units) == (order.lower(), a, b - a)
        assert r.output == "".join(f"<{m}>{parts[m]}" for m in order)


def test_stored_documents_come_back_whole(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = infilling.document_infills(spark, odd_dir).collect()
    assert {r.doc_id: r.restored_sha256 for r in rows} == {
        i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}


def test_null_ids_and_an_empty_table(spark):
    docs = documents(spark, ["some text"]).selectExpr("cast(null as long) as doc_id", "text")
    assert infilling.fill_in_middle(docs.union(docs)).count() == 2
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
