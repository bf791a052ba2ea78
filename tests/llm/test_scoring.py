"""Text scores: the base against plain counting, the model against the base and against itself."""

import glob
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from fundlens.llm import scoring
from fundlens.session import shared_dir
from tests.llm.rows import documents


def corpus(n: int) -> list[str | None]:
    """Made-up sentences in which each word suggests the next."""
    rng = random.Random(9)
    texts: list[str | None] = [None, "", " \n", "Éa Éa", "unseen" * 3000, "x " * 20_000]
    for _ in range(n):
        at, words = rng.randrange(60), []
        for _ in range(rng.choice([1, 5, 80, 300])):
            at = (at * 7 + rng.choice([1, 1, 1, 5])) % 60
            words.append(f"{'abcdefghij'[at % 10]}{'aeiou'[at % 5]}{'KLMNPR'[at // 10]}o")
        texts.append(" ".join(words))
    return texts


def test_scores(spark):
    texts = corpus(300)
    docs = documents(spark, texts, extra="score").selectExpr("*", "doc_id % 5 = 1 as held_out")
    rows = {r.doc_id: r for r in scoring.score_texts(docs).collect()}
    tokens = {i: [*"".join(c.lower() if c < "\x80" else c for c in t or "").encode().split(), b""]
              for i, t in enumerate(texts)}
    count = Counter(w for i, words in tokens.items() if i % 5 != 1 for w in words)
    total, floor = sum(count.values()), 0.5 * (len(count) + 1)
    assert set(rows) == set(tokens)
    for i, words in tokens.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == \
            (i % 5 == 1, len(words), sum(count[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.5) / (total + floor)) for w in words), rel_tol=1e-9)
        assert r.score < 0
    held = [r for i, r in rows.items() if r.held_out and i > 5]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_each_token_is_scored_once_from_what_stands_before_it():
    rng = np.random.default_rng(2)
    counts = rng.integers(0, 50, 301).astype(float)
    classes = scoring.group_ids(counts)
    shares = scoring.log_shares(classes, counts, rng.integers(0, 9, (scoring.CLASSES, 301)))
    model = scoring.train_attention(rng.integers(0, 301, (400, 48)), classes, shares, steps=20)
    ids, sizes = rng.integers(0, 300, 90), np.array([1, 16, 17, 56])
    opens = np.cumsum(sizes) - sizes

    def score(ids, sizes, opens):
        return sum(model.score(ids, np.array(sizes), np.array(opens), np.full(scoring.CLASSES, 0.5))[:2])

    whole = score(ids, sizes, opens)
    alone = [score(part, [len(part)], [0]) for part in np.split(ids, opens[1:])]
    assert np.allclose(whole, np.concatenate(alone), rtol=1e-4)
    # All continuations of a text together have probability one, and don't change what stands before.
    start = ids[:20]
    longer = np.stack([score(np.append(start, i), [21], [0, 7]) for i in range(301)])
    assert np.allclose(longer[:, :20], score(start, [20], [0, 7]), rtol=1e-4)
    assert math.isclose(np.exp(longer[:, 20]).sum(), 1, rel_tol=1e-3)


def test_slopes_are_those_of_the_loss():
    rng = np.random.default_rng(3)
    lines = rng.integers(0, scoring.CLASSES, (70, scoring.CONTEXT + scoring.STRIDE))
    real = rng.random((70, scoring.STRIDE)) < 0.7
    model = scoring.new_model(rng.integers(0, 9, (scoring.CLASSES, scoring.CLASSES)), np.arange(scoring.CLASSES), None)
    model.distance[np.arange(scoring.CONTEXT) > np.arange(scoring.STRIDE, scoring.CONTEXT)[:, None]] = -1e4
    for name in ("distance", "output"):
        getattr(model, name)[...] += rng.normal(0, 0.3, getattr(model, name).shape)
    for name in (*scoring.WEIGHTS, "follow"):
        setattr(model, name, getattr(model, name).astype(float))

    def loss() -> float:
        held, last = lines[:, scoring.STRIDE - 1: -1], lines[:, scoring.CONTEXT - 1: -1]
        weight = np.exp(np.einsum("nik,njk->nij", model.query[last], model.key[held]) + model.distance)
        mixed = weight / weight.sum(axis=2, keepdims=True) @ model.value[held]
        powers = model.follow[last] + mixed @ model.output
        chosen = np.take_along_axis(powers, lines[:, -scoring.STRIDE:, None], axis=2)[..., 0]
        return (np.log(np.exp(powers).sum(axis=2)) - chosen)[real].mean()

    for name, slope in scoring.slopes(model, lines, real).items():
        weights, way = getattr(model, name), slope / np.linalg.norm(slope)
        weights += 1e-4 * way
        above = loss()
        weights -= 2e-4 * way
        assert math.isclose((above - loss()) / 2e-4, np.linalg.norm(slope), rel_tol=1e-3), name
        weights += 1e-4 * way


def test_words_encoded_together_have_the_ids_they_have_alone(monkeypatch):
    with open(scoring.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoder = scoring.rank_word_encoder(file.read())
    # Made-up words: white space beyond ASCII, broken UTF-8, signs and the end of a text.
    words = [w if isinstance(w, bytes) else w.encode() for w in
             ["the", "\u00a0", "\u2003", "\u3000x", "it's", "'s", b"", b"", "a\u00a0", "\u00a0b", b"\xff\xed\xa0", "日本語", "12,5", "x" * 500, b""]]
    alone = [encoder([w])[0].tolist() for w in words]
    for size in (1000, 2):
        monkeypatch.setattr(scoring, "JOINED_WORDS", size)
        ids, lengths = encoder(words)
        assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == alone
    assert [part.tolist() for part in encoder([])] == [[], []]


def test_empty_table(spark):
    assert scoring.score_texts(documents(spark, []).selectExpr("*", "false as held_out")).count() == 0


def test_every_training_text_shapes_the_weights(spark, monkeypatch):
    # One block a text, each with its own words, so that a text that is left out would show.
    monkeypatch.setattr(scoring, "BLOCK_CHARS", 1)
    seen = spark.sparkContext.accumulator(0)
    plain = scoring.train_attention

    def counted(lines, *rest, **named):
        seen.add(int((lines >= 0)[:, -scoring.STRIDE:].sum()))
        return plain(lines, *rest, **named | {"steps": 1})

    monkeypatch.setattr(scoring, "train_attention", counted)
    texts = [f"w{i} " * (i % 40) for i in range(2500)]
    docs = documents(spark, texts).selectExpr("*", "doc_id % 5 = 1 as held_out")
    rows = scoring.score_texts(docs.coalesce(2), ranks=None).collect()
    encoder = scoring.rank_word_encoder(open(scoring.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb").read())
    tokens = sum(len(encoder([*t.encode().split(), b""])[0]) for i, t in enumerate(texts) if i % 5 != 1)
    assert len(rows) == len(texts) and seen.value == tokens


def test_stored_blocks_are_read_one_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BLOCK_CHARS", 10)
    folder = f"{shared_dir(spark)}/word-blocks-*".removeprefix("file:")
    before = set(glob.glob(folder))
    docs = documents(spark, ["some words in a text"] * 12).selectExpr("*", "false as held_out").coalesce(1)
    assert scoring.score_texts(docs).count() == 12
    files = [f for new in set(glob.glob(folder)) - before for f in glob.glob(f"{new}/*.parquet")]
    stored = [pq.ParquetFile(f).metadata for f in files]
    assert sum(m.num_rows for m in stored) > 1 and all(m.num_row_groups == m.num_rows for m in stored)


def test_words_are_cut_at_ascii_white_space_only():
    # Made-up texts: broken UTF-8, white space beyond ASCII, control signs that are no white space.
    texts = [b"", b" \n", b"\t A  b\x0b\x0c\r\n", b"x\x1cy \x85 \xc2\xa0q Z", "É A".encode(), b"\xff\xed\xa0 A", b"a\0b c", b"b A"]
    words, line, sizes = scoring.number_words(texts)
    assert len(set(words)) == len(words)
    assert [[words[i] for i in part] for part in np.split(line, np.cumsum(sizes)[:-1])] == [[*t.lower().split(), b""] for t in texts]


def test_blocks_of_a_task_have_like_sizes(spark, monkeypatch):
    # A small last block would be trained on again and again until it had the least number of steps.
    monkeypatch.setattr(scoring, "BLOCK_CHARS", 1000)
    with open(scoring.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    docs = documents(spark, ["word " * 10] * 41).selectExpr("doc_id as id", "text", "false as held_out").coalesce(1)
    blocks = scoring.word_blocks(docs, lambda: scoring.rank_word_encoder(ranks), "<u2").collect()
    assert sorted(len(b.ids) for b in blocks) == [13, 14, 14]


def test_word_totals_over_all_blocks_and_slices(spark, monkeypatch):
    monkeypatch.setattr(scoring, "SLICE_WORDS", 7)
    rng = random.Random(4)
    blocks = [(i, words := rng.sample([b"w%d" % n for n in range(40)], 15) + [b""], [rng.randrange(3) for _ in words]) for i in range(9)]
    total = Counter()
    for _, words, counts in blocks:
        total.update(dict(zip(words, counts)))
    rows = scoring.word_totals(spark.createDataFrame(
        [(i, bytearray(b"\n".join(words)), bytearray(np.array(counts, "<i4").tobytes())) for i, words, counts in blocks],
        "block long, words binary, counts binary")).collect()
    found = {(r.block, int(place)): int(n) for r in rows if r.block is not None
             for place, n in zip(np.frombuffer(r.places, "<i4"), np.frombuffer(r.totals, "<i8"))}
    assert found == {(i, place): total[word] for i, words, _ in blocks for place, word in enumerate(words)}
    known = [pair for r in rows if r.block is None and r.totals
             for pair in zip(bytes(r.words).split(b"\n"), np.frombuffer(r.totals, "<i8").tolist())]
    assert sum(r.block is None for r in rows) > 1 and sorted(known) == sorted((w, n) for w, n in total.items() if n)
