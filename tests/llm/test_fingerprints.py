"""SimHash fingerprints and their components against plain loops."""

import random

import pytest
import xxhash

from fundlens.llm import common, fingerprints
from tests.llm.rows import documents, prose, reachable


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 40, 300, 900)]
    near = [base[3] + f" tail{i}" for i in range(40)] + [base[2].replace(" w1", " w2", 1)]
    return [None, "", " \t\n", "One", "one TWO", "É one two", *base, *base, *near, "a " * 3000]


@pytest.mark.parametrize(("most", "blocks"), [(500, 3), (3, 3), (500, 6)])
def test_groups_match_a_full_comparison(spark, monkeypatch, most, blocks):
    monkeypatch.setattr(fingerprints, "CELL_MEMBERS", most)
    monkeypatch.setattr(fingerprints, "AGREEING_BLOCKS", (blocks, blocks))
    texts = odd_texts()
    found = {r.doc_id: r for r in fingerprints.near_duplicates(documents(spark, texts, extra="fingerprint")).collect()}
    plain = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in found.items()} == plain
    expected = reachable(list(plain), lambda a, b: (plain[a] ^ plain[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in found.items()} == expected


def test_cells_get_finer_with_the_table():
    blocks = [fingerprints.agreeing_blocks(10 ** n, 3) for n in range(13)]
    assert blocks == sorted(blocks) and blocks[0] == 3 and blocks[-1] > 6


def test_empty_table(spark):
    assert fingerprints.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    edges = {frozenset(p) for p in links if p[0] != p[1]}
    nodes = sorted({n for e in edges for n in e})
    found = common.components(spark.createDataFrame(links, "p long, q long"), "p", "q").collect()
    expected = reachable(nodes, lambda a, b: frozenset((a, b)) in edges)
    assert {r.node: r.component for r in found} == {n: c for n, c in expected.items() if n != c}


def test_shingles_of_few_texts_are_held_at_once(spark, monkeypatch):
    plain = fingerprints.majority_bits

    def bounded(hashes, counts):
        assert len(counts) <= 100
        return plain(hashes, counts)

    monkeypatch.setattr(fingerprints, "majority_bits", bounded)
    docs = documents(spark, [f"one two three {i}" for i in range(350)]).coalesce(1)
    assert fingerprints.fingerprint_documents(docs).distinct().count() == 350
