"""Merkle manifest: roots and proofs against a plain tree over all rows."""

import hashlib
import random
import zlib

import pytest

from fundlens.llm import manifest
from tests.llm.rows import documents


def joint(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and for each first one the hashes before and after it on every level."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 16 * 16: place // 16 * 16 + 16]
            steps[i].append(("".join(run[: place % 16]), "".join(run[place % 16 + 1:])))
        at = [place // 16 for place in at]
        nodes = [joint(*nodes[i: i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], steps


def plain_manifest(rows: list[tuple]) -> dict[int, tuple]:
    """doc_id -> (leaf, subroot, root, proof) of (doc_id, text, lang, source, n_chars)."""
    def leaf(doc_id, text, lang, source, n_chars):
        texts = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
        return joint(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])

    groups: dict[str | None, list] = {}
    for row in sorted(rows):
        groups.setdefault(row[3], []).append((row[0], leaf(*row)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([hash_ for _, hash_ in groups[s]]) for s in order}
    root, upper = plain_tree([trees[s][0] for s in order])
    return {doc_id: (hash_, trees[s][0], root, own + above)
            for s, above in zip(order, upper) for (doc_id, hash_), own in zip(groups[s], trees[s][1])}


def corpus() -> tuple[list, list]:
    """Made-up texts; one source has most of them, some have a single one, one has none named."""
    rng = random.Random(4)
    texts = [None, "", "Same", "Same", "Ünïcode Ω\n", "X" * 50_000, *(f"Text {rng.random()}" for _ in range(700))]
    sources = ["big" if rng.random() < 0.6 else rng.choice([None, "", "é", "z", *(f"s{i}" for i in range(30))]) for _ in texts]
    return texts, sources


@pytest.mark.parametrize("digits", [1, 3])
def test_roots_and_proofs(spark, digits):
    texts, sources = corpus()
    docs = documents(spark, texts, sources=sources, extra="root").drop("root")
    columns = [docs[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    leaves = docs.select("doc_id", "source", manifest.row_hash(*columns).alias("leaf"), docs.lang.alias("hash"))
    made = manifest.merkle_manifest(leaves, "source", "doc_id", digits=digits)
    rows = made.withColumn("folded", manifest.folded(made.leaf)).collect()
    expected = plain_manifest([tuple(r) for r in docs.collect()])
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in rows} == expected
    assert len(rows) == len(texts) and all(r.folded == r.root and r.hash == "en" for r in rows)


def test_only_changed_documents_fail(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    expected = plain_manifest([tuple(r) for r in docs.collect()])
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = manifest.document_manifest(spark, odd_dir).collect()
    assert len(rows) == len(expected)
    for r in rows:
        leaf, subroot, root, proof = expected[r.doc_id]
        assert (r.leaf, r.subroot, r.root) == (leaf, subroot, root)
        assert r.proof_sha256 == joint(*[before + after for before, after in proof])
        capitals = any("A" <= c <= "Z" for c in texts[r.doc_id] or "")
        assert r.verified == (r.folded_root == root) == (zlib.crc32(str(r.doc_id).encode()) % 5 != 0 or not capitals)


def test_nulls_repeated_rows_and_an_empty_table(spark):
    rows = [(None, None, "a"), (None, None, "a"), (1, None, "b"), (1, "s", "b")]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string")
    made = manifest.merkle_manifest(leaves, "source", "doc_id").collect()
    sub = joint("a", "a", "b")
    root = joint(sub, "b")
    assert sorted((r.leaf, r.subroot, r.root) for r in made) == sorted(
        [("a", sub, root), ("a", sub, root), ("b", sub, root), ("b", "b", root)])
    assert manifest.merkle_manifest(leaves.limit(0), "source", "doc_id").count() == 0
