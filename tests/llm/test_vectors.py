"""Embedding links against all pairs."""

import numpy as np
import pytest

from fundlens.llm import vectors
from tests.llm.rows import reachable


@pytest.mark.parametrize("most", [400, 20])
def test_links_match_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(vectors, "BUCKET_MEMBERS", most)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 32))
    near = base[:60].repeat(3, axis=0) + rng.normal(size=(180, 32)) * 0.15
    rows = [*base.tolist(), *near.tolist(), *(base[:1] + rng.normal(size=(80, 32)) * 0.1).tolist(), *base[:5].tolist(),
            *[base[0].tolist()] * 30, None, [], [0.0] * 32, [float("nan")] * 32, [None, *[1.0] * 31],
            [float("inf"), *[1.0] * 31], base[0].tolist()[:5], base[0].tolist()[:5], base[1].tolist()[:5]]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in vectors.link_vectors(frame.selectExpr("*", "1 as first")).collect()}
    links = {i: set() for i in range(len(rows))}
    usable = [i for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    for i in usable:
        for j in usable:
            a, b = np.float32(rows[i]).astype(float), np.float32(rows[j]).astype(float)
            if i != j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95:
                links[i].add(j)
    assert set(found) == set(links)
    assert all(found[i].n_links <= len(own) for i, own in links.items())
    assert sum(r.n_links for r in found.values()) >= 0.98 * sum(map(len, links.values()))
    expected = reachable(list(links), lambda a, b: b in links[a])
    assert np.mean([found[i].component_id == c and found[i].kept == (i == c) for i, c in expected.items()]) > 0.98


def test_tables_without_usable_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    assert vectors.link_vectors(spark.createDataFrame([], kind)).count() == 0
    assert vectors.link_vectors(spark.createDataFrame([(7, None)], kind)).first()[:] == (7, 0, 7, True)


def test_pairs_at_the_threshold_are_found_in_large_tables_off_centre(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12_000, 32)) + 1.0 * (np.arange(32) < 16)
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=(2_000, 32))
    aside -= (aside * base[:2_000]).sum(axis=1, keepdims=True) * base[:2_000]
    near = 0.951 * base[:2_000] + (1 - 0.951**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = np.vstack([base, near])
    frame = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<float>")
    links = (rows @ rows.T >= 0.95).sum() - len(rows)
    found = vectors.link_vectors(frame).agg({"n_links": "sum"}).first()[0]
    assert 0.985 * links <= found <= links


@pytest.mark.parametrize("count", [10**4, 10**6, 10**7])
def test_recall_holds_at_every_table_size(count):
    rng = np.random.default_rng(6)
    sample = rng.normal(size=(4_000, 48)) + 0.5
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    centre, projection, tables = vectors.learn_tables(sample[:3_000], count, 0.95, 0.995)
    own, aside = sample[3_000:], rng.normal(size=(1_000, 48))
    aside -= (aside * own).sum(axis=1, keepdims=True) * own
    near = 0.95 * own + (1 - 0.95**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    a, b = (vectors.table_keys(np.packbits((v - centre) @ projection >= 0, axis=1), tables) for v in (own, near))
    assert (a == b).any(axis=1).mean() >= 0.985
