"""Apportionment against a heap of quotients, and the properties of a mix."""

import heapq
import random
from collections import defaultdict

from fundlens.llm.mixing import apportion, mix_sources
from tests.llm.rows import documents, prose


def by_heap(votes: dict[int, float], seats: int) -> dict[int, int]:
    won = dict.fromkeys(votes, 0)
    heap = [(-v, p) for p, v in votes.items() if v > 0]
    heapq.heapify(heap)
    for _ in range(seats if heap else 0):
        _, p = heapq.heappop(heap)
        won[p] += 1
        heapq.heappush(heap, (-votes[p] / (2 * won[p] + 1), p))
    return won


def test_seats_go_to_the_highest_quotients(spark):
    rng, rows, expected = random.Random(3), [], {}
    for group in range(40):
        votes = {p: float(rng.choice([0, 1, 5, rng.randrange(1, 9000)])) for p in range(rng.randrange(1, 30))}
        seats = rng.choice([0, 1, 7, 100, 5000])
        rows += [(group, p, v, seats) for p, v in votes.items()]
        expected |= {(group, p): q for p, q in by_heap(votes, seats).items()}
    found = apportion(spark.createDataFrame(rows, "g int, p int, v double, s long"), "p", "v", "s", "g").collect()
    assert {(r.g, r.p): r.quota for r in found} == expected


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, stopped = 1.5 * sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in stopped]
        level = (total - sum(2 * sizes[s] for s in stopped)) / (sum(weight[s] for s in free) or 1)
        above = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not above:
            return {s: 2.0 * sizes[s] if s in stopped else level * weight[s] for s in order}
        stopped |= above


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", *(prose(rng, rng.choice([1, 30, 200, 900])) for _ in range(400))]
    sources = [rng.choice(["a", "a", "a", "a", "B", "é", "z", "zz", None]) for _ in texts]
    frame = documents(spark, texts, sources=sources, extra="size")
    rows = mix_sources(frame, shard_words=4000).collect()
    assert len(rows) == len(texts)
    size, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 2 * r["size"]
        size[sources[r.doc_id]] += r["size"]
        taken[sources[r.doc_id]] += r.taken
    plain = plain_targets(size)
    for r in rows:
        assert r.source_size == size[sources[r.doc_id]]
        assert abs(r.target - plain[sources[r.doc_id]]) < 1e-6 * sum(size.values())
    for s, target in plain.items():
        assert abs(taken[s] - target) <= 16 + 0.01 * target
    assert sorted(rows) == sorted(mix_sources(frame.repartition(5), shard_words=4000).collect())


def test_empty_and_blank_tables(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert [r.taken for r in mix_sources(documents(spark, [None, ""])).collect()] == [0, 0]
