"""Shards of near equal size."""

import random
from collections import defaultdict

from tidemark.llm.sharding import assign_shards, best_fit_decreasing, fit_into


def plain(sizes, capacity):
    room, shard_of = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(r, s) for s, r in enumerate(room) if r >= sizes[i]]
        if not fits:
            room.append(max(capacity, sizes[i]))
            fits = [(room[-1], len(room) - 1)]
        shard_of[i] = min(fits)[1]
        room[shard_of[i]] -= sizes[i]
    return [shard_of[i] for i in range(len(sizes))]


def test_best_fit_decreasing():
    pick = random.Random(3)
    for n in (0, 1, 50, 600):
        sizes = [pick.choice([pick.randint(1, 20), pick.randint(1, 120)]) for _ in range(n)]
        assert best_fit_decreasing(sizes, 100) == plain(sizes, 100)
    assert max(fit_into([5] * 12, 4)) == 3 and fit_into([], 3) == []


def test_layout(spark, odd_docs, empty_docs):
    pick = random.Random(4)
    rows = [(i, "w" * pick.randint(0, 400)) for i in range(3000)] + [(5000 + i, "copied " * 20) for i in range(900)]
    many = spark.createDataFrame(rows, "doc_id long, text string")
    for docs, shards in ((odd_docs, 4), (many, 6), (many, 1)):
        texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
        slots, sizes, homes = defaultdict(list), defaultdict(int), defaultdict(set)
        for r in assign_shards(docs, shards).collect():
            slots[r.shard].append(r.slot)
            sizes[r.shard] += r.size
            homes[texts[r.doc_id]].add(r.shard)
        assert sum(map(len, slots.values())) == docs.count() and set(slots) <= set(range(shards))
        assert all(sorted(own) == list(range(len(own))) for own in slots.values())
        if docs is many:
            assert max(sizes.values()) <= 1.02 * min(sizes.values())
            assert all(len(own) == 1 for text, own in homes.items() if text[:1] != "c")
    assert assign_shards(empty_docs, 3).count() == 0
