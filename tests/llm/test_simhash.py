"""SimHash against comparing all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_links


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(nodes, linked):
    label = {n: n for n in nodes}
    root = lambda n: n if label[n] == n else root(label[n])
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {n: root(n) for n in nodes}


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprints(odd_docs):
    for row in odd_docs.where("length(text) < 5000").collect():
        assert fingerprint((row.text or "").encode()) == plain_fingerprint(row.text)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(3, 3), (2, 1), (1, 2), (200, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    pairs = {frozenset(e) for e in edges}
    nodes = sorted({n for e in edges for n in e if e[0] != e[1]})
    assert found == plain_components(nodes, lambda a, b: frozenset((a, b)) in pairs)


def test_links_connect_all_fingerprints_within_the_distance(spark):
    pick = random.Random(5)
    prints = {pick.getrandbits(64) for _ in range(300)}
    for base in list(prints)[:40]:  # rings of neighbours, and one dense ball
        for _ in range(4):
            base ^= sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4)))
            prints.add(base)
    ball = pick.getrandbits(64)
    prints |= {ball ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(20)}
    frame = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    for most in (16, 1 << 15):  # split deep into subtries, and not at all
        groups = {r.node: r.component for r in connected_components(near_links(frame, 3, most)).collect()}
        expected = plain_components(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 3)
        same = lambda label, names: {frozenset(n for n in names if label(n) == c) for c in set(map(label, names))}
        assert same(lambda n: groups.get(signed(n), signed(n)), prints) == same(expected.get, prints)


def test_every_row_gets_its_group(odd_docs, empty_docs):
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in odd_docs.select("doc_id", "text").collect()]
    prints = sorted({p for _, p in rows})
    group = plain_components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    least = {g: min((i for i, p in rows if group[p] == g and i is not None), default=None) for g in set(group.values())}
    found = [(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(odd_docs).collect()]
    assert sorted(found, key=str) == sorted(((i, signed(p), least[group[p]]) for i, p in rows), key=str)
    assert near_duplicates(empty_docs).count() == 0


def test_dropping_leaves_one_of_each_group(odd_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    groups = near_duplicates(odd_docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    assert {r.doc_id for r in kept.where("doc_id is not null").collect()} == {r.doc_id for r in groups.collect()}
    assert kept.where("doc_id is null").count() == odd_docs.where("doc_id is null").count()
