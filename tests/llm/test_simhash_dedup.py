"""SimHash groups against a brute-force version."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from heliokit.llm.components import smallest_reachable
from heliokit.llm.simhash_dedup import close_pairs, near_duplicate_groups, near_duplicate_report


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest(ids: list, prints: list[int]) -> list:
    parent = list(range(len(ids)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    values = np.array(prints, np.uint64)
    for i in range(len(ids)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 2):
            parent[max(root(i), root(int(j)))] = min(root(i), root(int(j)))
    least = {}
    for i in range(len(ids)):
        if ids[i] is not None:
            least[root(i)] = min(least.get(root(i), ids[i]), ids[i])
    return [least.get(root(i)) for i in range(len(ids))]


def test_groups_equal_brute_force(spark):
    rng = random.Random(11)
    base = [[rng.choice(["ab", "Cd", "é", "f-g", "h", "ij"]) for _ in range(60)] for _ in range(6)]
    texts = [None, "", " \n", "One", "one", "one TWO", "a b c"]
    for _ in range(250):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(60)] = rng.choice(["x", "Y"])
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    rng.shuffle(texts)
    rows = [(1000 - i, t, "x") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "one", None), (None, "of its own kind, without an id", None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, component string")).collect()
    prints = [fingerprint(t) for _, t, _ in rows]
    want = sorted(zip((r[0] or -1 for r in rows), prints, (c or -1 for c in smallest([r[0] for r in rows], prints))))
    assert sorted((r.doc_id or -1, r.fingerprint % 2**64, r.component_id or -1) for r in got) == want


def test_close_pairs_cross_words():
    rng = np.random.default_rng(2)
    values = np.unique(rng.integers(0, 2**9, 300).astype(np.uint64) << np.uint64(20))
    stop = np.full(len(values), len(values))
    a, b = close_pairs(values, stop, 2)
    want = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if (int(values[i]) ^ int(values[j])).bit_count() <= 2}
    assert set(zip(a.tolist(), b.tolist())) == want and len(a) == len(want)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(300, 301), (301, 300), (7, 7)], "a long, b long")
    out = {r.node: r.component for r in smallest_reachable(links).collect()}
    assert out == {**dict.fromkeys(range(201), 0), 300: 300, 301: 300}


def test_report_covers_the_table(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    prints = [fingerprint(r.text) for r in rows]
    want = {(r.doc_id, f"{p:016x}", c) for r, p, c in zip(rows, prints, smallest([r.doc_id for r in rows], prints))}
    assert {tuple(r) for r in near_duplicate_report(spark, sf0001).collect()} == want


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
