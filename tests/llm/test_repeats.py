"""Repeated byte strings and word passages, against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from heliokit.llm.substring_dedup import drop_repeated_passages, repeated_passages_report
from heliokit.llm.suffix_dedup import drop_repeated_bytes, repeated_bytes_report

SCHEMA = "doc_id long, text string, spans string, version string"


def made_up_texts() -> list[tuple]:
    """Invented documents with shared passages, runs of one letter, nulls and repeated rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(n)) for n in (12, 30, 60, 90)]
    rows = []
    for i in range(120):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40)))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages).split(" ")
            if rng.random() < 0.5:
                p[rng.randrange(len(p))] = word()
            parts += [" ".join(p), " ".join(word() for _ in range(rng.randint(0, 10)))]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(parts), "x", None))
    rows += [rows[5], rows[5], (5, "another text of the same id " + passages[2], None, None), (500, None, None, None),
             (501, "", None, None), (502, "a" * 500, None, None), (503, "a" * 90 + "b", None, None), (None, passages[3], None, None),
             (504, "ab " * 300, None, None)]
    return rows


def brute_bytes(rows, width):
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i:i + width] for t in texts for i in range(len(t) - width + 1))
    out = []
    for r, t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - width + 1):
            if seen[t[i:i + width]] > 1:
                gone[i:i + width] = b"\1" * width
        out.append((r[0], len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                    bytes(c for c, g in zip(t, gone) if not g)))
    return out


def brute_words(rows, width):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    first = defaultdict(lambda: float("inf"))
    for r, t in zip(rows, texts):
        for i in range(len(t) - width + 1):
            if r[0] is not None:
                first[tuple(t[i:i + width])] = min(first[tuple(t[i:i + width])], r[0])
    out = []
    for r, t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if r[0] is not None and first[tuple(t[i:i + width])] < r[0]:
                gone[i:i + width] = [True] * width
        out.append((r[0], len(t), sum(gone), " ".join(w for w, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("width", [200, 40])
def test_bytes_equal_brute_force(spark, width):
    rows = made_up_texts()
    got = [tuple(r[:4]) + (bytes(r[4]),) for r in drop_repeated_bytes(spark.createDataFrame(rows, SCHEMA), width).collect()]
    assert Counter(got) == Counter(brute_bytes(rows, width))


@pytest.mark.parametrize("width", [50, 20, 64])
def test_words_equal_brute_force(spark, width):
    rows = made_up_texts()
    got = [tuple(r) for r in drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), width).collect()]
    assert Counter(got) == Counter(brute_words(rows, width))


def test_long_words_of_one_pattern_differ(spark):
    # Words of a and b by the parity of a number's bits, and by its opposite: running sums give both one hash.
    words = ["".join("ab"[(i.bit_count() + k) % 2] for i in range(1024)) for k in (0, 1)]
    rows = [(k, " ".join([word] + [str(i) for i in range(49)]), None, None) for k, word in enumerate(words)]
    got = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(map(tuple, got)) == Counter(brute_words(rows, 50))


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_bytes(empty).count() == 0
    assert drop_repeated_passages(empty).count() == 0


def test_reports_cover_the_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    digest = lambda x: hashlib.sha256(x if isinstance(x, bytes) else x.encode()).hexdigest()
    assert Counter(map(tuple, repeated_bytes_report(spark, sf0001).collect())) == Counter(
        (*r[:4], digest(r[4])) for r in brute_bytes(rows, 200))
    assert Counter(map(tuple, repeated_passages_report(spark, sf0001).collect())) == Counter(
        (*r[:3], digest(r[3])) for r in brute_words(rows, 50))
