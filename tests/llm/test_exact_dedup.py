"""Equal documents against a brute-force version."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from heliokit.llm import exact_dedup
from heliokit.llm.exact_dedup import equal_texts, equal_texts_report, split_buckets

#: Invented rows: nulls, empty texts, letters beyond ASCII, repeated rows, a clashing column and a text over a megabyte.
ROWS = [(1, "Abc", 7), (2, "aBC", 7), (3, "abc ", 7), (4, None, 7), (5, "", 7), (6, "É", 7), (7, "é", 7), (8, "É", 7),
        (9, "x y", None), (9, "X Y", None), (9, "X Y", None), (None, "abc", 1), (None, "only here", 1),
        (10, "long " * 300_000, 1), (11, "LONG " * 300_000, 1)] + [(100 + i, "Copied", 1) for i in range(500)]
SCHEMA = "doc_id long, text string, group_size int"


def brute(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = [(r[0], (r[1] or "").translate(lower)) for r in rows]
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[text].append(doc_id)
    out = []
    for doc_id, text in texts:
        keep = max((d for d in groups[text] if d is not None), default=None)
        out.append((doc_id, keep, len(groups[text]), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    return Counter(out)


def test_equal_texts_equal_brute_force(spark):
    assert Counter(map(tuple, equal_texts(spark.createDataFrame(ROWS, SCHEMA)).collect())) == brute(ROWS)


def test_different_texts_of_one_key_stay_apart(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4, 5], "text": ["a", "b", "A", "c", "B"]})
    monkeypatch.setattr(exact_dedup.xxhash, "xxh3_64_intdigest", lambda text: 5)
    filled = list(exact_dedup.fill_buckets(np.zeros(2, np.int64))([batch, batch]))
    found = [r for b in exact_dedup.compare_chains(iter(filled)) for r in b.to_pylist()]
    assert [(r["keep_id"], r["group_size"]) for r in found] == [(3, 4), (5, 4), (4, 2)]


def test_overfull_buckets_split():
    assert split_buckets(np.array([1, 1, 1, 1.0]), 4).tolist() == [0, 0, 0, 0]
    assert split_buckets(np.array([5, 1, 1, 1, 1, 1, 1, 1.0]), 3).tolist() == [0, 1, 2, 2, 3, 3, 4, 4]
    assert split_buckets(np.array([0, 0, 0, 9.0]), 3).tolist() == [0, 0, 1, 2]


def test_no_documents(spark):
    assert equal_texts(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_report_covers_the_table(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, equal_texts_report(spark, tables_dir).collect())) == brute(rows)
