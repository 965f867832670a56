"""Exact top-k products against a brute-force version."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from heliokit.llm import top_products as tp


def brute_force(rows, is_query, k=10):
    usable = [(i, v, [math.floor(1024 * x) for x in e]) for i, (v, e) in enumerate(rows)
              if v is not None and e is not None and all(x is not None and math.isfinite(x) for x in e)]
    out = Counter()
    for i, query, a in usable:
        if is_query(query):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), v) for j, v, b in usable if i != j)[:k]
            out.update((query, rank, v, -s) for rank, (s, v) in enumerate(scores, 1))
    return out


def test_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tp, "BUCKET_ROWS", 50)
    monkeypatch.setattr(tp, "QUERY_ROWS", 7)
    rng = random.Random(4)
    rows = []
    for i in range(700):
        size = rng.choice([0.1, 1, 1, 5])
        rows.append((i, [rng.gauss(0, size) for _ in range(6)]))
    rows += [(i + 700, [x + rng.gauss(0, 0.05) for x in rows[i][1]]) for i in range(0, 300, 10)]
    rows += [rows[0], rows[0], (10, [1.0, 2.0]), (20, []), (30, [0.0] * 6), (40, None), (50, [None, 1.0]), (60, [math.nan] * 6),
             (70, [math.inf] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    exact = [(r.vec_id, r.embedding) for r in table.collect()]
    got = Counter(tuple(r) for r in tp.top_products(table, F.col("vec_id") % 10 == 0).collect())
    assert got == brute_force(exact, lambda v: v % 10 == 0)


def test_large_components_score_exactly(spark):
    near = 1 / 1024
    rows = [(1, [1e5, near]), (2, [1e5, near]), (3, [1e5, 0.0]), (4, [1e5, 2 * near]), (5, [-1e5, near]), (6, [3e6, -3e6])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = Counter(tuple(r) for r in tp.top_products(table, F.lit(True), 3).collect())
    assert got == brute_force(rows, lambda v: True, 3)


def test_scores_beyond_a_long(spark):
    table = spark.createDataFrame([(1, [1e9]), (2, [1e9]), (3, [-1e9])], "vec_id long, embedding array<double>")
    got = {tuple(r) for r in tp.top_products(table, F.col("vec_id") == 1).collect()}
    assert got == {(1, 1, 2, 2**63 - 1), (1, 2, 3, -2**63)}


def test_few_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    one = F.col("vec_id") == 1
    assert tp.top_products(spark.createDataFrame([], schema), one).count() == 0
    assert tp.top_products(spark.createDataFrame([(1, [1.0])], schema), one).count() == 0
    out = tp.top_products(spark.createDataFrame([(1, [1.0]), (2, [-2.0]), (3, [-2.0])], schema), one).collect()
    assert [tuple(r) for r in sorted(out)] == [(1, 1, 2, -2 * 1024**2), (1, 2, 3, -2 * 1024**2)]


def test_report_covers_the_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert Counter(tuple(r) for r in tp.top_products_report(spark, sf001).collect()) == brute_force(rows, lambda v: v % 100 == 0)
