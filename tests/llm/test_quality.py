"""The rule ensemble: its parts, its held-out accuracy and odd input."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from heliokit.llm.quality import STATISTICS, Condition, fit_rules, quality_report, rules_of, score_quality, statistics


def test_statistics_of_single_texts(spark):
    rows = [(0, "The cat. The CAT\nsat 42 sat!"), (1, None), (2, ""), (3, "a a a b")]
    out = {r.i: dict(zip(STATISTICS, r.v)) for r in
           spark.createDataFrame(rows, "i int, t string").select("i", statistics("t").alias("v")).collect()}
    assert out[0]["words"] == 7 and np.isclose(out[0]["distinct_share"], 6 / 7) and np.isclose(out[0]["capital_share"], 3 / 7)
    assert np.isclose(out[0]["upper_share"], 5 / 18) and np.isclose(out[0]["break_share"], 1 / 7)
    assert set(out[1].values()) == set(out[2].values()) == {0.0}
    assert out[3]["echo_share"] == 0.5 and out[3]["top_share"] == 0.75 and out[3]["distinct_share"] == 0.5


def test_rules_are_the_paths_of_a_tree():
    tree = """DecisionTreeClassificationModel: depth=2
  If (feature 3 <= 0.5)
   If (feature 1 <= 2.0)
    Predict: 0.0
   Else (feature 1 > 2.0)
    Predict: 1.0
  Else (feature 3 > 0.5)
   Predict: 1.0
"""
    a, b, c, d = Condition(3, False, 0.5), Condition(1, False, 2.0), Condition(1, True, 2.0), Condition(3, True, 0.5)
    assert rules_of(tree) == {frozenset({a}), frozenset({a, b}), frozenset({a, c}), frozenset({d})}


def test_held_out_accuracy(spark, sf001):
    scored = quality_report(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").withColumnRenamed("doc_id", "id")
    rows = scored.join(labels, F.col("doc_id") == F.col("id"), "left").collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    measured = [r for r in rows if r.held_out and r.quality is not None]
    assert np.mean([r.predicted == r.quality for r in measured]) >= 0.9


def test_missing_labels_and_odd_rows(spark):
    documents = spark.createDataFrame([(1, "a b", 0.5), (1, "a b", 0.5), (None, None, None)], "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, quality int")
    out = score_quality(documents, none).collect()
    assert len(out) == 3 and all(r.score > 0.99 for r in out) and out[0].document.score == 0.5
    assert score_quality(documents.limit(0), none).count() == 0
    one_kind = spark.createDataFrame([(0, [0.0] * len(STATISTICS))] * 3, "label int, values array<double>")
    assert fit_rules(one_kind).weights == {}
