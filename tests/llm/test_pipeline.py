"""The corpus pipeline: each stage's decisions on real tables and on odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline
from heliokit.llm.simhash_dedup import keep_one_of_each


def test_all_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    items = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    counts = [docs.count()]
    for name, stage in pipeline.STAGES[:-1]:
        out = pipeline.stored(stage(spark, docs, sf001), "test-stage")
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        docs = out
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    rows = docs.collect()
    assert not any(i in r.text for r in rows for i in items)
    assert all(r.n_chars == len(r.text) for r in rows)
    ids = pipeline.tokenise(spark, docs, sf001).collect()
    assert sorted(r.doc_id for r in ids) == sorted(r.doc_id for r in rows)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_odd_rows(spark, sf0001, stage):
    schema = "doc_id long, text string, version string, document int, key string"
    rows = [(None, None, None, None, None), (1, "", None, 1, "k"), (1, "one two", "v", 1, "k"), (1, "one two", "v", 1, "k"), (2, " ", None, None, "k")]
    out = stage(spark, spark.createDataFrame(rows, schema), sf0001)
    assert out.count() <= len(rows)
    assert stage(spark, spark.createDataFrame([], schema), sf0001).count() == 0


def test_one_of_each_group_stays(spark):
    rows = [(4, "same text here", 1), (2, "Same text here", 2), (2, "same text here", 3), (9, "quite another one", 4), (None, "unlike all of the others", 5)]
    out = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, n int")).collect()
    assert sorted(r.doc_id or 0 for r in out) == [0, 2, 9]
