"""Stored tables whose rows are large."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from heliokit.llm import token_alignment
from heliokit.llm.storage import stored


def group_sizes(df) -> list[int]:
    """The rows of each row group of the files behind ``df``."""
    files = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in df.inputFiles()]
    return [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]


def test_large_rows_are_written_and_read_a_few_at_a_time(spark):
    df = stored(spark.range(0, 100, 1, 2).withColumn("words", F.sequence(F.lit(0), F.lit(1000))), "large-rows", group_rows=8)
    sizes = group_sizes(df)
    assert sum(sizes) == 100 and max(sizes) <= 8
    assert df.agg(F.sum("id")).first()[0] == 4950


def test_aligned_stretches_are_stored_a_few_at_a_time(spark, monkeypatch):
    asked = {}

    def note(df, label, **options):
        asked[label] = options
        return stored(df, label, **options)
    monkeypatch.setattr(token_alignment, "stored", note)
    monkeypatch.setattr(token_alignment, "align", lambda *_: lambda batches: iter(()))
    token_alignment.align_tokens(spark.createDataFrame([(1, "a")], "doc_id long, text string"), "", "")
    assert asked["aligned"]["group_rows"] <= 8
