"""Remove passages of words that an earlier document already holds.

Repeats are found level by level. Word windows that occur once at one length
are dropped; those that repeat are extended to twice that length, until the
passage length is reached or nothing is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliokit.llm.repeats import repeated_spans, same
from heliokit.llm.suffix_dedup import spans_of
from heliokit.llm.windows import split_words, text_slices

MIN_WORDS = 50
FIRST_LEVEL = 16


def levels(min_words: int) -> list[int]:
    """Window lengths, each at most twice the one before; the last is ``min_words``."""
    out = [min_words]
    while out[0] >= 2 * FIRST_LEVEL:
        out.insert(0, (out[0] + 1) // 2)
    return out


def cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            words = split_words(part.data, part.starts)
            row, start, stop = spans_of(part.rows)
            edge = np.zeros(len(words.begin) + 1, np.int8)
            edge[words.starts[row] + start] = 1
            edge[words.starts[row] + stop] -= 1
            keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
            data = part.data.tobytes()
            ends = np.r_[0, np.cumsum(keep)][words.starts]
            kept = [data[b:e] for b, e in zip(words.begin[keep].tolist(), words.end[keep].tolist())]
            n_words = np.diff(words.starts)
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id"), pa.array(n_words), pa.array(n_words - np.diff(ends)),
                 pa.array([b" ".join(kept[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())],
                          pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])


def drop_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Cut every word that a passage of ``min_words`` words from an earlier document covers.

    ``documents`` needs doc_id and text; other columns are ignored. The document
    with the smallest doc_id keeps the passage, and repeats within one document
    stay. Words are runs of anything but space and the controls 9 to 13. A null
    text has no words; a document without an id neither loses words nor counts as
    an earlier one; rows that share an id count as one document.

    Returns doc_id, n_words, n_removed and kept (the words left, one space apart).
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"),
                             F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    spans = repeated_spans(texts, min_words, levels(min_words), True,
                           lambda copies, first_doc, doc_id: first_doc < doc_id)
    spans = spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return (texts.join(spans, same(texts, spans, ["doc_id", "version"]), "left")
            .select(texts["doc_id"], texts["text"], spans["spans"])
            .mapInArrow(cut_words, "doc_id long, n_words long, n_removed long, kept string"))


def repeated_passages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words earlier documents already hold, and the digest of the rest."""
    return (drop_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
