"""Remove byte strings that occur more than once in a corpus.

Suffixes are grouped by a hash of their next bytes, in passes of growing depth, and
not sorted: repeats need equal strings together, not in order. Suffixes alone in a
group leave the search, and what is still together at the threshold's depth are exactly
the repeated strings. The passes look at sampled suffixes (``windows.anchors``) that
every string of the threshold's length is bound to hold. For 200 bytes that is about
one row for 64 bytes of text in the first pass, where a sort would move one for each byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliokit.llm.repeats import repeated_spans, same
from heliokit.llm.windows import text_slices

MIN_BYTES = 200


def sort_depths(threshold: int) -> list[int]:
    """Bytes by which suffixes are grouped in each pass; the last depth is the threshold."""
    return sorted({max(1, threshold * 3 // 8 - 2), max(1, threshold * 15 // 16 - 2), threshold})


def merge_spans(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite overlapping and touching spans of each row; returns row, start and stop, in order."""
    if not len(row):
        return row, start, stop
    order = np.lexsort((start, row))
    row, start, stop = row[order], start[order], stop[order]
    width = np.int64(stop.max() + 1)
    reach = np.maximum.accumulate(row * width + stop)
    new = np.r_[True, row[1:] * width + start[1:] > reach[:-1]]
    new[1:] |= row[1:] != row[:-1]
    first = np.flatnonzero(new)
    return row[first], start[first], reach[np.r_[first[1:], len(row)] - 1] - row[first] * width


def spans_of(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``spans`` lists of a batch as merged row, start and stop arrays; a null list is empty."""
    lists = rows.column("spans")
    spans = lists.flatten()
    count = np.asarray(lists.value_lengths().fill_null(0))
    return merge_spans(np.repeat(np.arange(len(rows)), count),
                       np.asarray(spans.field("start")).astype(np.int64), np.asarray(spans.field("stop")).astype(np.int64))


def cut_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            row, start, stop = spans_of(part.rows)
            edge = np.zeros(len(part.data) + 1, np.int8)
            edge[part.starts[row] + start] = 1
            edge[part.starts[row] + stop] -= 1
            keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
            ends = np.r_[0, np.cumsum(keep)][part.starts]
            kept = part.data[keep].tobytes()
            removed = np.diff(part.starts) - np.diff(ends)
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id"), pa.array(np.diff(part.starts)), pa.array(removed),
                 pa.array(np.bincount(row, minlength=len(part.rows)).astype(np.int64)),
                 pa.array([kept[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_bytes(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Cut every byte that a string of ``min_bytes`` bytes found elsewhere too covers.

    ``documents`` needs doc_id and text; other columns are ignored. Every copy
    goes, the first one included, also within one document, and overlapping
    copies count. Strings never span two documents. A null text is empty; a text
    shorter than ``min_bytes`` stays whole; rows that share an id, and repeated
    rows, are documents of their own.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept
    (the bytes left, which may no longer be valid UTF-8).
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"),
                             F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    spans = repeated_spans(texts, min_bytes, sort_depths(min_bytes), False, lambda copies, first_doc, doc_id: copies > 1)
    spans = spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return (texts.join(spans, same(texts, spans, ["doc_id", "version"]), "left")
            .select(texts["doc_id"], texts["text"], spans["spans"])
            .mapInArrow(cut_bytes, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_bytes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much text repeats elsewhere, and the digest of what is left."""
    return (drop_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
