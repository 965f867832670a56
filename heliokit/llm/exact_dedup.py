"""Find documents whose texts are equal, by an extendible-hash index.

The index is a directory over hash keys and one bucket of texts for each of its
ranges. The directory starts with a single bucket; while a bucket holds more than a
task's share, the directory doubles and that bucket splits. Each bucket is owned by
one task, which chains the texts of equal keys and compares them byte for byte. What
it finds is written to the session's shared folder, one row for each repeated text.

Copies are merged where they are read, before anything moves: a text that a third of
all documents share reaches its owner once for each batch read, not once for each copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliokit.llm.storage import stored

ENTRY_SCHEMA = "doc_id long, key long, size long, text_sha256 string"
TEXT_SCHEMA = "bucket int, key long, text binary, copies long, last_doc long"
GROUP_SCHEMA = "key long, text_sha256 string, keep_id long, group_size long"
#: What a text costs in a bucket besides its bytes.
ROW_BYTES = 64


def normalised(batch: pa.RecordBatch) -> list[bytes]:
    """The batch's texts with A-Z in lower case, in UTF-8; null is empty."""
    return pc.ascii_lower(batch.column("text").fill_null("")).cast(pa.large_binary()).to_pylist()


def read_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's hash key, and the size and SHA-256 of its text."""
    for batch in batches:
        texts = normalised(batch)
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(keys.view(np.int64)), pa.array([len(t) for t in texts], pa.int64()),
             pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
            names=["doc_id", "key", "size", "text_sha256"])


def split_buckets(sizes: np.ndarray, capacity: float) -> np.ndarray:
    """The bucket of each of the directory's finest cells, numbered in key order.

    ``sizes`` holds what lies in each cell; their number is a power of two. A bucket
    above ``capacity`` splits in the middle of its range, until its halves fit or
    are single cells.
    """
    begins = np.zeros(len(sizes), bool)
    begins[0] = True
    span = len(sizes)
    while span > 1:
        overfull = np.flatnonzero(sizes.reshape(-1, span).sum(axis=1) > capacity)
        if not len(overfull):
            break
        begins[overfull * span + span // 2] = True
        span //= 2
    return np.cumsum(begins) - 1


def build_directory(entries: DataFrame, tasks: int) -> np.ndarray:
    """A directory whose buckets hold about 1 / ``tasks`` of the distinct texts each.

    The driver sees one number for each cell, 16 to 32 for a task.
    """
    bits = (16 * tasks).bit_length()
    texts = entries.groupBy("key").agg((F.max("size") + ROW_BYTES).alias("size"))
    cells = texts.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("cell")).agg(F.sum("size").alias("size")).collect()
    sizes = np.zeros(1 << bits)
    for row in cells:
        sizes[row["cell"]] = row["size"]
    return split_buckets(sizes, sizes.sum() / tasks)


def fill_buckets(directory: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The distinct texts of each batch with their bucket, number of copies and largest doc_id."""
    shift = np.uint64(64 - (len(directory) - 1).bit_length())

    def run(batches):
        for batch in batches:
            held = {}
            for text, doc_id in zip(normalised(batch), batch.column("doc_id").to_pylist()):
                copies, last = held.get(text, (0, None))
                held[text] = copies + 1, doc_id if last is None else max(last, doc_id if doc_id is not None else last)
            keys = np.fromiter(map(xxhash.xxh3_64_intdigest, held), np.uint64, len(held))
            copies, last = zip(*held.values()) if held else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(directory[(keys >> shift).astype(np.int64)].astype(np.int32)), pa.array(keys.view(np.int64)),
                 pa.array(held, pa.binary()), pa.array(copies, pa.int64()), pa.array(last, pa.int64())],
                names=["bucket", "key", "text", "copies", "last_doc"])
    return run


def compare_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts with more than one copy in a bucket whose rows come in the order of their keys."""
    key, chain = None, []

    def repeated():
        return [(key, hashlib.sha256(text).hexdigest(), last, copies) for text, copies, last in chain if copies > 1]

    def as_batch(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((),) * 4,
                                            (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
            names=["key", "text_sha256", "keep_id", "group_size"])

    for batch in batches:
        rows = []
        columns = [batch.column(c).to_pylist() for c in ("key", "text", "copies", "last_doc")]
        for new_key, text, copies, last in zip(*columns):
            if new_key != key:
                rows += repeated()
                key, chain = new_key, []
            for held in chain:
                if held[0] == text:
                    held[1] += copies
                    held[2] = max((x for x in (held[2], last) if x is not None), default=None)
                    break
            else:
                chain.append([text, copies, last])
        yield as_batch(rows)
    yield as_batch(repeated())


def equal_texts(documents: DataFrame) -> DataFrame:
    """Which documents have equal texts, and which one of them stays.

    ``documents`` needs doc_id and text and may have any other columns. Texts are
    equal when identical after lower-casing A-Z; null counts as empty. Returns one
    row for each row of the input: doc_id, keep_id (the largest doc_id with that
    text), group_size (rows with that text), kept (whether it is the one that stays)
    and text_sha256 (of the lower-cased text). Repeated rows of one doc_id each
    count and share their fate. A null doc_id stays only if no other row has its text.
    """
    rows = documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text")
    entries = stored(rows.mapInArrow(read_keys, ENTRY_SCHEMA), "text-keys")
    directory = build_directory(entries, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    groups = stored(rows.mapInArrow(fill_buckets(directory), TEXT_SCHEMA)
                    .repartitionById(int(directory[-1]) + 1, "bucket").sortWithinPartitions("key")
                    .mapInArrow(compare_chains, GROUP_SCHEMA), "equal-texts")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (entries.join(groups, ["key", "text_sha256"], "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))


def equal_texts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for each document of the table."""
    return equal_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
