"""Group near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Two fingerprints that differ in at most two bits agree
in at least six of their eight bytes, so each one is filed once for every choice
of two bytes to leave out. Fingerprints in one file differ in 16 bits at most,
which bounds a file's size whatever the corpus. Within files they are compared
bit-sliced: bit planes hold one bit of 64 fingerprints in a machine word, counters
kept in planes of their own add up the differing bits of 64 pairs at a time, and
a block is left as soon as all its pairs are beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliokit.llm.components import smallest_reachable
from heliokit.llm.storage import stored
from heliokit.llm.windows import split_words, text_slices

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Pairs of bytes that a file leaves out.
LEFT_OUT = list(combinations(range(8), RADIUS))
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprints(data: np.ndarray, starts: np.ndarray, shingle_words: int) -> np.ndarray:
    """The fingerprint of each text of a slice."""
    data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    words = split_words(data, starts)
    inside = np.zeros(len(data) + 1, np.int32)
    inside[words.begin] += 1
    np.subtract.at(inside, words.end, 1)
    inside = np.cumsum(inside[:-1]) > 0
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    place = np.r_[0, np.cumsum(keep)]
    joined = np.where(inside, data, np.uint8(32))[keep].tobytes()
    counts = np.diff(words.starts)
    shingles = np.where(counts, np.maximum(counts - shingle_words + 1, 1), 0)
    first = np.arange(shingles.sum()) + np.repeat(words.starts[:-1] - (np.cumsum(shingles) - shingles), shingles)
    last = np.minimum(first + shingle_words, np.repeat(words.starts[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in
                          zip(place[words.begin[first]].tolist(), place[words.end[last]].tolist())), np.uint64, len(first))
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(shingles)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > shingles[some, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def close_pairs(prints: np.ndarray, stop: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), i < j < stop[i], whose fingerprints differ in at most ``radius`` bits."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    found = []
    query = np.flatnonzero(stop > np.arange(len(prints)) + 1)
    word = (query + 1) // 64
    while len(query):
        low = np.maximum(query + 1 - word * 64, 0).astype(np.uint64)
        high = np.minimum(stop[query] - word * 64, 64).astype(np.uint64)
        over = ~((ALL << low) & (ALL >> (np.uint64(64) - high)))
        i, w = query, word
        counters = [np.zeros(len(i), np.uint64) for _ in range((radius + 1).bit_length())]
        for b in range(64):
            carry = planes[b][w] ^ (np.uint64(0) - ((prints[i] >> np.uint64(b)) & np.uint64(1)))
            beyond = ALL
            for k, plane in enumerate(counters):
                counters[k], carry = plane ^ carry, plane & carry
                beyond = beyond & (counters[k] if (radius + 1) >> k & 1 else ~counters[k])
            over |= beyond
            if b % 8 == 7:
                live = over != ALL
                i, w, over, counters = i[live], w[live], over[live], [c[live] for c in counters]
        lanes = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, lane = np.nonzero(lanes)
        found.append((i[at], w[at] * 64 + lane))
        more = (word + 1) * 64 < stop[query]
        query, word = query[more], word[more] + 1
    return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))


def link_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Close pairs of each file; rows come sorted by file, and a file may span batches."""
    masks = np.array([sum(0xFF << 8 * b for b in pair) for pair in LEFT_OUT], np.uint64)
    chosen = np.zeros(256, np.int64)
    for k, pair in reversed(list(enumerate(LEFT_OUT))):
        for part in (0, 1 << pair[0], 1 << pair[1], 1 << pair[0] | 1 << pair[1]):
            chosen[part] = k

    def links(file: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        kept = prints & ~masks[file]
        new = np.flatnonzero(np.r_[True, (file[1:] != file[:-1]) | (kept[1:] != kept[:-1])])
        stop = np.repeat(np.r_[new[1:], len(file)], np.diff(np.r_[new, len(file)]))
        many = np.repeat(np.diff(np.r_[new, len(file)]) > 1, np.diff(np.r_[new, len(file)]))
        stop = np.r_[0, np.cumsum(many)][stop][many]
        file, prints = file[many], prints[many]
        a, b = close_pairs(prints, stop, RADIUS)
        differ = (prints[a] ^ prints[b]).view(np.uint8).reshape(-1, 8) != 0
        own = chosen[np.packbits(differ, axis=1, bitorder="little")[:, 0]] == file[a]
        return pa.RecordBatch.from_arrays([pa.array(prints[x[own]].view(np.int64)) for x in (a, b)], names=["a", "b"])

    file, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        file = np.r_[file, np.asarray(batch.column("file")).astype(np.int64)]
        prints = np.r_[prints, np.asarray(batch.column("print")).view(np.uint64)]
        if not len(file):
            continue
        last = (file == file[-1]) & ((prints & ~masks[file]) == (prints[-1] & ~masks[file[-1]]))
        if not last.all():
            yield links(file[~last], prints[~last])
        file, prints = file[last], prints[last]
    if len(file):
        yield links(file, prints)


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The near-duplicate group of every document.

    ``documents`` needs doc_id and text; other columns are ignored. A fingerprint
    bit is set if over half of the hashes of the text's shingles (runs of
    ``shingle_words`` words, A-Z in lower case) have it. Texts shorter than a
    shingle are one shingle; null, empty and blank texts have fingerprint 0 and
    are linked like any other. Groups are what links of at most RADIUS bits connect.

    Returns doc_id, version (``hash(text)``), fingerprint (long), component_id (the group's smallest doc_id,
    null if it has none) and component_print (a fingerprint that names the group).
    """
    def run(batches):
        for batch in batches:
            for part in text_slices(batch):
                values = fingerprints(part.data, part.starts, shingle_words)
                yield pa.RecordBatch.from_arrays([*part.rows.select(["doc_id", "version"]).columns, pa.array(values.view(np.int64))],
                                                 names=["doc_id", "version", "print"])

    prints = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"), "text")
                    .mapInArrow(run, "doc_id long, version int, print long"), "fingerprints")
    kinds = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    masks = F.array(*(F.lit(signed(~sum(0xFF << 8 * b for b in pair) & (1 << 64) - 1)) for pair in LEFT_OUT))
    files = (kinds.select("print", F.posexplode(masks).alias("file", "mask"))
             .select("print", "file", F.col("print").bitwiseAND(F.col("mask")).alias("kept")))
    links = (files.repartition("file", "kept").sortWithinPartitions("file", "kept").select("file", "print")
             .mapInArrow(link_files, "a long, b long"))
    linked = smallest_reachable(links)
    grouped = (kinds.join(linked, kinds["print"] == linked["node"], "left")
               .select("print", "first", F.coalesce("component", "print").alias("component_print")))
    firsts = grouped.groupBy("component_print").agg(F.min("first").alias("component_id"))
    return (prints.join(grouped.join(firsts, "component_print").drop("first"), "print")
            .select("doc_id", "version", F.col("print").alias("fingerprint"), "component_id", "component_print"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, all columns as they were.

    Of several rows with that id, one stays.
    """
    groups = near_duplicate_groups(documents)
    chosen = groups.groupBy("component_print").agg(F.min(F.struct("doc_id", "version")).alias("chosen")).select("chosen")
    rows = documents.select(F.struct(*(documents[f"`{c}`"] for c in documents.columns)).alias("document"),
                            F.struct(documents["doc_id"].cast("long").alias("doc_id"), F.hash(documents["text"]).alias("version")).alias("key"))
    return rows.join(chosen, rows["key"] == chosen["chosen"], "left_semi").dropDuplicates(["key"]).select("document.*")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return (near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
