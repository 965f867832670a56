"""Byte-level BPE: texts to token ids and back."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliokit.llm.pretokenise import piece_starts
from heliokit.llm.windows import runs, text_slices

KEPT_PIECES = 300_000
LONGEST_KEPT = 64
#: Tokens that are decoded at a time.
SLICE_TOKENS = 1 << 17


class Merges(dict):
    """Token ids by piece, merged on first sight and kept up to KEPT_PIECES pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> tuple[int, ...]:
        ids = self.merge(piece)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Join the neighbours of lowest rank, the leftmost first, until none has a rank."""
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        n = len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(waiting)
        while waiting:
            _, left, stop = heapq.heappop(waiting)
            right = end[left]
            if right <= left or right >= n or end[right] != stop:
                continue
            end[left], end[right] = stop, -1
            if stop < n:
                before[stop] = left
                if (rank := ranks.get(piece[left:end[stop]])) is not None:
                    heapq.heappush(waiting, (rank, left, end[stop]))
            if left and (rank := ranks.get(piece[before[left]:stop])) is not None:
                heapq.heappush(waiting, (rank, before[left], stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:end[i]]])
            i = end[i]
        return tuple(out)


def read_ranks(path: str) -> bytes:
    """A rank file: one line a token, its bytes in base 64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> tuple[Merges, list[bytes], np.ndarray]:
    """Merges, each id's bytes and each id's length; a Python worker keeps them between tasks."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    tokens = [b""] * (max(table.values()) + 1)
    for token, rank in table.items():
        tokens[rank] = token
    return Merges(table), tokens, np.array([len(t) for t in tokens])


def encode(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Token ids of each whole text, by the ranks in ``ranks_file``.

    ``documents`` needs doc_id and text; other columns are ignored. Strings that
    look like special tokens are ordinary text; a null or empty text has no tokens.

    Returns doc_id, ids and ends (the byte of the text behind each token).
    """
    spark = documents.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, _, lengths = vocabulary(ranks.value)
        for batch in batches:
            for part in text_slices(batch):
                data = part.data.tobytes()
                points = np.frombuffer(data.decode("utf-8").encode("utf-32-le"), np.uint32)
                place = np.flatnonzero((part.data & 0xC0) != 0x80)
                cuts = np.r_[place[piece_starts(points, np.searchsorted(place, part.starts))], len(data)]
                edges = cuts.tolist()
                found = [merges[data[a:b]] for a, b in zip(edges, edges[1:])]
                counts = np.r_[0, np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))]
                ids = np.fromiter(chain.from_iterable(found), np.int32, int(counts[-1]))
                offsets = counts[np.searchsorted(cuts, part.starts)]
                ends = np.cumsum(lengths[ids]) - np.repeat(part.starts[:-1], np.diff(offsets))
                offsets = pa.array(offsets.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.rows.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids)),
                     pa.ListArray.from_arrays(offsets, pa.array(ends.astype(np.int32)))], names=["doc_id", "ids", "ends"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, ids array<int>, ends array<int>"))


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for; null ids are none."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    schema = encoded.drop("decoded").schema.add("decoded", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, tokens, _ = vocabulary(ranks.value)
        for batch in batches:
            sizes = np.asarray(batch.column("ids").value_lengths().fill_null(0))
            for first, last in runs(np.r_[0, np.cumsum(sizes, dtype=np.int64)], SLICE_TOKENS):
                part = batch.slice(first, last - first)
                words = list(map(tokens.__getitem__, part.column("ids").flatten().to_numpy(zero_copy_only=False).tolist()))
                ends = np.cumsum(sizes[first:last]).tolist()
                yield part.append_column("decoded", pa.array([b"".join(words[a:b]) for a, b in zip([0, *ends], ends)], pa.binary()))

    return encoded.drop("decoded").mapInArrow(run, schema)


def token_digests(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Encode and decode each text; digests of the ids and of the decoded bytes."""
    return (decode(encode(documents, ranks_file).drop("ends"), ranks_file)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, by the rank file in TOKENIZER_DIR."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
