"""Exact top-k search by inner product over integer vectors.

Vectors are sorted by length and cut into buckets. A bucket is scored only for
queries that it can still serve: with the best scores known so far, a query needs
some least cosine in the bucket. If that is above one, the bucket is left out. If
it is high, the query's largest coordinate rules out most of the bucket; otherwise
only vectors that are too short are left out. What remains is verified by products.
Products of doubles are exact up to EXACT; where a bucket could hold larger ones, they
are taken in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliokit.llm.storage import stored

K = 10
SCALE = 1024
BUCKET_ROWS = 4096
QUERY_ROWS = 512
#: From this cosine on, one coordinate says enough to be looked at first.
COORDINATE_COSINE = 0.6
#: Up to here, sums of whole numbers in doubles are exact.
EXACT = 2.0**53
#: The score that every query is sure to reach before any is known.
NO_BOUND = np.iinfo(np.int64).min
BLOCK = "width int, rows binary, ids binary, vectors binary"


def pack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``size`` rows, longest vectors first, padded with zeros to one width."""
    def block(rows: pa.Table) -> pa.RecordBatch:
        lists = rows.column("vector").combine_chunks()
        counts = np.asarray(lists.value_lengths())
        width = max(1, int(counts.max()))
        values = np.zeros((len(counts), width))
        values[np.arange(width) < counts[:, None]] = lists.flatten().to_numpy()
        raw = lambda x: pa.array([x.tobytes()], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array([width], pa.int32()), raw(rows.column("row").to_numpy()), raw(rows.column("vec_id").to_numpy()), raw(values)],
            names=["width", "rows", "ids", "vectors"])

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
        while len(waiting) >= size:
            yield block(waiting.slice(0, size))
            waiting = waiting.slice(size)
    if waiting is not None and len(waiting):
        yield block(waiting)


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    return vectors.select("row", "vec_id", "vector").mapInArrow(lambda batches: pack(batches, size), BLOCK)


def unpack(width: int, rows: bytes, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(rows, np.int64), np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.float64).reshape(-1, width)


def products(bucket: np.ndarray, query: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products as longs, ``largest`` being more than any of them.

    Whole numbers wrap around where they leave a long, and back again where the sum fits
    in one. Sums that don't fit count as the long's own limit.
    """
    rough = bucket @ query
    if largest < EXACT:
        return rough.astype(np.int64)
    exact = bucket.astype(np.int64) @ query.astype(np.int64)
    limits = np.iinfo(np.int64)
    over = np.abs(rough) >= 2.0**63 * (1 - 1e-12)
    wrapped = over & ((exact < 0) != (rough < 0)) | (np.abs(rough) >= 2.0**63 * (1 + 1e-12))
    return np.where(wrapped, np.where(rough < 0, limits.min, limits.max), exact)


def survivors(query: np.ndarray, length: float, least: float, bucket: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places in the bucket (longest first) whose product with ``query`` may reach ``least``."""
    if not len(lengths) or length == 0 or least <= 0:
        return np.arange(len(lengths))
    cosine = least / (length * max(lengths[0], 1e-9)) - 1e-9
    if cosine > 1:
        return np.zeros(0, np.int64)
    places = np.arange(np.searchsorted(-lengths, -(least / length * (1 - 1e-9) - 1e-6), "right"))
    if cosine < COORDINATE_COSINE:
        return places
    focus = int(np.argmax(np.abs(query)))
    share = query[focus] / length
    spread = np.sqrt(max(0.0, 1 - cosine * cosine) * max(0.0, 1 - share * share)) + 1e-9
    # A cosine above the least one only moves the coordinate towards the query's own.
    low = share * cosine - spread if share > 0 else -np.inf
    high = share * cosine + spread if share < 0 else np.inf
    coordinate = bucket[places, focus] / np.maximum(lengths[places], 1e-9)
    return places[(coordinate >= low) & (coordinate <= high)]


def best_of(pair: dict, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query of a block: its id, and ids and scores of the bucket's k best rows that may reach its bound."""
    q_rows, q_ids, queries = unpack(*(pair[f"q_{c}"] for c in ("width", "rows", "ids", "vectors")))
    rows, ids, bucket = unpack(*(pair[c] for c in ("width", "rows", "ids", "vectors")))
    least = np.frombuffer(pair["bounds"], np.int64) if pair.get("bounds") else np.full(len(q_rows), NO_BOUND)
    width = max(queries.shape[1], bucket.shape[1])
    queries, bucket = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, bucket))
    lengths = np.sqrt((bucket * bucket).sum(axis=1))
    for i, query in enumerate(queries):
        length = float(np.sqrt(query @ query))
        places = survivors(query, length, float(least[i]), bucket, lengths)
        places = places[rows[places] != q_rows[i]]
        scores = products(bucket[places], query, length * float(lengths.max(initial=0)) * (1 + 1e-9))
        places, scores = places[scores >= least[i]], scores[scores >= least[i]]
        best = np.lexsort((ids[places], ~scores))[:k]
        yield int(q_rows[i]), int(q_ids[i]), ids[places][best], scores[best]


def score_blocks(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                found = [np.stack([np.full(len(ids), row), np.full(len(ids), query), ids, scores])
                         for row, query, ids, scores in best_of(pair, k)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)],
                                                 names=["row", "query_id", "vec_id", "score"])
    return run


def bound_blocks(k: int):
    """Query blocks with the score that each query is sure to reach: its k-th best in one bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                bounds = np.array([scores[-1] if len(scores) == k else NO_BOUND for *_, scores in best_of(pair, k)], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([pair["q_width"]], pa.int32()), *(pa.array([x], pa.binary()) for x in
                     (pair["q_rows"], pair["q_ids"], pair["q_vectors"], bounds.tobytes()))],
                    names=["q_width", "q_rows", "q_ids", "q_vectors", "bounds"])
    return run


def top_products(embeddings: DataFrame, is_query, k: int = K) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner products.

    ``embeddings`` needs vec_id and embedding; ``is_query`` is a condition on them.
    Components x count as floor(1024 x). Vectors that are null or hold null, NaN or
    infinite components take no part; shorter vectors are padded with zeros. Ties go
    to the smaller vec_id. Rows that share an id are vectors of their own. The
    stated queries meet all rows in blocks of thousands, not row by row. Components and
    scores beyond a long count as its limit.

    Returns query_id, rank (from 1), vec_id and score.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = stored(
        embeddings.where(F.col("embedding").isNotNull() & usable & F.col("vec_id").isNotNull())
        .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"),
                is_query.alias("is_query"))
        .withColumn("length", F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)), "vectors")
    buckets = stored(blocks(vectors.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")), BUCKET_ROWS), "buckets")
    queries = blocks(vectors.where("is_query").repartitionByRange("row"), QUERY_ROWS)
    queries = queries.select(*(F.col(c).alias(f"q_{c}") for c in ("width", "rows", "ids", "vectors")))
    # One bucket, the longest vectors, gives every query a score that its k-th best row can't fall below.
    longest = blocks(vectors.orderBy(F.desc("length"), "row").limit(BUCKET_ROWS), BUCKET_ROWS)
    queries = stored(queries.crossJoin(longest).mapInArrow(
        bound_blocks(k), "q_width int, q_rows binary, q_ids binary, q_vectors binary, bounds binary"), "queries")
    found = buckets.crossJoin(queries).mapInArrow(score_blocks(k), "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_products_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best partners of every hundredth vector among all others."""
    return top_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
