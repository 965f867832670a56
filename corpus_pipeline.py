"""From raw documents to token ids, in stages that each start from a written table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliokit.llm.byte_bpe import decode, encode
from heliokit.llm.decontaminate import find_benchmark
from heliokit.llm.line_dedup import drop_repeated_lines
from heliokit.llm.quality import ACCEPT, score_quality
from heliokit.llm.simhash_dedup import keep_one_of_each
from heliokit.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below ACCEPT."""
    scored = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where(F.col("score") >= ACCEPT).select("document.*")


def keep_new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that stand earlier in the corpus; a document of which nothing is left goes."""
    rows = drop_repeated_lines(docs).where("n_removed = 0 or trim(document.text) <> ''").select("document.*")
    return rows.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in rows.columns else rows


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.hash(docs["text"]) == found["version"]), "left_anti")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and the digest of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return (decode(encode(docs, ranks).drop("ends"), ranks)
            .select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256")))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", keep_new_lines),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("token ids", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
