"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliokit.llm.storage import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (long columns a and b), the smallest node it is connected to.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest of them. Links turn into stars in a number of rounds that grows with
    the logarithm of the graph's size; no node's neighbours are ever gathered in
    one place. Returns node and component.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        outward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        outward = stored(outward, "outward")
        least = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(least, "a")
        links = stored(inward.select("a", F.col("least").alias("b"))
                       .unionByName(inward.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
