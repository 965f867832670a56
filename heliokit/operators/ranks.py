"""Ranks within groups of any size, and the quantiles that follow from them.

A window over a group sorts the group in one task, which a plant holding a third
of a fleet's readings cannot afford. Here the distinct values are dealt out by
range, so a large group spans many partitions. Each partition ranks its own
values and adds the number of rows in the group's earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliokit.session import new_run_dir
from heliokit.sources.stores import read_table, write_table


def rank_values(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Each group's distinct values with ``copies``, ``before`` and ``size``.

    ``before`` counts the group's rows with smaller values, ``size`` all its rows.
    Null values have no rank; rows with a null key are left out.
    """
    distinct = (rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("copies"))
                .repartitionByRange(*keys, value).withColumn("part", F.spark_partition_id()))
    path = new_run_dir(rows.sparkSession, "ranks")
    write_table(distinct, path)
    dealt = read_table(rows.sparkSession, path, distinct.schema)

    group = Window.partitionBy(*keys)
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (dealt.groupBy(*keys, "part").agg(F.sum("copies").alias("rows"))
             .select(*keys, "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"),
                     F.sum("rows").over(group).alias("size")))
    smaller = Window.partitionBy(*keys, "part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.join(parts, [*keys, "part"])
            .select(*keys, value, "copies", "size",
                    (F.col("offset") + F.coalesce(F.sum("copies").over(smaller), F.lit(0))).alias("before")))


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, quantiles: tuple[float, ...]) -> DataFrame:
    """``keys`` and a column ``q<100q>`` for each quantile q, of all groups that have values.

    Quantiles interpolate linearly at position q x (rows - 1) of the sorted values.
    """
    def at(rank):
        return F.min(F.when((F.col("before") <= rank) & (rank < F.col("before") + F.col("copies")), F.col(value)))

    found, results = [F.max("size").alias("size")], []
    for q in quantiles:
        name = f"q{int(q * 100)}"
        place = F.lit(q) * (F.col("size") - 1)
        found += [at(F.floor(place)).alias(f"{name}_low"), at(F.ceil(place)).alias(f"{name}_high")]
        low, high, share = F.col(f"{name}_low"), F.col(f"{name}_high"), place - F.floor(place)
        # Evaluated from the nearer end, as NumPy does.
        results.append(F.when(share >= 0.5, high - (high - low) * (1 - share)).otherwise(low + (high - low) * share).alias(name))
    return rank_values(rows, keys, value).groupBy(*keys).agg(*found).select(*keys, *results)
