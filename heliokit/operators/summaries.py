"""Small daily summaries of readings, from which any period can be summarised.

A summary of one table, plant, day and column holds counts and moments, which add up
exactly, and up to POINTS of the day's values with the number of values that each
stands for. Between two of them lie less than 1 / POINTS of the day's values. Putting
days together drops none of them, so a period's quartiles are off by less than
1 / POINTS of its values, however many days it has and in whatever order they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliokit.operators.clean import valid_time_rows
from heliokit.operators.profile import QUARTILES, SOURCES, long_values
from heliokit.operators.ranks import rank_values
from heliokit.sources.stores import write_table

POINTS = 200
KEYS = ["source", "PLANT_ID", "column_name"]


def daily_summaries(raw: DataFrame, source: str) -> DataFrame:
    """One row for each plant, day and measure of a raw reading table. Null and NaN are no values."""
    keys = [*KEYS, "reading_date"]
    rows = valid_time_rows(raw).withColumn("reading_date", F.to_date("DATE_TIME"))
    values = long_values(rows, source, SOURCES[source], keep=["reading_date"])
    moments = values.groupBy(*keys).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("value")).alias("squares"), F.min("value").alias("min"), F.max("value").alias("max"))
    # A value is kept where the running count reaches another POINTS-th of the day.
    upto = F.col("before") + F.col("copies")
    kept = rank_values(values, keys, "value").where(f"(before + copies) * {POINTS} div size > before * {POINTS} div size")
    points = kept.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(upto.alias("upto"), "value"))).alias("points"))
    stands_for = F.transform("points", lambda p, i: F.struct(
        p["value"].alias("value"), (p["upto"] - F.coalesce(F.get("points", i - 1)["upto"], F.lit(0))).alias("rows")))
    return moments.join(points.select(*keys, stands_for.alias("points")), keys, "left")


def add_delivery(gen_raw: DataFrame, weather_raw: DataFrame, path: str, delivery: str) -> None:
    """Store the daily summaries of a delivery beside those of earlier ones, which are not read.

    A delivery given again under its name replaces itself.
    """
    write_table(daily_summaries(gen_raw, "generation").unionByName(daily_summaries(weather_raw, "weather")), f"{path}/delivery={delivery}")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The daily summaries of all deliveries; a day has one from each that brought readings of it."""
    return spark.read.parquet(path)


def period_summaries(daily: DataFrame, period: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max for each value of the column ``period`` of daily summaries.

    Each quartile is one of the values. Without values, count is 0 and the rest null.
    """
    keys = [*KEYS, period]
    group = Window.partitionBy(*keys)
    size = F.sum("count")
    mean = F.try_divide(F.sum(F.col("count") * F.col("mean")).over(group), size.over(group))
    moments = (daily.withColumn("all_mean", mean).groupBy(*keys).agg(
        size.alias("count"), F.max("all_mean").alias("mean"),
        F.sum(F.col("squares") + F.col("count") * F.pow(F.col("mean") - F.col("all_mean"), 2)).alias("squares"),
        F.min("min").alias("min"), F.max("max").alias("max"))
        .withColumn("std", F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1)))))
    points = daily.select(*keys, F.inline("points")).groupBy(*keys, "value").agg(F.sum("rows").alias("rows"))
    ranked = points.select(*keys, "value", F.sum("rows").over(group.orderBy("value")).alias("upto"), F.sum("rows").over(group).alias("size"))
    quartiles = ranked.groupBy(*keys).agg(*(
        F.min(F.when(F.col("upto") >= F.ceil(F.col("size") * q), F.col("value"))).alias(f"q{int(q * 100)}") for q in QUARTILES))
    return moments.join(quartiles, keys, "left").select(
        "source", "PLANT_ID", period, "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
