"""The band around a trend line, from resampled rows.

Each resample draws as many rows as a plant has, with replacement. A plant's rows are
numbered and cut into blocks. How many of a resample's draws fall on a block follows
from halving the blocks again and again, with the same random splits wherever they are
looked up, so each block draws its share alone and all shares add up to the whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliokit.functions.numeric import is_missing
from heliokit.operators.profile import trend_line
from heliokit.operators.ranks import rank_values

RESAMPLES = 1000
POINTS = 100
SEED = 7
BLOCK_ROWS = 1 << 14
SUMS_SCHEMA = "PLANT_ID long, resample int, n double, x double, y double, xx double, xy double, low double, high double"


def draws_in_block(plant: int, size: int, block: int, resamples: int, block_rows: int) -> np.ndarray:
    """How many of the ``size`` draws of each resample fall on ``block``."""
    first, last = 0, -(-size // block_rows)
    counts = np.full(resamples, size)
    while last - first > 1:
        middle = (first + last) // 2
        share = (middle - first) * block_rows / (min(last * block_rows, size) - first * block_rows)
        left = np.random.default_rng([SEED, plant % 2**64, first, last]).binomial(counts, share)
        if block < middle:
            last, counts = middle, left
        else:
            first, counts = middle, counts - left
    return counts


def resampled_sums(resamples: int, block_rows: int):
    """For one block of a plant's rows, the sums over what each resample draws from it."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["x", "y"])
        plant, size, block = (int(rows[c].iloc[0]) for c in ("PLANT_ID", "size", "block"))
        x, y = (np.repeat(rows[c].to_numpy(), rows["copies"]) for c in ("x", "y"))
        terms = np.stack([np.ones(len(x)), x, y, x * x, x * y], axis=1)
        random = np.random.default_rng([SEED, plant % 2**64, block])
        out = []
        for resample, n in enumerate(draws_in_block(plant, size, block, resamples, block_rows).tolist()):
            if n:
                drawn = random.integers(0, len(x), n)
                sums = np.bincount(drawn, minlength=len(x)) @ terms
                out.append((plant, resample, *sums, x[drawn.min()], x[drawn.max()]))
        return pd.DataFrame(out, columns=["PLANT_ID", "resample", "n", "x", "y", "xx", "xy", "low", "high"])
    return run


def trend_band(readings: DataFrame, resamples: int = RESAMPLES, points: int = POINTS,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each plant's line of DC power on irradiation with its 95 % band, at equally spaced irradiations.

    ``readings`` has PLANT_ID, IRRADIATION and DC_POWER; rows without one of them don't
    count. Resamples of a single irradiation have no line and are left out. Plants of a
    single irradiation have no rows. Equal rows give equal bands, in whatever order.
    """
    known = readings.where(~is_missing(F.col("IRRADIATION")) & ~is_missing(F.col("DC_POWER")))
    lines = (known.groupBy("PLANT_ID").agg(F.min("IRRADIATION").alias("x0"), F.max("IRRADIATION").alias("x1"), F.avg("DC_POWER").alias("y0"))
             .where("x0 < x1").join(trend_line(known), "PLANT_ID"))

    # Equal rows stay together, as copies; one that fills several blocks has its share in each.
    ranked = rank_values(known.select("PLANT_ID", F.struct("IRRADIATION", "DC_POWER").alias("at")), ["PLANT_ID"], "at")
    start, end = F.col("block") * block_rows, (F.col("block") + 1) * block_rows
    blocks = (ranked.withColumn("block", F.explode(F.expr(f"sequence(before div {block_rows}, (before + copies - 1) div {block_rows})")))
              .withColumn("copies", F.least(end, F.col("before") + F.col("copies")) - F.greatest(start, F.col("before")))
              .join(lines.select("PLANT_ID", "x0", "y0"), "PLANT_ID")
              .select("PLANT_ID", "size", "block", "copies", (F.col("at.IRRADIATION") - F.col("x0")).alias("x"),
                      (F.col("at.DC_POWER") - F.col("y0")).alias("y")))
    # Few bytes but much to draw: a fixed number of partitions keeps Spark from joining them in one task.
    parts = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = blocks.repartition(parts, "PLANT_ID", "block").groupBy("PLANT_ID", "block").applyInPandas(resampled_sums(resamples, block_rows), SUMS_SCHEMA)
    drawn = (sums.groupBy("PLANT_ID", "resample")
             .agg(*(F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "xy")), F.min("low").alias("low"), F.max("high").alias("high"))
             .where("low < high")
             .withColumn("slope", F.expr("(xy - x * y / n) / (xx - x * x / n)"))
             .select("PLANT_ID", "slope", F.expr("(y - slope * x) / n").alias("start")))

    x = F.when(F.col("point") == points - 1, F.col("x1")).otherwise(
        F.col("x0") + (F.col("x1") - F.col("x0")) * F.col("point") / (points - 1))
    axis = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).withColumn("IRRADIATION", x)
    value = F.col("y0") + F.col("start") + F.col("slope") * (F.col("IRRADIATION") - F.col("x0"))
    keys = ["PLANT_ID", "point", "IRRADIATION", (F.col("intercept") + F.col("slope_of_all") * F.col("IRRADIATION")).alias("DC_POWER")]
    return (axis.withColumnRenamed("slope", "slope_of_all").join(drawn, "PLANT_ID").groupBy(*keys)
            .agg(F.percentile(value, F.array(F.lit(0.025), F.lit(0.975))).alias("band"))
            .select("PLANT_ID", "point", "IRRADIATION", "DC_POWER", F.col("band")[0].alias("lower"), F.col("band")[1].alias("upper")))
