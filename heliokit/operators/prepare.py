"""Train/test split, per-plant key codes and per-plant standard scaling.

All fitted state comes from training rows only and is kept as small tables
(one row per plant and inverter for codes, one row per plant for scaling),
so test rows can never change it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliokit import schemas
from heliokit.operators.ranks import rank_values

DEFAULT_CUT = dt.datetime(2020, 6, 11, 0, 0, 0)


def time_split(df: DataFrame, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Add ``split``: 'train' before ``cut``, 'test' from it on."""
    return df.withColumn("split", F.when(F.col("DATE_TIME") < F.lit(str(cut)).cast("timestamp_ntz"),
                                         F.lit("train")).otherwise(F.lit("test")))


def label_encoder_fit(train: DataFrame) -> DataFrame:
    """Per plant, number distinct training keys 0..k-1 in binary string order.

    Works on the distinct (plant, key) set, whose size is the inverter count.
    """
    keys = train.select("PLANT_ID", "SOURCE_KEY").distinct()
    return rank_values(keys, ["PLANT_ID"], "SOURCE_KEY").select(
        "PLANT_ID", "SOURCE_KEY", F.col("before").cast("int").alias("SOURCE_KEY_encoded"))


def label_encode(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add SOURCE_KEY_encoded; a key unseen in training gets -1."""
    return (df.join(codes, ["PLANT_ID", "SOURCE_KEY"], "left")
              .withColumn("SOURCE_KEY_encoded",
                          F.coalesce(F.col("SOURCE_KEY_encoded"), F.lit(-1)).cast("int")))


def scaler_fit(train: DataFrame, cols=tuple(schemas.SCALED_FEATURES)) -> DataFrame:
    """Per plant, mean and population std of each column; a constant column scales by 1.

    One row per plant with ``<col>__mean`` and ``<col>__scale`` columns.
    """
    aggs = []
    for c in cols:
        aggs.append(F.avg(c).alias(f"{c}__mean"))
        # Summed deviations of a constant column can differ from 0 by rounding.
        aggs.append(F.when(F.min(c) == F.max(c), 1.0).otherwise(F.stddev_pop(c)).alias(f"{c}__scale"))
    return train.groupBy("PLANT_ID").agg(*aggs)


def scaler_long(stats: DataFrame, cols=tuple(schemas.SCALED_FEATURES)) -> DataFrame:
    """Wide per-plant scaler state to (PLANT_ID, feature, position, mean, scale)."""
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"),
                                 F.col(f"{c}__mean").alias("mean"),
                                 F.col(f"{c}__scale").alias("scale"))
                        for i, c in enumerate(cols)])
    return stats.select("PLANT_ID", F.inline(entries))


def scaler_transform(df: DataFrame, stats: DataFrame, cols=tuple(schemas.SCALED_FEATURES),
                     how: str = "inner") -> DataFrame:
    """Add ``<col>_scaled = (x - mean) / scale`` from the plant's state.

    The state has one row per plant; rows of a plant without state
    drop out, or with ``how="left"`` stay with null values.
    """
    joined = df.join(stats, "PLANT_ID", how)
    scaled = {f"{c}_scaled": (F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__scale") for c in cols}
    drop = [f"{c}__{k}" for c in cols for k in ("mean", "scale")]
    return joined.withColumns(scaled).drop(*drop)


def scale_split(features: DataFrame, cut: dt.datetime = DEFAULT_CUT):
    """Split, fit codes and scaling on train rows, transform both splits.

    Returns ``(scaled, codes, stats)``: the scaled table in its published
    column order and the two fitted state tables.
    """
    split = time_split(features, cut)
    train = split.filter(F.col("split") == "train")
    codes = label_encoder_fit(train)
    stats = scaler_fit(train)
    scaled = scaler_transform(label_encode(split, codes), stats)
    return scaled.select(*schemas.SCALED_COLUMNS), codes, stats


def plant_indicator(df: DataFrame, plant_id: int) -> DataFrame:
    """Add the 0/1 column is_plant_2 for the given plant."""
    return df.withColumn("is_plant_2", (F.col("PLANT_ID") == F.lit(plant_id)).cast("int"))


def split_summary(scaled: DataFrame) -> DataFrame:
    """Rows and time range per split and plant, per split, and overall."""
    return (scaled.rollup("split", "PLANT_ID")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.min("DATE_TIME").alias("first_time"),
                       F.max("DATE_TIME").alias("last_time")))
