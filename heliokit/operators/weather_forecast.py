"""Power forecasts from weather alone, each one feeding the lags of the next.

All features but the two power lags follow from weather and the saved state, so Spark
computes that part of every prediction first. What is left is a recursion in two numbers
along an inverter's steps; tasks run through their rows in order and hold nothing else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliokit import schemas
from heliokit.functions.calendar import calendar_features, temp_diff
from heliokit.operators import features, prepare
from heliokit.operators.model import linear_score
from heliokit.operators.scenario import is_dark

# Rows before a step that its features reach back to.
REACH = 3
POWER_LAGS = ("AC_POWER_lag_15m", "AC_POWER_lag_30m")
FORECAST_SCHEMA = "PLANT_ID long, SOURCE_KEY string, DATE_TIME timestamp_ntz, forecast_AC_POWER double"


def latest_rows(merged: DataFrame, cut: dt.datetime) -> DataFrame:
    """Each inverter's last REACH rows before ``cut``, outages aside; ``place`` numbers them up to -1."""
    before = features.prepare_rows(merged.where(F.col("DATE_TIME") < F.lit(str(cut)).cast("timestamp_ntz")))
    backwards = Window.partitionBy(*features.SERIES_KEYS).orderBy(*(F.desc(c) for c in features.SERIES_ORDER))
    return (before.withColumn("place", F.row_number().over(backwards)).where(F.col("place") <= REACH)
            .withColumn("place", -F.col("place"))
            .select(*features.SERIES_KEYS, "DATE_TIME", "place", "AC_POWER", *schemas.WEATHER_MEASURES))


def weather_steps(weather: DataFrame, cut: dt.datetime) -> DataFrame:
    """Cleaned weather from ``cut`` on, one row per plant and time: the mean over its sensors."""
    return (weather.where(F.col("DATE_TIME") >= F.lit(str(cut)).cast("timestamp_ntz"))
            .groupBy("PLANT_ID", "DATE_TIME").agg(*(F.avg(c).alias(c) for c in schemas.WEATHER_MEASURES)))


def inverter_outlook(generation: DataFrame, latest: DataFrame, steps: DataFrame, scalers: DataFrame) -> DataFrame:
    """Every inverter with ``reason``: why it gets no forecast, or null where it gets one.

    Reasons: little_history (fewer than two rows before the cut), no_scaling, no_weather.
    """
    keys = features.SERIES_KEYS
    known = (generation.select(*keys, F.lit(0).alias("row")).union(latest.select(*keys, F.lit(1)))
             .groupBy(*keys).agg(F.sum("row").alias("rows")))
    scaled = scalers.select("PLANT_ID", F.lit(True).alias("scaled"))
    lit = steps.select("PLANT_ID", F.lit(True).alias("has_weather")).distinct()
    reason = (F.when(F.col("rows") < features.WARMUP_ROWS, "little_history").when(F.col("scaled").isNull(), "no_scaling")
              .when(F.col("has_weather").isNull(), "no_weather"))
    return known.join(scaled, "PLANT_ID", "left").join(lit, "PLANT_ID", "left").select(*keys, reason.alias("reason"))


def run_forward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Forecast the steps of series that arrive one after another, each in order of time."""
    series, last, before = None, 0.0, 0.0
    columns = ["PLANT_ID", "SOURCE_KEY", "actual", "known", "slope_1", "slope_2", "dark"]
    for batch in batches:
        powers = []
        for plant, key, actual, known, slope_1, slope_2, dark in zip(*(batch[c].tolist() for c in columns)):
            if (plant, key) != series:
                series, last, before = (plant, key), 0.0, 0.0
            if actual == actual:
                power = actual
            else:
                power = 0.0 if dark else max(0.0, known + slope_1 * last + slope_2 * before)
            last, before = power, last
            powers.append(power)
        out = batch[["PLANT_ID", "SOURCE_KEY", "DATE_TIME"]].assign(forecast_AC_POWER=powers)
        yield out[batch["place"] == 0]


def forecast_steps(latest: DataFrame, steps: DataFrame, scalers: DataFrame, codes: DataFrame,
                   coefficients: dict[str, float], plant_2: int) -> DataFrame:
    """One forecast per weather step and inverter that has two or more rows in ``latest`` and saved scaling."""
    keys = features.SERIES_KEYS
    inverters = latest.groupBy(*keys).agg(F.count("*").alias("rows")).where(F.col("rows") >= features.WARMUP_ROWS).drop("rows")
    ahead = inverters.join(steps, "PLANT_ID").withColumns({"place": F.lit(0), "AC_POWER": F.lit(None).cast("double")})
    # Dealt out by inverter, since a join by plant leaves all of a plant's rows in one task.
    joint = prepare.label_encode(latest.unionByName(ahead), codes).join(scalers, "PLANT_ID").repartition(*keys)
    series = Window.partitionBy(*keys).orderBy("DATE_TIME", "place")
    rows = features.lag_features(temp_diff(calendar_features(joint)), cols=("IRRADIATION",), series=series)
    rows = features.rolling_mean(rows, series=series)

    values = {f"{c}_scaled": ((F.lit(0.0) if c in POWER_LAGS else F.col(c)) - F.col(f"{c}__mean")) / F.col(f"{c}__scale")
              for c in schemas.SCALED_FEATURES}
    values |= {"SOURCE_KEY_encoded": F.col("SOURCE_KEY_encoded"), "is_plant_2": (F.col("PLANT_ID") == plant_2).cast("int")}
    slopes = [(F.lit(coefficients[f"{c}_scaled"]) / F.col(f"{c}__scale")).alias(f"slope_{i}") for i, c in enumerate(POWER_LAGS, 1)]
    known = rows.select(*keys, "DATE_TIME", "place", F.col("AC_POWER").alias("actual"),
                        linear_score(coefficients, values=values).alias("known"), *slopes,
                        is_dark(F.col("hour"), F.col("IRRADIATION")).alias("dark"))
    return known.sortWithinPartitions(*keys, "DATE_TIME", "place").mapInPandas(run_forward, FORECAST_SCHEMA)
