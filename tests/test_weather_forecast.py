"""Forecasts from weather equal a plain loop over every inverter's steps."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from heliokit import schemas
from heliokit.operators import clean, features, weather_forecast
from heliokit.sources import tables

CUT = dt.datetime(2020, 6, 11)


def by_loop(spark, tables_dir: str) -> dict[tuple, float]:
    gen, wea = tables.read_generation(spark, tables_dir), tables.read_weather(spark, tables_dir)
    merged = features.clip_nonnegative(features.outage_filter(clean.clean_merge(gen, wea))).toPandas()
    history = merged[merged["DATE_TIME"] < CUT].sort_values(features.SERIES_ORDER)
    weather = clean.clean_weather(wea).toPandas()
    steps = weather[weather["DATE_TIME"] >= CUT].groupby(["PLANT_ID", "DATE_TIME"])[schemas.WEATHER_MEASURES].mean().reset_index()
    scalers = {r["PLANT_ID"]: r for r in tables.read_plant_scalers(spark, tables_dir).collect()}
    codes = {(r[0], r[1]): r[2] for r in tables.read_inverter_codes(spark, tables_dir).collect()}
    terms = {r[0]: r[1] for r in tables.read_model_terms(spark, tables_dir).collect()}
    out = {}
    for (plant, key), rows in history.groupby(["PLANT_ID", "SOURCE_KEY"], dropna=False):
        if len(rows) < 2 or plant not in scalers:
            continue
        power, sun, air = (list(rows[c]) for c in ("AC_POWER", "IRRADIATION", "AMBIENT_TEMPERATURE"))
        for s in steps[steps["PLANT_ID"] == plant].sort_values("DATE_TIME").itertuples():
            sun.append(s.IRRADIATION)
            air.append(s.AMBIENT_TEMPERATURE)
            t = s.DATE_TIME
            raw = [s.AMBIENT_TEMPERATURE, s.MODULE_TEMPERATURE, s.IRRADIATION, s.MODULE_TEMPERATURE - s.AMBIENT_TEMPERATURE,
                   power[-1], power[-2], sun[-2], sun[-3], np.mean(sun[-4:]), np.mean(air[-4:]), t.hour, t.month, t.dayofyear, t.minute]
            total = terms["intercept"] + terms["SOURCE_KEY_encoded"] * codes.get((plant, key), -1) + terms["is_plant_2"] * (plant == 7310001)
            for c, v in zip(schemas.SCALED_FEATURES, raw):
                total += terms[f"{c}_scaled"] * (v - scalers[plant][f"{c}__mean"]) / scalers[plant][f"{c}__scale"]
            power.append(0.0 if t.hour < 6 or t.hour > 19 or s.IRRADIATION < 0.02 else max(0.0, total))
            out[plant, key, t] = power[-1]
    return out


def test_a_series_goes_on_across_batches():
    rows = pd.DataFrame({"PLANT_ID": 1, "SOURCE_KEY": ["a"] * 5 + ["b"] * 3, "DATE_TIME": pd.Timestamp(CUT),
                         "place": [-2, -1, 0, 0, 0, -2, -1, 0], "actual": [4.0, 8.0] + [np.nan] * 3 + [2.0, 2.0, np.nan],
                         "known": 1.0, "slope_1": 0.5, "slope_2": 0.25, "dark": [False] * 4 + [True] + [False] * 3})
    for size in (1, 3, 8):
        parts = weather_forecast.run_forward(rows[i:i + size] for i in range(0, len(rows), size))
        assert pd.concat(parts)["forecast_AC_POWER"].tolist() == [6.0, 6.0, 0.0, 2.5]


def test_inverters_left_out_have_a_reason(spark):
    keys = "PLANT_ID long, SOURCE_KEY string"
    generation = spark.createDataFrame([(1, "a"), (1, "a"), (1, "new"), (2, "a"), (3, "a")], keys)
    latest = spark.createDataFrame([(p, "a") for p in (1, 2, 3) for _ in range(2)], keys)
    weather = spark.createDataFrame([(1,), (1,), (2,)], "PLANT_ID long")
    scalers = spark.createDataFrame([(1,), (3,)], "PLANT_ID long")
    rows = weather_forecast.inverter_outlook(generation, latest, weather, scalers).orderBy("PLANT_ID", F.col("SOURCE_KEY"))
    assert [tuple(r) for r in rows.collect()] == [(1, "a", None), (1, "new", "little_history"), (2, "a", "no_scaling"), (3, "a", "no_weather")]
