"""Building blocks shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliokit import schemas
from heliokit.operators import clean, features, model, prepare
from heliokit.session import apply_job_conf, new_run_dir
from heliokit.sources import tables
from heliokit.sources.stores import StageStore

DEFAULT_PLANT_2 = 7310001
#: Measures that are neither features of the model nor its target.
UNSCORED = ("DC_POWER", "DAILY_YIELD", "TOTAL_YIELD", "WEATHER_SENSOR_KEY")


def raw_readings(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Raw generation and weather tables with their declared schemas.

    Parsing times is much of the work on them, so generation readings that a few tasks
    would read are dealt out by inverter first. Larger tables have tasks enough.
    """
    apply_job_conf(spark)
    gen = tables.read_generation(spark, tables_dir)
    if gen.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        gen = gen.repartition("PLANT_ID", "SOURCE_KEY")
    return gen, tables.read_weather(spark, tables_dir)


def merged_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned merged table as a lazy plan."""
    gen, wea = raw_readings(spark, tables_dir)
    return clean.clean_merge(gen, wea)


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table as a lazy plan."""
    return features.build_features(merged_readings(spark, tables_dir))


def scale_features(stages: StageStore, feats: DataFrame, cut: dt.datetime, label: str = ""):
    """(scaled, codes, stats) of stored features, with the codes and the scaling stored too.

    Both are small, so the rows are scaled wherever they are read. A stored copy of
    all scaled rows would take as much room as the features themselves.
    """
    split = prepare.time_split(feats, cut)
    train = split.where("split = 'train'")
    codes = stages.table(f"state_key_codes{label}", lambda: prepare.label_encoder_fit(train))
    stats = stages.table(f"state_scaler_wide{label}", lambda: prepare.scaler_fit(train))
    scaled = prepare.scaler_transform(prepare.label_encode(split, codes), stats)
    return scaled.select(*(c for c in schemas.SCALED_COLUMNS if c in scaled.columns)), codes, stats


def scaled_rows(spark: SparkSession, tables_dir: str, cut: dt.datetime = prepare.DEFAULT_CUT, without: tuple[str, ...] = ()):
    """(scaled, codes, stats) from the raw tables.

    The features are written once: the codes, the scaling and the rows all read them.
    Measures that the caller does not use can be left out; they take much of the room.
    """
    stages = StageStore(spark, new_run_dir(spark, "features"))
    return scale_features(stages, stages.table("features", lambda: feature_rows(spark, tables_dir).drop(*without)), cut)


def stored_model(spark: SparkSession, tables_dir: str) -> dict[str, float]:
    """Coefficients of the stored model; fails clearly when state is missing."""
    return model.load_terms(tables.read_model_terms(spark, tables_dir))


def stored_scaler(spark: SparkSession, tables_dir: str) -> tuple[dict[str, float], dict[str, float]]:
    """Means and scales of the stored scaler (14 rows), validated."""
    rows = tables.read_scaler_stats(spark, tables_dir).collect()
    means = {r["feature"]: r["mean"] for r in rows}
    scales = {r["feature"]: r["scale"] for r in rows}
    missing = [f for f in schemas.SCALED_FEATURES if f not in means]
    if missing:
        raise ValueError(f"scaler state is missing features: {missing}")
    if any(not scales[f] for f in schemas.SCALED_FEATURES):
        raise ValueError("scaler state has a zero scale")
    return means, scales


def score_rows(rows: DataFrame, coefficients: dict[str, float], plant_2: int = DEFAULT_PLANT_2) -> DataFrame:
    """Add is_plant_2 and the clipped prediction to scaled rows."""
    return model.ols_predict(prepare.plant_indicator(rows, plant_2), coefficients)


def scored_test_rows(spark: SparkSession, tables_dir: str, plant_2: int = DEFAULT_PLANT_2,
                     without: tuple[str, ...] = ()) -> DataFrame:
    """Hold-out rows scored by the stored model (lazy), ``without`` measures that the caller does not use."""
    scaled, _, _ = scaled_rows(spark, tables_dir, without=without)
    test = scaled.filter(F.col("split") == "test")
    return score_rows(test, stored_model(spark, tables_dir), plant_2)
