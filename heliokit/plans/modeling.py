"""Jobs from merged readings to features, scaled sets, a fitted model and hold-out scores."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliokit import schemas
from heliokit.operators import clean, feature_store, features, metrics, model, plant_models, prepare
from heliokit.plans.common import (DEFAULT_PLANT_2, UNSCORED, feature_rows, raw_readings, score_rows,
                                   scale_features, scaled_rows, scored_test_rows, stored_model)
from heliokit.plans.readings import clean_merge_stage
from heliokit.session import new_run_dir
from heliokit.sources import tables
from heliokit.sources.stores import (StageStore, metrics_json_sink, read_table, write_table)

log = logging.getLogger(__name__)

FEATURES_SCHEMA = T.StructType(
    [f for f in schemas.MERGED.fields]
    + [T.StructField(c, T.IntegerType()) for c in ("hour", "month", "day_of_year", "minute")]
    + [T.StructField(c, T.DoubleType()) for c in schemas.FEATURE_COLUMNS[15:]])

SCALED_SCHEMA = T.StructType(
    [T.StructField("split", T.StringType()), T.StructField("DATE_TIME", T.TimestampNTZType()),
     T.StructField("PLANT_ID", T.LongType()), T.StructField("SOURCE_KEY", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("AC_POWER", "DC_POWER", "DAILY_YIELD", "TOTAL_YIELD")]
    + [T.StructField("SOURCE_KEY_encoded", T.IntegerType())]
    + [T.StructField(f"{c}_scaled", T.DoubleType()) for c in schemas.SCALED_FEATURES])

BACKTEST_CUTS = (dt.datetime(2020, 5, 28), dt.datetime(2020, 6, 4), dt.datetime(2020, 6, 11))

PLANT_MODELS_SCHEMA = ("PLANT_ID long, train_rows long, test_rows long, own_MAE double, own_RMSE double, "
                       "pooled_MAE double, pooled_RMSE double")

BACKTEST_SCHEMA = ("cut timestamp_ntz, scope string, train_rows long, test_rows long, MAE double, RMSE double, "
                   "R2_Score double")

PREDICTION_COLUMNS = ["DATE_TIME", "PLANT_ID", "SOURCE_KEY", "AC_POWER", "SOURCE_KEY_encoded",
                      "is_plant_2", "predicted_AC_POWER"]


def feature_stage(stages: StageStore, merged: DataFrame) -> DataFrame:
    """Write the feature table per plant, and log how many rows of each plant it leaves out.

    The rows left out are written beside it, in folders that reading the features skips.
    """
    schema = T.StructType([*FEATURES_SCHEMA.fields, T.StructField("removed", T.StringType())])
    rows = stages.table("features", lambda: features.build_features_with_removed(merged),
                        schema=schema, partition_by=["removed", "PLANT_ID"])
    if stages.actions["features"] == "built":
        for r in rows.where("removed <> 'no'").groupBy("PLANT_ID", "removed").count().orderBy("PLANT_ID", "removed").toLocalIterator():
            log.info("features of plant %s: %d %s rows removed", r["PLANT_ID"], r["count"], r["removed"])
    return rows.where("removed = 'no'").drop("removed")


def scale_stage(stages: StageStore, feats: DataFrame, cut: dt.datetime = prepare.DEFAULT_CUT) -> DataFrame:
    """Fit per-plant codes and scaling on train rows; write state and scaled sets."""
    split = prepare.time_split(feats, cut)
    train = split.filter(F.col("split") == "train")
    codes = stages.table("state_key_codes", lambda: prepare.label_encoder_fit(train))
    stats = stages.table("state_scaler_wide", lambda: prepare.scaler_fit(train))
    stages.table("state_scaler", lambda: prepare.scaler_long(stats))
    return stages.table(
        "scaled",
        lambda: prepare.scaler_transform(prepare.label_encode(split, codes), stats)
                       .select(*schemas.SCALED_COLUMNS),
        schema=SCALED_SCHEMA, partition_by=["split", "PLANT_ID"])


def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table from raw readings, written per plant."""
    gen, wea = raw_readings(spark, tables_dir)
    stages = StageStore(spark, new_run_dir(spark, "features"))
    return feature_stage(stages, clean.clean_merge(gen, wea))


def update_feature_table(spark: SparkSession, tables_dir: str, since: dt.datetime = prepare.DEFAULT_CUT) -> DataFrame:
    """A stored feature table of the readings received before ``since``, brought up to date with all later ones."""
    path = new_run_dir(spark, "feature-store")
    earlier = F.col("received_at") < F.lit(str(since)).cast("timestamp_ntz")
    readings = raw_readings(spark, tables_dir)
    for part in (earlier, ~earlier):
        feature_store.update_features(*(rows.where(part) for rows in readings), path)
    return feature_store.read_features(spark, path)


def scale_split_features(spark: SparkSession, tables_dir: str,
                         cut: dt.datetime = prepare.DEFAULT_CUT) -> DataFrame:
    """Scaled train and test rows plus stored per-plant state."""
    gen, wea = raw_readings(spark, tables_dir)
    stages = StageStore(spark, new_run_dir(spark, "scale-split"))
    return scale_stage(stages, feature_stage(stages, clean.clean_merge(gen, wea)), cut)


def publish_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish scaled sets per split and plant; read back and check row counts."""
    scaled, _, _ = scaled_rows(spark, tables_dir)
    path = f"{new_run_dir(spark, 'publish')}/published"
    write_table(scaled, path, ["split", "PLANT_ID"])
    expected = scaled.groupBy("split", "PLANT_ID").agg(F.count(F.lit(1)).alias("expected"))
    back = (read_table(spark, path, SCALED_SCHEMA)
            .groupBy("split", "PLANT_ID").agg(F.count(F.lit(1)).alias("rows")))
    check = expected.join(back, ["split", "PLANT_ID"], "full").cache()
    bad = check.filter(F.col("rows").isNull() | F.col("expected").isNull()
                       | (F.col("rows") != F.col("expected"))).limit(5).collect()
    if bad:
        raise RuntimeError(f"published folders do not match their input: {bad}")
    return check.select("split", "PLANT_ID", "rows")


def fit_model(spark: SparkSession, scaled: DataFrame, plant_2: int = DEFAULT_PLANT_2) -> DataFrame:
    """Pooled OLS over train rows of all plants."""
    train = prepare.plant_indicator(scaled.filter(F.col("split") == "train"), plant_2)
    return model.ols_fit(spark, train)


def train_metrics(scaled: DataFrame, coefficients: dict[str, float],
                  plant_2: int = DEFAULT_PLANT_2) -> DataFrame:
    """rows, MAE, RMSE and R2 of the fitted model on its own train rows."""
    scored = score_rows(scaled.filter(F.col("split") == "train"), coefficients, plant_2)
    return metrics.scope_metrics(scored, ["rows", "MAE", "RMSE", "R2_Score"])


def train_stage(spark: SparkSession, stages: StageStore, scaled: DataFrame,
                plant_2: int = DEFAULT_PLANT_2) -> dict[str, float]:
    """Fit, store the model terms, and log the training fit."""
    terms = stages.table("state_model_terms", lambda: fit_model(spark, scaled, plant_2),
                         schema=schemas.MODEL_TERMS)
    coefficients = model.load_terms(terms)
    for r in train_metrics(scaled, coefficients, plant_2).collect():
        log.info("train fit %s: MAE %.4f RMSE %.4f R2 %.4f", r["scope"], r["MAE"], r["RMSE"], r["R2_Score"])
    return coefficients


def train_pooled_model(spark: SparkSession, tables_dir: str, plant_2: int = DEFAULT_PLANT_2) -> DataFrame:
    """Fit and store the pooled model; return its (term, coefficient) rows."""
    stages = StageStore(spark, new_run_dir(spark, "train"))
    scaled, _, _ = scaled_rows(spark, tables_dir)
    train_stage(spark, stages, scaled, plant_2)
    return read_table(spark, stages.path("state_model_terms"), schemas.MODEL_TERMS)


def train_plant_models(spark: SparkSession, tables_dir: str, plant_2: int = DEFAULT_PLANT_2) -> DataFrame:
    """Fit each plant a model of its own, and compare it with the pooled one on the plant's hold-out rows.

    The terms of all models are stored. Without any train rows there is no row.
    """
    stages = StageStore(spark, new_run_dir(spark, "plant-models"))
    scaled, _, _ = scaled_rows(spark, tables_dir)
    train = scaled.where("split = 'train'")
    if train.isEmpty():
        return spark.createDataFrame([], PLANT_MODELS_SCHEMA)
    own = stages.table("state_plant_terms", lambda: plant_models.fit_plants(train))
    pooled = stages.table("state_model_terms", lambda: fit_model(spark, scaled, plant_2), schema=schemas.MODEL_TERMS)
    return plant_models.compare_models(plant_models.predict_plants(score_rows(scaled, model.load_terms(pooled), plant_2), own))


def train_fit_metrics(spark: SparkSession, tables_dir: str, plant_2: int = DEFAULT_PLANT_2) -> DataFrame:
    """Training-set MAE, RMSE and R2 of a freshly fitted pooled model."""
    scaled, _, _ = scaled_rows(spark, tables_dir)
    coefficients = model.load_terms(fit_model(spark, scaled, plant_2))
    return train_metrics(scaled, coefficients, plant_2)


def score_holdout_rows(spark: SparkSession, tables_dir: str, plant_2: int = DEFAULT_PLANT_2) -> DataFrame:
    """Hold-out predictions of the stored model, written per plant."""
    stages = StageStore(spark, new_run_dir(spark, "score"))
    scored = scored_test_rows(spark, tables_dir, plant_2, UNSCORED).select(*PREDICTION_COLUMNS)
    return stages.table("predictions", lambda: scored, partition_by=["PLANT_ID"]).select(*PREDICTION_COLUMNS)


def score_new_readings(spark: SparkSession, tables_dir: str, plant_2: int = DEFAULT_PLANT_2) -> DataFrame:
    """Predict the power of a delivery of readings with saved scaling, codes and model.

    Nothing is fitted. Inverters without a code get -1; plants without saved
    scaling get null predictions and are listed in a table beside the predictions.
    """
    coefficients = stored_model(spark, tables_dir)
    scalers = tables.read_plant_scalers(spark, tables_dir)
    stages = StageStore(spark, new_run_dir(spark, "score-new"))
    rows = stages.table("features", lambda: feature_rows(spark, tables_dir))
    stages.table("plants_without_state", lambda: rows.join(scalers, "PLANT_ID", "left_anti")
                 .groupBy("PLANT_ID").agg(F.count(F.lit(1)).alias("rows")))
    coded = prepare.label_encode(rows, tables.read_inverter_codes(spark, tables_dir))
    scored = score_rows(prepare.scaler_transform(coded, scalers, how="left"), coefficients, plant_2)
    columns = ["DATE_TIME", "PLANT_ID", "SOURCE_KEY", "AC_POWER", "SOURCE_KEY_encoded", "predicted_AC_POWER"]
    known = F.when(F.col("IRRADIATION_scaled").isNotNull(), F.col("predicted_AC_POWER"))
    return stages.table("predictions", lambda: scored.withColumn("predicted_AC_POWER", known).select(*columns),
                        partition_by=["PLANT_ID"]).select(*columns)


def backtest(stages: StageStore, feats: DataFrame, cut: dt.datetime, horizon: dt.timedelta, plant_2: int) -> DataFrame:
    """Fit on the rows before ``cut`` and measure the fit on those of the ``horizon`` after it.

    A cut with no rows before it gives no rows.
    """
    if feats.where(F.col("DATE_TIME") < F.lit(str(cut)).cast("timestamp_ntz")).isEmpty():
        return stages.spark.createDataFrame([], BACKTEST_SCHEMA)
    rows = feats.where(F.col("DATE_TIME") < F.lit(str(cut + horizon)).cast("timestamp_ntz"))
    scaled, _, _ = scale_features(stages, rows, cut, f"-{cut:%Y%m%d%H%M%S}")
    scored = score_rows(scaled, model.load_terms(fit_model(stages.spark, scaled, plant_2)), plant_2)
    train = metrics.scope_metrics(scored.where("split = 'train'"), ["rows"]).withColumnRenamed("rows", "train_rows")
    test = metrics.scope_metrics(scored.where("split = 'test'"), ["rows", "MAE", "RMSE", "R2_Score"])
    return test.join(train, "scope").select(F.lit(str(cut)).cast("timestamp_ntz").alias("cut"), "scope", "train_rows",
                                            F.col("rows").alias("test_rows"), "MAE", "RMSE", "R2_Score")


def rolling_backtest(spark: SparkSession, tables_dir: str, cuts: tuple[dt.datetime, ...] = BACKTEST_CUTS,
                     horizon: dt.timedelta = dt.timedelta(days=7), plant_2: int = DEFAULT_PLANT_2) -> DataFrame:
    """Accuracy over several weeks: at each cut, refit on what came before and score what follows."""
    stages = StageStore(spark, new_run_dir(spark, "backtest"))
    feats = stages.table("features", lambda: feature_rows(spark, tables_dir))
    return reduce(DataFrame.unionByName, [backtest(stages, feats, cut, horizon, plant_2) for cut in cuts])


def evaluation_stage(stages: StageStore, scored: DataFrame) -> DataFrame:
    """Write predictions per plant and metrics JSON; return unrounded metrics."""
    preds = stages.table("predictions", lambda: scored, partition_by=["PLANT_ID"])
    report = metrics.regression_metrics(preds)
    metrics_json_sink(metrics.rounded_metrics(report, {"MAE": 4, "RMSE": 4, "R2_Score": 4}),
                      stages.path("metrics_json"))
    return report


def evaluate_holdout(spark: SparkSession, tables_dir: str, plant_2: int = DEFAULT_PLANT_2) -> DataFrame:
    """MAE, RMSE and R2 of the stored model per plant and combined."""
    stages = StageStore(spark, new_run_dir(spark, "evaluate"))
    return evaluation_stage(stages, scored_test_rows(spark, tables_dir, plant_2))


def holdout_accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity and volume accuracy per plant and combined; JSON and long form written."""
    run = new_run_dir(spark, "accuracy")
    report = metrics.accuracy_report(scored_test_rows(spark, tables_dir)).checkpoint(eager=True)
    metrics_json_sink(metrics.rounded_metrics(report, {
        "MAE": 4, "Max_Capacity_kW": 4, "Capacity_Accuracy_Percent": 2, "Volume_Accuracy_Percent": 2}),
        f"{run}/accuracy_json")
    write_table(metrics.accuracy_long(report), f"{run}/accuracy_long")
    return report


def accuracy_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity and volume accuracy as long rows for charting."""
    return metrics.accuracy_long(metrics.accuracy_report(scored_test_rows(spark, tables_dir)))


def daylight_mape(spark: SparkSession, tables_dir: str, min_actual: float = 10.0) -> DataFrame:
    """MAPE over daylight hold-out rows per plant and combined."""
    return metrics.daylight_mape(scored_test_rows(spark, tables_dir), min_actual)


def tolerance_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of hold-out predictions within 10, 20, 50 and 100 kW."""
    return metrics.tolerance_bands(scored_test_rows(spark, tables_dir))


def holdout_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hold-out figure per plant and combined, in one pass."""
    return metrics.scorecard(scored_test_rows(spark, tables_dir))


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parity-plot pairs with each plant's axis bound."""
    return metrics.actual_vs_predicted(scored_test_rows(spark, tables_dir, without=UNSCORED))


def series_slice(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Three days of actual and predicted power of each plant's first inverter."""
    return metrics.series_slice(scored_test_rows(spark, tables_dir), days)


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and time ranges per split and plant, per split and overall."""
    scaled, _, _ = scaled_rows(spark, tables_dir)
    return prepare.split_summary(scaled)


def run_to_accuracy(spark: SparkSession, gen_raw: DataFrame, weather_raw: DataFrame, run_dir: str,
                    plant_2: int = DEFAULT_PLANT_2, cut: dt.datetime = prepare.DEFAULT_CUT) -> DataFrame:
    """Clean, featurise, scale, fit and evaluate, resuming from finished stages in ``run_dir``."""
    stages = StageStore(spark, run_dir)
    merged = clean_merge_stage(stages, gen_raw, weather_raw)
    feats = feature_stage(stages, merged)
    scaled = scale_stage(stages, feats, cut)
    coefficients = train_stage(spark, stages, scaled, plant_2)
    scored = score_rows(scaled.filter(F.col("split") == "test"), coefficients, plant_2)
    preds = stages.table("predictions", lambda: scored.select(*PREDICTION_COLUMNS),
                         partition_by=["PLANT_ID"])
    names = ["MAE", "RMSE", "R2_Score", "Max_Capacity_kW", "Capacity_Accuracy_Percent",
             "Volume_Accuracy_Percent"]
    report = stages.table("metrics", lambda: metrics.scope_metrics(preds, names))
    if not stages.done("metrics_json"):
        metrics_json_sink(metrics.rounded_metrics(report, {
            "MAE": 4, "RMSE": 4, "R2_Score": 4, "Max_Capacity_kW": 4,
            "Capacity_Accuracy_Percent": 2, "Volume_Accuracy_Percent": 2}), stages.path("metrics_json"))
    return report.select("scope", *names)


def readings_to_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end from raw readings to hold-out error and accuracy per plant."""
    gen, wea = raw_readings(spark, tables_dir)
    return run_to_accuracy(spark, gen, wea, new_run_dir(spark, "end-to-end"))


def feature_build(spark: SparkSession, gen_raw: DataFrame, weather_raw: DataFrame,
                  run_dir: str, stop_after: str | None = None) -> dict[str, str]:
    """Run (or resume) the cleaning and feature stages; return what each stage did."""
    stages = StageStore(spark, run_dir)
    merged = clean_merge_stage(stages, gen_raw, weather_raw)
    if stop_after != "merged":
        feature_stage(stages, merged)
    return dict(stages.actions)


def resume_feature_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop after cleaning, restart, and report each stage's action and rows.

    The restart reuses the finished cleaning stage and builds only the
    feature stage; the report lists both runs.
    """
    gen, wea = raw_readings(spark, tables_dir)
    run = new_run_dir(spark, "resume")
    first = feature_build(spark, gen, wea, run, stop_after="merged")
    second = feature_build(spark, gen, wea, run)
    stages = StageStore(spark, run)
    rows = []
    for attempt, actions in (("first", first), ("restart", second)):
        for stage, action in actions.items():
            rows.append((attempt, stage, action))
    report = spark.createDataFrame(rows, "attempt string, stage string, action string")
    counts = (read_table(spark, stages.path("merged")).select(F.lit("merged").alias("stage"))
              .unionByName(read_table(spark, stages.path("features")).where("removed = 'no'").select(F.lit("features").alias("stage")))
              .unionByName(read_table(spark, stages.path("quarantine")).select(F.lit("quarantine").alias("stage")))
              .groupBy("stage").agg(F.count(F.lit(1)).alias("rows")))
    return report.join(counts, "stage", "left").select("attempt", "stage", "action", "rows")
