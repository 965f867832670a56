"""What jobs on readings move and store, which must stay in proportion to the readings."""

from __future__ import annotations

import os

import pytest

from heliokit import schemas
from heliokit.operators import clean, features, pairing
from heliokit.plans import modeling, readings
from heliokit.plans.common import merged_readings
from heliokit.sources import tables
from heliokit.sources.stores import StageStore


@pytest.mark.parametrize("job", [modeling.rolling_backtest, modeling.train_pooled_model, modeling.train_fit_metrics,
                                 modeling.train_plant_models])
def test_scaled_rows_are_not_stored_beside_the_features(spark, sf0001, monkeypatch, job):
    stored, table = [], StageStore.table

    def recorded(self, name, *args, **kwargs):
        stored.append(name)
        return table(self, name, *args, **kwargs)
    monkeypatch.setattr(StageStore, "table", recorded)
    job(spark, sf0001)
    assert "features" in stored
    assert not [name for name in stored if name.startswith("scaled")]


@pytest.mark.parametrize("build", [features.build_features, features.build_features_with_removed])
def test_what_follows_from_a_row_alone_is_not_moved_with_the_series(spark, sf0001, build):
    plan = build(merged_readings(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert "dayofyear(" in plan[:plan.index("Window")]
    assert "dayofyear(" not in plan[plan.index("Window"):]


def test_cleaning_and_joining_move_each_table_once(spark, sf0001):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        merged = clean.clean_merge(tables.read_generation(spark, sf0001), tables.read_weather(spark, sf0001))
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert plan.count("Exchange hashpartitioning(") == 2


def test_publishing_keeps_no_second_copy_of_the_scaled_rows(spark, sf0001, monkeypatch):
    copies = []
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda self, eager=True: copies.append(self) or self)
    assert modeling.publish_train_test(spark, sf0001).count() > 0
    assert not copies


@pytest.mark.parametrize("job", [modeling.actual_vs_predicted, modeling.score_holdout_rows])
def test_scoring_stores_no_measures_that_it_does_not_use(spark, sf0001, monkeypatch, job):
    columns, table = {}, StageStore.table

    def recorded(self, name, *args, **kwargs):
        rows = table(self, name, *args, **kwargs)
        columns[name] = set(rows.columns)
        return rows
    monkeypatch.setattr(StageStore, "table", recorded)
    assert job(spark, sf0001).count() > 0
    assert "IRRADIATION" in columns["features"]
    assert not columns["features"] & {"DC_POWER", "DAILY_YIELD", "TOTAL_YIELD"}


def test_logger_files_are_parsed_once_for_rejects_and_merge(spark, tmp_path, monkeypatch):
    key = [("2020-06-01 10:00:00", 1, "a"), ("no time", 1, "a")]
    for name, measures in (("generation", schemas.GEN_MEASURES), ("weather", schemas.WEATHER_MEASURES)):
        rows = [k + (0.5,) * len(measures) for k in key]
        spark.createDataFrame(rows, ["DATE_TIME", "PLANT_ID", "SOURCE_KEY", *measures]).write.csv(f"{tmp_path}/{name}", header=True)
    sources, merge = [], clean.clean_merge
    monkeypatch.setattr(clean, "clean_merge", lambda *raw: sources.extend(f for df in raw for f in df.inputFiles()) or merge(*raw))
    merged = readings.merge_csv_readings(spark, f"{tmp_path}/generation", f"{tmp_path}/weather", f"{tmp_path}/out")
    assert merged.count() == 1
    assert sources and all(f.endswith(".parquet") for f in sources)


def test_series_are_dealt_out_in_the_order_of_their_plants(spark, sf0001):
    plan = features.build_features_with_removed(merged_readings(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(PLANT_ID" in plan
    assert "hashpartitioning(PLANT_ID" not in plan[:plan.index("rangepartitioning(PLANT_ID")]


def test_pair_store_keeps_no_second_copy_of_a_delivery(spark, sf0001, tmp_path):
    pairing.pair_delivery(tables.read_generation(spark, sf0001), tables.read_weather(spark, sf0001), str(tmp_path))
    assert sorted(os.listdir(tmp_path)) == ["generation", "merged", "weather"]


def test_new_rows_are_found_by_moving_them_once(spark):
    def rows(*powers):
        return spark.createDataFrame([(1, p) for p in powers], "PLANT_ID long, AC_POWER double").selectExpr(
            "timestamp_ntz'2020-06-01 10:00:00' as DATE_TIME", "*", "date'2020-06-01' as reading_date")
    new = pairing.unknown_rows(rows(1.0, 2.0, 2.0, 3.0).drop("reading_date"), rows(1.0, 4.0))
    assert sorted(r.AC_POWER for r in new.collect()) == [2.0, 3.0]
    assert new._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
