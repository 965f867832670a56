"""Constant columns, missing values, ties, large codes, time zones and reruns."""

from __future__ import annotations

import datetime as dt
import math
import os
import time

import numpy as np
import pytest

from heliokit.operators import model, prepare, upsert
from heliokit.sources.stores import write_table


def test_fit_does_not_depend_on_the_size_of_codes(spark):
    rng = np.random.default_rng(0)
    code = rng.integers(0, 10**7, 400).astype(float)
    a, b = rng.normal(size=400), rng.normal(size=400)
    rows = [(float(c), float(x), float(y), float(x), 0.1, float(5 + 1e-5 * c + 300 * x + 1000 * y)) for c, x, y in zip(code, a, b)]
    names = ["code", "a", "b", "a_again", "fixed"]
    df = spark.createDataFrame(rows, [*names, "AC_POWER"]).repartition(4)
    terms = model.load_terms(model.ols_fit(spark, df, names), names)
    assert terms["fixed"] == 0
    assert terms["a"] + terms["a_again"] == pytest.approx(300, rel=1e-5) and terms["b"] == pytest.approx(1000, rel=1e-5)
    assert terms["code"] == pytest.approx(1e-5, rel=1e-4) and terms["intercept"] == pytest.approx(5, rel=1e-4)


def test_ties_go_to_the_smaller_ac_power(spark):
    at = dt.datetime(2020, 6, 1)
    rows = [(at, 1, "k", 1.0, 9.0, 0.0, 0.0, at), (at, 1, "k", 9.0, 1.0, 0.0, 0.0, at)]
    df = spark.createDataFrame(rows, "DATE_TIME timestamp_ntz, PLANT_ID long, SOURCE_KEY string, DC_POWER double, AC_POWER double, "
                                     "DAILY_YIELD double, TOTAL_YIELD double, received_at timestamp_ntz")
    assert upsert.latest_readings(df).first()["AC_POWER"] == 1.0


def test_the_cut_ignores_the_machines_time_zone(spark):
    df = spark.sql("SELECT timestamp_ntz'2020-06-10 20:00:00' AS DATE_TIME UNION ALL SELECT timestamp_ntz'2020-06-11 00:00:00'")
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "Asia/Tokyo"
        time.tzset()
        split = prepare.time_split(df).selectExpr("cast(DATE_TIME AS string) AS at", "split").collect()
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert {r.at: r.split for r in split} == {"2020-06-10 20:00:00": "train", "2020-06-11 00:00:00": "test"}


def test_a_rerun_replaces_all_partitions(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for plants in (4, 2):
            write_table(spark.range(plants).selectExpr("id", "id AS v"), str(tmp_path / "t"), ["id"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2


def test_a_merge_that_stops_midway_loses_nothing(spark, tmp_path, monkeypatch):
    at = dt.datetime(2020, 6, 1)
    schema = ("DATE_TIME timestamp_ntz, PLANT_ID long, SOURCE_KEY string, DC_POWER double, AC_POWER double, "
              "DAILY_YIELD double, TOTAL_YIELD double, received_at timestamp_ntz")

    def delivery(key, plant=1, day=0):
        return spark.createDataFrame([(at + dt.timedelta(days=day), plant, key, 1.0, 1.0, 1.0, 1.0, at)], schema)

    def keys():
        return sorted(r.SOURCE_KEY for r in upsert.read_keyed_table(spark, table).collect())

    table = str(tmp_path / "keyed")
    assert keys() == []
    upsert.merge_into_keyed_table(spark, delivery("a").unionByName(delivery("b", None)).unionByName(delivery("c", day=3)), table)

    def stop_after_data(df, path, *rest):
        if "/parts/" in path:
            raise RuntimeError("stopped")
        write_table(df, path, *rest)

    with monkeypatch.context() as patched:
        patched.setattr(upsert, "write_table", stop_after_data)
        with pytest.raises(RuntimeError, match="stopped"):
            upsert.merge_into_keyed_table(spark, delivery("d").unionByName(delivery("e", None)), table)
    assert keys() == ["a", "b", "c"]
    upsert.merge_into_keyed_table(spark, delivery("d").unionByName(delivery("e", None)), table)
    assert keys() == ["a", "b", "c", "d", "e"]


def test_codes_number_the_keys_of_a_large_plant_in_order(spark):
    train = spark.range(3000).selectExpr("if(id < 2900, 1L, 2L) AS PLANT_ID", "concat('k', id) AS SOURCE_KEY").repartition(5)
    got = prepare.label_encoder_fit(train).collect()
    for plant, ids in ((1, range(2900)), (2, range(2900, 3000))):
        codes = {r.SOURCE_KEY: r.SOURCE_KEY_encoded for r in got if r.PLANT_ID == plant}
        assert codes == {key: i for i, key in enumerate(sorted(f"k{i}" for i in ids))}
