"""A feature table updated by deliveries equals one built from all rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from heliokit.operators import clean, feature_store, features
from heliokit.operators.pairing import current_version
from heliokit.plans import modeling
from heliokit.plans import modeling_sql as m
from heliokit.sources import tables
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_updated_table_matches_reference_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(modeling.update_feature_table(spark, tables_dir), duck(tables_dir, m.BUILD_FEATURE_TABLE_SQL))


def test_pieces_in_any_order_and_repeats_give_one_table(spark, sf0001, tmp_path):
    gen, wea = tables.read_generation(spark, sf0001), tables.read_weather(spark, sf0001)
    path = str(tmp_path)
    # Weather first, then late days before early ones, then everything once more.
    pieces = [(gen.where("false"), wea), *((gen.where(F.pmod(F.dayofyear("received_at"), F.lit(3)) == k), wea.where("false"))
                                            for k in (2, 0, 1)), (gen, wea)]
    for piece in pieces:
        feature_store.update_features(*piece, path)
    expected = features.build_features(clean.clean_merge(gen, wea)).toPandas()
    assert_same_rows(feature_store.read_features(spark, path), expected)


def test_only_days_that_a_row_reaches_are_written_again(spark, tmp_path):
    def gen(keys, days, power=5.0):
        rows = [(f"2020-06-{d:02} {h:02}:00:00", 1, k, power, power, 1.0, 1.0, dt.datetime(2020, 7, 1))
                for k in keys for d in days for h in (10, 11)]
        return spark.createDataFrame(rows, tables.schemas.GENERATION_RAW)
    wea = spark.createDataFrame([(f"2020-06-{d:02} {h:02}:00:00", 1, "w", 20.0, 30.0, 0.5, dt.datetime(2020, 7, 1))
                                 for d in range(1, 11) for h in (10, 11)], tables.schemas.WEATHER_RAW)
    path = str(tmp_path)
    feature_store.update_features(gen("ab", range(1, 11)), wea, path)
    feature_store.update_features(gen("a", [3], 7.0), wea, path)
    days = feature_store.stored_days(spark, path, current_version(spark, path)).where("version = 2")
    assert sorted((r.SOURCE_KEY, r.reading_date.day) for r in days.collect()) == [("a", 3), ("a", 4), ("a", 5)]
    whole = features.build_features(clean.clean_merge(gen("ab", range(1, 11)).union(gen("a", [3], 7.0)), wea))
    assert_same_rows(feature_store.read_features(spark, path), whole.toPandas())


def test_series_are_written_as_they_are_computed(spark, sf0001, tmp_path):
    feature_store.update_features(tables.read_generation(spark, sf0001), tables.read_weather(spark, sf0001), str(tmp_path))
    assert not [name for name in os.listdir(f"{tmp_path}/series/version=1") if name.startswith("reading_date=")]
