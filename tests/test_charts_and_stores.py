"""Chart series against a plain loop, and what the stores write against what they read."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from heliokit import schemas
from heliokit.operators import clean, upsert
from heliokit.plans import modeling, readings
from heliokit.sources import tables
from heliokit.sources.stores import csv_scan, csv_sink


@pytest.mark.parametrize("width", [200, 7])
def test_chart_series_match_a_loop(spark, odd, width):
    current = upsert.latest_readings(clean.valid_time_rows(tables.read_generation(spark, odd))).collect()
    rows = [r for r in current if r.AC_POWER is not None and r.AC_POWER == r.AC_POWER]
    times, pixels = {}, {}
    for r in rows:
        times.setdefault(r.PLANT_ID, []).append(r.DATE_TIME)
    for r in rows:
        first, last = min(times[r.PLANT_ID]), max(times[r.PLANT_ID])
        pixel = min(width * (r.DATE_TIME - first) // (last - first), width - 1) if last > first else 0
        pixels.setdefault((r.PLANT_ID, r.SOURCE_KEY, pixel), []).append((r.DATE_TIME, r.AC_POWER))
    expected = {(*key, *x) for key, xs in pixels.items() for x in (
        min(xs), max(xs), min(xs, key=lambda x: (x[1], x[0])), min(xs, key=lambda x: (-x[1], x[0])))}
    got = [tuple(r) for r in readings.chart_series(spark, odd, width).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_csv_keeps_odd_keys(spark, tmp_path):
    keys = [" K1 ", 'say "K"', "back\\slash", 'both\\"', "a,b", "plain"]
    rows = [(dt.datetime(2020, 6, 1, 10), 7, k, 1.5, 2.0, 3.0, 4.0, f" {k}", 20.0, 30.0, 0.5) for k in keys]
    csv_sink(spark.createDataFrame(rows, schemas.MERGED), str(tmp_path / "csv"), ["PLANT_ID"])
    assert sorted(map(tuple, csv_scan(spark, str(tmp_path / "csv"), schemas.MERGED).collect())) == sorted(rows)


def test_removed_rows_are_logged_per_plant(spark, sf0001, caplog):
    with caplog.at_level(logging.INFO, logger="heliokit.plans.modeling"):
        modeling.build_feature_table(spark, sf0001)
    logged = {tuple(r.args) for r in caplog.records if "rows removed" in r.msg}
    expected = {(r.PLANT_ID, n, kind) for r in readings.cleaning_audit(spark, sf0001).collect()
                for n, kind in ((r.outage_rows, "outage"), (r.warmup_rows, "warmup")) if n}
    assert expected and logged == expected
