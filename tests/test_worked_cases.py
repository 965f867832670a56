"""Small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliokit import schemas
from heliokit.functions.numeric import round_half_even
from heliokit.functions.timeparse import parse_reading_time
from heliokit.operators import features, metrics, model, prepare, upsert
from heliokit.operators.ranks import exact_quantiles

T0 = dt.datetime(2020, 6, 1, 10, 0)


def merged_rows(spark, rows):
    """Merged readings of one made-up inverter: (minutes after 10:00, irradiation, ambient, AC)."""
    data = [(T0 + dt.timedelta(minutes=m), 7310001, "INV1", ac * 10.0, float(ac), 100.0, 7.0e6, "W1",
             float(amb), amb + 5.0, float(irr)) for m, irr, amb, ac in rows]
    return spark.createDataFrame(data, schemas.MERGED)


def test_outage_clip_lag_and_rolling(spark):
    df = merged_rows(spark, [(0, 0.2, 20, 100), (15, 0.4, 22, 200), (30, 0.5, 23, 0),
                             (45, 0.6, 24, -5), (60, 0.8, 26, 400), (75, 0.1, 28, 0)])
    out = features.build_features(df).orderBy("DATE_TIME").collect()
    assert [r.DATE_TIME.minute for r in out] == [45, 0, 15]
    assert [r.AC_POWER for r in out] == [0.0, 400.0, 0.0]
    assert [(r.AC_POWER_lag_15m, r.AC_POWER_lag_30m) for r in out] == [(200, 100), (0, 200), (400, 0)]
    assert [(r.IRRADIATION_lag_15m, r.IRRADIATION_lag_30m) for r in out] == [(0.4, 0.2), (0.6, 0.4), (0.8, 0.6)]
    assert [round(r.rolling_irrad_1h, 6) for r in out] == [0.4, 0.5, 0.475]
    assert [r.rolling_temp_1h for r in out] == [22.0, 23.0, 25.0]
    audit = features.cleaning_audit(df).first()
    assert (audit.merged_rows, audit.outage_rows, audit.warmup_rows, audit.kept_rows) == (6, 1, 2, 3)


def test_short_inverter_vanishes(spark):
    df = merged_rows(spark, [(0, 0.2, 20, 100), (15, 0.4, 22, 200)])
    assert features.build_features(df).count() == 0


def test_key_codes_and_scaling(spark):
    train = spark.createDataFrame([(1, "b", 1.0, 5.0), (1, "B", 2.0, 5.0), (1, "a", 3.0, 5.0)],
                                  "PLANT_ID long, SOURCE_KEY string, x double, y double")
    codes = prepare.label_encoder_fit(train)
    probe = spark.createDataFrame([(1, k) for k in ["B", "a", "b", "z"]], "PLANT_ID long, SOURCE_KEY string")
    got = {r.SOURCE_KEY: r.SOURCE_KEY_encoded for r in prepare.label_encode(probe, codes).collect()}
    assert got == {"B": 0, "a": 1, "b": 2, "z": -1}
    stats = prepare.scaler_fit(train, ("x", "y"))
    test = spark.createDataFrame([(1, 3.0, 6.0)], "PLANT_ID long, x double, y double")
    row = prepare.scaler_transform(test, stats, ("x", "y")).first()
    assert math.isclose(row.x_scaled, 1.224745, rel_tol=1e-6)
    assert row.y_scaled == 1.0


def test_holdout_metrics_case(spark):
    rows = [(1, 0.0, -10.0), (1, 100.0, 110.0), (1, 200.0, 180.0), (1, 300.0, 360.0)]
    df = (spark.createDataFrame(rows, "PLANT_ID long, AC_POWER double, raw double")
          .withColumn("predicted_AC_POWER", F.greatest(F.lit(0.0), F.col("raw"))))
    card = {r.scope: r for r in metrics.scorecard(df).collect()}
    for scope in ("1", "Combined"):
        r = card[scope]
        assert r.rows == 4 and math.isclose(r.MAE, 22.5)
        assert math.isclose(r.RMSE, 32.0156, rel_tol=1e-5)
        assert math.isclose(r.R2_Score, 0.918, rel_tol=1e-9)
        assert math.isclose(r.Capacity_Accuracy_Percent, 92.5)
        assert math.isclose(r.Volume_Accuracy_Percent, 85.0)
        assert math.isclose(r.MAPE_Percent, 13.3333333, rel_tol=1e-6)
        assert (r.Within_10_Percent, r.Within_20_Percent, r.Within_50_Percent, r.Within_100_Percent) == (
            50.0, 75.0, 75.0, 100.0)


def test_constant_actuals_r2(spark):
    df = spark.createDataFrame([(1, 5.0, 5.0), (1, 5.0, 5.0), (2, 5.0, 5.0), (2, 5.0, 6.0)],
                               "PLANT_ID long, AC_POWER double, predicted_AC_POWER double")
    r2 = {r.scope: r.R2_Score for r in metrics.regression_metrics(df).collect()}
    assert r2 == {"1": 1.0, "2": 0.0, "Combined": 0.0}
    zero = spark.createDataFrame([(1, 0.0, 1.0)], "PLANT_ID long, AC_POWER double, predicted_AC_POWER double")
    acc = metrics.accuracy_report(zero).first()
    assert acc.Capacity_Accuracy_Percent is None and acc.Volume_Accuracy_Percent is None


def requests(spark, bodies):
    return spark.createDataFrame([(i, dt.datetime(2020, 6, 1), dt.date(2020, 6, 1), b)
                                  for i, b in enumerate(bodies)], schemas.SCENARIO_RAW)


def test_round_half_even_matches_python(spark):
    rng = random.Random(7)
    values = [21.25, 2.675, 0.125, 0.375, -2.675, 1e-9, 642.905, 115.215]
    values += [rng.uniform(-2000, 2000) for _ in range(400)] + [round(rng.uniform(0, 50), 3) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_half_even(F.col("x"), 2).alias("r2"), round_half_even(F.col("x"), 1).alias("r1")).collect()
    for r in got:
        assert r.r2 == round(r.x, 2) and r.r1 == round(r.x, 1), r


def test_parse_reading_time_examples(spark):
    texts = ["01-06-2020 09:15", "1-6-2020 9:15", "2020-06-01 09:15:00", " 2020-06-01 09:15:00 ",
             "2020-06-01 09:15", "2020-06-01T09:15:00", "31-06-2020 10:15", "", "NaT", "2020/06/01 09:15:00",
             "2020-06-01 24:00:00", "29-02-2020 23:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_reading_time(F.col("t")).alias("ts")).collect()]
    want = dt.datetime(2020, 6, 1, 9, 15)
    assert got == [want, want, want, None, None, None, None, None, None, None, None, dt.datetime(2020, 2, 29, 23, 59)]


def test_ols_matches_lstsq_even_when_singular(spark):
    rng = np.random.default_rng(3)
    n = 400
    x = rng.normal(size=(n, 3))
    x = np.column_stack([x, x[:, 0] - x[:, 1]])  # exactly collinear fourth column
    y = 3.0 + x @ np.array([1.5, -2.0, 0.5, 0.0]) + rng.normal(scale=0.1, size=n)
    names = ["a", "b", "c", "d"]
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               ", ".join(f"{c} double" for c in names) + ", AC_POWER double")
    terms = model.load_terms(model.ols_fit(spark, df, names), names)
    fitted = terms["intercept"] + x @ np.array([terms[c] for c in names])
    design = np.column_stack([np.ones(n), x])
    ref = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(fitted, ref, rtol=1e-7, atol=1e-7)


def test_exact_quantiles_of_groups_over_many_partitions(spark):
    rng = random.Random(11)
    rows = []
    for g in range(3):
        vals = [rng.choice([0.0, 0.0, 0.0, rng.uniform(0, 100)]) for _ in range(500 + 37 * g)]
        rows += [(g, v) for v in vals] + [(g, None)]
    rows += [(9, 4.0)]
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", (0.25, 0.5, 0.75)).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert math.isclose(getattr(got[g], col), float(np.percentile(vals, q * 100)), rel_tol=1e-12, abs_tol=1e-12)


def readings(spark, rows):
    return spark.createDataFrame(rows, "DATE_TIME timestamp_ntz, PLANT_ID long, SOURCE_KEY string, DC_POWER double, "
                                       "AC_POWER double, DAILY_YIELD double, TOTAL_YIELD double, received_at timestamp_ntz")


def test_upsert_rules_and_batch_independence(spark, tmp_path):
    t, r1, r2 = T0, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(hours=2)
    rows = [
        (t, 1, "A", 1.0, 1.0, 1.0, 1.0, r1),
        (t, 1, "A", 9.0, 9.0, 9.0, 9.0, r2),             # later delivery wins
        (t, 1, "B", None, 5.0, 1.0, 1.0, r1),
        (t, 1, "B", 7.0, 7.0, 1.0, 1.0, r1),             # fewer missing measures wins a tie
        (t, 1, "C", 3.0, 2.0, 1.0, 1.0, r1),
        (t, 1, "C", 1.0, 2.0, 1.0, 1.0, r1),             # then the smaller DC
        (t + dt.timedelta(days=1), 1, "A", float("nan"), 1.0, 1.0, 1.0, r1),
    ]
    whole = upsert.latest_readings(readings(spark, rows))
    got = {(r.SOURCE_KEY, r.DATE_TIME.day): r for r in whole.collect()}
    assert got[("A", 1)].DC_POWER == 9.0 and got[("B", 1)].DC_POWER == 7.0 and got[("C", 1)].DC_POWER == 1.0
    assert math.isnan(got[("A", 2)].DC_POWER)
    table = str(tmp_path / "keyed")
    upsert.merge_into_keyed_table(spark, readings(spark, rows[3:]), table)
    upsert.merge_into_keyed_table(spark, readings(spark, rows[:3]), table)
    upsert.merge_into_keyed_table(spark, readings(spark, rows[:3]), table)
    merged = upsert.read_keyed_table(spark, table)
    assert merged.count() == whole.count() and merged.exceptAll(whole).count() == 0


def test_feature_plan_has_one_window_exchange_and_no_python(spark):
    df = merged_rows(spark, [(m, 0.5, 20, 10) for m in range(0, 300, 15)])
    plan = features.build_features(df)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Window [") == 1
    assert plan.count("Exchange hashpartitioning(PLANT_ID") == 1
