"""Jobs checked against plain-Python or NumPy versions of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliokit import schemas
from heliokit.operators import model, prepare
from heliokit.plans import modeling
from heliokit.plans.common import scaled_rows
from heliokit.sources import tables

DEFAULTS = {"irradiation_start": 0.0, "irradiation_end": 0.8, "temperature_start": 20.0,
            "temperature_end": 30.0, "hour_start": 9, "hour_end": 17}
DECIMAL = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
INTEGER = re.compile(r"^\s*[+-]?\d+\s*$")


def parse_body(body):
    """The request rules, read directly with Python's json module."""
    if body is None:
        return "no_data", None
    try:
        obj = json.loads(body)
    except ValueError:
        return "bad_json", None
    if obj is None or obj == [] or obj == {}:
        return "no_data", None
    if not isinstance(obj, dict):
        return "bad_json", None
    out = {}
    for name, default in DEFAULTS.items():
        if name not in obj:
            out[name] = default
            continue
        v = obj[name]
        hour = name.startswith("hour")
        if isinstance(v, bool):
            out[name] = int(v) if hour else float(v)
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out[name] = int(v) if hour else float(v)
        elif isinstance(v, str) and (INTEGER if hour else DECIMAL).match(v):
            out[name] = int(v.strip()) if hour else float(v.strip())
        else:
            return "bad_field", None
    return None, out


def test_pooled_fit_matches_lstsq(spark, sf001):
    scaled, _, _ = scaled_rows(spark, sf001)
    train = prepare.plant_indicator(scaled.filter(F.col("split") == "train"), 7310001)
    terms = model.load_terms(model.ols_fit(spark, train))
    pdf = train.select(*schemas.MODEL_FEATURES, "AC_POWER").toPandas()
    x = pdf[schemas.MODEL_FEATURES].to_numpy(dtype=float)
    y = pdf["AC_POWER"].to_numpy(dtype=float)
    design = np.column_stack([np.ones(len(y)), x])
    ref = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    fitted = terms["intercept"] + x @ np.array([terms[c] for c in schemas.MODEL_FEATURES])
    assert np.allclose(fitted, ref, rtol=1e-5, atol=1e-5 * np.abs(y).max())


def test_train_metrics_consistent_with_numpy(spark, sf001):
    report = {r.scope: r for r in modeling.train_fit_metrics(spark, sf001).collect()}
    scaled, _, _ = scaled_rows(spark, sf001)
    train = prepare.plant_indicator(scaled.filter(F.col("split") == "train"), 7310001)
    pdf = train.select("PLANT_ID", *schemas.MODEL_FEATURES, "AC_POWER").toPandas()
    x = pdf[schemas.MODEL_FEATURES].to_numpy(dtype=float)
    y = pdf["AC_POWER"].to_numpy(dtype=float)
    design = np.column_stack([np.ones(len(y)), x])
    p = np.maximum(0.0, design @ np.linalg.lstsq(design, y, rcond=None)[0])
    e = np.abs(y - p)
    combined = report["Combined"]
    assert combined.rows == len(y)
    assert math.isclose(combined.MAE, e.mean(), rel_tol=1e-5)
    assert math.isclose(combined.RMSE, math.sqrt((e * e).mean()), rel_tol=1e-5)
    assert math.isclose(combined.R2_Score, 1 - (e * e).sum() / ((y - y.mean()) ** 2).sum(), rel_tol=1e-5)


def test_backtest_matches_numpy_at_one_cut(spark, sf001):
    report = {r.scope: r for r in modeling.rolling_backtest(
        spark, sf001, (dt.datetime(2020, 1, 1), dt.datetime(2020, 6, 4))).collect()}
    scaled, _, _ = scaled_rows(spark, sf001, dt.datetime(2020, 6, 4))
    rows = prepare.plant_indicator(scaled, 7310001).where("DATE_TIME < timestamp_ntz'2020-06-11 00:00:00'").toPandas()
    design = np.column_stack([np.ones(len(rows)), rows[schemas.MODEL_FEATURES].to_numpy(dtype=float)])
    train = (rows["split"] == "train").to_numpy()
    y = rows["AC_POWER"].to_numpy()
    error = np.abs(y - np.maximum(0, design @ np.linalg.lstsq(design[train], y[train], rcond=None)[0]))[~train]
    assert (report["Combined"].train_rows, report["Combined"].test_rows) == (train.sum(), (~train).sum())
    assert report["Combined"].MAE == pytest.approx(error.mean(), rel=1e-5)
    assert report["Combined"].RMSE == pytest.approx(np.sqrt((error ** 2).mean()), rel=1e-5)
    assert len(report) == rows.loc[~train, "PLANT_ID"].nunique() + 1


def test_a_logger_file_without_a_column_stops_the_job(spark, tmp_path):
    (tmp_path / "a.csv").write_text("PLANT_ID,DATE_TIME,SOURCE_KEY,IRRADIATION,MODULE_TEMPERATURE,AMBIENT_TEMPERATURE\n"
                                    "7, 2020-06-01 10:00:00,k,0.5,,20.25\n")
    row = tables.read_logger_csv(spark, str(tmp_path), schemas.WEATHER_RAW).first()
    assert (row.DATE_TIME, row.PLANT_ID, row.IRRADIATION, row.MODULE_TEMPERATURE, row.AMBIENT_TEMPERATURE) == (
        " 2020-06-01 10:00:00", 7, 0.5, None, 20.25)
    (tmp_path / "b.csv").write_text("PLANT_ID,DATE_TIME,SOURCE_KEY,IRRADIATION\n7,2020-06-01 10:00:00,k,0.5\n")
    with pytest.raises(Exception, match="expected the columns"):
        tables.read_logger_csv(spark, str(tmp_path), schemas.WEATHER_RAW).collect()
