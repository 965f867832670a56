"""Scenario features, scores and forecasts against plain Python loops over the requests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from heliokit import schemas
from heliokit.operators import plant_forecast
from tests.test_brute_force import parse_body


def hours_of(request) -> list[tuple[int, float, float]]:
    """(hour, irradiation, temperature) of a valid request, else nothing."""
    error, v = parse_body(request.body)
    if error:
        return []
    first, last = sorted(min(max(v[f"hour_{end}"], 0), 23) for end in ("start", "end"))
    out = []
    for i in range(last - first + 1):
        t = i / (last - first) if last > first else 0.0
        out.append((first + i, *(v[f"{c}_start"] + t * (v[f"{c}_end"] - v[f"{c}_start"]) for c in ("irradiation", "temperature"))))
    return out


def model_inputs(request, hour, irradiation, temperature, means, scales) -> dict[str, float]:
    known = {"AMBIENT_TEMPERATURE": temperature, "MODULE_TEMPERATURE": temperature + 25 * irradiation, "IRRADIATION": irradiation,
             "temp_diff": 25 * irradiation, "rolling_irrad_1h": irradiation, "rolling_temp_1h": temperature, "hour": hour,
             "month": request.as_of.month, "day_of_year": request.as_of.timetuple().tm_yday, "minute": 0}
    return {f"{f}_scaled": (known.get(f, means[f]) - means[f]) / scales[f] for f in schemas.SCALED_FEATURES}


def is_dark(hour, irradiation) -> bool:
    return not 6 <= hour <= 19 or irradiation < 0.02


def test_codes_beyond_one_block_add_up(spark):
    codes = spark.createDataFrame([(1, code) for code in [*range(0, 50, 3), 5000, 9000]], "PLANT_ID long, SOURCE_KEY_encoded int")
    values = [r.SOURCE_KEY_encoded for r in codes.collect()]
    for slope, base in ((2.0, -30.0), (-2.0, 60.0), (0.001, -6.0), (-0.001, 6.0), (1.0, 5.0), (-1.0, -5.0)):
        block = min(max(-base / slope, 0), 9000) // plant_forecast.BLOCK
        row = plant_forecast.code_blocks(codes).where(F.col("block") == block).select(
            plant_forecast.total_power(F.lit(base), slope).alias("power")).first()
        assert row.power == pytest.approx(sum(max(0, base + slope * c) for c in values))
