"""Weekly summaries and trend bands against plain Python."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from heliokit.operators import trend_band


def test_band_agrees_with_plain_resampling(spark):
    random = np.random.default_rng(1)
    plants = {1: random.uniform(0, 1, 90), 2: np.r_[np.zeros(70), random.uniform(0, 1, 20)], 3: np.array([0.0, 0.5, 1.0, 1.0])}
    rows = [(p, float(v), float(900 * v + noise)) for p, x in plants.items() for v, noise in zip(x, random.normal(0, 50, len(x)) * (x > 0))]
    others = [(4, 0.5, 1.0), (4, 0.5, 2.0), (5, None, 1.0), (5, 0.1, math.nan), (5, 0.2, 3.0)]
    table = spark.createDataFrame(rows + others, "PLANT_ID long, IRRADIATION double, DC_POWER double")
    got = {}
    for r in trend_band.trend_band(table, block_rows=16).collect():
        got.setdefault(r.PLANT_ID, []).append(r[1:])
    assert got.keys() == plants.keys()
    for plant in (1, 2):
        x, y = np.array([r[1:] for r in rows if r[0] == plant]).T
        drawn = random.integers(0, len(x), (20000, len(x)))
        dx, dy = x[drawn], y[drawn]
        dx, dy = dx[np.ptp(dx, axis=1) > 0], dy[np.ptp(dx, axis=1) > 0]
        mx, my = dx.mean(axis=1), dy.mean(axis=1)
        slope = ((dx - mx[:, None]) * dy).sum(axis=1) / ((dx - mx[:, None]) ** 2).sum(axis=1)
        line = np.polyfit(x, y, 1)
        band = sorted(got[plant])
        assert [r[0] for r in band] == list(range(100)) and (band[0][1], band[-1][1]) == (x.min(), x.max())
        for _, at, power, lower, upper in band:
            low, high = np.quantile(my + slope * (at - mx), [0.025, 0.975])
            assert math.isclose(power, np.polyval(line, at), rel_tol=1e-6, abs_tol=1e-6)
            assert max(abs(lower - low), abs(upper - high)) <= 0.15 * (high - low)


def test_draws_of_all_blocks_add_up():
    size = 5 * 1000 + 3
    assert (sum(trend_band.draws_in_block(-7, size, block, 50, 1000) for block in range(6)) == size).all()
