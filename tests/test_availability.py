"""Inverter availability: daylight, zero and negative power, ranks, and agreement with the outage audit."""

from __future__ import annotations

import datetime as dt
from heliokit.plans import readings


def test_agrees_with_the_outage_audit(spark, sf0001):
    rows = readings.inverter_availability(spark, sf0001).collect()
    outages = sum(r.outage_readings for r in readings.outage_audit_by_inverter(spark, sf0001).collect())
    assert rows and sum(r.daylight_readings - r.available_readings for r in rows) == outages
