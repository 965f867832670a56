"""A stopped feature build resumes to the same tables as an uninterrupted one."""

from __future__ import annotations

from heliokit.plans.common import raw_readings
from heliokit.plans.modeling import feature_build
from heliokit.session import new_run_dir
from heliokit.sources.stores import read_table


def test_resume_reaches_uninterrupted_tables(spark, sf0001):
    gen, wea = raw_readings(spark, sf0001)
    resumed = new_run_dir(spark, "resume-test")
    first = feature_build(spark, gen, wea, resumed, stop_after="merged")
    assert first == {"quarantine": "built", "merged": "built"}
    second = feature_build(spark, gen, wea, resumed)
    assert second == {"quarantine": "reused", "merged": "reused", "features": "built"}
    straight = new_run_dir(spark, "straight-test")
    feature_build(spark, gen, wea, straight)
    for stage in ("quarantine", "merged", "features"):
        a = read_table(spark, f"{resumed}/{stage}")
        b = read_table(spark, f"{straight}/{stage}")
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
