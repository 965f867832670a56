"""Accuracy of scored readings, per plant and for all plants pooled.

Every report is one ``rollup`` over PLANT_ID: the plant rows and the
'Combined' row come from the same pass, and 'Combined' is computed from the
pooled rows, not by averaging plants. ``y`` is actual AC power, ``p`` the
clipped prediction and ``e = |y - p|``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliokit.functions.numeric import ratio, round_half_even

BANDS = (10, 20, 50, 100)
DAYLIGHT_MIN_KW = 10.0


def _e(y: str, p: str) -> Column:
    return F.abs(F.col(y) - F.col(p))


def _scope() -> Column:
    return (F.when(F.col("_grouped") == 1, F.lit("Combined"))
             .otherwise(F.col("PLANT_ID").cast("string")).alias("scope"))


def _r2(sse: Column, sst: Column, constant: Column) -> Column:
    """1 - SSE/SST; for constant actual values it is 1 for a perfect fit, else 0."""
    return (F.when(constant, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
             .otherwise(F.lit(1.0) - sse / sst))


def metric_columns(y: str = "AC_POWER", p: str = "predicted_AC_POWER",
                   min_actual: float = DAYLIGHT_MIN_KW, bands=BANDS) -> dict[str, Column]:
    """Aggregate expressions of every hold-out figure, by output name."""
    e = _e(y, p)
    n = F.count(F.lit(1))
    mae = F.avg(e)
    sse = F.sum(e * e)
    sst = F.var_pop(F.col(y)) * n
    max_y = F.max(F.col(y))
    day = F.col(y) > F.lit(min_actual)
    mape = F.lit(100.0) * F.avg(F.when(day, e / F.col(y)))
    out = {
        "rows": n,
        "MAE": mae,
        "RMSE": F.sqrt(F.avg(e * e)),
        "R2_Score": _r2(sse, sst, F.min(F.col(y)) == max_y),
        "Max_Capacity_kW": max_y,
        "Capacity_Accuracy_Percent": F.lit(100.0) * (F.lit(1.0) - ratio(mae, max_y)),
        "Volume_Accuracy_Percent": F.lit(100.0) * (F.lit(1.0) - ratio(F.sum(e), F.sum(F.col(y)))),
        "daylight_rows": F.count_if(day),
        "MAPE_Percent": mape,
        "Accuracy_Percent": F.lit(100.0) - mape,
    }
    for b in bands:
        out[f"Within_{b}_Percent"] = F.lit(100.0) * F.avg((e <= F.lit(float(b))).cast("double"))
    return out


def scope_metrics(scored: DataFrame, names: list[str], **kw) -> DataFrame:
    """One row per plant and a 'Combined' row with the named figures."""
    cols = metric_columns(**kw)
    return (scored.rollup("PLANT_ID")
                  .agg(F.grouping("PLANT_ID").alias("_grouped"), *[cols[n].alias(n) for n in names])
                  .select(_scope(), *names))


def regression_metrics(scored: DataFrame, **kw) -> DataFrame:
    """MAE, RMSE and R2_Score per scope."""
    return scope_metrics(scored, ["MAE", "RMSE", "R2_Score"], **kw)


def accuracy_report(scored: DataFrame, **kw) -> DataFrame:
    """MAE, capacity and volume accuracy per scope."""
    return scope_metrics(scored, ["MAE", "Max_Capacity_kW", "Capacity_Accuracy_Percent",
                                  "Volume_Accuracy_Percent"], **kw)


def daylight_mape(scored: DataFrame, min_actual: float = DAYLIGHT_MIN_KW) -> DataFrame:
    """MAPE over rows with actual power above ``min_actual``, per scope."""
    return scope_metrics(scored, ["daylight_rows", "MAPE_Percent", "Accuracy_Percent"],
                         min_actual=min_actual)


def tolerance_bands(scored: DataFrame, bands=BANDS) -> DataFrame:
    """Percent of rows within each absolute error band (inclusive), per scope."""
    return scope_metrics(scored, [f"Within_{b}_Percent" for b in bands], bands=bands)


SCORECARD = ["rows", "MAE", "RMSE", "R2_Score", "Max_Capacity_kW", "Capacity_Accuracy_Percent",
             "Volume_Accuracy_Percent", "MAPE_Percent", "Within_10_Percent",
             "Within_20_Percent", "Within_50_Percent", "Within_100_Percent"]


def scorecard(scored: DataFrame) -> DataFrame:
    """Every hold-out figure in one row per scope."""
    return scope_metrics(scored, SCORECARD)


def accuracy_long(report: DataFrame) -> DataFrame:
    """Capacity and volume accuracy as (Category, Metric_Type, Accuracy) rows."""
    return report.select(
        F.replace(F.col("scope"), F.lit("_"), F.lit(" ")).alias("Category"),
        F.inline(F.array(
            F.struct(F.lit("Capacity-Normalized Accuracy").alias("Metric_Type"),
                     F.col("Capacity_Accuracy_Percent").alias("Accuracy")),
            F.struct(F.lit("Volume-Based Yield Accuracy").alias("Metric_Type"),
                     F.col("Volume_Accuracy_Percent").alias("Accuracy")))))


def rounded_metrics(report: DataFrame, digits: dict[str, int]) -> DataFrame:
    """Round named columns (half to even on the exact value) for publishing."""
    return report.withColumns({c: round_half_even(F.col(c), d) for c, d in digits.items()})


def actual_vs_predicted(scored: DataFrame, y: str = "AC_POWER",
                        p: str = "predicted_AC_POWER") -> DataFrame:
    """(y, p) pairs with each plant's common axis bound max(max y, max p).

    The bound is a per-plant aggregate joined back (not a window over the
    plant), so a large plant still spreads over many tasks.
    """
    bounds = scored.groupBy("PLANT_ID").agg(
        F.greatest(F.max(y), F.max(p)).alias("axis_max"))
    return (scored.join(bounds, "PLANT_ID", "inner")
                  .select("PLANT_ID", "DATE_TIME", "SOURCE_KEY", y, p, "axis_max"))


def first_series(df: DataFrame) -> DataFrame:
    """Each plant's first inverter: its smallest key in binary order."""
    return df.groupBy("PLANT_ID").agg(
        F.min(F.col("SOURCE_KEY").cast("binary")).cast("string").alias("SOURCE_KEY"))


def series_slice(scored: DataFrame, days: int = 3) -> DataFrame:
    """The first inverter's rows from its first time t0 to t0 + days, inclusive."""
    first = first_series(scored)
    rows = scored.join(first, ["PLANT_ID", "SOURCE_KEY"], "left_semi")
    t0 = rows.groupBy("PLANT_ID", "SOURCE_KEY").agg(F.min("DATE_TIME").alias("_t0"))
    return (rows.join(t0, ["PLANT_ID", "SOURCE_KEY"], "inner")
                .filter(F.col("DATE_TIME").between(
                    F.col("_t0"), F.col("_t0") + F.make_dt_interval(F.lit(days))))
                .select("PLANT_ID", "SOURCE_KEY", "DATE_TIME", "AC_POWER", "predicted_AC_POWER"))
