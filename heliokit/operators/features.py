"""Per-inverter time-series features.

Order of work: drop outage rows (sunshine but no AC output), clip negative
power and yield to 0, add calendar parts and the module-ambient temperature
difference, then compute row lags and 4-row rolling means over each
inverter's series, and finally drop each inverter's first two (warm-up)
rows. Lags count rows, not minutes, so they bridge gaps and removed
outages. All window columns share one partitioning and ordering, which
Spark plans as a single exchange, sort and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliokit import schemas
from heliokit.functions.calendar import calendar_features, temp_diff

SERIES_KEYS = ["PLANT_ID", "SOURCE_KEY"]
# Ties within one inverter and time are ordered by every measure so the
# result does not depend on input order.
SERIES_ORDER = ["DATE_TIME", "AC_POWER", "DC_POWER", "DAILY_YIELD", "TOTAL_YIELD",
                "WEATHER_SENSOR_KEY", "IRRADIATION", "AMBIENT_TEMPERATURE",
                "MODULE_TEMPERATURE"]
OUTAGE_IRRADIATION = 0.1
WARMUP_ROWS = 2


def series_window():
    return Window.partitionBy(*SERIES_KEYS).orderBy(*SERIES_ORDER)


def outage_flag(threshold: float = OUTAGE_IRRADIATION):
    """Sunshine above ``threshold`` with exactly zero AC output."""
    return (F.col("IRRADIATION") > F.lit(threshold)) & (F.col("AC_POWER") == F.lit(0.0))


def outage_filter(df: DataFrame, threshold: float = OUTAGE_IRRADIATION) -> DataFrame:
    """Remove outage rows (before clipping, so negative power is not an outage)."""
    return df.filter(~F.coalesce(outage_flag(threshold), F.lit(False)))


def clip_nonnegative(df: DataFrame, cols=("DC_POWER", "AC_POWER", "DAILY_YIELD")) -> DataFrame:
    """Floor the given columns at 0; NULL stays NULL."""
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)) for c in cols})


def lag_features(df: DataFrame, cols=("AC_POWER", "IRRADIATION"), offsets=(1, 2), series=None) -> DataFrame:
    """Value 1 and 2 rows earlier in the inverter's series: ``_lag_15m`` and ``_lag_30m``."""
    w = series or series_window()
    names = {1: "lag_15m", 2: "lag_30m"}
    return df.withColumns({f"{c}_{names.get(k, f'lag_{k}')}": F.lag(c, k).over(w)
                           for c in cols for k in offsets})


def rolling_mean(df: DataFrame, rows: int = 4, series=None) -> DataFrame:
    """Mean of this row and up to ``rows - 1`` earlier ones (partial frames count)."""
    w = (series or series_window()).rowsBetween(-(rows - 1), 0)
    return df.withColumns({
        "rolling_irrad_1h": F.avg("IRRADIATION").over(w),
        "rolling_temp_1h": F.avg("AMBIENT_TEMPERATURE").over(w),
    })


def drop_warmup(df: DataFrame, rows: int = WARMUP_ROWS) -> DataFrame:
    """Drop each inverter's first ``rows`` rows, left incomplete by the lags."""
    return (df.withColumn("_row", F.row_number().over(series_window()))
              .filter(F.col("_row") > rows).drop("_row"))


def row_features(rows: DataFrame) -> DataFrame:
    """Add what follows from each row alone. After the windows, so that it is not moved and sorted with the series."""
    return temp_diff(calendar_features(rows))


def prepare_rows(merged: DataFrame, threshold: float = OUTAGE_IRRADIATION) -> DataFrame:
    """Merged readings without outages, clipped, with what follows from each row alone."""
    return row_features(clip_nonnegative(outage_filter(merged, threshold)))


def build_features(merged: DataFrame, threshold: float = OUTAGE_IRRADIATION) -> DataFrame:
    """Merged readings to the 22-column feature table."""
    rows = clip_nonnegative(outage_filter(merged, threshold))
    return row_features(drop_warmup(rolling_mean(lag_features(rows)))).select(*schemas.FEATURE_COLUMNS)


def build_features_with_removed(merged: DataFrame, threshold: float = OUTAGE_IRRADIATION) -> DataFrame:
    """The feature table, and the rows that it leaves out, told apart by ``removed``: 'no', 'outage' or 'warmup'.

    Outages form series of their own, so they change no other row's lags or means.
    Series are dealt out in the order of their plants: written per plant, the table then has
    a few files for each, and not one from every task.
    """
    outage = F.coalesce(outage_flag(threshold), F.lit(False))
    series = Window.partitionBy(*SERIES_KEYS, "outage").orderBy(*SERIES_ORDER)
    rows = clip_nonnegative(merged.withColumn("outage", outage)).repartitionByRange(*SERIES_KEYS)
    rows = rolling_mean(lag_features(rows, series=series), series=series).withColumn("place", F.row_number().over(series))
    removed = F.when(F.col("outage"), "outage").when(F.col("place") <= WARMUP_ROWS, "warmup").otherwise("no")
    return row_features(rows).select(*schemas.FEATURE_COLUMNS, removed.alias("removed"))


def cleaning_audit(merged: DataFrame, threshold: float = OUTAGE_IRRADIATION) -> DataFrame:
    """Per plant: merged, outage, warm-up and kept rows of the feature stage.

    Two partial aggregations (inverter, then plant); no window, so a plant
    with many inverters spreads over many tasks.
    """
    per_series = merged.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("merged_rows"),
        F.count_if(F.coalesce(outage_flag(threshold), F.lit(False))).alias("outage_rows"))
    remaining = F.col("merged_rows") - F.col("outage_rows")
    warm = F.least(remaining, F.lit(WARMUP_ROWS).cast("long"))
    return (per_series.groupBy("PLANT_ID").agg(
                F.sum("merged_rows").alias("merged_rows"),
                F.sum("outage_rows").alias("outage_rows"),
                F.sum(warm).alias("warmup_rows"),
                F.sum(remaining - warm).alias("kept_rows"))
            .select("PLANT_ID", *[F.col(c).cast("long") for c in
                                  ("merged_rows", "outage_rows", "warmup_rows", "kept_rows")]))
