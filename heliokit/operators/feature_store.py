"""A feature table kept up to date with deliveries of readings.

A reading's lags and rolling means come from up to three rows before it in its
inverter's series. So a new row changes the days that hold it and the next three rows;
only these days are computed again, from themselves and the few days before them.
The store knows which version holds each inverter's day, and all other days keep theirs.

Rows that the feature table leaves out at the start of a series stay in the store,
without lags, since an earlier row may still arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliokit import schemas
from heliokit.operators import features
from heliokit.operators.pairing import current_version, make_current, pair_delivery, read_versions
from heliokit.sources.stores import write_table

#: Rows before a reading on which its features depend.
REACH = 3
DAY = ["PLANT_ID", "SOURCE_KEY", "reading_date"]
DAYS_SCHEMA = "PLANT_ID long, SOURCE_KEY string, reading_date date, version long, rows long"
SERIES = T.StructType(
    [*schemas.MERGED.fields, *(T.StructField(c, T.IntegerType()) for c in ("hour", "month", "day_of_year", "minute")),
     *(T.StructField(c, T.DoubleType()) for c in schemas.FEATURE_COLUMNS[15:])])


def stored_days(spark: SparkSession, path: str, version: int) -> DataFrame:
    """Each inverter's days with the version that holds them and their number of rows."""
    return (spark.read.schema(DAYS_SCHEMA).parquet(f"{path}/days/{version}") if version
            else spark.createDataFrame([], DAYS_SCHEMA))


def rows_of(spark: SparkSession, path: str, days: DataFrame) -> DataFrame:
    """The stored rows of the listed days; versions that hold none of them are not read."""
    versions = [r["version"] for r in days.where("version is not null").select("version").distinct().collect()]
    return (read_versions(spark, f"{path}/series", SERIES, max(versions, default=0)).where(F.col("version").isin(versions))
            .join(days.select(*DAY, "version"), [*DAY, "version"], "left_semi"))


def days_to_compute(days: DataFrame, added: DataFrame) -> DataFrame:
    """The days whose features ``added`` rows change (``changes``), and those needed to compute them."""
    series = Window.partitionBy("PLANT_ID", "SOURCE_KEY").orderBy("reading_date")
    earlier, later = series.rowsBetween(Window.unboundedPreceding, -1), series.rowsBetween(1, Window.unboundedFollowing)
    known = days.join(added.select("PLANT_ID", "SOURCE_KEY").distinct(), ["PLANT_ID", "SOURCE_KEY"], "left_semi")
    total = F.coalesce("rows", F.lit(0)) + F.coalesce("added", F.lit(0))
    return (known.join(added, DAY, "full")
            .withColumn("total", total)
            .withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
            .withColumn("through", F.col("before") + F.col("total"))
            .withColumn("changed_until", F.max(F.when(F.col("added") > 0, F.col("through"))).over(earlier))
            .withColumn("changes", F.coalesce(F.col("added") > 0, F.lit(False))
                        | F.coalesce(F.col("before") - F.col("changed_until") < REACH, F.lit(False)))
            .withColumn("changes_from", F.min(F.when(F.col("changes"), F.col("before"))).over(later))
            .where(F.col("changes") | (F.col("changes_from") - F.col("through") < REACH))
            .select(*DAY, "version", "changes"))


def update_features(generation_raw: DataFrame, weather_raw: DataFrame, path: str) -> None:
    """Bring the feature table at ``path`` up to date with a delivery of raw readings.

    Afterwards it equals a table built from all rows delivered so far, whatever their
    order. The first delivery may be the whole history.
    """
    spark = generation_raw.sparkSession
    merged, new = pair_delivery(generation_raw, weather_raw, path)
    rows = features.prepare_rows(merged).withColumn("reading_date", F.to_date("DATE_TIME"))
    days = stored_days(spark, path, new - 1)
    write_table(days_to_compute(days, rows.groupBy(*DAY).agg(F.count("*").alias("added"))), f"{path}/open-days/{new}")
    open_days = spark.read.parquet(f"{path}/open-days/{new}")
    names = schemas.FEATURE_COLUMNS[:16]
    stored = rows_of(spark, path, open_days).select(*names)
    series = features.rolling_mean(features.lag_features(stored.unionByName(rows.select(*names))))
    changed = (series.withColumn("reading_date", F.to_date("DATE_TIME"))
               .join(open_days.where("changes").select(*DAY), DAY, "left_semi").select(*schemas.FEATURE_COLUMNS, "reading_date"))
    # They are read by inverter, so they stay as the series have them; sorting them into days would compute them twice.
    write_table(changed, f"{path}/series/version={new}")
    fresh = (spark.read.schema(changed.schema).parquet(f"{path}/series/version={new}").groupBy(*DAY)
             .agg(F.lit(new).cast("long").alias("version"), F.count("*").alias("rows")))
    write_table(days.join(fresh, DAY, "left_anti").unionByName(fresh), f"{path}/days/{new}")
    make_current(spark, path, new)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The feature table at ``path``: every reading with two or more before it in its series."""
    return (rows_of(spark, path, stored_days(spark, path, current_version(spark, path)))
            .where(F.col("AC_POWER_lag_30m").isNotNull()).select(*schemas.FEATURE_COLUMNS))
