"""Keeping one current reading per inverter and time.

A later delivery of the same (plant, inverter, time) replaces the earlier
one. Among deliveries with the same ``received_at`` the one with fewest
missing measures wins, then the smallest AC, DC, daily and total yield
(missing values last). The rule is a total order, so merging batches in any
grouping or order gives the same table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliokit import schemas
from heliokit.functions.numeric import is_missing
from heliokit.sources.stores import write_table

log = logging.getLogger(__name__)

KEY = ["PLANT_ID", "SOURCE_KEY", "DATE_TIME"]
READING_COLUMNS = ["DATE_TIME", "PLANT_ID", "SOURCE_KEY", *schemas.GEN_MEASURES, "received_at"]
PARTITIONS = ["PLANT_ID", "reading_date"]
# Ties between deliveries go to the smallest value of each measure, in this order.
TIE_ORDER = ["AC_POWER", "DC_POWER", "DAILY_YIELD", "TOTAL_YIELD"]
_EPOCH = dt.datetime(1970, 1, 1)

KEYED_SCHEMA = T.StructType(
    [T.StructField("DATE_TIME", T.TimestampNTZType())]
    + [f for f in schemas.GENERATION_RAW.fields if f.name != "DATE_TIME"]
    + [T.StructField("reading_date", T.DateType()), T.StructField("version", T.LongType())])
PART_SCHEMA = "PLANT_ID long, reading_date date, version long"


def preference() -> Column:
    """Sort key whose minimum is the winning delivery."""
    parts = [(-F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"),
                               F.col("received_at"))).alias("received"),
             sum((is_missing(F.col(c)).cast("int") for c in schemas.GEN_MEASURES),
                 F.lit(0)).alias("missing")]
    for c in TIE_ORDER:
        miss = is_missing(F.col(c))
        parts += [miss.cast("int").alias(f"{c}_m"),
                  F.when(miss, F.lit(0.0)).otherwise(F.col(c)).alias(f"{c}_v"),
                  F.isnan(F.col(c)).cast("int").alias(f"{c}_nan")]
    return F.struct(*parts)


def latest_readings(rows: DataFrame) -> DataFrame:
    """One winning delivery per key; a partial aggregation on the key."""
    winner = F.min_by(F.struct(*READING_COLUMNS), preference())
    return rows.groupBy(*KEY).agg(winner.alias("_w")).select("_w.*")


def _current_parts(spark: SparkSession, table_path: str) -> tuple[int, DataFrame | None]:
    """The table's current version, and which version holds each plant-day; (0, None) before the first."""
    try:
        version = spark.read.schema("version long").parquet(f"{table_path}/current").agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        version = None
    if version is None:
        return 0, None
    return version, spark.read.schema(PART_SCHEMA).parquet(f"{table_path}/parts/{version}")


def _same_day(left: DataFrame, right: DataFrame) -> Column:
    return (left["reading_date"] == right["reading_date"]) & left["PLANT_ID"].eqNullSafe(right["PLANT_ID"])


def _rows_of(spark: SparkSession, table_path: str, parts: DataFrame) -> DataFrame:
    """The readings of the listed plant-days, each from the version that holds it.

    Versions that hold none of them are not read.
    """
    versions = [r["version"] for r in parts.select("version").distinct().collect()]
    rows = spark.read.schema(KEYED_SCHEMA).parquet(f"{table_path}/data").where(F.col("version").isin(versions))
    return rows.join(parts, (rows["version"] == parts["version"]) & _same_day(rows, parts), "left_semi")


def merge_into_keyed_table(spark: SparkSession, updates: DataFrame, table_path: str) -> None:
    """Upsert ``updates`` into the keyed table at ``table_path``; one merge at a time.

    The plant-days that an update touches are merged and written as a new
    version; all others stay where they are. A list of the version that holds
    each plant-day follows, and last one small file that makes the new version
    current. Nothing is replaced in place: a merge that stops earlier leaves the
    table as it was, and running it again completes it. Files of earlier versions
    stay until whoever keeps the table removes them.
    """
    version, parts = _current_parts(spark, table_path)
    new = version + 1
    merged = latest_readings(updates).withColumn("reading_date", F.to_date("DATE_TIME"))
    if parts is not None:
        batch = merged.persist()
        # Literal days let the scan skip all other days' files.
        days = batch.agg(F.min("reading_date").alias("first"), F.max("reading_date").alias("last")).first()
        touched = batch.select(*PARTITIONS).distinct()
        open_parts = (parts.where(F.col("reading_date").between(F.lit(days["first"]), F.lit(days["last"])))
                      .join(touched, _same_day(parts, touched), "left_semi"))
        current = (_rows_of(spark, table_path, open_parts)
                   .where(F.col("reading_date").between(F.lit(days["first"]), F.lit(days["last"]))))
        merged = (latest_readings(current.select(*READING_COLUMNS).unionByName(batch.select(*READING_COLUMNS)))
                  .withColumn("reading_date", F.to_date("DATE_TIME")))
    # Ranges keep each plant-day in few files, and still split a large one by inverter.
    laid_out = merged.repartitionByRange(*PARTITIONS, "SOURCE_KEY").sortWithinPartitions(*PARTITIONS)
    write_table(laid_out, f"{table_path}/data/version={new}", PARTITIONS)
    written = (spark.read.schema(KEYED_SCHEMA).parquet(f"{table_path}/data").where(F.col("version") == new)
               .select(*PARTITIONS, "version").distinct())
    if parts is not None:
        batch.unpersist()
        written = written.unionByName(parts.join(written, _same_day(parts, written), "left_anti"))
    write_table(written, f"{table_path}/parts/{new}")
    spark.range(new, new + 1, 1, 1).select(F.col("id").alias("version")).write.mode("append").parquet(f"{table_path}/current")
    log.info("version %d of %s is current", new, table_path)


def read_keyed_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current readings, one row for each inverter and time."""
    _, parts = _current_parts(spark, table_path)
    if parts is None:
        return spark.createDataFrame([], KEYED_SCHEMA).select(*READING_COLUMNS)
    return _rows_of(spark, table_path, parts).select(*READING_COLUMNS)
