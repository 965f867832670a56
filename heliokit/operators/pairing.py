"""Inverter readings and weather paired delivery by delivery.

A pair store is a folder that keeps the cleaned readings of both tables, each distinct
row once, and the merged rows that follow from them. A delivery may bring new times,
late rows, corrections and repeats, and either side of a pair first: what has no
partner yet waits in the store, by day, and not in the memory of a running job.

Nothing is replaced in place. A delivery adds a version to each table, and one small
file written last makes it count. A delivery that stopped before that is simply
applied again; one that is repeated finds all its rows in the store and adds nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliokit import schemas
from heliokit.operators import clean
from heliokit.sources.stores import write_table

READINGS = T.StructType([f for f in schemas.MERGED.fields if f.name in {"DATE_TIME", "PLANT_ID", "SOURCE_KEY", *schemas.GEN_MEASURES}])
WEATHER = T.StructType([f for f in schemas.MERGED.fields
                        if f.name in {"DATE_TIME", "PLANT_ID", "WEATHER_SENSOR_KEY", *schemas.WEATHER_MEASURES}])
DAY_AND_VERSION = [T.StructField("version", T.LongType()), T.StructField("reading_date", T.DateType())]


def current_version(spark: SparkSession, path: str) -> int:
    """The last version that counts in the store at ``path``; 0 before the first."""
    try:
        return spark.read.schema("version long").parquet(f"{path}/current").agg(F.max("version")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def make_current(spark: SparkSession, path: str, version: int) -> None:
    spark.range(version, version + 1, 1, 1).select(F.col("id").alias("version")).write.mode("append").parquet(f"{path}/current")


def write_version(rows: DataFrame, path: str, version: int) -> DataFrame:
    """Write ``rows`` as a version of the table at ``path``, in folders by day, and read them back."""
    folder = f"{path}/version={version}"
    days = rows.withColumn("reading_date", F.to_date("DATE_TIME"))
    write_table(days.repartitionByRange("reading_date", "PLANT_ID").sortWithinPartitions("reading_date"), folder, ["reading_date"])
    return rows.sparkSession.read.schema(days.schema).parquet(folder).select(*rows.columns)


def read_versions(spark: SparkSession, path: str, schema: T.StructType, last: int) -> DataFrame:
    """The rows of all versions up to ``last``, with their version and day."""
    full = T.StructType([*schema.fields, *DAY_AND_VERSION])
    if not last:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path).where(F.col("version") <= last)


def between_days(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stored rows from the first to the last day of ``delivered``, so that other days' files are not read."""
    days = delivered.agg(F.to_date(F.min("DATE_TIME")), F.to_date(F.max("DATE_TIME"))).first()
    return stored.where(F.col("reading_date").between(F.lit(days[0]), F.lit(days[1])) if days[0] else F.lit(False))


def unknown_rows(delivered: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Each distinct row of ``delivered`` that is not ``stored``, found by moving either table once."""
    names = delivered.columns
    rows = delivered.withColumn("known", F.lit(False))
    if stored is not None:
        rows = rows.unionByName(between_days(stored, delivered).select(*names, F.lit(True).alias("known")))
    return (rows.repartition("DATE_TIME", "PLANT_ID").groupBy(*names).agg(F.bool_or("known").alias("known"))
            .where("not known").select(*names))


def pair_delivery(generation_raw: DataFrame, weather_raw: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Add a delivery of raw readings to the pair store at ``path``.

    Returns the merged rows that it brings and the version that they have once
    ``make_current`` is called. One delivery at a time.
    """
    spark = generation_raw.sparkSession
    last = current_version(spark, path)
    weather_raw = clean.rename_columns(weather_raw, {"SOURCE_KEY": "WEATHER_SENSOR_KEY"})
    new = {}
    old = {}
    for name, raw, measures, schema in (("generation", generation_raw, schemas.GEN_MEASURES, READINGS),
                                        ("weather", weather_raw, schemas.WEATHER_MEASURES, WEATHER)):
        delivered = clean.drop_nulls(clean.valid_time_rows(raw), measures).select(*schema.fieldNames())
        old[name] = read_versions(spark, f"{path}/{name}", schema, last)
        new[name] = write_version(unknown_rows(delivered, old[name] if last else None), f"{path}/{name}", last + 1)
    known = {name: between_days(old[name], new[other]).drop("version", "reading_date")
             for name, other in (("generation", "weather"), ("weather", "generation"))}
    merged = (clean.weather_join(new["generation"], known["weather"].unionByName(new["weather"]))
              .unionByName(clean.weather_join(known["generation"], new["weather"])))
    return write_version(merged, f"{path}/merged", last + 1), last + 1


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """All merged rows of the pair store at ``path``."""
    return read_versions(spark, f"{path}/merged", schemas.MERGED, current_version(spark, path)).select(*schemas.MERGED_COLUMNS)
