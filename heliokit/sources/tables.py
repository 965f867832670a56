"""Readers for the raw reading tables and stored model state.

Each reader takes the folder that holds the tables and reads one Parquet
table with its declared schema, so a column whose type drifts fails loudly
instead of being re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliokit import schemas


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw inverter readings: one row per delivery, as the loggers sent it."""
    return spark.read.schema(schemas.GENERATION_RAW).parquet(
        _path(tables_dir, "generation_readings"))


def read_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw plant weather-sensor readings."""
    return spark.read.schema(schemas.WEATHER_RAW).parquet(
        _path(tables_dir, "weather_readings"))


def read_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if forecast requests with their JSON bodies."""
    return spark.read.schema(schemas.SCENARIO_RAW).parquet(
        _path(tables_dir, "scenario_requests"))


def read_scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored standardisation state of the model's base plant."""
    return spark.read.schema(schemas.SCALER_STATS).parquet(
        _path(tables_dir, "scaler_stats"))


def read_model_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored coefficients of the pooled linear model."""
    return spark.read.schema(schemas.MODEL_TERMS).parquet(
        _path(tables_dir, "model_terms"))


def read_plant_scalers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved scaling of each plant: ``<feature>__mean`` and ``<feature>__scale``."""
    saved = [f"{c}_{part}" for c in schemas.SCALED_FEATURES for part in ("mean", "scale")]
    schema = ", ".join(["PLANT_ID long", *(f"`{c}` double" for c in saved)])
    rows = spark.read.schema(schema).parquet(_path(tables_dir, "plant_scalers"))
    return rows.select("PLANT_ID", *(F.col(f"{c}_{part}").alias(f"{c}__{part}")
                                     for c in schemas.SCALED_FEATURES for part in ("mean", "scale")))


def read_inverter_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved key code of each inverter."""
    return (spark.read.schema("SOURCE_KEY string, PLANT_ID long, code int").parquet(_path(tables_dir, "inverter_codes"))
            .select("PLANT_ID", "SOURCE_KEY", F.col("code").alias("SOURCE_KEY_encoded")))


def read_scenario_plants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plant that each what-if request is for."""
    return spark.read.schema("scenario_id long, PLANT_ID long").parquet(_path(tables_dir, "scenario_plants"))


def read_logger_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Raw readings from the loggers' CSV files anywhere under ``path``.

    Each file's first line names its columns, in any order; they are those of
    ``schema`` but for received_at, which comes out null. Empty fields are null.
    A file that lacks a column, or a field that is no number where one belongs,
    stops the job.
    """
    names = [f.name for f in schema.fields if f.name != "received_at"]
    fields = [f"field{i}" for i in range(len(names))]
    texts = ", ".join(f"{c} string" for c in fields)
    reader, file = spark.read.option("recursiveFileLookup", "true"), F.col("_metadata.file_path").alias("file")
    # Most lines do not start with a column's name, and need no sorting to be told from a header.
    is_header = F.coalesce(F.col("field0").isin(names) & (F.array_sort(F.array(*fields)) == F.array(*(F.lit(c) for c in sorted(names)))),
                           F.lit(False))
    # Where each file has its columns is found once, from the few lines that name them all.
    naming = reader.text(path).where(" and ".join(f"contains(value, '{c}')" for c in names))
    headers = (naming.select(F.from_csv("value", texts).alias("line"), file).select("line.*", "file").where(is_header)
               .groupBy("file").agg(F.first(F.array(*fields)).alias("header"))
               .select("file", *(F.array_position("header", c).cast("int").alias(f"{c}_place") for c in names)).checkpoint())
    rows = reader.schema(texts).csv(path).select(*fields, file)
    named = rows.where(~is_header).join(F.broadcast(headers), "file", "left")
    lacking = F.raise_error(F.concat(F.lit(f"expected the columns {', '.join(names)} in "), F.col("file"))).cast("int")
    return named.select(*(
        F.lit(None).cast(f.dataType).alias(f.name) if f.name == "received_at"
        else F.elt(F.coalesce(f"{f.name}_place", lacking), *fields).cast(f.dataType).alias(f.name)
        for f in schema.fields))
