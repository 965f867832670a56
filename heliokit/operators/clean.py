"""Cleaning and joining raw readings.

Rules, applied to each reading table separately:

* a row whose time text is not a valid reading time is quarantined;
* ``received_at`` is disregarded and rows equal in every other column after
  time parsing collapse to one (NULL equals NULL and NaN equals NaN here, so
  an incomplete row is kept once before the next rule removes it);
* rows with a NULL or NaN measure are dropped.

Cleaned generation rows then meet their plant's cleaned weather rows on
equal ``PLANT_ID`` and ``DATE_TIME``: unmatched rows vanish and a second
weather row for one plant and time doubles the generation row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliokit import schemas
from heliokit.functions.numeric import is_missing
from heliokit.functions.timeparse import parse_reading_time, reading_shape


def any_missing(cols: list[str]) -> Column:
    """True when any of the double columns is NULL or NaN."""
    return reduce(lambda a, b: a | b, [is_missing(F.col(c)) for c in cols])


def with_parsed_time(df: DataFrame, text_col: str = "DATE_TIME") -> DataFrame:
    """Replace the time text by its parsed timestamp, keeping the text as ``time_text``."""
    return (df.withColumnRenamed(text_col, "time_text")
              .withColumn(text_col, parse_reading_time(F.col("time_text"))))


def valid_time_rows(df: DataFrame) -> DataFrame:
    """Rows with a valid time text, DATE_TIME parsed, columns in their stored order."""
    cols = df.columns
    return with_parsed_time(df).filter(F.col("DATE_TIME").isNotNull()).select(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, e.g. the weather sensor's SOURCE_KEY."""
    return df.withColumnsRenamed(mapping)


def drop_duplicates(df: DataFrame, exclude: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """Collapse rows equal in every column except ``exclude``."""
    cols = [c for c in df.columns if c not in exclude]
    return df.select(*cols).distinct()


def drop_nulls(df: DataFrame, measures: list[str]) -> DataFrame:
    """Drop rows with a NULL or NaN in any of ``measures``."""
    return df.filter(~any_missing(measures))


def clean_readings(raw: DataFrame, measures: list[str]) -> DataFrame:
    """Valid-time, deduplicated, complete readings (received_at dropped).

    They are dealt out by time and plant, which serves both the deduplication and the
    join of generation with weather, so neither moves them again.
    """
    return drop_nulls(drop_duplicates(valid_time_rows(raw).repartition("DATE_TIME", "PLANT_ID")), measures)


def clean_generation(raw: DataFrame) -> DataFrame:
    """Cleaned inverter readings: seven columns, DATE_TIME as timestamp_ntz."""
    return clean_readings(raw, schemas.GEN_MEASURES)


def clean_weather(raw: DataFrame) -> DataFrame:
    """Cleaned weather readings with the sensor key as WEATHER_SENSOR_KEY."""
    return rename_columns(clean_readings(raw, schemas.WEATHER_MEASURES),
                          {"SOURCE_KEY": "WEATHER_SENSOR_KEY"})


def weather_join(generation: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner equi-join of cleaned readings on plant and exact time.

    Weather is a few percent of generation but grows with the fleet, so no
    broadcast is forced: adaptive execution broadcasts it when its measured
    size is small and splits skewed (plant, time) keys otherwise.
    """
    return (generation.join(weather, ["DATE_TIME", "PLANT_ID"], "inner")
                      .select(*schemas.MERGED_COLUMNS))


def clean_merge(gen_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Raw readings to the cleaned, merged 11-column table."""
    return weather_join(clean_generation(gen_raw), clean_weather(weather_raw))


def rejected_rows(raw: DataFrame, source: str, measures: list[str] | None) -> DataFrame:
    """Raw rows with reason 'bad_time', or 'missing_value' when ``measures`` are checked."""
    parsed = parse_reading_time(F.col("DATE_TIME"))
    reason = F.when(parsed.isNull(), F.lit("bad_time"))
    if measures:
        reason = reason.when(any_missing(measures), F.lit("missing_value"))
    return (raw.select(F.lit(source).alias("source"), "DATE_TIME", "PLANT_ID",
                       "SOURCE_KEY", "received_at", reason.alias("reason"))
               .filter(F.col("reason").isNotNull()))


def quarantine(gen_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Raw rows cleaning rejects, with reason 'bad_time' or 'missing_value'."""
    return (rejected_rows(gen_raw, "generation", schemas.GEN_MEASURES)
            .unionByName(rejected_rows(weather_raw, "weather", schemas.WEATHER_MEASURES)))


def parse_report(gen_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """One row per distinct (source, text): parsed time, shape and row count."""
    texts = (gen_raw.select(F.lit("generation").alias("source"), F.col("DATE_TIME").alias("text"))
             .unionByName(weather_raw.select(F.lit("weather").alias("source"),
                                             F.col("DATE_TIME").alias("text"))))
    counted = texts.groupBy("source", "text").agg(F.count(F.lit(1)).alias("rows"))
    parsed = parse_reading_time(F.col("text"))
    return counted.select(
        "source", "text", parsed.alias("DATE_TIME"),
        F.when(parsed.isNotNull(), reading_shape(F.col("text"))).alias("shape"),
        "rows")


def weather_join_raw(gen_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Join valid-time raw readings for exploration; clashing columns get _x/_y."""
    gen = valid_time_rows(gen_raw).withColumnsRenamed(
        {"SOURCE_KEY": "SOURCE_KEY_x", "received_at": "received_at_x"})
    wea = valid_time_rows(weather_raw).withColumnsRenamed(
        {"SOURCE_KEY": "SOURCE_KEY_y", "received_at": "received_at_y"})
    return gen.join(wea, ["DATE_TIME", "PLANT_ID"], "inner").select(
        "DATE_TIME", "PLANT_ID", "SOURCE_KEY_x", *schemas.GEN_MEASURES, "received_at_x",
        "SOURCE_KEY_y", *schemas.WEATHER_MEASURES, "received_at_y")
