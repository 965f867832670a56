"""Jobs on raw and cleaned readings: cleaning, quality and profiles."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliokit import schemas
from heliokit.operators import charts, clean, features, prepare, profile, quality, summaries, upsert
from heliokit.operators import trend_band as band
from heliokit.plans.common import merged_readings, raw_readings
from heliokit.session import apply_job_conf, new_run_dir
from heliokit.sources import tables
from heliokit.sources.stores import StageStore, csv_scan, csv_sink, read_table, write_table

log = logging.getLogger(__name__)


def clean_merge_stage(stages: StageStore, gen_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Quarantine rejects, then write the merged table per plant, ordered by time and inverter.

    The global sort range-partitions on (plant, time, inverter), so a large
    plant is spread over many writer tasks and each plant folder's files are
    in order.
    """
    stages.table("quarantine", lambda: clean.quarantine(gen_raw, weather_raw),
                 partition_by=["source"])
    return stages.table(
        "merged",
        lambda: clean.clean_merge(gen_raw, weather_raw).orderBy("PLANT_ID", "DATE_TIME", "SOURCE_KEY"),
        schema=schemas.MERGED, partition_by=["PLANT_ID"])


def clean_merge_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned merged readings, written per plant under a fresh run folder."""
    gen, wea = raw_readings(spark, tables_dir)
    return clean_merge_stage(StageStore(spark, new_run_dir(spark, "clean-merge")), gen, wea)


def parse_reading_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct time text of both tables with its parse and row count."""
    gen, wea = raw_readings(spark, tables_dir)
    return clean.parse_report(gen, wea)


def quarantine_bad_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows with their reason, written to a quarantine table."""
    gen, wea = raw_readings(spark, tables_dir)
    stages = StageStore(spark, new_run_dir(spark, "quarantine"))
    return stages.table("quarantine", lambda: clean.quarantine(gen, wea), partition_by=["source"]) \
        .select("source", "DATE_TIME", "PLANT_ID", "SOURCE_KEY", "received_at", "reason")


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid-time inverter readings with repeats (ignoring received_at) collapsed."""
    gen, _ = raw_readings(spark, tables_dir)
    return clean.drop_duplicates(clean.valid_time_rows(gen))


def drop_incomplete_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid-time inverter readings without a missing measure, repeats kept."""
    gen, _ = raw_readings(spark, tables_dir)
    return clean.drop_nulls(clean.valid_time_rows(gen), schemas.GEN_MEASURES)


def readings_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault counts per source and plant."""
    gen, wea = raw_readings(spark, tables_dir)
    return quality.readings_quality_report(gen, wea)


def late_readings_report(spark: SparkSession, tables_dir: str,
                         limit: dt.timedelta = quality.LATE_LIMIT) -> DataFrame:
    """Arrival delays per source, plant and reading day."""
    gen, wea = raw_readings(spark, tables_dir)
    return quality.late_readings_report(gen, wea, limit)


def upsert_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all valid readings into a keyed current-readings table and return it."""
    gen, _ = raw_readings(spark, tables_dir)
    run = new_run_dir(spark, "upsert")
    write_table(clean.rejected_rows(gen, "generation", None), f"{run}/quarantine")
    table = f"{run}/current_readings"
    upsert.merge_into_keyed_table(spark, clean.valid_time_rows(gen), table)
    return upsert.read_keyed_table(spark, table)


def daily_energy_by_inverter(spark: SparkSession, tables_dir: str, tolerance: float = 0.1) -> DataFrame:
    """Daily energy by meter and by power of each inverter's current readings."""
    gen, _ = raw_readings(spark, tables_dir)
    return quality.daily_energy(upsert.latest_readings(clean.valid_time_rows(gen)), tolerance)


def chart_series(spark: SparkSession, tables_dir: str, width: int = 200) -> DataFrame:
    """Each inverter's current readings, reduced to those that draw the same line chart."""
    gen, _ = raw_readings(spark, tables_dir)
    return charts.chart_series(upsert.latest_readings(clean.valid_time_rows(gen)), width)


def merge_csv_readings(spark: SparkSession, generation_csv: str, weather_csv: str, out_dir: str) -> DataFrame:
    """Clean and join the loggers' CSV files; ``out_dir`` gets the merged table per plant and the rejects.

    Both replace what an earlier run wrote there. The files are parsed once, into typed
    tables that the rejects and the merged table both start from.
    """
    apply_job_conf(spark)
    stages = StageStore(spark, new_run_dir(spark, "logger-readings"))
    gen, wea = (stages.table(name, lambda: tables.read_logger_csv(spark, path, schema), schema=schema)
                for name, path, schema in (("generation", generation_csv, schemas.GENERATION_RAW),
                                           ("weather", weather_csv, schemas.WEATHER_RAW)))
    write_table(clean.quarantine(gen, wea), f"{out_dir}/quarantine", ["source"])
    # Ranges keep each plant in few files.
    write_table(clean.clean_merge(gen, wea).repartitionByRange("PLANT_ID", "DATE_TIME"), f"{out_dir}/merged", ["PLANT_ID"])
    return read_table(spark, f"{out_dir}/merged", schemas.MERGED)


def weather_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned inverter readings the weather join would drop, per plant and day."""
    gen, wea = raw_readings(spark, tables_dir)
    return quality.weather_coverage_gaps(clean.clean_generation(gen), clean.clean_weather(wea))


def conflicting_weather_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant time steps with more than one cleaned weather row."""
    _, wea = raw_readings(spark, tables_dir)
    return quality.conflicting_weather_steps(clean.clean_weather(wea))


def outage_audit_by_inverter(spark: SparkSession, tables_dir: str, threshold: float = 0.1) -> DataFrame:
    """Inverter days with outage readings among cleaned joined readings."""
    return quality.outage_audit_by_inverter(merged_readings(spark, tables_dir), threshold)


def outage_log(spark: SparkSession, tables_dir: str, threshold: float = 0.1) -> DataFrame:
    """Outages of each inverter among cleaned joined readings, across nights and days."""
    return quality.outage_log(merged_readings(spark, tables_dir), threshold)


def inverter_availability(spark: SparkSession, tables_dir: str, threshold: float = 0.1) -> DataFrame:
    """Availability of each inverter by day, ranked within its plant."""
    return quality.inverter_availability(merged_readings(spark, tables_dir), threshold)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: merged rows, outages, warm-up rows and kept rows of the feature stage."""
    return features.cleaning_audit(merged_readings(spark, tables_dir))


def export_merged_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged table as headered CSV per plant and read it back with its schema."""
    path = f"{new_run_dir(spark, 'merged-csv')}/merged_csv"
    csv_sink(merged_readings(spark, tables_dir), path, by=["PLANT_ID"])
    return csv_scan(spark, path, schemas.MERGED)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and stored column count per source and plant."""
    gen, wea = raw_readings(spark, tables_dir)
    return profile.table_shape(gen, "generation").unionByName(profile.table_shape(wea, "weather"))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per source, plant and column."""
    gen, wea = raw_readings(spark, tables_dir)
    return profile.null_counts(gen, "generation").unionByName(profile.null_counts(wea, "weather"))


def _describe(spark: SparkSession, tables_dir: str, exact: bool) -> DataFrame:
    gen, wea = raw_readings(spark, tables_dir)
    return (profile.describe(gen, "generation", schemas.GEN_MEASURES, exact)
            .unionByName(profile.describe(wea, "weather", schemas.WEATHER_MEASURES, exact)))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric summaries per source, plant and column, exact quartiles."""
    return _describe(spark, tables_dir, exact=True)


def describe_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric summaries with sketch-based quartiles for very large fleets."""
    return _describe(spark, tables_dir, exact=False)


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plant's mean solar curve by hour of day."""
    return profile.hourly_profile(merged_readings(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of power, yield, temperatures and irradiation per plant."""
    return profile.correlation_matrix(merged_readings(spark, tables_dir))


def trend_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares DC power on irradiation line per plant."""
    return profile.trend_line(merged_readings(spark, tables_dir))


def trend_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 95 % band around each plant's trend line."""
    stages = StageStore(spark, new_run_dir(spark, "trend-band"))
    columns = ["PLANT_ID", "IRRADIATION", "DC_POWER"]
    return band.trend_band(stages.table("readings", lambda: merged_readings(spark, tables_dir).select(*columns)))


def weekly_summaries(spark: SparkSession, tables_dir: str, since: dt.datetime = prepare.DEFAULT_CUT) -> DataFrame:
    """Each week's figures from stored daily summaries: of the readings received before ``since``, then of all later ones."""
    path = new_run_dir(spark, "summaries")
    earlier = F.col("received_at") < F.lit(str(since)).cast("timestamp_ntz")
    gen, wea = raw_readings(spark, tables_dir)
    for delivery, part in (("earlier", earlier), ("later", ~earlier)):
        summaries.add_delivery(gen.where(part), wea.where(part), path, delivery)
    daily = summaries.read_summaries(spark, path).withColumn("week_start", F.trunc("reading_date", "week"))
    return summaries.period_summaries(daily, "week_start")


def weather_join_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid-time raw readings joined to raw weather, for exploration."""
    gen, wea = raw_readings(spark, tables_dir)
    return clean.weather_join_raw(gen, wea)


def sample_readings(spark: SparkSession, tables_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """A repeatable fixed-size sample of cleaned joined readings."""
    return profile.sample_rows(merged_readings(spark, tables_dir), n, seed)


EXPLORE_SCHEMA = "section string, source string, PLANT_ID bigint, item string, metric string, value double"


def explore_raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw-input profile in one long table for people to inspect.

    Sections: shape, nulls, describe (per raw table and plant); hourly,
    correlation and trend over valid-time raw rows joined to raw weather
    (NaN treated as missing), before any deduplication.
    """
    gen, wea = raw_readings(spark, tables_dir)
    joined = clean.weather_join_raw(gen, wea).withColumns(
        {c: F.when(~F.isnan(c), F.col(c)) for c in [*schemas.GEN_MEASURES, *schemas.WEATHER_MEASURES]})
    parts = []
    for df, src in ((gen, "generation"), (wea, "weather")):
        shape = profile.table_shape(df, src)
        parts.append(shape.select(F.lit("shape").alias("section"), "source", "PLANT_ID",
                                  F.lit(None).cast("string").alias("item"),
                                  F.inline(F.array(
                                      F.struct(F.lit("rows").alias("metric"), F.col("rows").cast("double").alias("value")),
                                      F.struct(F.lit("columns").alias("metric"), F.col("columns").cast("double").alias("value"))))))
        nulls = profile.null_counts(df, src)
        parts.append(nulls.select(F.lit("nulls").alias("section"), "source", "PLANT_ID",
                                  F.col("column_name").alias("item"), F.lit("missing").alias("metric"),
                                  F.col("missing").cast("double").alias("value")))
    desc = describe_columns(spark, tables_dir)
    stats = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    parts.append(desc.select(F.lit("describe").alias("section"), "source", "PLANT_ID",
                             F.col("column_name").alias("item"),
                             F.inline(F.array(*[F.struct(F.lit(s).alias("metric"),
                                                         F.col(s).cast("double").alias("value"))
                                                for s in stats]))))
    hourly = profile.hourly_profile(joined)
    hcols = ["rows", "DC_POWER", "IRRADIATION", "AMBIENT_TEMPERATURE", "MODULE_TEMPERATURE"]
    parts.append(hourly.select(F.lit("hourly").alias("section"), F.lit("joined").alias("source"), "PLANT_ID",
                               F.col("hour").cast("string").alias("item"),
                               F.inline(F.array(*[F.struct(F.lit(c).alias("metric"),
                                                           F.col(c).cast("double").alias("value"))
                                                  for c in hcols]))))
    corr = profile.correlation_matrix(joined)
    parts.append(corr.select(F.lit("correlation").alias("section"), F.lit("joined").alias("source"),
                             "PLANT_ID", F.col("a").alias("item"), F.col("b").alias("metric"),
                             F.col("r").alias("value")))
    trend = profile.trend_line(joined)
    parts.append(trend.select(F.lit("trend").alias("section"), F.lit("joined").alias("source"), "PLANT_ID",
                              F.lit("DC_POWER~IRRADIATION").alias("item"),
                              F.inline(F.array(*[F.struct(F.lit(c).alias("metric"),
                                                          F.col(c).cast("double").alias("value"))
                                                 for c in ("n", "slope", "intercept")]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
