"""Stage tables, hand-off files and fitted state.

Every stage writes Parquet (or CSV for hand-off) to a folder the caller
names, then continues from what it reads back. That cuts lineage, lets a
stopped run resume from the last finished stage, and means a lost executor
only costs the current stage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Spaces around a text belong to it, and a quote within one is doubled.
CSV_OPTIONS = {"header": "true", "timestampNTZFormat": CSV_TIME_FORMAT, "timestampFormat": CSV_TIME_FORMAT,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a job committed output at ``path`` (its _SUCCESS marker exists)."""
    try:
        return spark.read.text(f"{path}/_SUCCESS").limit(1).count() >= 0
    except AnalysisException:
        return False


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", **options) -> None:
    """Write ``df`` to ``path``, replacing earlier output there. Parquet is packed tightly: stages are written once and read often."""
    if fmt == "parquet":
        options = {"compression": "zstd"} | options
    writer = df.write.mode("overwrite").format(fmt).options(partitionOverwriteMode="static", **options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet", **options) -> DataFrame:
    """Read a stage table back, with its declared schema and column order."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        df = reader.schema(schema).load(path)
        return df.select(*schema.fieldNames())
    return reader.load(path)


def csv_sink(df: DataFrame, path: str, by: list[str] | None = None) -> None:
    """Headered CSV, one folder per value of ``by``, times as 'yyyy-MM-dd HH:mm:ss'."""
    write_table(df, path, by, fmt="csv", **CSV_OPTIONS)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV with a declared schema (never inferred)."""
    return read_table(spark, path, schema, fmt="csv", mode="FAILFAST", **CSV_OPTIONS)


def metrics_json_sink(df: DataFrame, path: str) -> None:
    """Metrics as JSON lines, one record per scope, in one small file."""
    write_table(df.coalesce(1), path, fmt="json")


class StageStore:
    """Resumable stage tables under one run folder.

    ``table(name, build)`` returns the stored table when an earlier run
    finished that stage, and otherwise builds, writes and reads it back.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.actions: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def done(self, name: str) -> bool:
        return is_complete(self.spark, self.path(name))

    def table(self, name: str, build: Callable[[], DataFrame], schema: T.StructType | None = None,
              partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
        if self.done(name):
            self.actions[name] = "reused"
            log.info("stage %s: reusing %s", name, self.path(name))
        else:
            write_table(build(), self.path(name), partition_by, fmt=fmt)
            self.actions[name] = "built"
            log.info("stage %s: written to %s", name, self.path(name))
        return read_table(self.spark, self.path(name), schema, fmt=fmt)
