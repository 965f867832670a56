"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heliokit.session import new_run_dir


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
GROUP_ROWS = "parquet.block.row.count.limit"


def stored(df: DataFrame, label: str, batch_rows: int | None = None, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    What follows starts from the files, so neither a lost executor nor a second
    use of the table repeats the work before it. The write's shuffle files serve
    nothing afterwards, and Spark is told to free them at once. Where the rows of ``df``
    come from large ones, ``batch_rows`` bounds how many of these a Python worker gets at a
    time. Where its own rows are large, ``group_rows`` bounds how many are gathered before they are
    written; they are read back in the same groups. Otherwise a task holds a hundred rows or more.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    settings = {FREE_SHUFFLES: "true"} | ({BATCH_ROWS: str(batch_rows)} if batch_rows else {})
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.options(**({GROUP_ROWS: group_rows} if group_rows else {})).parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)
