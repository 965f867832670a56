"""Series reduced to what a chart can show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliokit.functions.numeric import is_missing


def chart_series(current: DataFrame, width: int = 200) -> DataFrame:
    """The readings that draw the same line of AC power, ``width`` pixels wide, as all of them.

    ``current`` has one reading for each inverter and time; those without AC power don't
    count. A plant's inverters share one time axis. In each pixel column, a line chart
    shows no more than its first and last reading and its lowest and highest power, the
    earliest of equal ones. A reading that is several of these appears once.
    """
    rows = (current.where(~is_missing(F.col("AC_POWER"))).select("PLANT_ID", "SOURCE_KEY", "DATE_TIME", "AC_POWER")
            .withColumn("at", F.unix_micros(F.col("DATE_TIME").cast("timestamp"))))
    axis = rows.groupBy("PLANT_ID").agg(F.min("at").alias("t0"), F.max("at").alias("t1"))
    # Whole numbers keep a reading on a pixel's edge in the right one.
    pixel = F.when(F.col("t1") > F.col("t0"), F.least(F.expr(f"({width} * (at - t0)) div (t1 - t0)"), F.lit(width - 1))).otherwise(0)
    reading, power = F.struct("DATE_TIME", "AC_POWER"), F.col("AC_POWER")
    return (rows.join(axis, "PLANT_ID").withColumn("pixel", pixel.cast("int")).groupBy("PLANT_ID", "SOURCE_KEY", "pixel")
            .agg(F.array_distinct(F.array(F.min(reading), F.max(reading), F.min_by(reading, F.struct(power, "at")),
                                          F.min_by(reading, F.struct(-power, "at")))).alias("shown"))
            .select("PLANT_ID", "SOURCE_KEY", "pixel", F.inline("shown")))
