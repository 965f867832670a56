"""Calendar parts of a reading time, as model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar_features(df: DataFrame, ts: str = "DATE_TIME", with_date: bool = False) -> DataFrame:
    """Add hour, month, day_of_year and minute (ints), optionally the date."""
    out = df.withColumns({
        "hour": F.hour(ts),
        "month": F.month(ts),
        "day_of_year": F.dayofyear(ts),
        "minute": F.minute(ts),
    })
    return out.withColumn("Date", F.to_date(ts)) if with_date else out


def temp_diff(df: DataFrame) -> DataFrame:
    """Module minus ambient temperature."""
    return df.withColumn("temp_diff", F.col("MODULE_TEMPERATURE") - F.col("AMBIENT_TEMPERATURE"))
