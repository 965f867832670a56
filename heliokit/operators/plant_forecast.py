"""What-if forecasts for whole plants.

The model is linear in an inverter's code, so a plant's hour needs no row for each of its
inverters: above the code at which power would be 0, powers add up from the number and
the sum of the codes. Codes are kept in blocks with the totals of the blocks below
and above them, and only the block in which power crosses 0 is looked into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliokit import schemas
from heliokit.operators.model import linear_score
from heliokit.operators.scenario import feature_values, is_dark, scenario_normalize, with_hours

#: Codes in a block.
BLOCK = 1024


def code_blocks(codes: DataFrame) -> DataFrame:
    """For each plant and each BLOCK of codes from 0 on: its codes, and number and sum of those below and above it."""
    key = ["PLANT_ID", "block"]
    plant = Window.partitionBy("PLANT_ID").orderBy("block")
    held = (codes.groupBy("PLANT_ID", F.floor(F.col("SOURCE_KEY_encoded") / BLOCK).alias("block"))
            .agg(F.collect_list("SOURCE_KEY_encoded").alias("codes"), F.count("*").alias("n"), F.sum("SOURCE_KEY_encoded").alias("s")))
    every = held.groupBy("PLANT_ID").agg(F.explode(F.sequence(F.lit(0).cast("long"), F.max("block"))).alias("block"))
    ranges = {"below": plant.rowsBetween(Window.unboundedPreceding, -1), "above": plant.rowsBetween(1, Window.unboundedFollowing)}
    return every.join(held, key, "left").select(
        *key, F.coalesce("codes", F.array().cast("array<int>")).alias("codes"),
        *(F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}_{side}") for side, w in ranges.items() for c in ("n", "s")))


def total_power(base: Column, slope: float) -> Column:
    """The sum of max(0, base + slope * code) over all codes of a plant, from the block where it crosses 0."""
    inside = F.aggregate("codes", F.lit(0.0), lambda acc, code: acc + F.greatest(F.lit(0.0), base + code * F.lit(slope)))
    def whole(side: str) -> Column:
        return base * F.col(f"n_{side}") + F.lit(slope) * F.col(f"s_{side}")
    if slope:
        return inside + whole("above" if slope > 0 else "below")
    return inside + F.greatest(F.lit(0.0), whole("below") + whole("above"))


def plant_requests(parsed: DataFrame, request_plants: DataFrame, scalers: DataFrame, codes: DataFrame) -> DataFrame:
    """Parsed requests with their plant, its scaling, ``inverters``, ``last_code``, and why one is left out (``error``).

    Reasons besides those of parsing: no_plant, no_scaling, no_inverters.
    """
    sizes = codes.groupBy("PLANT_ID").agg(F.count("*").alias("inverters"), F.max("SOURCE_KEY_encoded").alias("last_code"))
    found = (parsed.join(request_plants, "scenario_id", "left").join(scalers.withColumn("scaled", F.lit(True)), "PLANT_ID", "left")
             .join(sizes, "PLANT_ID", "left"))
    return found.withColumn("error", F.coalesce("error", F.when(F.col("PLANT_ID").isNull(), "no_plant")
                                                .when(F.col("scaled").isNull(), "no_scaling")
                                                .when(F.col("inverters").isNull(), "no_inverters"))).drop("scaled")


def forecast_plants(requests: DataFrame, codes: DataFrame, coefficients: dict[str, float], plant_2: int) -> DataFrame:
    """Hourly power, peak and energy of each request's whole plant.

    ``requests`` come from ``plant_requests``; those with an error give no row.
    """
    slope = float(coefficients["SOURCE_KEY_encoded"])
    state = [c for name in schemas.SCALED_FEATURES for c in (f"{name}__mean", f"{name}__scale")]
    hours = with_hours(scenario_normalize(requests)).select("scenario_id", "PLANT_ID", "inverters", "last_code", "as_of", *state,
                                                            F.inline("hours"))
    means, scales = ({name: F.col(f"{name}__{part}") for name in schemas.SCALED_FEATURES} for part in ("mean", "scale"))
    values = feature_values(F.col("irradiation"), F.col("temperature"), F.col("hour"), means, scales)
    values["is_plant_2"] = (F.col("PLANT_ID") == plant_2).cast("int")
    crossing = F.least(F.greatest(-F.col("base") / F.lit(slope), F.lit(0.0)), F.col("last_code")) if slope else F.lit(0.0)
    dark = is_dark(F.col("hour"), F.col("irradiation"))
    scored = (hours.withColumn("base", linear_score(coefficients, values=values))
              .withColumn("block", F.floor(crossing / BLOCK))
              .join(code_blocks(codes), ["PLANT_ID", "block"])
              .withColumn("power", F.when(dark, F.lit(0.0)).otherwise(total_power(F.col("base"), slope))))
    return (scored.groupBy("scenario_id", "PLANT_ID", "inverters")
            .agg(F.array_sort(F.collect_list(F.struct("hour", "power"))).alias("hourly_data"))
            .select("scenario_id", "PLANT_ID", "inverters",
                    F.array_max(F.transform("hourly_data", lambda h: h["power"])).alias("peak_power"),
                    F.aggregate("hourly_data", F.lit(0.0), lambda total, h: total + h["power"]).alias("total_energy_kwh"),
                    "hourly_data"))
