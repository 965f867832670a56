"""Declared schemas and column lists shared by the jobs.

Sources are always read with these schemas, never inferred, so types stay
stable from the raw tables to the published train and test sets.
"""

from pyspark.sql import types as T

GEN_MEASURES = ["DC_POWER", "AC_POWER", "DAILY_YIELD", "TOTAL_YIELD"]
WEATHER_MEASURES = ["AMBIENT_TEMPERATURE", "MODULE_TEMPERATURE", "IRRADIATION"]

GENERATION_RAW = T.StructType([
    T.StructField("DATE_TIME", T.StringType()),
    T.StructField("PLANT_ID", T.LongType()),
    T.StructField("SOURCE_KEY", T.StringType()),
    T.StructField("DC_POWER", T.DoubleType()),
    T.StructField("AC_POWER", T.DoubleType()),
    T.StructField("DAILY_YIELD", T.DoubleType()),
    T.StructField("TOTAL_YIELD", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

WEATHER_RAW = T.StructType([
    T.StructField("DATE_TIME", T.StringType()),
    T.StructField("PLANT_ID", T.LongType()),
    T.StructField("SOURCE_KEY", T.StringType()),
    T.StructField("AMBIENT_TEMPERATURE", T.DoubleType()),
    T.StructField("MODULE_TEMPERATURE", T.DoubleType()),
    T.StructField("IRRADIATION", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

SCENARIO_RAW = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("body", T.StringType()),
])

SCALER_STATS = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])

MODEL_TERMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
])

MERGED_COLUMNS = [
    "DATE_TIME", "PLANT_ID", "SOURCE_KEY", "DC_POWER", "AC_POWER",
    "DAILY_YIELD", "TOTAL_YIELD", "WEATHER_SENSOR_KEY",
    "AMBIENT_TEMPERATURE", "MODULE_TEMPERATURE", "IRRADIATION",
]

MERGED = T.StructType([
    T.StructField("DATE_TIME", T.TimestampNTZType()),
    T.StructField("PLANT_ID", T.LongType()),
    T.StructField("SOURCE_KEY", T.StringType()),
    T.StructField("DC_POWER", T.DoubleType()),
    T.StructField("AC_POWER", T.DoubleType()),
    T.StructField("DAILY_YIELD", T.DoubleType()),
    T.StructField("TOTAL_YIELD", T.DoubleType()),
    T.StructField("WEATHER_SENSOR_KEY", T.StringType()),
    T.StructField("AMBIENT_TEMPERATURE", T.DoubleType()),
    T.StructField("MODULE_TEMPERATURE", T.DoubleType()),
    T.StructField("IRRADIATION", T.DoubleType()),
])

# The fourteen standardised inputs of the power model, in model order.
SCALED_FEATURES = [
    "AMBIENT_TEMPERATURE", "MODULE_TEMPERATURE", "IRRADIATION", "temp_diff",
    "AC_POWER_lag_15m", "AC_POWER_lag_30m", "IRRADIATION_lag_15m",
    "IRRADIATION_lag_30m", "rolling_irrad_1h", "rolling_temp_1h",
    "hour", "month", "day_of_year", "minute",
]

# The sixteen regressors of the pooled model, in model order.
MODEL_FEATURES = (["SOURCE_KEY_encoded"]
                  + [f"{c}_scaled" for c in SCALED_FEATURES]
                  + ["is_plant_2"])

FEATURE_COLUMNS = MERGED_COLUMNS + [
    "hour", "month", "day_of_year", "minute", "temp_diff",
    "AC_POWER_lag_15m", "AC_POWER_lag_30m", "IRRADIATION_lag_15m",
    "IRRADIATION_lag_30m", "rolling_irrad_1h", "rolling_temp_1h",
]

KEPT_READING_COLUMNS = ["DATE_TIME", "PLANT_ID", "SOURCE_KEY", "AC_POWER",
                        "DC_POWER", "DAILY_YIELD", "TOTAL_YIELD"]

SCALED_COLUMNS = (["split"] + KEPT_READING_COLUMNS + ["SOURCE_KEY_encoded"]
                  + [f"{c}_scaled" for c in SCALED_FEATURES])

HOURLY_STRUCT = T.ArrayType(T.StructType([
    T.StructField("hour", T.IntegerType()),
    T.StructField("power", T.DoubleType()),
    T.StructField("irradiation", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
]))
