"""Reference SQL (DuckDB dialect) for the feature, scaling and hold-out jobs."""

from heliokit import schemas
from heliokit.plans.cleaning_sql import CLEANED_READINGS_CTES

BUILD_FEATURE_TABLE_SQL = CLEANED_READINGS_CTES + "SELECT * FROM feat"

SCALE_SPLIT_FEATURES_SQL = CLEANED_READINGS_CTES + "SELECT * FROM scaled"

SPLIT_SUMMARY_SQL = CLEANED_READINGS_CTES + """
SELECT split, PLANT_ID, count(*) AS rows, min(DATE_TIME) AS first_time, max(DATE_TIME) AS last_time
FROM scaled GROUP BY ROLLUP (split, PLANT_ID)"""

SCORE_HOLDOUT_ROWS_SQL = CLEANED_READINGS_CTES + """
SELECT DATE_TIME, PLANT_ID, SOURCE_KEY, AC_POWER, SOURCE_KEY_encoded, is_plant_2, predicted_AC_POWER
FROM scored"""

_SCOPE = "CASE WHEN grouping(PLANT_ID) = 1 THEN 'Combined' ELSE PLANT_ID::VARCHAR END AS scope"
_E = "abs(AC_POWER - predicted_AC_POWER)"
_R2 = (f"CASE WHEN var_pop(AC_POWER) * count(*) = 0 THEN CASE WHEN sum({_E} * {_E}) = 0 THEN 1.0 ELSE 0.0 END"
       f" ELSE 1.0 - sum({_E} * {_E}) / (var_pop(AC_POWER) * count(*)) END")
_CAP = (f"CASE WHEN max(AC_POWER) = 0 THEN NULL ELSE 100.0 * (1.0 - avg({_E}) / max(AC_POWER)) END")
_VOL = (f"CASE WHEN sum(AC_POWER) = 0 THEN NULL ELSE 100.0 * (1.0 - sum({_E}) / sum(AC_POWER)) END")
_MAPE = f"100.0 * avg(CASE WHEN AC_POWER > 10 THEN {_E} / AC_POWER END)"


def _within(b: int) -> str:
    return f"100.0 * avg(CASE WHEN {_E} <= {b} THEN 1.0 ELSE 0.0 END) AS Within_{b}_Percent"


EVALUATE_HOLDOUT_SQL = CLEANED_READINGS_CTES + f"""
SELECT {_SCOPE}, avg({_E}) AS MAE, sqrt(avg({_E} * {_E})) AS RMSE, {_R2} AS R2_Score
FROM scored GROUP BY ROLLUP (PLANT_ID)"""

HOLDOUT_ACCURACY_REPORT_SQL = CLEANED_READINGS_CTES + f"""
SELECT {_SCOPE}, avg({_E}) AS MAE, max(AC_POWER) AS Max_Capacity_kW, {_CAP} AS Capacity_Accuracy_Percent,
       {_VOL} AS Volume_Accuracy_Percent
FROM scored GROUP BY ROLLUP (PLANT_ID)"""

ACCURACY_LONG_SQL = CLEANED_READINGS_CTES + f""",
report AS (
  SELECT {_SCOPE}, {_CAP} AS cap, {_VOL} AS vol FROM scored GROUP BY ROLLUP (PLANT_ID))
SELECT replace(scope, '_', ' ') AS Category, 'Capacity-Normalized Accuracy' AS Metric_Type, cap AS Accuracy
FROM report
UNION ALL
SELECT replace(scope, '_', ' '), 'Volume-Based Yield Accuracy', vol FROM report"""

DAYLIGHT_MAPE_SQL = CLEANED_READINGS_CTES + f"""
SELECT {_SCOPE}, count(*) FILTER (WHERE AC_POWER > 10) AS daylight_rows, {_MAPE} AS MAPE_Percent,
       100.0 - {_MAPE} AS Accuracy_Percent
FROM scored GROUP BY ROLLUP (PLANT_ID)"""

TOLERANCE_BANDS_SQL = CLEANED_READINGS_CTES + f"""
SELECT {_SCOPE}, {_within(10)}, {_within(20)}, {_within(50)}, {_within(100)}
FROM scored GROUP BY ROLLUP (PLANT_ID)"""

HOLDOUT_SCORECARD_SQL = CLEANED_READINGS_CTES + f"""
SELECT {_SCOPE}, count(*) AS rows, avg({_E}) AS MAE, sqrt(avg({_E} * {_E})) AS RMSE, {_R2} AS R2_Score,
       max(AC_POWER) AS Max_Capacity_kW, {_CAP} AS Capacity_Accuracy_Percent, {_VOL} AS Volume_Accuracy_Percent,
       {_MAPE} AS MAPE_Percent, {_within(10)}, {_within(20)}, {_within(50)}, {_within(100)}
FROM scored GROUP BY ROLLUP (PLANT_ID)"""

ACTUAL_VS_PREDICTED_SQL = CLEANED_READINGS_CTES + """
SELECT PLANT_ID, DATE_TIME, SOURCE_KEY, AC_POWER, predicted_AC_POWER,
       greatest(max(AC_POWER) OVER (PARTITION BY PLANT_ID), max(predicted_AC_POWER) OVER (PARTITION BY PLANT_ID))
         AS axis_max
FROM scored"""

SERIES_SLICE_SQL = CLEANED_READINGS_CTES + """,
first_key AS (SELECT PLANT_ID, min(SOURCE_KEY) AS SOURCE_KEY FROM scored GROUP BY PLANT_ID),
rows_ AS (SELECT s.* FROM scored s JOIN first_key f ON s.PLANT_ID = f.PLANT_ID AND s.SOURCE_KEY = f.SOURCE_KEY),
t0 AS (SELECT PLANT_ID, min(DATE_TIME) AS t0 FROM rows_ GROUP BY PLANT_ID)
SELECT r.PLANT_ID, r.SOURCE_KEY, r.DATE_TIME, r.AC_POWER, r.predicted_AC_POWER
FROM rows_ r JOIN t0 ON r.PLANT_ID = t0.PLANT_ID
WHERE r.DATE_TIME BETWEEN t0.t0 AND t0.t0 + INTERVAL 3 DAY"""

PHYSICAL_BASELINE_SQL = CLEANED_READINGS_CTES + """
SELECT PLANT_ID, DATE_TIME, WEATHER_SENSOR_KEY,
       CASE WHEN hour(DATE_TIME) < 6 OR hour(DATE_TIME) > 19 THEN 0.0
            ELSE round_even(greatest(0.0, IRRADIATION * 1400 * (1 - greatest(0.0,
                 (AMBIENT_TEMPERATURE + IRRADIATION * 25.0 - 25) * 0.004))
                 * sin((hour(DATE_TIME) - 6) / 13.0 * pi())) * 100, 0) / 100 END AS baseline_power
FROM w_clean"""


_SAVED_TERMS = " + ".join(
    ["(SELECT coefficient FROM model_terms WHERE term = 'intercept')",
     "coalesce(c.code, -1) * (SELECT coefficient FROM model_terms WHERE term = 'SOURCE_KEY_encoded')",
     "CAST(f.PLANT_ID = 7310001 AS INT) * (SELECT coefficient FROM model_terms WHERE term = 'is_plant_2')"]
    + [f"(f.{c} - s.{c}_mean) / s.{c}_scale * (SELECT coefficient FROM model_terms WHERE term = '{c}_scaled')"
       for c in schemas.SCALED_FEATURES])

SCORE_NEW_READINGS_SQL = f"""
SELECT f.DATE_TIME, f.PLANT_ID, f.SOURCE_KEY, f.AC_POWER, CAST(coalesce(c.code, -1) AS INT) AS SOURCE_KEY_encoded,
       CASE WHEN s.PLANT_ID IS NOT NULL THEN greatest(0, {_SAVED_TERMS}) END AS predicted_AC_POWER
FROM ({BUILD_FEATURE_TABLE_SQL}) f
LEFT JOIN inverter_codes c ON c.PLANT_ID = f.PLANT_ID AND c.SOURCE_KEY = f.SOURCE_KEY
LEFT JOIN plant_scalers s ON s.PLANT_ID = f.PLANT_ID
"""
