"""Reference SQL (DuckDB dialect) for the cleaning rules, used to test the jobs.

``CLEANED_READINGS_CTES`` states the cleaning, merging, feature, scaling and
hold-out scoring rules as plain SQL over the raw tables registered as views
(generation_readings, weather_readings, model_terms). The per-job statements
in ``readings_sql`` and ``modeling_sql`` select from these CTEs.
"""

from heliokit import schemas

YEAR_FIRST_SQL = r"'\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}'"
DAY_FIRST_SQL = r"'\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}'"

PARSED_TIME_SQL = f"""CASE
      WHEN regexp_full_match(DATE_TIME, {YEAR_FIRST_SQL}) THEN try_strptime(DATE_TIME, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(DATE_TIME, {DAY_FIRST_SQL}) THEN try_strptime(DATE_TIME, '%d-%m-%Y %H:%M')
    END"""

_SCALED = ",\n    ".join(
    f"(sp.{c} - st.{c}__mean) / st.{c}__scale AS {c}_scaled" for c in schemas.SCALED_FEATURES)
_STATS = ",\n    ".join(
    f"avg({c}) AS {c}__mean, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS {c}__scale"
    for c in schemas.SCALED_FEATURES)
_TERMS = ",\n    ".join(
    f"max(coefficient) FILTER (WHERE term = '{t}') AS \"b_{t}\"" for t in ["intercept", *schemas.MODEL_FEATURES])
_SCORE = " + ".join(f"s.{t} * t.\"b_{t}\"" for t in schemas.MODEL_FEATURES)

CLEANED_READINGS_CTES = f"""
WITH g_parsed AS (
  SELECT {PARSED_TIME_SQL} AS ts, * FROM generation_readings),
w_parsed AS (
  SELECT {PARSED_TIME_SQL} AS ts, * FROM weather_readings),
g_clean AS (
  SELECT * FROM (SELECT DISTINCT ts AS DATE_TIME, PLANT_ID, SOURCE_KEY, DC_POWER, AC_POWER, DAILY_YIELD,
                        TOTAL_YIELD FROM g_parsed WHERE ts IS NOT NULL)
  WHERE NOT (DC_POWER IS NULL OR isnan(DC_POWER) OR AC_POWER IS NULL OR isnan(AC_POWER)
             OR DAILY_YIELD IS NULL OR isnan(DAILY_YIELD) OR TOTAL_YIELD IS NULL OR isnan(TOTAL_YIELD))),
w_clean AS (
  SELECT * FROM (SELECT DISTINCT ts AS DATE_TIME, PLANT_ID, SOURCE_KEY AS WEATHER_SENSOR_KEY,
                        AMBIENT_TEMPERATURE, MODULE_TEMPERATURE, IRRADIATION FROM w_parsed WHERE ts IS NOT NULL)
  WHERE NOT (AMBIENT_TEMPERATURE IS NULL OR isnan(AMBIENT_TEMPERATURE) OR MODULE_TEMPERATURE IS NULL
             OR isnan(MODULE_TEMPERATURE) OR IRRADIATION IS NULL OR isnan(IRRADIATION))),
merged AS (
  SELECT g.DATE_TIME, g.PLANT_ID, g.SOURCE_KEY, g.DC_POWER, g.AC_POWER, g.DAILY_YIELD, g.TOTAL_YIELD,
         w.WEATHER_SENSOR_KEY, w.AMBIENT_TEMPERATURE, w.MODULE_TEMPERATURE, w.IRRADIATION
  FROM g_clean g JOIN w_clean w ON g.DATE_TIME = w.DATE_TIME AND g.PLANT_ID = w.PLANT_ID),
f0 AS (
  SELECT DATE_TIME, PLANT_ID, SOURCE_KEY,
         CASE WHEN DC_POWER < 0 THEN 0.0 ELSE DC_POWER END AS DC_POWER,
         CASE WHEN AC_POWER < 0 THEN 0.0 ELSE AC_POWER END AS AC_POWER,
         CASE WHEN DAILY_YIELD < 0 THEN 0.0 ELSE DAILY_YIELD END AS DAILY_YIELD,
         TOTAL_YIELD, WEATHER_SENSOR_KEY, AMBIENT_TEMPERATURE, MODULE_TEMPERATURE, IRRADIATION
  FROM merged WHERE NOT (IRRADIATION > 0.1::DOUBLE AND AC_POWER = 0)),
f1 AS (
  SELECT *, hour(DATE_TIME)::INT AS hour, month(DATE_TIME)::INT AS month,
         dayofyear(DATE_TIME)::INT AS day_of_year, minute(DATE_TIME)::INT AS minute,
         MODULE_TEMPERATURE - AMBIENT_TEMPERATURE AS temp_diff,
         lag(AC_POWER, 1) OVER w AS AC_POWER_lag_15m, lag(AC_POWER, 2) OVER w AS AC_POWER_lag_30m,
         lag(IRRADIATION, 1) OVER w AS IRRADIATION_lag_15m, lag(IRRADIATION, 2) OVER w AS IRRADIATION_lag_30m,
         avg(IRRADIATION) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_irrad_1h,
         avg(AMBIENT_TEMPERATURE) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_temp_1h,
         row_number() OVER w AS rn
  FROM f0
  WINDOW w AS (PARTITION BY PLANT_ID, SOURCE_KEY ORDER BY DATE_TIME, AC_POWER, DC_POWER, DAILY_YIELD,
               TOTAL_YIELD, WEATHER_SENSOR_KEY, IRRADIATION, AMBIENT_TEMPERATURE, MODULE_TEMPERATURE)),
feat AS (
  SELECT {", ".join(schemas.FEATURE_COLUMNS)} FROM f1 WHERE rn > 2),
sp AS (
  SELECT *, CASE WHEN DATE_TIME < TIMESTAMP '2020-06-11 00:00:00' THEN 'train' ELSE 'test' END AS split
  FROM feat),
codes AS (
  SELECT PLANT_ID, SOURCE_KEY,
         (row_number() OVER (PARTITION BY PLANT_ID ORDER BY SOURCE_KEY) - 1)::INT AS SOURCE_KEY_encoded
  FROM (SELECT DISTINCT PLANT_ID, SOURCE_KEY FROM sp WHERE split = 'train')),
st AS (
  SELECT PLANT_ID,
    {_STATS}
  FROM sp WHERE split = 'train' GROUP BY PLANT_ID),
scaled AS (
  SELECT sp.split, sp.DATE_TIME, sp.PLANT_ID, sp.SOURCE_KEY, sp.AC_POWER, sp.DC_POWER, sp.DAILY_YIELD,
    sp.TOTAL_YIELD, coalesce(c.SOURCE_KEY_encoded, -1)::INT AS SOURCE_KEY_encoded,
    {_SCALED}
  FROM sp JOIN st ON sp.PLANT_ID = st.PLANT_ID
  LEFT JOIN codes c ON sp.PLANT_ID = c.PLANT_ID AND sp.SOURCE_KEY = c.SOURCE_KEY),
t AS (
  SELECT
    {_TERMS}
  FROM model_terms),
scored AS (
  SELECT s.*, greatest(0.0, {_SCORE.replace('s.is_plant_2', '(s.PLANT_ID = 7310001)::INT')} + t."b_intercept")
           AS predicted_AC_POWER,
         (s.PLANT_ID = 7310001)::INT AS is_plant_2
  FROM scaled s, t WHERE s.split = 'test')
"""
