"""Reference SQL (DuckDB dialect) for the reading jobs, used to test them."""

from heliokit.plans.cleaning_sql import CLEANED_READINGS_CTES, PARSED_TIME_SQL

CLEAN_MERGE_READINGS_SQL = CLEANED_READINGS_CTES + "SELECT * FROM merged"

EXPORT_MERGED_CSV_SQL = CLEAN_MERGE_READINGS_SQL

PARSE_READING_TIMES_SQL = f"""
SELECT source, text, {PARSED_TIME_SQL.replace('DATE_TIME', 'text')} AS DATE_TIME,
       CASE WHEN ({PARSED_TIME_SQL.replace('DATE_TIME', 'text')}) IS NULL THEN NULL
            WHEN regexp_full_match(text, '\\d{{4}}-.*') THEN 'year_first' ELSE 'day_first' END AS shape,
       count(*) AS rows
FROM (SELECT 'generation' AS source, DATE_TIME AS text FROM generation_readings
      UNION ALL SELECT 'weather', DATE_TIME FROM weather_readings)
GROUP BY source, text
"""

QUARANTINE_BAD_READINGS_SQL = f"""
SELECT * FROM (
  SELECT 'generation' AS source, DATE_TIME, PLANT_ID, SOURCE_KEY, received_at,
         CASE WHEN ({PARSED_TIME_SQL}) IS NULL THEN 'bad_time'
              WHEN DC_POWER IS NULL OR isnan(DC_POWER) OR AC_POWER IS NULL OR isnan(AC_POWER)
                OR DAILY_YIELD IS NULL OR isnan(DAILY_YIELD) OR TOTAL_YIELD IS NULL OR isnan(TOTAL_YIELD)
              THEN 'missing_value' END AS reason
  FROM generation_readings
  UNION ALL
  SELECT 'weather', DATE_TIME, PLANT_ID, SOURCE_KEY, received_at,
         CASE WHEN ({PARSED_TIME_SQL}) IS NULL THEN 'bad_time'
              WHEN AMBIENT_TEMPERATURE IS NULL OR isnan(AMBIENT_TEMPERATURE) OR MODULE_TEMPERATURE IS NULL
                OR isnan(MODULE_TEMPERATURE) OR IRRADIATION IS NULL OR isnan(IRRADIATION)
              THEN 'missing_value' END
  FROM weather_readings)
WHERE reason IS NOT NULL
"""

DEDUP_READINGS_SQL = CLEANED_READINGS_CTES + """
SELECT DISTINCT ts AS DATE_TIME, PLANT_ID, SOURCE_KEY, DC_POWER, AC_POWER, DAILY_YIELD, TOTAL_YIELD
FROM g_parsed WHERE ts IS NOT NULL"""

DROP_INCOMPLETE_READINGS_SQL = CLEANED_READINGS_CTES + """
SELECT ts AS DATE_TIME, PLANT_ID, SOURCE_KEY, DC_POWER, AC_POWER, DAILY_YIELD, TOTAL_YIELD, received_at
FROM g_parsed
WHERE ts IS NOT NULL AND NOT (DC_POWER IS NULL OR isnan(DC_POWER) OR AC_POWER IS NULL OR isnan(AC_POWER)
      OR DAILY_YIELD IS NULL OR isnan(DAILY_YIELD) OR TOTAL_YIELD IS NULL OR isnan(TOTAL_YIELD))"""

TABLE_SHAPE_SQL = """
SELECT 'generation' AS source, PLANT_ID, count(*) AS rows, 8 AS columns FROM generation_readings GROUP BY PLANT_ID
UNION ALL
SELECT 'weather', PLANT_ID, count(*), 7 FROM weather_readings GROUP BY PLANT_ID"""

NULL_COUNTS_SQL = """
WITH g AS (
  SELECT PLANT_ID,
    count(*) FILTER (WHERE DATE_TIME IS NULL) AS "DATE_TIME",
    count(*) FILTER (WHERE PLANT_ID IS NULL) AS "PLANT_ID_",
    count(*) FILTER (WHERE SOURCE_KEY IS NULL) AS "SOURCE_KEY",
    count(*) FILTER (WHERE DC_POWER IS NULL OR isnan(DC_POWER)) AS "DC_POWER",
    count(*) FILTER (WHERE AC_POWER IS NULL OR isnan(AC_POWER)) AS "AC_POWER",
    count(*) FILTER (WHERE DAILY_YIELD IS NULL OR isnan(DAILY_YIELD)) AS "DAILY_YIELD",
    count(*) FILTER (WHERE TOTAL_YIELD IS NULL OR isnan(TOTAL_YIELD)) AS "TOTAL_YIELD",
    count(*) FILTER (WHERE received_at IS NULL) AS "received_at"
  FROM generation_readings GROUP BY PLANT_ID),
w AS (
  SELECT PLANT_ID,
    count(*) FILTER (WHERE DATE_TIME IS NULL) AS "DATE_TIME",
    count(*) FILTER (WHERE PLANT_ID IS NULL) AS "PLANT_ID_",
    count(*) FILTER (WHERE SOURCE_KEY IS NULL) AS "SOURCE_KEY",
    count(*) FILTER (WHERE AMBIENT_TEMPERATURE IS NULL OR isnan(AMBIENT_TEMPERATURE)) AS "AMBIENT_TEMPERATURE",
    count(*) FILTER (WHERE MODULE_TEMPERATURE IS NULL OR isnan(MODULE_TEMPERATURE)) AS "MODULE_TEMPERATURE",
    count(*) FILTER (WHERE IRRADIATION IS NULL OR isnan(IRRADIATION)) AS "IRRADIATION",
    count(*) FILTER (WHERE received_at IS NULL) AS "received_at"
  FROM weather_readings GROUP BY PLANT_ID)
SELECT 'generation' AS source, PLANT_ID, replace(column_name, 'PLANT_ID_', 'PLANT_ID') AS column_name, missing
FROM (UNPIVOT g ON COLUMNS(* EXCLUDE (PLANT_ID)) INTO NAME column_name VALUE missing)
UNION ALL
SELECT 'weather', PLANT_ID, replace(column_name, 'PLANT_ID_', 'PLANT_ID'), missing
FROM (UNPIVOT w ON COLUMNS(* EXCLUDE (PLANT_ID)) INTO NAME column_name VALUE missing)"""

_DESCRIBE_BODY = """
gsrc AS (SELECT PLANT_ID, PLANT_ID::DOUBLE AS "PLANT_ID_", DC_POWER, AC_POWER, DAILY_YIELD, TOTAL_YIELD
         FROM generation_readings),
wsrc AS (SELECT PLANT_ID, PLANT_ID::DOUBLE AS "PLANT_ID_", AMBIENT_TEMPERATURE, MODULE_TEMPERATURE, IRRADIATION
         FROM weather_readings),
long AS (
  SELECT 'generation' AS source, PLANT_ID, column_name,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM gsrc UNPIVOT INCLUDE NULLS (value FOR column_name IN ("PLANT_ID_", DC_POWER, AC_POWER, DAILY_YIELD,
                                                              TOTAL_YIELD))
  UNION ALL
  SELECT 'weather', PLANT_ID, column_name, CASE WHEN isnan(value) THEN NULL ELSE value END
  FROM wsrc UNPIVOT INCLUDE NULLS (value FOR column_name IN ("PLANT_ID_", AMBIENT_TEMPERATURE,
                                                              MODULE_TEMPERATURE, IRRADIATION)))
SELECT source, PLANT_ID, replace(column_name, 'PLANT_ID_', 'PLANT_ID') AS column_name,
       count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY source, PLANT_ID, column_name"""

DESCRIBE_COLUMNS_SQL = "WITH " + _DESCRIBE_BODY

HOURLY_PROFILE_SQL = CLEANED_READINGS_CTES + """
SELECT PLANT_ID, hour(DATE_TIME)::INT AS hour, count(*) AS rows, avg(DC_POWER) AS DC_POWER,
       avg(IRRADIATION) AS IRRADIATION, avg(AMBIENT_TEMPERATURE) AS AMBIENT_TEMPERATURE,
       avg(MODULE_TEMPERATURE) AS MODULE_TEMPERATURE
FROM merged GROUP BY PLANT_ID, hour(DATE_TIME)"""

TREND_LINE_SQL = CLEANED_READINGS_CTES + """
SELECT PLANT_ID, count(*) AS n,
       CASE WHEN var_pop(IRRADIATION) > 0 THEN covar_pop(IRRADIATION, DC_POWER) / var_pop(IRRADIATION) END AS slope,
       CASE WHEN var_pop(IRRADIATION) > 0 THEN avg(DC_POWER)
            - covar_pop(IRRADIATION, DC_POWER) / var_pop(IRRADIATION) * avg(IRRADIATION) END AS intercept
FROM merged GROUP BY PLANT_ID"""

CORRELATION_MATRIX_SQL = CLEANED_READINGS_CTES + """,
cols AS (SELECT unnest(['DC_POWER', 'DAILY_YIELD', 'AMBIENT_TEMPERATURE', 'MODULE_TEMPERATURE',
                        'IRRADIATION']) AS name),
long AS (
  SELECT PLANT_ID, row_number() OVER () AS rid, DC_POWER, DAILY_YIELD, AMBIENT_TEMPERATURE,
         MODULE_TEMPERATURE, IRRADIATION FROM merged),
pairs AS (
  SELECT l.PLANT_ID, a.name AS a, b.name AS b,
         CASE a.name WHEN 'DC_POWER' THEN DC_POWER WHEN 'DAILY_YIELD' THEN DAILY_YIELD
              WHEN 'AMBIENT_TEMPERATURE' THEN AMBIENT_TEMPERATURE WHEN 'MODULE_TEMPERATURE' THEN MODULE_TEMPERATURE
              ELSE IRRADIATION END AS x,
         CASE b.name WHEN 'DC_POWER' THEN DC_POWER WHEN 'DAILY_YIELD' THEN DAILY_YIELD
              WHEN 'AMBIENT_TEMPERATURE' THEN AMBIENT_TEMPERATURE WHEN 'MODULE_TEMPERATURE' THEN MODULE_TEMPERATURE
              ELSE IRRADIATION END AS y
  FROM long l, cols a, cols b)
SELECT PLANT_ID, a, b,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN
            CASE WHEN a = b THEN 1.0 ELSE covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END END AS r
FROM pairs GROUP BY PLANT_ID, a, b"""

WEATHER_JOIN_RAW_SQL = CLEANED_READINGS_CTES + """
SELECT g.ts AS DATE_TIME, g.PLANT_ID, g.SOURCE_KEY AS SOURCE_KEY_x, g.DC_POWER, g.AC_POWER, g.DAILY_YIELD,
       g.TOTAL_YIELD, g.received_at AS received_at_x, w.SOURCE_KEY AS SOURCE_KEY_y, w.AMBIENT_TEMPERATURE,
       w.MODULE_TEMPERATURE, w.IRRADIATION, w.received_at AS received_at_y
FROM g_parsed g JOIN w_parsed w ON g.ts = w.ts AND g.PLANT_ID = w.PLANT_ID
WHERE g.ts IS NOT NULL"""

CONFLICTING_WEATHER_STEPS_SQL = CLEANED_READINGS_CTES + """
SELECT PLANT_ID, DATE_TIME, count(*) AS weather_rows, count(DISTINCT WEATHER_SENSOR_KEY) AS sensors,
       max(IRRADIATION) - min(IRRADIATION) AS irradiation_spread
FROM w_clean GROUP BY PLANT_ID, DATE_TIME HAVING count(*) >= 2"""

WEATHER_COVERAGE_GAPS_SQL = CLEANED_READINGS_CTES + """,
steps AS (SELECT DISTINCT PLANT_ID, DATE_TIME FROM w_clean),
flagged AS (
  SELECT g.PLANT_ID, g.DATE_TIME, s.DATE_TIME IS NULL AS unmatched
  FROM g_clean g LEFT JOIN steps s ON g.PLANT_ID = s.PLANT_ID AND g.DATE_TIME = s.DATE_TIME)
SELECT PLANT_ID, DATE_TIME::DATE AS reading_date, count(*) AS generation_rows,
       count(*) FILTER (WHERE unmatched) AS unmatched_rows,
       count(DISTINCT CASE WHEN unmatched THEN DATE_TIME END) AS unmatched_times
FROM flagged GROUP BY PLANT_ID, DATE_TIME::DATE"""

OUTAGE_AUDIT_BY_INVERTER_SQL = CLEANED_READINGS_CTES + """
SELECT PLANT_ID, SOURCE_KEY, DATE_TIME::DATE AS reading_date, count(*) AS readings,
       count(*) FILTER (WHERE IRRADIATION > 0.1::DOUBLE AND AC_POWER = 0) AS outage_readings,
       min(DATE_TIME) FILTER (WHERE IRRADIATION > 0.1::DOUBLE AND AC_POWER = 0) AS first_outage,
       max(DATE_TIME) FILTER (WHERE IRRADIATION > 0.1::DOUBLE AND AC_POWER = 0) AS last_outage
FROM merged GROUP BY PLANT_ID, SOURCE_KEY, DATE_TIME::DATE
HAVING count(*) FILTER (WHERE IRRADIATION > 0.1::DOUBLE AND AC_POWER = 0) > 0"""

OUTAGE_LOG_SQL = CLEANED_READINGS_CTES + """,
times AS (
  SELECT PLANT_ID, SOURCE_KEY, DATE_TIME, bool_and(AC_POWER = 0) AS down,
         0.25 * avg(CASE WHEN hour(DATE_TIME) < 6 OR hour(DATE_TIME) > 19 THEN 0.0
                         ELSE greatest(0.0, IRRADIATION * 1400 * (1 - greatest(0.0,
                              (AMBIENT_TEMPERATURE + IRRADIATION * 25.0 - 25) * 0.004))
                              * sin((hour(DATE_TIME) - 6) / 13.0 * pi())) END) AS kwh
  FROM merged WHERE IRRADIATION > 0.1::DOUBLE GROUP BY PLANT_ID, SOURCE_KEY, DATE_TIME),
runs AS (
  SELECT *, count(*) FILTER (WHERE NOT down) OVER (PARTITION BY PLANT_ID, SOURCE_KEY ORDER BY DATE_TIME) AS others,
         max(DATE_TIME) OVER (PARTITION BY PLANT_ID, SOURCE_KEY) AS latest
  FROM times)
SELECT PLANT_ID, SOURCE_KEY, min(DATE_TIME) AS outage_start, max(DATE_TIME) AS outage_end, count(*) AS down_times,
       sum(kwh) AS lost_kwh, max(DATE_TIME) = max(latest) AS ongoing
FROM runs WHERE down GROUP BY PLANT_ID, SOURCE_KEY, others"""

CLEANING_AUDIT_SQL = CLEANED_READINGS_CTES + """,
per AS (
  SELECT PLANT_ID, SOURCE_KEY, count(*) AS m,
         count(*) FILTER (WHERE IRRADIATION > 0.1::DOUBLE AND AC_POWER = 0) AS o
  FROM merged GROUP BY PLANT_ID, SOURCE_KEY)
SELECT PLANT_ID, sum(m)::BIGINT AS merged_rows, sum(o)::BIGINT AS outage_rows,
       sum(least(m - o, 2))::BIGINT AS warmup_rows, sum(m - o - least(m - o, 2))::BIGINT AS kept_rows
FROM per GROUP BY PLANT_ID"""

LATE_READINGS_REPORT_SQL = CLEANED_READINGS_CTES + """
SELECT 'generation' AS source, PLANT_ID, ts::DATE AS reading_date, count(*) AS readings,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late_readings,
       max((epoch_us(received_at) - epoch_us(ts)) / 60e6) AS max_delay_minutes
FROM g_parsed WHERE ts IS NOT NULL GROUP BY PLANT_ID, ts::DATE
UNION ALL
SELECT 'weather', PLANT_ID, ts::DATE, count(*),
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000),
       max((epoch_us(received_at) - epoch_us(ts)) / 60e6)
FROM w_parsed WHERE ts IS NOT NULL GROUP BY PLANT_ID, ts::DATE"""

UPSERT_LATEST_READINGS_SQL = CLEANED_READINGS_CTES + """,
ranked AS (
  SELECT ts AS DATE_TIME, PLANT_ID, SOURCE_KEY, DC_POWER, AC_POWER, DAILY_YIELD, TOTAL_YIELD, received_at,
         row_number() OVER (PARTITION BY PLANT_ID, SOURCE_KEY, ts ORDER BY received_at DESC,
           ((DC_POWER IS NULL OR isnan(DC_POWER))::INT + (AC_POWER IS NULL OR isnan(AC_POWER))::INT
            + (DAILY_YIELD IS NULL OR isnan(DAILY_YIELD))::INT + (TOTAL_YIELD IS NULL OR isnan(TOTAL_YIELD))::INT),
           (AC_POWER IS NULL OR isnan(AC_POWER)), CASE WHEN isnan(AC_POWER) THEN NULL ELSE AC_POWER END,
           (DC_POWER IS NULL OR isnan(DC_POWER)), CASE WHEN isnan(DC_POWER) THEN NULL ELSE DC_POWER END,
           (DAILY_YIELD IS NULL OR isnan(DAILY_YIELD)), CASE WHEN isnan(DAILY_YIELD) THEN NULL ELSE DAILY_YIELD END,
           (TOTAL_YIELD IS NULL OR isnan(TOTAL_YIELD)), CASE WHEN isnan(TOTAL_YIELD) THEN NULL ELSE TOTAL_YIELD END
         ) AS rn
  FROM g_parsed WHERE ts IS NOT NULL)
SELECT DATE_TIME, PLANT_ID, SOURCE_KEY, DC_POWER, AC_POWER, DAILY_YIELD, TOTAL_YIELD, received_at
FROM ranked WHERE rn = 1"""

_QUALITY_ONE = """
{src}_valid AS (SELECT * FROM {src}_parsed WHERE ts IS NOT NULL),
{src}_distinct AS (SELECT DISTINCT ts, PLANT_ID, SOURCE_KEY, {cols} FROM {src}_valid),
{src}_conflicts AS (
  SELECT PLANT_ID, count(*) FILTER (WHERE n > 1) AS conflicting_keys
  FROM (SELECT PLANT_ID, SOURCE_KEY, ts, count(*) AS n FROM {src}_distinct
        WHERE NOT ({missing}) GROUP BY PLANT_ID, SOURCE_KEY, ts)
  GROUP BY PLANT_ID),
{src}_report AS (
  SELECT '{name}' AS source, a.PLANT_ID, count(*) AS rows,
         count(*) FILTER (WHERE a.ts IS NULL) AS bad_time_rows,
         count(*) FILTER (WHERE a.ts IS NOT NULL AND ({missing})) AS missing_value_rows,
         count(*) FILTER (WHERE a.ts IS NOT NULL)
           - coalesce((SELECT count(*) FROM {src}_distinct d WHERE d.PLANT_ID = a.PLANT_ID), 0) AS repeat_rows,
         coalesce(max(c.conflicting_keys), 0) AS conflicting_keys,
         count(*) FILTER (WHERE a.ts IS NOT NULL AND ({negative})) AS negative_rows,
         count(*) FILTER (WHERE a.ts IS NOT NULL AND received_at > a.ts + INTERVAL 1 HOUR) AS late_rows
  FROM {src}_parsed a LEFT JOIN {src}_conflicts c ON a.PLANT_ID = c.PLANT_ID
  GROUP BY a.PLANT_ID)"""

READINGS_QUALITY_REPORT_SQL = CLEANED_READINGS_CTES + "," + _QUALITY_ONE.format(
    src="g", name="generation", cols="DC_POWER, AC_POWER, DAILY_YIELD, TOTAL_YIELD",
    missing="DC_POWER IS NULL OR isnan(DC_POWER) OR AC_POWER IS NULL OR isnan(AC_POWER) OR DAILY_YIELD IS NULL "
            "OR isnan(DAILY_YIELD) OR TOTAL_YIELD IS NULL OR isnan(TOTAL_YIELD)",
    negative="AC_POWER < 0 OR DC_POWER < 0") + "," + _QUALITY_ONE.format(
    src="w", name="weather", cols="AMBIENT_TEMPERATURE, MODULE_TEMPERATURE, IRRADIATION",
    missing="AMBIENT_TEMPERATURE IS NULL OR isnan(AMBIENT_TEMPERATURE) OR MODULE_TEMPERATURE IS NULL "
            "OR isnan(MODULE_TEMPERATURE) OR IRRADIATION IS NULL OR isnan(IRRADIATION)",
    negative="FALSE") + """
SELECT * FROM g_report UNION ALL SELECT * FROM w_report"""

DAILY_ENERGY_BY_INVERTER_SQL = f"""
WITH known AS (
    SELECT PLANT_ID, SOURCE_KEY, DATE_TIME, CAST(DATE_TIME AS DATE) AS reading_date,
           CASE WHEN NOT isnan(AC_POWER) THEN greatest(AC_POWER, 0) END AS ac,
           CASE WHEN NOT isnan(DAILY_YIELD) THEN greatest(DAILY_YIELD, 0) END AS yield
    FROM ({UPSERT_LATEST_READINGS_SQL})
), days AS (
    SELECT PLANT_ID, SOURCE_KEY, reading_date, count(ac) AS power_readings,
           arg_max(yield, DATE_TIME) FILTER (WHERE yield IS NOT NULL) AS meter_kwh, sum(ac) * 0.25 AS power_kwh
    FROM known GROUP BY ALL
)
SELECT *, CASE WHEN meter_kwh IS NOT NULL AND power_kwh IS NOT NULL
               THEN abs(meter_kwh - power_kwh) > 0.1 * greatest(meter_kwh, power_kwh) END AS disagrees
FROM days
"""
