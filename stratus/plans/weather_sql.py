"""DuckDB SQL stating what the batch weather jobs return, used as independent checks.

Each constant is a full query over views named like the stored tables.
"""

# Spark rounds a double through its shortest decimal text, half away from zero.
def _round2(x: str) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)"


# Every poll with its payload fields parsed; numbers only from JSON numbers, text only
# from JSON strings, everything NULL for a payload that is not a JSON object.  The CTE
# names take a prefix so one statement can hold two runs (e.g. before and after a cutoff).
_PIPELINE = """
{p}src AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
                 THEN payload::JSON END AS j
  FROM weather_polls WHERE {where}
), {p}flat AS (
  SELECT poll_id, city, city_id, requested_lat, requested_lon, requested_at, status, units,
    CASE WHEN json_type(j, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(j, '$.main.temp') AS DOUBLE)
              - CASE WHEN units = 'standard' THEN 273.15 ELSE 0 END END AS temp,
    CASE WHEN json_type(j, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(j, '$.main.humidity') AS INTEGER) END AS humidity,
    CASE WHEN json_type(j, '$.weather[0].description') = 'VARCHAR'
         THEN json_extract_string(j, '$.weather[0].description') END AS weather_desc,
    CASE WHEN json_type(j, '$.sys.country') = 'VARCHAR'
         THEN json_extract_string(j, '$.sys.country') END AS country,
    CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(j, '$.dt') AS BIGINT) END AS dt,
    CASE WHEN json_type(j, '$.timezone') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(j, '$.timezone') AS INTEGER) END AS timezone_offset
  FROM {p}src
), {p}parsed AS (
  SELECT *, to_timestamp(dt) AS utc_timestamp,
         make_timestamp(CAST(dt + timezone_offset AS BIGINT) * 1000000) AS local_timestamp,
         make_timestamp(dt * 1000000) AS utc_wall,
         NOT (coalesce(status = 200, false) AND temp IS NOT NULL AND humidity IS NOT NULL
              AND weather_desc IS NOT NULL AND country IS NOT NULL AND dt IS NOT NULL
              AND timezone_offset IS NOT NULL) AS rejected
  FROM {p}flat
), {p}readings AS (
  SELECT poll_id, city, country, requested_lat AS lat, requested_lon AS lon, temp, humidity,
         weather_desc, utc_timestamp, local_timestamp, utc_wall
  FROM {p}parsed WHERE NOT rejected
  QUALIFY row_number() OVER (PARTITION BY city, utc_timestamp, local_timestamp
                             ORDER BY requested_at, poll_id) = 1
), {p}daily AS (
  SELECT city, CAST(local_timestamp AS DATE) AS date, max(temp) AS max_temp,
         min(temp) AS min_temp, avg(humidity) AS avg_humidity, max(country) AS country
  FROM {p}readings GROUP BY 1, 2
), {p}city_table AS (
  SELECT city, max(country) AS country, avg(max_temp) AS avg_max_temp,
         avg(min_temp) AS avg_min_temp, avg(avg_humidity) AS avg_humidity
  FROM {p}daily GROUP BY city
), {p}daily_means AS (
  SELECT city, CAST(utc_wall AS DATE) AS day, {round_temp} AS Avg_temperature,
         {round_hum} AS Avg_Humidity, CAST(count(*) AS INTEGER) AS Hourly_count
  FROM {p}readings GROUP BY 1, 2
)
"""


def _ctes(prefix: str = "", where: str = "TRUE") -> str:
    return _PIPELINE.format(p=prefix, where=where, round_temp=_round2("avg(temp)"),
                            round_hum=_round2("avg(humidity)"))


_FLAT = "WITH " + _ctes() + "\n"
_CUTOFF = "requested_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'"

WEATHER_READINGS_SQL = _FLAT + """
SELECT poll_id, city, country, lat, lon, temp, humidity, weather_desc, utc_timestamp,
       local_timestamp FROM readings
"""

FLATTEN_WEATHER_PAYLOADS_SQL = _FLAT + """
SELECT poll_id, city, temp, humidity, weather_desc, country, dt, timezone_offset,
       utc_timestamp, local_timestamp, rejected FROM parsed
"""

DAILY_WEATHER_ROLLUP_SQL = _FLAT + "SELECT * FROM daily"

WEATHER_BATCH_ETL_SQL = _FLAT + "SELECT * FROM city_table"

DAILY_MEANS_UTC_SQL = _FLAT + "SELECT * FROM daily_means"

CITY_MEANS_SQL = _FLAT + """
SELECT city, """ + _round2("sum(round(Avg_temperature * 100)) / nullif(count(Avg_temperature) * 100, 0)") + """ AS global_avg_temp,
       """ + _round2("sum(round(Avg_Humidity * 100)) / nullif(count(Avg_Humidity) * 100, 0)") + """ AS global_avg_humidity, count(*) AS days_observed
FROM daily_means GROUP BY city
"""

READ_VERSION_SQL = _FLAT + "SELECT * FROM daily_means WHERE day < DATE '2025-04-15'"

LAKEHOUSE_DAILY_VERSIONS_SQL = _FLAT + """
SELECT *, CAST(CASE WHEN day < DATE '2025-04-15' THEN 0 ELSE 1 END AS BIGINT) AS version
FROM daily_means
"""

MOST_COMMON_CONDITION_SQL = _FLAT + """
SELECT city, weather_desc, readings FROM (
  SELECT city, weather_desc, count(*) AS readings FROM readings GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY readings DESC, weather_desc) = 1
"""

DAY_NIGHT_AVERAGE_SQL = _FLAT + """
SELECT city, CASE WHEN hour(local_timestamp) BETWEEN 6 AND 17 THEN 'Day' ELSE 'Night' END
       AS period, avg(temp) AS avg_temp, count(*) AS readings
FROM readings GROUP BY 1, 2
"""

CITY_DAILY_SERIES_SQL = _FLAT + """
SELECT date, max_temp, min_temp FROM daily WHERE city = 'Varunagar'
"""

LATEST_READING_PER_CITY_SQL = _FLAT + """
SELECT city, poll_id, country, temp, humidity, weather_desc, utc_timestamp, local_timestamp
FROM readings
QUALIFY row_number() OVER (PARTITION BY city
                           ORDER BY utc_timestamp DESC, local_timestamp DESC, poll_id DESC) = 1
"""

DISTINCT_CONDITIONS_SQL = _FLAT + "SELECT DISTINCT weather_desc FROM readings"

WEATHER_RUN_SUMMARY_SQL = _FLAT + """
SELECT p.polls, p.fetched, p.failed, p.rejected, r.readings, d.daily_rows, c.city_rows,
       CASE WHEN p.fetched = 0 THEN 'FAILED' WHEN p.failed = 0 THEN 'SUCCESS'
            ELSE 'PARTIAL_SUCCESS' END AS status
FROM (SELECT count(*) AS polls, count_if(coalesce(status = 200, false)) AS fetched,
             count_if(NOT coalesce(status = 200, false)) AS failed,
             count_if(coalesce(status = 200, false) AND rejected) AS rejected FROM parsed) p,
     (SELECT count(*) AS readings FROM readings) r,
     (SELECT count(*) AS daily_rows FROM daily) d,
     (SELECT count(*) AS city_rows FROM city_table) c
"""

FETCH_ERRORS_BY_CITY_SQL = """
SELECT city, status, count(*) AS failures,
       arg_max_null(error, (requested_at, poll_id)) AS last_error
FROM weather_polls WHERE status IS NULL OR status <> 200
GROUP BY city, status
"""

PAYLOAD_RAIN_KEY_SQL = """
WITH j AS (
  SELECT poll_id, payload::JSON AS doc FROM weather_polls
  WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
)
SELECT poll_id,
       CASE WHEN json_type(doc, '$.rain') <> 'NULL' THEN CAST(json_extract(doc, '$.rain') AS VARCHAR) END
         AS rain_json,
       CASE WHEN json_type(doc, '$.rain."1h"') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(doc, '$.rain."1h"') AS DOUBLE) END AS rain_1h
FROM j WHERE list_contains(json_keys(doc), 'rain')
"""


TEMPERATURE_BOX_STATS_SQL = _FLAT + """
, q AS (
  SELECT city, quantile_cont(temp, 0.25) AS q1, quantile_cont(temp, 0.5) AS median,
         quantile_cont(temp, 0.75) AS q3 FROM readings GROUP BY city
)
SELECT q.city, q1, median, q3,
       min(temp) FILTER (WHERE temp >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(temp) FILTER (WHERE temp <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE temp < q1 - 1.5 * (q3 - q1) OR temp > q3 + 1.5 * (q3 - q1))
         AS outliers
FROM q JOIN readings r ON r.city = q.city
GROUP BY q.city, q1, median, q3
"""

TEMPERATURE_DENSITY_CURVE_SQL = _FLAT + """
, s AS (
  SELECT min(temp) AS lo, max(temp) AS hi, count(*) AS n,
         stddev_samp(temp) * pow(count(*), -0.2) AS h FROM readings
), g AS (
  SELECT CAST(k AS INTEGER) AS point_index, lo + k * (hi - lo) / 199 AS x, n, h
  FROM s, range(200) t(k)
)
SELECT point_index, x,
       CASE WHEN h > 0 THEN sum(exp(-0.5 * pow((x - temp) / h, 2))) / (n * h * sqrt(2 * pi())) END
         AS density
FROM g, readings GROUP BY point_index, x, n, h
"""

READING_CONSTRAINT_VIOLATIONS_SQL = _FLAT + """
SELECT poll_id, 'unique:poll_id' AS rule FROM weather_polls
  WHERE poll_id IN (SELECT poll_id FROM weather_polls GROUP BY poll_id HAVING count(*) > 1)
UNION ALL
SELECT poll_id, 'fk:city_id' FROM weather_polls
  WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT id FROM city_list WHERE id IS NOT NULL)
UNION ALL
SELECT poll_id, 'not_null:city' FROM weather_polls WHERE city IS NULL
UNION ALL
SELECT poll_id, 'unique:reading_key' FROM (
  SELECT poll_id, count(*) OVER (PARTITION BY city, utc_timestamp, local_timestamp) AS c
  FROM parsed WHERE NOT rejected) WHERE c > 1
"""

DAILY_WEATHER_INCREMENTAL_SQL = DAILY_WEATHER_ROLLUP_SQL

CITY_WEATHER_UPSERT_SQL = "WITH " + _ctes("s_", _CUTOFF) + ", " + _ctes("a_") + """
SELECT coalesce(s.city, a.city) AS city,
       CASE WHEN s.city IS NOT NULL THEN s.country ELSE a.country END AS country,
       CASE WHEN a.city IS NOT NULL THEN a.avg_max_temp ELSE s.avg_max_temp END AS avg_max_temp,
       CASE WHEN a.city IS NOT NULL THEN a.avg_min_temp ELSE s.avg_min_temp END AS avg_min_temp,
       CASE WHEN a.city IS NOT NULL THEN a.avg_humidity ELSE s.avg_humidity END AS avg_humidity
FROM s_city_table s FULL OUTER JOIN a_city_table a ON s.city = a.city
"""

CITY_WEATHER_REPLACE_SQL = "WITH " + _ctes("s_", _CUTOFF) + ", " + _ctes("a_") + """
SELECT city, country, avg_max_temp, avg_min_temp, avg_humidity,
       TIMESTAMPTZ '2025-06-01 00:00:00+00' AS last_updated FROM a_city_table
UNION ALL
SELECT city, country, avg_max_temp, avg_min_temp, avg_humidity,
       TIMESTAMPTZ '2025-05-01 00:00:00+00' AS last_updated FROM s_city_table
WHERE city NOT IN (SELECT city FROM a_city_table)
"""

REJECTED_POLLS_SQL = _FLAT + """
SELECT poll_id, city, status,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR)
            WHEN temp IS NULL THEN 'missing:temp'
            WHEN humidity IS NULL THEN 'missing:humidity'
            WHEN weather_desc IS NULL THEN 'missing:weather_desc'
            WHEN country IS NULL THEN 'missing:country'
            WHEN dt IS NULL THEN 'missing:dt'
            ELSE 'missing:timezone_offset' END AS reason
FROM parsed WHERE rejected
"""
