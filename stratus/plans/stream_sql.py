"""DuckDB SQL stating what the weather topic jobs return, used as independent checks."""

_DECODED = """
WITH raw AS (
  SELECT "partition", "offset", "timestamp" AS kafka_timestamp,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM weather_messages
), decoded AS (
  SELECT "partition", "offset", kafka_timestamp,
    CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN json_extract_string(j, '$.city') END AS city,
    CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN json_extract_string(j, '$.country') END AS country,
    CASE WHEN json_type(j, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.lat') AS DOUBLE) END AS lat,
    CASE WHEN json_type(j, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.lon') AS DOUBLE) END AS lon,
    CASE WHEN json_type(j, '$.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.temp') AS DOUBLE) END AS temp,
    CASE WHEN json_type(j, '$.humidity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.humidity') AS INTEGER) END AS humidity,
    CASE WHEN json_type(j, '$.weather_desc') = 'VARCHAR' THEN json_extract_string(j, '$.weather_desc') END AS weather_desc,
    CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.dt') AS BIGINT) END AS dt,
    CASE WHEN json_type(j, '$.timezone_offset') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.timezone_offset') AS INTEGER) END AS timezone_offset,
    CASE WHEN json_type(j, '$.utc_timestamp') = 'VARCHAR' THEN
      CAST(try_strptime(json_extract_string(j, '$.utc_timestamp'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS utc_wall,
    CASE WHEN json_type(j, '$.local_timestamp') = 'VARCHAR' THEN
      CAST(try_strptime(json_extract_string(j, '$.local_timestamp'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS local_time
  FROM raw
), events AS (
  SELECT *, timezone('UTC', utc_wall) AS event_time FROM decoded
)
"""

DECODE_WEATHER_MESSAGES_SQL = _DECODED + """
SELECT "partition", "offset", kafka_timestamp, city, country, lat, lon, temp, humidity,
       weather_desc, dt, timezone_offset, event_time, local_time FROM events
"""

CITY_AVERAGES_SQL = _DECODED + """
SELECT city, country, avg(temp) AS avg_temp, avg(humidity) AS avg_humidity, max(temp) AS max_temp,
       min(temp) AS min_temp, count(*) AS record_count, max(event_time) AS last_updated
FROM events WHERE event_time IS NOT NULL GROUP BY city, country
"""

HOURLY_TRENDS_SQL = _DECODED + """
SELECT CAST(hour(utc_wall) AS INTEGER) AS hour, avg(temp) AS avg_temp_by_hour,
       avg(humidity) AS avg_humidity_by_hour, count(*) AS records_per_hour
FROM events WHERE event_time IS NOT NULL GROUP BY 1
"""

TEMPERATURE_ANOMALIES_SQL = _DECODED + """
, v AS (SELECT * FROM events WHERE event_time IS NOT NULL AND temp IS NOT NULL),
s AS (SELECT city, avg(temp) AS mean_temp, stddev_samp(temp) AS std_temp FROM v GROUP BY city)
SELECT "partition", "offset", v.city, country, temp, event_time, mean_temp, std_temp,
       (temp - mean_temp) / std_temp AS temp_zscore
FROM v JOIN s ON v.city IS NOT DISTINCT FROM s.city
WHERE std_temp <> 0 AND abs((temp - mean_temp) / std_temp) > 2.0
"""

TOP_CITIES_BY_TEMP_SQL = _DECODED + """
SELECT city, country, avg(temp) AS avg_temp FROM events
WHERE event_time IS NOT NULL AND temp IS NOT NULL AND city IS NOT NULL
GROUP BY city, country ORDER BY avg_temp DESC, city, country NULLS LAST LIMIT 10
"""

SLIDING_CITY_STATS_SQL = _DECODED + """
, w AS (
  SELECT e.*, date_trunc('minute', utc_wall) - INTERVAL (k) MINUTE AS ws
  FROM events e, range(5) t(k) WHERE event_time IS NOT NULL
)
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 5 MINUTE) AS window_end,
       city, country, avg(temp) AS avg_temp, avg(humidity) AS avg_humidity, max(temp) AS max_temp,
       min(temp) AS min_temp, count(*) AS record_count, max(event_time) AS last_updated
FROM w GROUP BY ws, city, country
"""

WEATHER_STREAM_WINDOWS_SQL = _DECODED + """
, v AS (
  SELECT *, max(utc_wall) OVER (ORDER BY kafka_timestamp, "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 10 MINUTE AS wm
  FROM events WHERE city IS NOT NULL AND event_time IS NOT NULL
), w AS (
  SELECT v.*, date_trunc('minute', utc_wall) - INTERVAL (k) MINUTE AS ws FROM v, range(5) t(k)
)
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 5 MINUTE) AS window_end,
       city, country, avg(temp) AS avg_temp, avg(humidity) AS avg_humidity, max(temp) AS max_temp,
       min(temp) AS min_temp, count(*) AS record_count, max(event_time) AS last_updated
FROM w
WHERE (wm IS NULL OR ws + INTERVAL 5 MINUTE > wm)
  AND ws + INTERVAL 5 MINUTE <= (SELECT max(utc_wall) FROM v) - INTERVAL 10 MINUTE
GROUP BY ws, city, country
"""

LIVE_WEATHER_STATS_SQL = _DECODED + """
SELECT count(*) AS record_count, avg(temp) AS avg_temp, max(event_time) AS latest_event_time
FROM events
"""

WEATHER_STREAM_INGEST_SQL = _DECODED + """
SELECT city, country, lat, lon, temp, humidity, weather_desc, event_time AS utc_timestamp,
       local_time AS local_timestamp, dt, timezone_offset
FROM events WHERE city IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, event_time
                           ORDER BY kafka_timestamp, "partition", "offset") = 1
"""

FINISHED_WINDOWS_BACKFILL_SQL = WEATHER_STREAM_WINDOWS_SQL
