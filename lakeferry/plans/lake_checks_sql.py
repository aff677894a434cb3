"""DuckDB reference queries for the lake check jobs."""

from lakeferry.plans.shared_sql import DATED, DAY, ENTRIES, INSTANT

EXTERNAL_TABLE_SCAN = (
    "SELECT * FROM lake_readings WHERE time IS NULL OR length(time) <= 20"
)

REGISTERED_TABLE_COUNTS = f"""
WITH {ENTRIES},
facts AS (
    SELECT lower(station) AS table_name, station, time FROM lake_readings
    UNION ALL SELECT table_key, NULL, NULL FROM entries WHERE schema_key = 'weather'
)
SELECT table_name, count(station) AS row_count, count(time) AS key_count,
       bool_or(station IS NULL) AS registered
FROM facts GROUP BY table_name
"""

LAKE_REKEY = f"""
WITH timed AS (
    SELECT *, {INSTANT} AS observed_at
    FROM (SELECT * REPLACE (trim(time, ' ') AS time) FROM lake_readings)
)
SELECT station, observed_at, tavg, tmin, tmax, prcp,
       count(*) OVER (PARTITION BY station, observed_at) AS source_rows
FROM timed WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station, observed_at
    ORDER BY list_count([tavg, tmin, tmax, prcp]) DESC, tavg DESC NULLS LAST,
             tmin DESC NULLS LAST, tmax DESC NULLS LAST, prcp DESC NULLS LAST) = 1
"""

LAKE_SCHEMA_PROFILE = """
SELECT ordinal, column_name, data_type, row_count, value_count,
       row_count - value_count AS null_count, max_length::INT AS max_length
FROM (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS ordinal,
           unnest(['station', 'time', 'tavg', 'tmin', 'tmax', 'prcp']) AS column_name,
           unnest(['string', 'string', 'double', 'double', 'double', 'double']) AS data_type,
           count(*) AS row_count,
           unnest([count(station), count(time), count(tavg), count(tmin), count(tmax), count(prcp)])
               AS value_count,
           unnest([max(length(station)), max(length(time))]) AS max_length
    FROM lake_readings
)
"""

LAKE_LENGTH_CHECK = """
SELECT station, time, length(time)::INT AS time_length,
       if(length(time) > 4096, 4096, 20) AS broken_limit, count(*) AS row_count
FROM lake_readings WHERE length(time) > 20 GROUP BY station, time
"""

LAKE_DUPLICATE_KEYS = """
SELECT station, time, count(*) AS row_count,
       count(DISTINCT (tavg, tmin, tmax, prcp)) AS version_count
FROM lake_readings WHERE time IS NOT NULL GROUP BY station, time HAVING count(*) > 1
"""

LAKE_ROW_NUMBERS = """
SELECT row_number() OVER (
           ORDER BY station, time NULLS FIRST, tavg NULLS FIRST, tmin NULLS FIRST,
                    tmax NULLS FIRST, prcp NULLS FIRST) AS row_no, *
FROM lake_readings
"""

READING_QUALITY_CHECKS = f"""
SELECT station, count(*) AS row_count, count(*) FILTER (time IS NULL) AS null_time_rows,
       count(time) FILTER ({DAY} IS NULL) AS bad_time_rows,
       count(*) FILTER (list_count([tavg, tmin, tmax, prcp]) = 0) AS empty_rows,
       count(*) FILTER (tavg NOT BETWEEN -90 AND 60 OR tmin NOT BETWEEN -90 AND 60
                        OR tmax NOT BETWEEN -90 AND 60 OR prcp NOT BETWEEN 0 AND 2000)
           AS range_rows,
       count(*) FILTER (sound <> list_sort(sound)) AS order_rows
FROM (SELECT *, list_filter([tmin, tavg, tmax], lambda t: t BETWEEN -90 AND 60) AS sound
      FROM lake_readings)
GROUP BY station
"""

DELIVERY_FRESHNESS = f"""
WITH {DATED},
stored AS (SELECT station, max(day) AS stored_until FROM dated GROUP BY station),
delivered AS (
    SELECT station, max(day) AS delivered_until,
           list_sort(list((arrived_at::DATE - day)::INT)) AS delays
    FROM (SELECT *, {DAY} AS day FROM reading_updates) WHERE day IS NOT NULL GROUP BY station
)
SELECT station, stored_until, delivered_until, coalesce(len(delays), 0) AS update_rows,
       delays[(len(delays) + 1) // 2] AS median_delay, delays[-1] AS max_delay
FROM stored FULL JOIN delivered USING (station)
"""
