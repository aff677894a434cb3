"""DuckDB reference queries for the merge jobs."""

from lakeferry.plans.shared_sql import DAY, INSTANT, MERGED

UPSERT_MERGE = f"WITH {MERGED} SELECT * EXCLUDE (update_id) FROM merged"

UPSERT_AMBIGUOUS_KEYS = """
WITH stored AS (SELECT station, time, count(*) AS stored_rows FROM lake_readings GROUP BY ALL)
SELECT station, arrived_at, time, count(*) AS update_rows, stored_rows,
       count(DISTINCT (tavg, tmin, tmax, prcp)) > 1 AS conflicting
FROM reading_updates JOIN stored USING (station, time)
GROUP BY station, arrived_at, time, stored_rows
HAVING count(*) > 1
"""

UPSERT_NEAR_MISS_KEYS = f"""
WITH keys AS (
    SELECT station, time, NULL AS update_rows FROM lake_readings
    UNION ALL
    SELECT station, time, count(*)
    FROM reading_updates ANTI JOIN lake_readings USING (station, time) GROUP BY ALL
),
meanings AS (
    SELECT station, spelled, update_rows, lower(station) AS name, {INSTANT} AS instant
    FROM (SELECT station, time AS spelled, trim(time, ' ') AS time, update_rows FROM keys)
)
SELECT u.station, u.spelled AS time, u.update_rows,
       s.station AS stored_station, s.spelled AS stored_time
FROM meanings u JOIN meanings s USING (name, instant)
WHERE u.update_rows IS NOT NULL AND s.update_rows IS NULL
QUALIFY row_number() OVER (PARTITION BY u.station, u.spelled ORDER BY s.station, s.spelled) = 1
"""

UPSERT_VALUE_CHANGES = f"""
WITH {MERGED},
cells AS (
    SELECT station, unnest(['tavg', 'tmin', 'tmax', 'prcp']) AS measure,
           unnest([s.tavg, s.tmin, s.tmax, s.prcp]) AS earlier,
           unnest([u.tavg, u.tmin, u.tmax, u.prcp]) AS later
    FROM counting u JOIN lake_readings s USING (station, time)
)
SELECT station, measure, count(*) AS matched_rows,
       count(later) FILTER (earlier IS NULL) AS filled,
       count(earlier) FILTER (later IS NULL) AS withdrawn,
       count(*) FILTER (earlier <> later) AS corrected
FROM cells GROUP BY station, measure
"""

UPSERT_RERUN_GROWTH = f"""
WITH {MERGED},
states AS (
    SELECT station, time, 'stored' AS state FROM lake_readings
    UNION ALL SELECT station, time, 'merged' FROM merged
    UNION ALL SELECT station, time, 'added' FROM counting ANTI JOIN merged USING (station, time)
)
SELECT station, count(*) FILTER (state = 'stored') AS rows_before,
       count(*) FILTER (state = 'merged') AS rows_after_first,
       count(*) FILTER (state <> 'stored') AS rows_after_second,
       count(*) FILTER (state <> 'stored' AND time IS NULL) AS null_time_rows
FROM states GROUP BY station
"""

INSERT_IF_ABSENT = """
SELECT *, NULL::BIGINT AS update_id FROM lake_readings
UNION ALL
SELECT station, time, tavg, tmin, tmax, prcp, update_id
FROM reading_updates ANTI JOIN lake_readings USING (station, time)
QUALIFY time IS NULL
     OR row_number() OVER (PARTITION BY station, time ORDER BY arrived_at, update_id) = 1
"""

UPSERT_CHANGE_FEED = f"""
WITH {MERGED},
changed AS (
    SELECT update_id, station, time, [s.tavg, s.tmin, s.tmax, s.prcp] AS earlier,
           [u.tavg, u.tmin, u.tmax, u.prcp] AS later
    FROM counting u JOIN lake_readings s USING (station, time)
    WHERE earlier IS DISTINCT FROM later
)
SELECT update_id, 'insert' AS change_type, station, time, tavg, tmin, tmax, prcp
FROM counting ANTI JOIN lake_readings USING (station, time)
UNION ALL
SELECT update_id, 'before', station, time, earlier[1], earlier[2], earlier[3], earlier[4]
FROM changed
UNION ALL
SELECT update_id, 'after', station, time, later[1], later[2], later[3], later[4] FROM changed
"""

UPSERT_PARTITION_REWRITE = f"""
WITH {MERGED},
states AS (
    SELECT time, 'before' AS state FROM lake_readings
    UNION ALL SELECT time, 'after' FROM merged
    UNION ALL SELECT time, 'update' FROM reading_updates
)
SELECT coalesce(strftime({DAY}, '%Y-%m'), 'none') AS month,
       count(*) FILTER (state = 'before') AS rows_before,
       count(*) FILTER (state = 'after') AS rows_after,
       bool_or(state = 'update') AS rewritten
FROM states GROUP BY 1
"""

INGEST_RESTART = f"""
WITH {MERGED},
months AS (
    SELECT station, count(DISTINCT date_trunc('month', arrived_at)) AS n
    FROM reading_updates GROUP BY station
)
SELECT station, count(*) AS row_count, count(*) - count(time) AS null_time_rows,
       count(tavg) AS tavg_count, coalesce(max(n), 0) AS loads
FROM merged LEFT JOIN months USING (station)
GROUP BY station
"""

READING_HISTORY = """
WITH deliveries AS (
    SELECT *, [tavg, tmin, tmax, prcp] AS measures FROM reading_updates WHERE time IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY station, time, arrived_at)
),
starts AS (
    SELECT * FROM deliveries
    QUALIFY measures IS DISTINCT FROM
            lag(measures) OVER (PARTITION BY station, time ORDER BY arrived_at)
)
SELECT station, time, (row_number() OVER versions)::INT AS version_no, tavg, tmin, tmax, prcp,
       arrived_at AS valid_from, lead(arrived_at) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY station, time ORDER BY arrived_at)
"""
