"""DuckDB reference queries for the final results of the streaming jobs."""

from lakeferry.plans.catalog_changes_sql import REGISTER_FROM_MESSAGES
from lakeferry.plans.people_sql import PEOPLE_SKILLS
from lakeferry.plans.shared_sql import CONFORMED, MERGED, RUNS

STREAM_UPSERT = f"WITH {MERGED} SELECT * FROM merged"

STREAM_DROP_RESENT = (
    "SELECT DISTINCT station, time, tavg, tmin, tmax, prcp FROM reading_updates"
)

STREAM_LOAD_MONITOR = """
SELECT date_trunc('hour', arrived_at) AS window_start, count(*) AS row_count,
       count(DISTINCT station) AS station_count, count(*) - count(time) AS null_time_rows,
       count(*) FILTER (list_count([tavg, tmin, tmax, prcp]) = 0) AS empty_rows
FROM reading_updates GROUP BY 1
"""

STREAM_LANDED_FILES = f"""
WITH {RUNS}, {CONFORMED}
SELECT container, dataset, table_name, time, tavg, tmin, tmax, prcp, file_id, line_no
FROM conformed JOIN headers USING (file_id) JOIN runs USING (file_id)
WHERE valid AND NOT ragged AND bad_values = 0
  AND list_sort(list_filter(folded, lambda name: name IN ('time', 'tavg', 'tmin', 'tmax', 'prcp')))
      = ['prcp', 'tavg', 'time', 'tmax', 'tmin']
QUALIFY time IS NULL OR row_number() OVER (
    PARTITION BY container, dataset, table_name, time
    ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
"""

# These streams produce the same results as their batch jobs, regardless of batch boundaries.
STREAM_REGISTER_TABLES = REGISTER_FROM_MESSAGES
STREAM_PEOPLE_SKILLS = PEOPLE_SKILLS
