"""DuckDB SQL equivalents of the ingestion jobs."""

from lakeferry.plans.shared_sql import CSV, ENTRIES, FILE_COLUMNS, RUNS

INGEST_FIRST_LOAD = f"""
WITH {RUNS}, {FILE_COLUMNS},
first_files AS (
    SELECT * FROM runs SEMI JOIN headers USING (file_id) WHERE valid
    QUALIFY row_number() OVER (
        PARTITION BY container, dataset, table_name ORDER BY landed_at, file_id) = 1
)
SELECT container, dataset, table_name, file_id, max(value_count + null_count) AS row_count,
       list(data_type ORDER BY ordinal) AS column_types
FROM first_files JOIN file_columns USING (file_id)
GROUP BY ALL
"""

INGEST_RESULT_MESSAGES = f"""
WITH {RUNS}, {FILE_COLUMNS}
SELECT file_id, dataset AS schema_name, table_name, location,
       list(column_name ORDER BY ordinal) AS column_names,
       list(CASE data_type WHEN 'double' THEN 'float' WHEN 'timestamp' THEN 'datetime2'
                           WHEN 'boolean' THEN 'bit' WHEN 'string' THEN 'varchar(4096)'
                           ELSE data_type END ORDER BY ordinal) AS sql_types
FROM runs JOIN file_columns USING (file_id)
WHERE valid
GROUP BY ALL
"""

SAVE_RESULT_FILES = f"""
WITH {RUNS}
SELECT '/' || container || '/output/schema/' || dataset || '/result.json' AS path,
       dataset AS schema_name, table_name, location
FROM runs WHERE valid
QUALIFY row_number() OVER (
    PARTITION BY container, dataset ORDER BY landed_at DESC, file_id DESC) = 1
"""

LANDING_TO_CATALOG = f"""
WITH {RUNS}, {CSV}, {ENTRIES},
announced AS (
    SELECT lower(dataset) AS schema_key, lower(table_name) AS table_key, file_id, location
    FROM runs JOIN headers USING (file_id)
    WHERE valid AND list_contains(folded, 'time')
    QUALIFY row_number() OVER (PARTITION BY schema_key, table_key ORDER BY landed_at, file_id) = 1
)
SELECT schema_key AS schema_name, table_key AS table_name, file_id, location,
       schema_key NOT IN (SELECT lower(name) FROM catalog_schemas) AS new_schema
FROM announced ANTI JOIN entries USING (schema_key, table_key)
"""

RESOLVE_RUN_PATHS = f"""
WITH {RUNS}
SELECT file_id, account, container, dataset, table_name,
       '/' || container || '/staging/' || dataset || '/' || file_name AS staging_path,
       location, valid
FROM runs
"""

TARGET_NAME_COLLISIONS = f"""
WITH {RUNS}
SELECT lower(dataset) AS schema_name, lower(runs.table_name) AS table_name,
       count(DISTINCT (container, dataset, file_name)) AS source_count,
       count(DISTINCT location) AS location_count, count(*) AS file_count,
       first(location ORDER BY landed_at, file_id) AS registered_location
FROM runs WHERE valid
GROUP BY 1, 2
HAVING source_count > 1
"""
