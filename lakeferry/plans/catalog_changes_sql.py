"""DuckDB reference queries for the jobs that modify the catalog."""

from lakeferry.plans.shared_sql import ENTRIES, MESSAGES

REGISTER_FROM_MESSAGES = f"""
WITH {ENTRIES}, {MESSAGES},
candidates AS (
    SELECT schema_key, table_key, location, table_id FROM entries
    UNION ALL BY NAME SELECT * FROM usable
)
SELECT schema_key AS schema_name, table_key AS table_name, location, message_id
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY schema_key, table_key ORDER BY table_id NULLS LAST, received_at, message_id) = 1
"""

CREATE_SCHEMAS_IF_ABSENT = """
SELECT call_id, schema_name,
       CASE WHEN coalesce(schema_name, '') = '' THEN 'invalid'
            WHEN lower(schema_name) IN (SELECT lower(name) FROM catalog_schemas) THEN 'exists'
            WHEN row_number() OVER (PARTITION BY lower(schema_name)
                                    ORDER BY called_at, call_id) > 1 THEN 'exists'
            ELSE 'created' END AS outcome
FROM catalog_calls WHERE proc_name = 'create_schema'
"""

CREATE_TABLES_IF_ABSENT = f"""
WITH {ENTRIES}
SELECT call_id, schema_name, table_name,
       CASE WHEN coalesce(schema_name, '') = '' OR coalesce(table_name, '') = '' THEN 'invalid'
            WHEN lower(schema_name) NOT IN (SELECT lower(name) FROM catalog_schemas)
                THEN 'no_schema'
            WHEN EXISTS (FROM entries WHERE schema_key = lower(c.schema_name)
                                        AND table_key = lower(c.table_name)) THEN 'exists'
            WHEN row_number() OVER (PARTITION BY lower(schema_name), lower(table_name)
                                    ORDER BY called_at, call_id) > 1 THEN 'exists'
            ELSE 'created' END AS outcome
FROM catalog_calls c WHERE proc_name = 'create_external_table'
"""

DROP_SCHEMAS_CASCADE = f"""
WITH {ENTRIES},
objects AS (
    SELECT schema_id, schema_key, table_key, table_id, 'table' AS kind,
           schema_name || '.' || table_name AS object_name
    FROM entries
    UNION ALL SELECT schema_id, lower(name), NULL, NULL, 'schema', name FROM catalog_schemas
)
SELECT schema_id,
       row_number() OVER (PARTITION BY schema_id ORDER BY table_key NULLS LAST, table_id) AS step,
       kind, object_name
FROM objects
WHERE schema_key IN (
    SELECT lower(schema_name) FROM catalog_calls WHERE proc_name = 'drop_schema_cascade')
"""

RECREATE_SCHEMAS = """
WITH held AS (
    SELECT lower(s.name) AS schema_name, count(table_id) AS n
    FROM catalog_schemas s LEFT JOIN catalog_tables USING (schema_id) GROUP BY 1
),
asked AS (
    SELECT DISTINCT lower(schema_name) AS schema_name, true AS requested
    FROM catalog_calls WHERE proc_name = 'recreate_schema' AND schema_name <> ''
)
SELECT schema_name,
       CASE WHEN requested IS NULL THEN 'kept' WHEN n IS NULL THEN 'created'
            ELSE 'recreated' END AS outcome,
       if(requested, coalesce(n, 0), 0) AS tables_dropped, if(requested, 0, n) AS tables_left
FROM held FULL JOIN asked USING (schema_name)
"""

CATALOG_REPLAY_CALLS = f"""
WITH {ENTRIES},
calls AS (
    SELECT call_id, proc_name, lower(schema_name) AS schema_key, lower(table_name) AS table_key,
           row_number() OVER (ORDER BY called_at, call_id) AS turn
    FROM catalog_calls WHERE schema_name <> ''
),
schema_states AS (
    SELECT DISTINCT lower(name) AS schema_key, 0 AS turn, true AS present FROM catalog_schemas
    UNION ALL
    SELECT schema_key, turn, proc_name <> 'drop_schema_cascade' FROM calls
    WHERE proc_name IN ('create_schema', 'drop_schema_cascade', 'recreate_schema')
),
creations AS (
    SELECT schema_key, table_key, 0 AS turn, NULL::BIGINT AS call_id FROM entries
    UNION ALL
    SELECT c.schema_key, table_key, c.turn, call_id
    FROM calls c ASOF JOIN schema_states s ON c.schema_key = s.schema_key AND c.turn > s.turn
    WHERE proc_name = 'create_external_table' AND table_key <> '' AND present
)
SELECT schema_key AS schema_name, table_key AS table_name, first(call_id ORDER BY turn) AS call_id
FROM creations
WHERE NOT EXISTS (
    FROM calls WHERE calls.schema_key = creations.schema_key AND calls.turn > creations.turn
                 AND proc_name IN ('drop_schema_cascade', 'recreate_schema'))
GROUP BY ALL
"""
