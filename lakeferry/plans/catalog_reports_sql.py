"""DuckDB reference queries for the catalog reports."""

from lakeferry.plans.shared_sql import DECLARED, ENTRIES, MESSAGES

SCHEMA_TABLE_LIST = f"""
WITH {ENTRIES} SELECT table_id, table_name FROM entries WHERE schema_key = 'weather'
"""

SCHEMA_TABLE_COUNTS = """
SELECT schema_id, s.name AS schema_name, count(table_id) AS table_count,
       count(table_id) = 0 AS is_empty,
       (SELECT count(*) FROM catalog_tables) AS catalog_total,
       (SELECT count(*) FROM catalog_tables ANTI JOIN catalog_schemas USING (schema_id))
           AS orphan_total
FROM catalog_schemas s LEFT JOIN catalog_tables USING (schema_id)
GROUP BY schema_id, s.name
"""

TABLE_AT_RANK = """
SELECT row_number() OVER (ORDER BY lower(name), table_id) AS row_no, table_id, name,
       count(*) OVER () AS table_count
FROM catalog_tables
QUALIFY row_no IN (1, (table_count + 1) // 2, table_count)
"""

_MAPPED_TYPES_CTE = r"""
translated AS (
    SELECT *,
           CASE sql_type WHEN 'bit' THEN 'BOOLEAN' WHEN 'float' THEN 'DOUBLE'
                         WHEN 'real' THEN 'FLOAT' WHEN 'datetime2' THEN 'TIMESTAMP'
                         WHEN 'varchar(4096)' THEN 'STRING' ELSE upper(sql_type) END AS lake_type
    FROM (
        SELECT *, regexp_replace(spark_type, '\(\)$', '') AS bare,
               CASE bare WHEN 'BooleanType' THEN 'bit' WHEN 'ByteType' THEN 'smallint'
                         WHEN 'ShortType' THEN 'smallint' WHEN 'IntegerType' THEN 'int'
                         WHEN 'LongType' THEN 'bigint' WHEN 'FloatType' THEN 'real'
                         WHEN 'DoubleType' THEN 'float' WHEN 'DateType' THEN 'date'
                         WHEN 'TimestampType' THEN 'datetime2' WHEN 'BinaryType' THEN 'binary'
                         WHEN 'StringType' THEN 'varchar(4096)'
                         ELSE if(regexp_full_match(bare, 'DecimalType(\([0-9]+,[0-9]+\))?'),
                                 replace(bare, 'DecimalType', 'decimal'), NULL) END AS sql_type
        FROM table_columns
    )
)"""

TABLE_COLUMN_LISTS = f"""
WITH {_MAPPED_TYPES_CTE}
SELECT table_id, count(*) AS column_count, count(*) - count(sql_type) AS unsupported_count,
       if(unsupported_count = 0,
          string_agg(column_name || ' ' || sql_type, ', ' ORDER BY ordinal), NULL) AS sql_columns,
       if(unsupported_count = 0,
          string_agg(column_name || ' ' || lake_type, ', ' ORDER BY ordinal), NULL) AS lake_columns
FROM translated GROUP BY table_id
"""


def _quote_identifier(name: str) -> str:
    return f"'[' || replace({name}, ']', ']]') || ']'"


def _unquote_identifier(name: str) -> str:
    return f"if({name} LIKE '[%]', replace({name}[2:-2], ']]', ']'), {name})"


EXTERNAL_TABLE_STATEMENTS = f"""
WITH {ENTRIES}, {_MAPPED_TYPES_CTE},
lists AS (
    SELECT table_id,
           string_agg({_quote_identifier("column_name")} || ' ' || sql_type, ', ' ORDER BY ordinal)
               AS list
    FROM translated GROUP BY table_id HAVING count(sql_type) = count(*)
)
SELECT table_id, schema_name, table_name,
       'CREATE EXTERNAL TABLE ' || {_quote_identifier("schema_name")} || '.'
       || {_quote_identifier("table_name")} || ' (' || list || ') WITH (LOCATION = '''
       || replace(location, '''', '''''')
       || ''', DATA_SOURCE = LAKE_STORE, FILE_FORMAT = LAKE_FILES)' AS statement
FROM entries LEFT JOIN lists USING (table_id)
"""

SHARED_LOCATIONS = """
SELECT rtrim(location, '/') AS folder, count(*) AS table_count,
       count(DISTINCT schema_id) AS schema_count, min(table_id) AS first_table_id
FROM catalog_tables GROUP BY 1 HAVING count(*) > 1
"""

STALE_LOCATIONS = f"""
WITH {ENTRIES}, {MESSAGES},
latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY schema_key, table_key ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT table_id, message_id, rtrim(entries.location, '/') AS catalog_folder,
       rtrim(latest.location, '/') AS message_folder
FROM entries JOIN latest USING (schema_key, table_key)
WHERE catalog_folder <> message_folder
"""

DECLARED_COLUMN_MISMATCHES = f"""
WITH {ENTRIES}, {MESSAGES}, {DECLARED}, {_MAPPED_TYPES_CTE},
latest AS (
    SELECT * FROM usable SEMI JOIN closed USING (message_id)
    QUALIFY row_number() OVER (
        PARTITION BY schema_key, table_key ORDER BY received_at DESC, message_id DESC) = 1
),
compared AS (
    SELECT table_id, message_id FROM entries JOIN latest USING (schema_key, table_key)
    SEMI JOIN table_columns USING (table_id)
),
said AS (
    SELECT table_id, message_id, lower({_unquote_identifier("declared.column_name")}) AS column_name,
           first(lower(sql_type) ORDER BY ordinal) AS declared_type
    FROM compared JOIN declared USING (message_id) GROUP BY 1, 2, 3
),
held AS (
    SELECT table_id, message_id, lower(translated.column_name) AS column_name,
           first(coalesce(sql_type, 'unsupported') ORDER BY ordinal) AS stored_type
    FROM compared JOIN translated USING (table_id) GROUP BY 1, 2, 3
)
SELECT * FROM said FULL JOIN held USING (table_id, message_id, column_name)
WHERE declared_type IS DISTINCT FROM stored_type
"""

TABLE_ALIAS_GROUPS = f"""
WITH RECURSIVE {ENTRIES}, {MESSAGES},
links AS (
    SELECT schema_key, table_key, rtrim(location, '/') AS folder FROM entries
    UNION SELECT schema_key, table_key, rtrim(location, '/') FROM usable
),
reached(schema_key, table_key, folder) AS (
    SELECT * FROM links
    UNION
    SELECT r.schema_key, r.table_key, further.folder
    FROM reached r
    JOIN links near ON near.folder = r.folder
    JOIN links further
        ON further.schema_key = near.schema_key AND further.table_key = near.table_key
),
grouped AS (
    SELECT schema_key, table_key, min(folder) AS group_folder, count(*) AS folder_count
    FROM reached GROUP BY ALL
)
SELECT schema_key AS schema_name, table_key AS table_name, group_folder,
       count(*) OVER (PARTITION BY group_folder) AS table_count, folder_count
FROM grouped
"""
