"""DuckDB reference queries for the message jobs."""

from lakeferry.plans.shared_sql import DECLARED, ENTRIES, MESSAGES

MESSAGE_TEXT_LINES = r"""
SELECT message_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (
    SELECT DISTINCT message_id,
           string_split_regex(regexp_replace(doc, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
    FROM result_messages WHERE doc <> ''
)
"""

MESSAGE_UNPACK = f"""
WITH {MESSAGES}
SELECT message_id,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN schema_name <> '' AND table_name <> '' AND location <> '' AND creation_query <> ''
            THEN 'ok' ELSE 'incomplete' END AS status,
       schema_name, table_name, location, creation_query,
       list_filter([if(length(schema_name) > 255, 'schema_name', NULL),
                    if(length(table_name) > 255, 'table_name', NULL),
                    if(length(location) > 512, 'location', NULL),
                    if(length(creation_query) > 1024, 'query', NULL)],
                   lambda key: key IS NOT NULL) AS too_long
FROM messages
"""

MESSAGE_DDL_COLUMNS = f"WITH {MESSAGES}, {DECLARED} SELECT * FROM declared"

MESSAGE_SCHEMA_CHANGES = f"""
WITH {MESSAGES}, {DECLARED},
ends AS (
    SELECT lower(m.schema_name) AS schema_name, lower(m.table_name) AS table_name,
           first(message_id ORDER BY received_at, message_id) AS first_id,
           last(message_id ORDER BY received_at, message_id) AS last_id
    FROM messages m SEMI JOIN closed USING (message_id)
    WHERE m.schema_name <> '' AND m.table_name <> ''
    GROUP BY 1, 2
),
compared AS (
    SELECT schema_name, table_name, lower(declared.column_name) AS column_name,
           first(lower(sql_type) ORDER BY ordinal) FILTER (message_id = first_id) AS first_type,
           first(lower(sql_type) ORDER BY ordinal) FILTER (message_id = last_id) AS last_type
    FROM (SELECT *, unnest([first_id, last_id]) AS message_id FROM ends)
    JOIN declared USING (message_id)
    GROUP BY 1, 2, 3
)
SELECT schema_name, table_name, column_name,
       CASE WHEN first_type IS NULL THEN 'added' WHEN last_type IS NULL THEN 'removed'
            ELSE 'retyped' END AS change_type,
       first_type, last_type
FROM compared WHERE first_type IS DISTINCT FROM last_type
"""

MESSAGE_WRITE = f"""
WITH {ENTRIES},
lists AS (
    SELECT table_id,
           list(struct_pack(name := column_name, type := spark_type) ORDER BY ordinal) AS list
    FROM table_columns GROUP BY table_id
)
SELECT table_id, schema_name, table_name, location, coalesce(len(list), 0)::INT AS column_count,
       json_object('schema_name', schema_name, 'table_name', table_name, 'location', location,
                   'columns', coalesce(list, []))::VARCHAR AS message
FROM entries LEFT JOIN lists USING (table_id)
"""
