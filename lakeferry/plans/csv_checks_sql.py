"""DuckDB SQL equivalents of the CSV checks."""

from lakeferry.plans.shared_sql import (
    CONFORMED,
    CSV,
    FILE_COLUMNS,
    INFERRED_TYPE,
    IS_NUMBER,
    RUNS,
)

CSV_INFER_SCHEMA = f"WITH {FILE_COLUMNS} SELECT * FROM file_columns"

CSV_CONFORM_TYPES = f"WITH {CONFORMED} SELECT * FROM conformed"

CSV_DATASET_SCHEMA = f"""
WITH {RUNS}, {CSV}
SELECT dataset, lower(cells.column_name) AS column_name, {INFERRED_TYPE} AS data_type,
       count(DISTINCT file_id) AS file_count, count(value) AS value_count
FROM cells JOIN headers USING (file_id) JOIN runs USING (file_id)
WHERE ordinal = list_position(folded, lower(cells.column_name))
GROUP BY 1, 2
"""

CSV_SCHEMA_DRIFT = f"""
WITH {FILE_COLUMNS},
types AS (
    SELECT file_id, lower(file_columns.column_name) AS column_name,
           first(data_type ORDER BY ordinal) AS data_type
    FROM file_columns WHERE file_columns.column_name IS NOT NULL GROUP BY 1, 2
),
series AS (
    SELECT file_id, first_value(file_id) OVER (
               PARTITION BY coalesce(input_path_prefix, ''), coalesce(file_name, '')
               ORDER BY landed_at, file_id) AS first_file_id
    FROM landed_files SEMI JOIN headers USING (file_id)
),
sides AS (
    SELECT s.*, column_name, data_type AS first_type, NULL AS file_type
    FROM series s JOIN types t ON t.file_id = s.first_file_id
    UNION ALL
    SELECT s.*, column_name, NULL, data_type FROM series s JOIN types t ON t.file_id = s.file_id
)
SELECT file_id, column_name, first_file_id,
       max(first_type) AS first_type, max(file_type) AS file_type
FROM sides GROUP BY 1, 2, 3
HAVING max(sides.first_type) IS DISTINCT FROM max(sides.file_type)
"""

CSV_QUARANTINE = f"""
WITH {CSV},
bad_numbers AS (
    SELECT file_id, line_no, first(lower(column_name) ORDER BY ordinal) AS name
    FROM cells
    WHERE lower(column_name) IN ('tavg', 'tmin', 'tmax', 'prcp') AND NOT {IS_NUMBER}
    GROUP BY ALL
)
SELECT file_id, line_no,
       CASE WHEN line = header THEN 'repeated_header'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN name IS NOT NULL THEN 'bad_number' END AS reason,
       if(reason = 'bad_number', name, NULL) AS bad_column, line
FROM csv_rows LEFT JOIN bad_numbers USING (file_id, line_no)
WHERE reason IS NOT NULL
"""

CSV_HEADER_CHECK = f"""
WITH {CSV},
compared AS (
    SELECT file_id, coalesce(folded, []) AS found,
           ['time', 'tavg', 'tmin', 'tmax', 'prcp'] AS wanted
    FROM landed_files LEFT JOIN headers USING (file_id)
)
SELECT *, len(missing_columns) + len(repeated_columns) = 0 AS mergeable
FROM (
    SELECT file_id,
           list_filter(wanted, lambda name: NOT list_contains(found, name)) AS missing_columns,
           list_filter(wanted, lambda name: len(list_filter(found, lambda f: f = name)) > 1)
               AS repeated_columns,
           list_filter(found, lambda name: NOT list_contains(wanted, name)) AS extra_columns
    FROM compared
)
"""

_STARTS_LIKE_DAY = "regexp_matches(value, '^ *[0-9]{1,4}[-/.][0-9]{1,2}[-/.][0-9]')"

CSV_DIALECT_CHECK = f"""
WITH bare AS (SELECT *, regexp_replace(line, '"[^"]*"?', '', 'g') AS text FROM landed_lines),
dialects AS (
    SELECT file_id, line, delimiter, len(string_split(text, delimiter))::INT AS field_count
    FROM (SELECT *, unnest([',', ';', chr(9), '|']) AS delimiter, unnest(range(4)) AS preference
          FROM bare WHERE line_no = 1)
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY field_count DESC, preference) = 1
)
SELECT file_id, delimiter, coalesce(field_count, 0) AS field_count,
       len(list_filter(string_split(replace(replace(line, '"', ''), delimiter, ','), ','),
                       lambda value: {IS_NUMBER} OR {_STARTS_LIKE_DAY}))
           IS NOT DISTINCT FROM 0 AS has_header,
       count(text) AS row_count,
       count(text) FILTER (len(string_split(text, delimiter)) <> field_count) AS ragged_rows
FROM landed_files LEFT JOIN dialects USING (file_id)
LEFT JOIN (SELECT file_id, text FROM bare WHERE line_no > 1 AND line <> '') USING (file_id)
GROUP BY file_id, line, delimiter, field_count
"""

CSV_KEY_AUDIT = f"""
WITH {CSV},
keys AS (
    SELECT file_id, value, count(line_no) AS n
    FROM cells JOIN headers USING (file_id)
    WHERE ordinal = list_position(folded, 'time')
    GROUP BY ALL
)
SELECT file_id, sum(n)::BIGINT AS row_count, sum(if(value IS NULL, n, 0))::BIGINT AS null_keys,
       count(value) AS distinct_keys, count(value) FILTER (n > 1) AS repeated_keys,
       null_keys + repeated_keys = 0 AS replay_safe
FROM keys GROUP BY file_id
"""

CSV_OVERLONG_FIELDS = f"""
WITH {CSV}
SELECT file_id, line_no, ordinal::INT AS ordinal, names[ordinal] AS column_name,
       length(value)::INT AS field_length
FROM (SELECT file_id, line_no, names, unnest(fields) AS value,
             generate_subscripts(fields, 1) AS ordinal
      FROM csv_rows)
WHERE length(value) > 4096
"""

CSV_REPEATED_FILES = """
WITH contents AS (
    SELECT file_id, list(line ORDER BY line_no) AS content FROM landed_lines GROUP BY file_id
),
files AS (
    SELECT *, [coalesce(input_path_prefix, ''), coalesce(file_name, '')] AS given
    FROM contents JOIN landed_files USING (file_id)
)
SELECT file_id, first_value(file_id) OVER alike AS first_file_id, len(content) AS line_count,
       given = first_value(given) OVER alike AS same_parameters
FROM files
WINDOW alike AS (PARTITION BY content ORDER BY landed_at, file_id)
QUALIFY file_id <> first_file_id
"""
