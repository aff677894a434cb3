"""DuckDB SQL expressions and common table expressions (CTEs) shared across queries."""

# Parse the first ten characters of time as dd-MM-yyyy or yyyy-MM-dd; null if not a valid date.
DAY = """
    CASE WHEN regexp_matches(time, '^[0-9]{2}-[0-9]{2}-[0-9]{4}') AND time[7:10] <> '0000'
         THEN try_strptime(time[1:10], '%d-%m-%Y')
         WHEN regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND time[1:4] <> '0000'
         THEN try_strptime(time[1:10], '%Y-%m-%d') END::DATE"""

DATED = f"""
dated AS (SELECT * FROM (SELECT *, {DAY} AS day FROM lake_readings) WHERE day IS NOT NULL)"""

# Parse the entire time string as a timestamp. The value must already be trimmed.
INSTANT = f"""
    if(regexp_full_match(time[11:], '( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?'),
       {DAY} + coalesce(try_cast(time[12:] AS TIME), TIME '00:00:00'), NULL)"""

DAILY_MEANS = f"""{DATED},
daily AS (
    SELECT station, day, avg(tavg) AS tavg FROM dated WHERE tavg BETWEEN -90 AND 60 GROUP BY ALL
)"""

# Deduplicate updates across all batches (latest per key), then upsert them into the readings.
MERGED = """
counting AS (
    SELECT * FROM reading_updates
    QUALIFY time IS NULL OR row_number() OVER (
        PARTITION BY station, time ORDER BY arrived_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT *, NULL::BIGINT AS update_id FROM lake_readings ANTI JOIN counting USING (station, time)
    UNION ALL
    SELECT station, time, u.tavg, u.tmin, u.tmax, u.prcp, update_id
    FROM counting u LEFT JOIN lake_readings USING (station, time)
)"""

RUNS = """
parameters AS (
    SELECT file_id, landed_at,
           coalesce(nullif(storage_account, ''), 'your-storage-account-name') AS account,
           coalesce(nullif(input_path_prefix, ''), 'weather-external/staging/weather') AS prefix,
           coalesce(nullif(file_name, ''), 'Bangalore.csv') AS file_name
    FROM landed_files
),
runs AS (
    SELECT file_id, landed_at, account, file_name,
           string_split(prefix, '/')[1] AS container,
           string_split(prefix, '/')[-1] AS dataset,
           coalesce(array_to_string(string_split(file_name, '.')[:-2], '_'), '') AS table_name,
           '/' || container || '/output/delta/' || dataset || '/' || table_name AS location,
           container <> '' AND dataset <> '' AND table_name <> '' AS valid
    FROM parameters
)"""

# Parse landed files into headers, rows and cells. A header-only file yields one cell per column,
# with a null line_no.
CSV = r"""
split_lines AS (
    SELECT file_id, line_no, line,
           list_transform(regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1),
                          lambda f: nullif(regexp_replace(f, '(?s)^"(.*)"$', '\1'), '')) AS fields
    FROM landed_lines
),
headers AS (
    SELECT file_id, line AS header, fields AS names,
           list_transform(fields, lambda f: coalesce(lower(f), '')) AS folded
    FROM split_lines WHERE line_no = 1
),
csv_rows AS (
    SELECT * FROM split_lines JOIN headers USING (file_id) WHERE line_no > 1 AND line <> ''
),
cells AS (
    SELECT file_id, ordinal::INT AS ordinal, column_name, line_no, fields[ordinal] AS value
    FROM (SELECT file_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS ordinal
          FROM headers)
    LEFT JOIN csv_rows USING (file_id)
)"""

IS_NUMBER = (
    r"regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
)

_ISO_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_IS_VALID_DATE = "try_cast(value[1:10] AS DATE) >= DATE '0001-01-01'"
_IS_INTEGER = "regexp_full_match(value, '[+-]?[0-9]+')"

# Aggregate over cells that infers a column's type: the first one matching all non-null values.
INFERRED_TYPE = f"""
    CASE count(value)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(value AS INT)) FILTER ({_IS_INTEGER}) THEN 'int'
        WHEN count(try_cast(value AS BIGINT)) FILTER ({_IS_INTEGER}) THEN 'bigint'
        WHEN count(*) FILTER ({IS_NUMBER}) THEN 'double'
        WHEN count(*) FILTER (regexp_full_match(value, '{_ISO_DAY}') AND {_IS_VALID_DATE}) THEN 'date'
        WHEN count(*) FILTER (
            regexp_full_match(value, '{_ISO_DAY}( {_CLOCK})?') AND {_IS_VALID_DATE}) THEN 'timestamp'
        WHEN count(*) FILTER (lower(value) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END"""

FILE_COLUMNS = f"""{CSV},
file_columns AS (
    SELECT file_id, ordinal, column_name, {INFERRED_TYPE} AS data_type,
           count(value) AS value_count, count(line_no) - count(value) AS null_count,
           max(length(value))::INT AS max_length
    FROM cells GROUP BY file_id, ordinal, column_name
)"""

# Conform every CSV row to the weather schema.
CONFORMED = f"""{CSV},
conformed AS (
    SELECT file_id, line_no, fields[list_position(folded, 'time')] AS time,
           numbers[1] AS tavg, numbers[2] AS tmin, numbers[3] AS tmax, numbers[4] AS prcp,
           (list_count(texts) - list_count(numbers))::INT AS bad_values,
           len(fields) <> len(names) AS ragged
    FROM (
        SELECT *, list_transform(
            texts, lambda value: if({IS_NUMBER}, try_cast(value AS DOUBLE), NULL)) AS numbers
        FROM (SELECT *, list_transform(['tavg', 'tmin', 'tmax', 'prcp'],
                                       lambda name: fields[list_position(folded, name)]) AS texts
              FROM csv_rows)
    )
)"""

# Catalog tables joined to their schemas. Tables without a matching schema are dropped.
ENTRIES = """
entries AS (
    SELECT table_id, schema_id, s.name AS schema_name, t.name AS table_name, location,
           lower(s.name) AS schema_key, lower(t.name) AS table_key
    FROM catalog_tables t JOIN catalog_schemas s USING (schema_id)
)"""


def json_string(json_expr: str) -> str:
    """Return SQL that extracts a JSON string value, or null for any other JSON type."""
    return f"if(json_type({json_expr}) = 'VARCHAR', json_extract_string({json_expr}, '$'), NULL)"


def _json_text(expr: str) -> str:
    return f"if(json_type({expr}) IN ('OBJECT', 'ARRAY'), NULL, json_extract_string({expr}, '$'))"


def _json_int(expr: str) -> str:
    return f"try_cast(regexp_extract(json_extract_string({expr}, '$'), '^[+-]?[0-9]+$') AS INT)"


MESSAGES = f"""
messages AS (
    SELECT message_id, received_at, coalesce(json_type(body) = 'OBJECT', false) AS is_object,
           {json_string("body -> '$.schema_name'")} AS schema_name,
           {json_string("body -> '$.table_name'")} AS table_name,
           {json_string("body -> '$.location'")} AS location,
           {json_string("body -> '$.query'")} AS creation_query
    FROM (SELECT DISTINCT message_id, received_at, if(json_valid(doc), doc, NULL) AS body
          FROM result_messages)
),
usable AS (
    SELECT message_id, received_at, location,
           lower(schema_name) AS schema_key, lower(table_name) AS table_key
    FROM messages
    WHERE length(schema_name) BETWEEN 1 AND 128 AND length(table_name) BETWEEN 1 AND 128
      AND length(location) BETWEEN 1 AND 512 AND creation_query <> ''
)"""

# Tokenize each CREATE statement, track parenthesis depth to find the end of the first list,
# and parse that list into column definitions.
DECLARED = r"""
pieces AS (
    SELECT *, sum((piece = '(')::INT - (piece = ')')::INT)
                  OVER (PARTITION BY message_id ORDER BY place) AS depth
    FROM (
        SELECT message_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
        FROM (SELECT message_id,
                     regexp_extract_all(regexp_extract(creation_query, '(?s)\(.*'), '[(),]|[^(),]+')
                         AS parts
              FROM messages)
    )
),
closed AS (SELECT message_id, min(place) AS list_end FROM pieces WHERE depth = 0 GROUP BY 1),
list_entries AS (
    SELECT message_id, entry_no, string_agg(piece, '' ORDER BY place) AS entry
    FROM (SELECT *, piece = ',' AND depth = 1 AS divides,
                 sum(divides::INT) OVER (PARTITION BY message_id ORDER BY place) AS entry_no
          FROM pieces JOIN closed USING (message_id) WHERE place > 1 AND place < list_end)
    WHERE NOT divides GROUP BY ALL
),
declared AS (
    SELECT message_id,
           (row_number() OVER (PARTITION BY message_id ORDER BY entry_no))::INT AS ordinal,
           regexp_extract(entry, '(?s)^\s*(\S.*?)\s+(\S+)\s*$', 1) AS column_name,
           regexp_extract(entry, '(\S+)\s*$', 1) AS sql_type
    FROM list_entries WHERE regexp_matches(entry, '\S\s+\S')
)"""

ELEMENTS = """
documents AS (
    SELECT doc_id, received_at,
           CASE json_type(body) WHEN 'ARRAY' THEN json_extract(body, '$[*]')
                                WHEN 'OBJECT' THEN [body::JSON] END AS items
    FROM (SELECT DISTINCT doc_id, received_at, if(json_valid(doc), doc, NULL) AS body
          FROM people_docs)
),
elements AS (
    SELECT doc_id, received_at, generate_subscripts(items, 1)::INT AS person_no,
           unnest(items) AS element
    FROM documents
)"""

PERSONS = f"""{ELEMENTS},
persons AS (
    SELECT doc_id, received_at, person_no, element,
           {_json_int("element -> '$.id'")} AS id,
           {_json_text("element -> '$.info.name'")} AS first_name,
           {_json_text("element -> '$.info.surname'")} AS last_name,
           {_json_int("element -> '$.age'")} AS age,
           if(regexp_full_match(value, '{_ISO_DAY}(T{_CLOCK})?') AND {_IS_VALID_DATE},
              try_cast(value AS TIMESTAMP), NULL) AS date_of_birth,
           if(json_type(element, '$.info.skills') = 'ARRAY',
              list_transform(json_extract(element, '$.info.skills[*]'),
                             lambda skill: {_json_text("skill")}), NULL) AS skills
    FROM (SELECT *, json_extract_string(element, '$.dob') AS value FROM elements)
    WHERE id IS NOT NULL
)"""
