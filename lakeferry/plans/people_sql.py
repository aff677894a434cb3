"""DuckDB reference queries for the people document jobs."""

from lakeferry.plans.shared_sql import ELEMENTS, PERSONS, json_string

PEOPLE_SHRED = f"WITH {PERSONS} SELECT * EXCLUDE (received_at, element) FROM persons"

PEOPLE_SKILLS = f"""
WITH {PERSONS}
SELECT doc_id, person_no, generate_subscripts(skills, 1)::INT AS skill_no,
       id, first_name, last_name, age, date_of_birth, unnest(skills) AS skill
FROM persons
UNION ALL
SELECT doc_id, person_no, 0, id, first_name, last_name, age, date_of_birth, NULL
FROM persons WHERE coalesce(len(skills), 0) = 0
"""

PEOPLE_STRICT_REJECTS = f"""
WITH {PERSONS}
SELECT doc_id, 0 AS person_no, 'bad_document' AS reason FROM documents WHERE items IS NULL
UNION ALL
SELECT doc_id, person_no,
       CASE WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_type(element, '$.id'), 'NULL') = 'NULL' THEN 'missing_id'
            ELSE 'bad_id' END
FROM elements ANTI JOIN persons USING (doc_id, person_no)
"""

PEOPLE_LENGTH_CHECK = f"""
WITH {ELEMENTS},
checked AS (
    SELECT doc_id, person_no, 'first_name' AS field_name, 0 AS skill_no,
           json_extract(element, '$.info.name') AS value
    FROM elements
    UNION ALL
    SELECT doc_id, person_no, 'last_name', 0, json_extract(element, '$.info.surname') FROM elements
    UNION ALL
    SELECT doc_id, person_no, 'skill', generate_subscripts(skills, 1)::INT, unnest(skills)
    FROM (SELECT *, json_extract(element, '$.info.skills[*]') AS skills FROM elements)
)
SELECT doc_id, person_no, field_name, skill_no, {json_string("value")} AS field_value,
       length(field_value)::INT AS field_length
FROM checked WHERE field_length > if(field_name = 'skill', 8, 50)
"""

PEOPLE_UPSERT = f"""
WITH {PERSONS}
SELECT id, first_name, last_name, age, date_of_birth, doc_id,
       count(*) OVER (PARTITION BY id) AS entry_count
FROM persons
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY received_at DESC, doc_id DESC, person_no DESC) = 1
"""

PEOPLE_SKILL_COUNTS = f"""
WITH {PERSONS}
SELECT lower(trim({json_string("value")}, ' ')) AS skill, count(*) AS mention_count,
       count(DISTINCT id) AS people_count
FROM (SELECT id, unnest(json_extract(element, '$.info.skills[*]')) AS value FROM persons)
WHERE skill <> '' GROUP BY 1
"""

JSON_PATH_PROFILE = f"""
WITH RECURSIVE {ELEMENTS},
visits(doc_id, path, value) AS (
    SELECT doc_id, '$', element FROM elements
    UNION ALL
    SELECT doc_id,
           visits.path || if(json_type(visits.value) = 'ARRAY', '[*]', '.' || child.key),
           child.value
    FROM visits, json_each(visits.value) child
    WHERE json_type(visits.value) IN ('OBJECT', 'ARRAY')
)
SELECT path,
       CASE coalesce(json_type(value), 'NULL')
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS value_count, count(DISTINCT doc_id) AS doc_count
FROM visits GROUP BY 1, 2
"""
