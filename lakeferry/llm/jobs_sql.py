"""Straightforward DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from lakeferry.llm.jobs import BLOCKED_DOMAINS, URL_RULES


def _ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _words(pattern: str) -> str:
    return f"coalesce(regexp_extract_all({_ascii_lower('text')}, '{pattern}'), [])"


TOP_K_SEARCH = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
products AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER by_score)::INT AS rank, vec_id, score FROM products
WINDOW by_score AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""

URL_VERDICTS = f"""
WITH parts AS (
    SELECT page_id,
           coalesce({_ascii_lower("regexp_extract(url, '://([^/?#]*)', 1)")}, '') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
),
rules(domain, prefix, decision) AS (VALUES {", ".join(map(repr, URL_RULES))})
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(decision, if(list_bool_or(list_transform(
           {list(BLOCKED_DOMAINS)}, lambda listed: ends_with(
               '.' || rtrim(regexp_replace(split(host, '@')[-1], ':[0-9]*$', ''), '.'),
               '.' || listed
           )
       )), 'block', 'allow')) AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_words(r"[^\x20\x09-\x0D]+")} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words), 2)), lambda i: concat_ws(' ', words[i], words[i + 1])
    )) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

_NORMAL_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WINDOWS = """unnest(list_transform(
    range(1, len(words) - size + 2),
    lambda i: {'start': i, 'gram': array_to_string(words[i:i + size - 1], ' ')}
), recursive := true)"""

BENCHMARK_OVERLAP = f"""
WITH worded AS (SELECT doc_id, {_NORMAL_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_NORMAL_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(w.start, w.start + size)) AS place
    FROM (SELECT doc_id, size, {_WINDOWS} FROM worded, (SELECT DISTINCT size FROM items)) w
    JOIN (SELECT item_id, {_WINDOWS} FROM items WHERE size > 0) USING (gram)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
