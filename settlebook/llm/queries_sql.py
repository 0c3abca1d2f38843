"""Simple DuckDB reference implementations of the ``queries`` results expressible in SQL."""

_LOWER_ASCII_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT = "coalesce(text, '')"
_ALPHANUMERIC_WORDS = rf"regexp_extract_all({_LOWER_ASCII_TEMPLATE.format(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WHITESPACE_TOKENS = (
    rf"regexp_extract_all({_LOWER_ASCII_TEMPLATE.format(_TEXT)}, '[^\x20\x09-\x0D]+')"
)
_LINE_KEY = _LOWER_ASCII_TEMPLATE.format(
    r"regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS n
    FROM benchmark
), windows AS (
    SELECT item_id, n,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
               AS phrase
    FROM items WHERE n > 0
), phrases AS (
    SELECT doc_id, unnest(range(len(words) - n + 1)) AS place,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
               AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM docs)
), hits AS (
    SELECT doc_id, list(DISTINCT word) AS hit, list(DISTINCT word + 1) AS after_hit,
           count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + n)) AS word
          FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(len(hit), 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(ids, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
       coalesce(n_hit - len(list_intersect(hit, after_hit)), 0) AS n_spans
FROM docs LEFT JOIN hits USING (doc_id)"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256({_TEXT}) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY {_TEXT})"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
                                  FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0])
               AS shingles
    FROM (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents)
), postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS linked
    FROM postings AS one JOIN postings AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS target FROM sets
    UNION
    SELECT links.doc_id, target FROM links JOIN reached ON linked = reached.doc_id)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(target) AS component_id,
       count(*) AS component_size
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""

REPEATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split({_TEXT}, chr(10)) AS parts FROM documents)
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER alike >= 3
              AND doc_id < max(doc_id) OVER alike AS dropped
    FROM (SELECT *, {_LINE_KEY} AS key FROM lines) WINDOW alike AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id"""
