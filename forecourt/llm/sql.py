"""DuckDB reference queries for testing the text jobs that can be expressed in SQL."""

_LOWER_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), {_LOWER_ASCII}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_ASCII}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
       coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
  ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
item_windows AS (
    SELECT item_id, array_to_string(words[first:first + size - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(words) - size + 2)) AS starts(first) WHERE size > 0
), doc_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items WHERE size > 0)) AS size
          FROM docs)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS word
          FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
