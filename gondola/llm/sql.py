"""DuckDB implementations of the corpus queries that can be expressed entirely in SQL."""

_WORDS_EXPR = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SHINGLE_CLASSES = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WORDS_EXPR.format(_LOWERCASE_TEXT_EXPR)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT common.doc_id, other
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n + b.n - shared)
),
reached AS (
    SELECT doc_id, doc_id AS via FROM documents
    UNION SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = via
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(via) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

RULE_RESULTS = f"""
WITH
pages AS (SELECT doc_id, source, coalesce(text, '') AS body, {_WORDS_EXPR.format("body")} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM pages
),
repeats AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + shift) AS n FROM repeats, range(3) shifts(shift) GROUP BY ALL),
lines AS (
    SELECT *, {_WORDS_EXPR.format("line")} AS words,
           regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normal
    FROM (SELECT doc_id, source, md5(body) AS page, unnest(string_split(body, chr(10))) AS line FROM pages)
    WHERE len(words) > 0
),
rated AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, normal) AS holders,
           count(DISTINCT page) OVER (PARTITION BY source) AS host_pages
    FROM lines
),
by_page AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated,
           count(*) FILTER (is_common) AS removed, sum(len(words)) FILTER (is_common) AS removed_words
    FROM (SELECT *, holders > 10 OR holders >= 3 AND 100 * holders > 30 * host_pages AS is_common FROM rated)
    GROUP BY ALL
),
counted AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(repeated, 0) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           coalesce(removed, 0) AS n_removed_lines, (n_words - coalesce(removed_words, 0))::BIGINT AS n_kept_words
    FROM pages LEFT JOIN covered USING (doc_id) LEFT JOIN by_page USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, n_kept_words),
       NOT base_failed AND n_kept_words >= 20 AND 100 * n_kept_words >= 30 * n_words AS kept,
       n_removed_lines, n_kept_words
FROM counted
"""
