"""Reference queries for validating SQL-expressible corpus results with DuckDB on data that fits on one machine."""

QUALITY_FILTER_SQL = r"""
WITH texts AS (
    SELECT doc_id,
           coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, word, lag(word) OVER in_order AS previous,
           list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
covered AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS is_covered
    FROM (SELECT *, len(eight) = 8 AND count(*) OVER (PARTITION BY doc_id, eight) > 1 AS is_repeated FROM windows)
),
per_text AS (
    SELECT doc_id,
           count(*) FILTER (is_covered) AS repeated,
           count(*) FILTER (word = previous) AS stutters,
           count(*) FILTER (regexp_matches(word, '\pL')) AS lettered
    FROM covered
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 3 * n_words AND 12 * n_words
           AND 10 * n_symbols <= n_words
           AND 5 * len(regexp_extract_all(body, '\p{Lu}')) <= 2 * word_chars
           AND 2 * n_dup_lines <= len(lines)
           AND 5 * lettered >= 3 * n_words
           AND 10 * stutters <= 3 * n_words AS kept
FROM texts LEFT JOIN per_text USING (doc_id)
"""
