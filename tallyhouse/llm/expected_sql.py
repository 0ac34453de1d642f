"""DuckDB reference queries for testing the quality counts and repeated passage removal."""

_WORDS_CTE = r"""
texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
"""

QUALITY_COUNTS = rf"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, place, word, lead(word) OVER in_order AS second,
           lead(word, 2) OVER in_order AS third
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (FROM windows QUALIFY count(third) OVER (PARTITION BY doc_id, word, second, third) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM repeated, range(3) AS steps(step) GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 2 * coalesce(n_repeat_words, 0) > len(words) AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

PASSAGE_REMOVALS = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, place, word, string_agg(word, ' ') OVER ahead AS phrase,
           count(*) OVER ahead = 13 AS is_whole
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
    SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
