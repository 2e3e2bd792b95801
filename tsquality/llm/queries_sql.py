"""DuckDB reference implementations of the corpus query results that can be expressed in plain SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, hash(id, text) AS document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT coalesce(id::VARCHAR, '') AS item_id, least(len(words), 10) AS length,
        unnest(list_transform(range(1, len(words) - length + 2),
            lambda i: array_to_string(words[i:i + length - 1], ' '))) AS passage
    FROM worded WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT document, length, unnest(range(1, len(words) - length + 2)) AS first,
        unnest(list_transform(range(1, len(words) - length + 2),
            lambda i: array_to_string(words[i:i + length - 1], ' '))) AS passage
    FROM worded, (SELECT DISTINCT length FROM item_windows) WHERE NOT is_item
), hit_words AS (
    SELECT document, item_id, unnest(range(first, first + length)) AS place
    FROM document_windows JOIN item_windows USING (length, passage)
), hits AS (
    SELECT document, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY document
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (document) WHERE NOT is_item
"""

# The columns of `quality_verdicts` that do not depend on the fitted models.
BASE_QUALITY_COUNTS = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), runs AS (
    SELECT hash(whole) AS document, unnest(range(1, len(words) - 1)) AS first,
        unnest(list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS run
    FROM (SELECT DISTINCT whole, words FROM worded)
), repeated AS (
    SELECT document, first FROM runs QUALIFY count(*) OVER (PARTITION BY document, run) > 1
), covered AS (
    SELECT document, count(DISTINCT first + step) AS places FROM repeated, range(3) AS steps(step) GROUP BY document
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN covered ON document = hash(whole)
"""
