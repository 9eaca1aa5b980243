"""Independent DuckDB SQL reference implementations of selected queries, used by the tests to verify their results."""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT doc, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM docs)
), boilerplate AS (
    SELECT content FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
    GROUP BY content HAVING count(*) >= 5
), kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY number) AS text
    FROM lines ANTI JOIN boilerplate USING (content) GROUP BY doc
)
SELECT doc_id, source, coalesce(len(lines), 0) AS n_lines, n_lines - coalesce(n_kept, 0) AS n_removed_lines,
       CASE WHEN lines IS NOT NULL THEN coalesce(text, '') END AS text
FROM docs LEFT JOIN kept USING (doc)
"""

REPEATED_PASSAGES_SQL = r"""
WITH docs AS (
    SELECT DISTINCT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
        AS passage
    FROM words
), repeats AS (
    SELECT doc_id, place, word,
           place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
), totals AS (
    SELECT doc_id, count(*) AS n_words, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM covered GROUP BY doc_id
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM documents LEFT JOIN totals USING (doc_id)
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT DISTINCT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM windows AS doc JOIN windows AS item USING (passage) WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id, len(words)
)
SELECT doc_id, n_words, n_hit, n_items, items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM documents JOIN totals ON doc_id = id
"""
