"""DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE doc_id IS NULL AND words <> []
),
windows AS (
    SELECT doc_id, item_id, width, unnest(
        [{'place': i, 'passage': array_to_string(words[i:i + width - 1], ' ')}
         FOR i IN range(1, len(words) - width + 2)],
        recursive := true
    )
    FROM worded JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 13)
),
hit_words AS (
    SELECT own.doc_id, item.item_id, unnest(range(own.place, own.place + own.width)) AS word_no
    FROM windows own JOIN windows item USING (passage)
    WHERE own.doc_id IS NOT NULL AND item.doc_id IS NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""
