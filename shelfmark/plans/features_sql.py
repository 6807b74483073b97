"""DuckDB reference SQL for the feature queries that need no tokenization or random sampling."""

BATCH_ASSIGNMENT = """
SELECT sample_id, split_name, place // 128 AS batch_no, (place % 128)::INT AS slot_no,
       (count(*) OVER (PARTITION BY split_name, place // 128))::INT AS batch_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY split_name ORDER BY sample_id) - 1 AS place
    FROM labelled_samples
)
"""

ONE_HOT_TARGETS = """
SELECT sample_id,
       [[(i = ids[k])::INT::FLOAT FOR i IN range(sizes[k])] FOR k IN [1, 2, 3, 4, 5]] AS one_hot
FROM (
    SELECT sample_id, [level_1, level_2, level_3, level_4, level_5] AS ids, (
        SELECT list(size ORDER BY level_no)
        FROM (SELECT level_no, count(*) AS size FROM saved_labels GROUP BY level_no)
    ) AS sizes
    FROM labelled_samples
)
"""

ASSEMBLED_FEATURES = """
SELECT DISTINCT ON (feature_id) feature_id, split_name, targets,
       pooled || [coalesce(token_states[i % 32 + 1][i // 32 + 1], 0) FOR i IN range(128)]
           AS features
FROM encoder_features WHERE pooled IS NOT NULL AND token_states IS NOT NULL
"""
