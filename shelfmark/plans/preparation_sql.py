"""DuckDB reference SQL for the preparation queries."""

from shelfmark.conventions import LEVELS
from shelfmark.plans.extraction_sql import TRUSTED_LABELS, VARIANT_EXTRACT

_LEVEL_NUMBERS = "unnest([1, 2, 3, 4, 5])"
_ID_COLUMNS = ", ".join(f"ids[{level}] AS level_{level}" for level in LEVELS)

_LABELS_WITH_REJECT_REASON = f"""
SELECT * EXCLUDE (gap), CASE
    WHEN gap IS NOT NULL THEN gap
    WHEN row_number() OVER (
        PARTITION BY gap, mapping_group_id, verified_ocr_value_id, category_code
        ORDER BY ocr_value_verified, category_info_source
    ) > 1 THEN 'duplicate'
    WHEN length(category_code) % 2 = 1 THEN 'odd_code'
    WHEN length(category_code) > 10 THEN 'long_code'
END AS reason
FROM (
    SELECT *, CASE WHEN verified_ocr_value_id IS NULL THEN 'missing_id'
                   WHEN coalesce(ocr_value_verified, '') = '' THEN 'missing_text'
                   WHEN category_code = '' THEN 'missing_code' END AS gap
    FROM ({TRUSTED_LABELS})
)
"""

CLEAN_RECORDS = f"SELECT * EXCLUDE (reason) FROM ({_LABELS_WITH_REJECT_REASON}) WHERE reason IS NULL"

REJECTED_RECORDS = (
    f"SELECT * FROM ({_LABELS_WITH_REJECT_REASON}) WHERE reason IS NOT NULL"
)

CODE_SEGMENTS = f"""
SELECT *, {", ".join(f"segments[{level}] AS segment_{level}" for level in LEVELS)}
FROM (
    SELECT * EXCLUDE (ocr_value_id, sum_receipts), [
        nullif(substr(category_code, i, 2), '')
        FOR i IN generate_series(1, greatest(length(category_code), 10), 2)
    ] AS segments
    FROM ({TRUSTED_LABELS})
)
"""

_RECORD_CLASSES = f"""
SELECT *, coalesce(nullif(substr(category, 2 * level_no - 1, 2), ''), 'UNKNOWN') AS cat
FROM (
    SELECT mapping_group_id, verified_ocr_value_id, category_code AS category,
           ocr_value_verified AS verified_ocr, {_LEVEL_NUMBERS} AS level_no
    FROM ({CLEAN_RECORDS})
)
"""

LABEL_VOCABULARY = f"""
SELECT level_no, cat, (row_number() OVER (ORDER BY level_no, cat) - 1)::INT AS label_id,
       (row_number() OVER (PARTITION BY level_no ORDER BY cat) - 1)::INT AS class_id
FROM (SELECT level_no, cat FROM ({_RECORD_CLASSES}) UNION SELECT {_LEVEL_NUMBERS}, 'UNKNOWN')
"""

SAVED_CLASSES = """
SELECT *, (row_number() OVER (PARTITION BY level_no ORDER BY label_id) - 1)::INT AS class_id
FROM saved_labels
"""

LEVEL_LAYOUT = f"""
SELECT level_no, min(label_id) AS start_id, max(label_id) + 1 AS end_id,
       count(*)::INT AS num_classes
FROM ({LABEL_VOCABULARY}) GROUP BY level_no
"""

CATEGORY_LIST = f"""
SELECT category_code AS category, count(*) AS record_count,
       row_number() OVER (ORDER BY category_code) AS sort_no
FROM ({CLEAN_RECORDS}) GROUP BY category_code
"""

VOCABULARY_CHANGES = f"""
SELECT level_no, cat, saved.class_id AS old_class_id, today.class_id AS new_class_id,
       CASE WHEN old_class_id IS NULL THEN 'added' WHEN new_class_id IS NULL THEN 'removed'
            WHEN old_class_id = new_class_id THEN 'kept' ELSE 'moved' END AS change_kind,
       coalesce(records, 0) AS record_count
FROM ({SAVED_CLASSES}) saved
FULL JOIN ({LABEL_VOCABULARY}) today USING (level_no, cat)
LEFT JOIN (
    SELECT level_no, cat, count(*) AS records FROM ({_RECORD_CLASSES}) GROUP BY ALL
) USING (level_no, cat)
"""


def _id_lists_sql(vocabulary_sql: str, id_column: str = "class_id") -> str:
    """Build a query that looks up the five per-level vocabulary ids of each clean record."""
    return f"""
    SELECT mapping_group_id, verified_ocr_value_id, category, verified_ocr,
           CASE WHEN count({id_column}) = 5 THEN list({id_column} ORDER BY level_no) END AS ids,
           min(level_no) FILTER ({id_column} IS NULL) AS missing_level
    FROM ({_RECORD_CLASSES}) LEFT JOIN ({vocabulary_sql}) USING (level_no, cat)
    GROUP BY ALL
    """


ENCODED_RECORDS = f"""
SELECT * EXCLUDE (ids, missing_level), {_ID_COLUMNS} FROM ({_id_lists_sql(LABEL_VOCABULARY)})
"""

RECORDS_IN_SAVED_CLASSES = f"""
SELECT * EXCLUDE (ids, missing_level), {_ID_COLUMNS}, missing_level
FROM ({_id_lists_sql(SAVED_CLASSES)})
"""

MULTI_HOT_LABELS = f"""
SELECT mapping_group_id, verified_ocr_value_id, category, ids AS label_ids,
       [list_contains(ids, i)::INT::DOUBLE FOR i IN range(size)] AS multi_hot
FROM (
    SELECT *, (SELECT count(*) FROM ({LABEL_VOCABULARY})) AS size
    FROM ({_id_lists_sql(LABEL_VOCABULARY, "label_id")})
)
"""

CLEAN_VARIANTS = """
SELECT ocr_value_id, arg_min(ocr_value, row_id) AS fuzzy_ocr,
       arg_min(correct_desc, row_id) AS verified_ocr
FROM fuzzy_mappings
WHERE ocr_value_id IS NOT NULL AND ocr_value_id_correct IS NOT NULL
  AND ocr_value <> '' AND correct_desc <> ''
GROUP BY ocr_value_id HAVING fuzzy_ocr <> verified_ocr
"""

AUGMENTED_RECORDS = f"""
WITH encoded AS (
    SELECT * EXCLUDE (mapping_group_id, verified_ocr_value_id) FROM ({ENCODED_RECORDS})
)
SELECT * EXCLUDE (is_copy) FROM (
    SELECT verified_ocr AS ocr, *, false AS is_copy FROM encoded
    UNION ALL
    SELECT fuzzy_ocr, encoded.*, true FROM encoded JOIN ({CLEAN_VARIANTS}) USING (verified_ocr)
)
QUALIFY row_number() OVER (PARTITION BY ocr, category ORDER BY is_copy, verified_ocr) = 1
"""

LABEL_CONFLICTS = f"""
SELECT ocr, categories, original_count,
       len([
           k FOR k IN [1, 2, 3, 4]
           IF list_bool_and([
               length(c) >= 2 * k AND left(c, 2 * k) = left(longest, 2 * k) FOR c IN categories
           ])
       ])::INT AS shared_depth,
       list_bool_and([starts_with(longest, c) FOR c IN categories]) AS nested
FROM (
    SELECT ocr, list(category ORDER BY category) AS categories,
           count(*) FILTER (ocr = verified_ocr) AS original_count,
           arg_max(category, length(category)) AS longest
    FROM ({AUGMENTED_RECORDS}) GROUP BY ocr HAVING count(*) > 1
)
"""

STAGE_COUNTS = f"""
WITH judged AS ({_LABELS_WITH_REJECT_REASON}),
complete AS (FROM judged WHERE coalesce(reason, '') NOT LIKE 'missing%'),
cleaned AS (FROM judged WHERE reason IS NULL)
SELECT 'source' AS stage_name, count(*) AS row_count FROM sub_ocrs
UNION ALL SELECT 'extracted', count(*) FROM judged
UNION ALL SELECT 'complete', count(*) FROM complete
UNION ALL SELECT 'deduplicated', count(*) FROM complete WHERE reason IS DISTINCT FROM 'duplicate'
UNION ALL SELECT 'cleaned', count(*) FROM cleaned
UNION ALL SELECT 'categories', count(DISTINCT category_code) FROM cleaned
UNION ALL SELECT 'held_out_categories', round_even(count(DISTINCT category_code) / 20, 0)::BIGINT
          FROM cleaned
UNION ALL SELECT 'variants_extracted', count(*) FROM ({VARIANT_EXTRACT})
UNION ALL SELECT 'variants_cleaned', count(*) FROM ({CLEAN_VARIANTS})
UNION ALL SELECT 'augmented', count(*) FROM ({AUGMENTED_RECORDS})
"""

SAMPLES_FROM_CSV = "SELECT * REPLACE (nullif(ocr, '') AS ocr) FROM labelled_samples"

CLASS_SUPPORT = f"""
SELECT level_no, class_id, cat,
       count(*) FILTER (split_name = 'train') AS train_rows,
       count(*) FILTER (split_name = 'validation') AS validation_rows,
       count(*) FILTER (split_name = 'unseen_categories') AS unseen_rows,
       train_rows = 0 AND validation_rows + unseen_rows > 0 AS untrained
FROM ({SAVED_CLASSES}) LEFT JOIN (
    SELECT split_name, {_LEVEL_NUMBERS} AS level_no,
           unnest([level_1, level_2, level_3, level_4, level_5]) AS class_id
    FROM labelled_samples
) USING (level_no, class_id)
GROUP BY level_no, class_id, cat
"""
