"""DuckDB reference SQL for the taxonomy queries."""

from shelfmark.plans.extraction_sql import TRUSTED_LABELS

_CELLS = """
SELECT row_id, unnest([1, 2, 3, 4, 5]) AS level_no,
       [level1_code, level2_code, level3_code, level4_code, level5_code] AS codes,
       [level1_name, level2_name, level3_name, level4_name, level5_name] AS titles
FROM taxonomy
"""

BREADCRUMBS = f"""
SELECT *, row_number() OVER (ORDER BY code, level_no) AS sort_no
FROM (
    SELECT level_no, codes[level_no] AS code, arg_min(
        array_to_string([coalesce(title, '') FOR title IN titles[1:level_no]], ' > '), row_id
    ) AS breadcrumb
    FROM ({_CELLS}) WHERE code <> '' AND length(code) % 2 = 0 GROUP BY level_no, code
)
"""

TREE_NODES = (
    f"SELECT code, breadcrumb FROM ({BREADCRUMBS}) WHERE length(code) = 2 * level_no"
)

SHEET_PROBLEMS = f"""
WITH cells AS (
    SELECT row_id, level_no, nullif(codes[level_no], '') AS code,
           nullif(titles[level_no], '') AS title, nullif(codes[level_no - 1], '') AS parent,
           len([c FOR c IN codes[level_no + 1:] IF c <> '']) AS deeper_codes
    FROM ({_CELLS})
)
SELECT row_id, level_no, 'missing_code' AS problem, code FROM cells
WHERE code IS NULL AND deeper_codes > 0
UNION ALL SELECT row_id, level_no, 'wrong_length', code FROM cells
WHERE length(code) <> 2 * level_no
UNION ALL SELECT row_id, level_no, 'wrong_parent', code FROM cells
WHERE NOT starts_with(code, parent)
UNION ALL SELECT row_id, level_no, 'missing_name', code FROM cells
WHERE code IS NOT NULL AND title IS NULL
UNION ALL SELECT row_id, level_no, 'other_name', code FROM cells
WHERE code IS NOT NULL AND title IS NOT NULL
QUALIFY title <> first(title) OVER (PARTITION BY level_no, code ORDER BY row_id)
"""

CATEGORY_ROLLUP = f"""
SELECT code, (length(code) // 2)::INT AS level_no, breadcrumb,
       count(category_code) AS label_count, count(*) FILTER (category_code = code) AS own_count,
       count(DISTINCT verified_ocr_value_id) AS text_count,
       coalesce(sum(sum_receipts), 0)::BIGINT AS sum_receipts
FROM (
    SELECT *, left(category_code, unnest(generate_series(2, length(category_code), 2))) AS code
    FROM ({TRUSTED_LABELS}) WHERE length(category_code) IN (2, 4, 6, 8, 10)
) FULL JOIN ({TREE_NODES}) USING (code)
GROUP BY code, breadcrumb
"""
