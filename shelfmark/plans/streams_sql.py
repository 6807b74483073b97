"""DuckDB reference SQL for the final output of streaming jobs with no batch equivalent."""

from shelfmark.plans.evaluation_sql import ACCURACY_LIST, CASES

NEW_SEGMENTS = """
SELECT level_no, cat, count(*) AS row_count, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       min(category_code) AS least_code
FROM (
    SELECT *, substr(category_code, 2 * level_no - 1, 2) AS cat
    FROM (
        SELECT *, unnest(generate_series(1, length(category_code) // 2))::INT AS level_no
        FROM sub_ocrs WHERE length(category_code) IN (2, 4, 6, 8, 10)
    )
) ANTI JOIN saved_labels USING (level_no, cat)
GROUP BY ALL
"""

DAILY_ACCURACY = f"""
SELECT model_name, split_name, make_timestamp(epoch_us(scored_at))::DATE AS scored_day,
       count(*) AS row_count, {ACCURACY_LIST} AS accuracy
FROM ({CASES}) GROUP BY ALL
"""
