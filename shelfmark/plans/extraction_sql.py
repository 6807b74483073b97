"""DuckDB reference SQL for the extraction queries."""

_LABEL_KEY = (
    "mapping_group_id, verified_ocr_value_id, ocr_value_verified, category_code, "
    "category_info_source"
)


def _counted(observations: str = "sub_ocrs", reviews: str = "classified_ocrs") -> str:
    """Build SQL that adds the number of open review rows to each OCR observation."""
    return f"""
    SELECT s.*, (
        SELECT count(*) FROM {reviews} r
        WHERE r.last_user_updated IS NULL
          AND r.mapping_group_id = s.mapping_group_id AND r.ocr_value_id = s.verified_ocr_value_id
    ) AS open_reviews
    FROM {observations} s
    """


def _trusted_labels_sql(
    observations_sql: str = _counted(),
    machine_source: str = "OCRClassification",
    totals: str = "sum(receipt_count * greatest(open_reviews, 1))::BIGINT AS sum_receipts",
) -> str:
    return f"""
    SELECT {_LABEL_KEY}, CASE WHEN open_reviews > 0 THEN verified_ocr_value_id END AS ocr_value_id,
           {totals}
    FROM ({observations_sql})
    WHERE category_code IS NOT NULL AND category_info_source IS NOT NULL
      AND NOT (category_info_source = '{machine_source}' AND open_reviews > 0)
    GROUP BY ALL
    """


TRUSTED_LABELS = _trusted_labels_sql()

TRUSTED_LABELS_DISTINCT_REVIEWS = _trusted_labels_sql(
    totals="sum(receipt_count)::BIGINT AS sum_receipts, open_reviews"
)

_NORMALIZED_SIGHTINGS = """(
    SELECT * REPLACE (
        lower(rtrim(ocr_value_verified, ' ')) AS ocr_value_verified,
        lower(rtrim(category_code, ' ')) AS category_code,
        lower(rtrim(category_info_source, ' ')) AS category_info_source
    ) FROM sub_ocrs
)"""

TRUSTED_LABELS_IGNORING_CASE = _trusted_labels_sql(
    _counted(_NORMALIZED_SIGHTINGS), "ocrclassification"
)

_LABELS_AT_LAST_LOAD = _trusted_labels_sql(
    _counted(
        "(FROM sub_ocrs WHERE seen_at < TIMESTAMPTZ '2024-10-01 00:00:00+00')",
        "(FROM classified_ocrs WHERE updated_at < TIMESTAMPTZ '2024-10-01 00:00:00+00')",
    )
)

LABEL_CHANGES = f"""
WITH versions AS (
    SELECT *, 'old' AS version FROM ({_LABELS_AT_LAST_LOAD})
    UNION ALL SELECT *, 'new' FROM ({TRUSTED_LABELS})
)
SELECT {_LABEL_KEY},
       max(ocr_value_id) FILTER (version = 'new') AS ocr_value_id,
       max(sum_receipts) FILTER (version = 'new') AS sum_receipts,
       max(sum_receipts) FILTER (version = 'old') AS old_sum_receipts,
       CASE WHEN list(version) = ['new'] THEN 'inserted'
            WHEN list(version) = ['old'] THEN 'deleted'
            WHEN count(DISTINCT [ocr_value_id, sum_receipts]) = 2 THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM versions GROUP BY {_LABEL_KEY}
"""

UNREVIEWED_SIGHTINGS = f"""
FROM ({_counted()})
WHERE category_info_source = 'OCRClassification' AND category_code IS NOT NULL AND open_reviews > 0
"""

REVIEW_BACKLOG = f"""
SELECT *, row_number() OVER queue AS queue_no,
       (sum(sum_receipts) OVER queue)::BIGINT AS running_receipts
FROM (
    SELECT mapping_group_id, verified_ocr_value_id,
           list_sort(list(DISTINCT category_code)) AS category_codes,
           sum(coalesce(receipt_count, 0))::BIGINT AS sum_receipts
    FROM ({UNREVIEWED_SIGHTINGS}) GROUP BY ALL
)
WINDOW queue AS (PARTITION BY mapping_group_id ORDER BY sum_receipts DESC, verified_ocr_value_id)
"""

VARIANT_EXTRACT = """
SELECT row_id, ocr_value_id, ocr_value, ocr_value_id_correct, correct_desc AS ocr_value_correct
FROM fuzzy_mappings WHERE ocr_value_id_correct IS NOT NULL
"""

VARIANT_EXTRACT_FROM_CSV = f"""
SELECT * REPLACE (
    nullif(ocr_value, '') AS ocr_value, nullif(ocr_value_correct, '') AS ocr_value_correct
) FROM ({VARIANT_EXTRACT})
"""


def _column_profile_sql(extract_name: str, columns: str) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{extract_name}' AS extract_name, '{column}' AS column_name, count(*) AS row_count,
               count(field) AS filled_count, count(DISTINCT field) AS distinct_count,
               coalesce(sum(length(field)), 0)::BIGINT AS total_chars
        FROM (SELECT nullif({column}::VARCHAR, '') AS field FROM {extract_name}_extract)
        """ for column in columns.split(", "))


_VARIANT_COLUMNS = (
    "row_id, ocr_value_id, ocr_value, ocr_value_id_correct, ocr_value_correct"
)

EXTRACT_PROFILES = f"""
WITH verified_ocrs_extract AS ({TRUSTED_LABELS}), fuzzy_mappings_extract AS ({VARIANT_EXTRACT})
{_column_profile_sql("verified_ocrs", f"{_LABEL_KEY}, ocr_value_id, sum_receipts")}
UNION ALL {_column_profile_sql("fuzzy_mappings", _VARIANT_COLUMNS)}
"""

RESOLVED_CHAINS = """
WITH RECURSIVE links AS (
    SELECT ocr_value_id AS id, ocr_value_id_correct AS target, correct_desc AS text
    FROM fuzzy_mappings WHERE ocr_value_id IS NOT NULL AND ocr_value_id_correct IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ocr_value_id ORDER BY row_id) = 1
), ended AS (
    SELECT id, target AS final_id, text AS final_text, (id <> target)::INT AS hops
    FROM links WHERE target NOT IN (SELECT id FROM links WHERE id <> target)
    UNION ALL
    SELECT links.id, final_id, final_text, hops + 1
    FROM ended JOIN links ON links.target = ended.id WHERE hops > 0
)
SELECT id AS ocr_value_id, final_id, final_text, hops, hops IS NULL AS cyclic
FROM links LEFT JOIN ended USING (id)
"""

_CSV_FIELD = r'("(?:[^"]|"")*"|[^,"\r\n]*)'

PARSED_EXPORT_LINES = f"""
WITH cut AS (
    SELECT line_id, file_name,
           regexp_full_match(record_text, '{_CSV_FIELD}(,{_CSV_FIELD}){{6}}') AS well_formed,
           [
               nullif(nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), ''), 'NULL')
               FOR x IN regexp_extract_all(',' || record_text, ',{_CSV_FIELD}', 1)
           ] AS fields
    FROM export_lines WHERE line_no > 1
), judged AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'bad_shape'
                   WHEN len([
                       x FOR x IN list_select(fields, [1, 2, 6, 7])
                       IF x IS NOT NULL AND NOT (
                           regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL
                       )
                   ]) > 0 THEN 'bad_number'
                   ELSE 'ok' END AS status
    FROM cut
)
SELECT line_id, file_name, status,
       f[1]::BIGINT AS mapping_group_id, f[2]::BIGINT AS verified_ocr_value_id,
       f[3] AS ocr_value_verified, f[4] AS category_code, f[5] AS category_info_source,
       f[6]::BIGINT AS ocr_value_id, f[7]::BIGINT AS sum_receipts
FROM (SELECT *, CASE WHEN status = 'ok' THEN fields END AS f FROM judged)
"""
