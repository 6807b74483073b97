-- Known misreadings that have a correction. row_id decides between rows that share an id.
SELECT row_id, ocr_value_id, ocr_value, ocr_value_id_correct, correct_desc AS ocr_value_correct
FROM fuzzy_mappings
WHERE ocr_value_id_correct IS NOT NULL
