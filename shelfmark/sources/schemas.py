"""Declared schemas of the input tables and of the intermediate files passed between jobs."""

from shelfmark.conventions import LEVEL_COLUMNS, LEVELS

_LABEL_FIELDS = (
    "mapping_group_id bigint, verified_ocr_value_id bigint, ocr_value_verified string, "
    "category_code string, category_info_source string"
)
_MAPPING_FIELDS = (
    "row_id bigint, ocr_value_id bigint, ocr_value string, ocr_value_id_correct bigint"
)
_CLASS_ID_FIELDS = ", ".join(f"{name} int" for name in LEVEL_COLUMNS)
_SHEET_FIELDS = ", ".join(
    f"level{level}_code string, level{level}_name string" for level in LEVELS
)

VERIFIED_EXTRACT = f"{_LABEL_FIELDS}, ocr_value_id bigint, sum_receipts bigint"
VARIANT_EXTRACT = f"{_MAPPING_FIELDS}, ocr_value_correct string"
VOCABULARY = "level_no int, cat string, label_id bigint"
CATEGORY_LIST = "category string"
ENCODED_RECORDS = (
    "mapping_group_id bigint, verified_ocr_value_id bigint, category string, "
    f"verified_ocr string, {_CLASS_ID_FIELDS}"
)
TRAINING_ROWS = f"ocr string, category string, verified_ocr string, {_CLASS_ID_FIELDS}"
NUMBERED_SAMPLES = f"sample_id bigint, ocr string, {_CLASS_ID_FIELDS}"

TABLES = {
    # Observations (sightings) of a verified receipt text, with the label it had at the time.
    "sub_ocrs": f"{_LABEL_FIELDS}, receipt_count bigint, seen_at timestamp",
    # The review log. A row without a user is an open review.
    "classified_ocrs": (
        "ocr_value_id bigint, mapping_group_id bigint, last_user_updated string, "
        "updated_at timestamp"
    ),
    # Known OCR errors and their corrections.
    "fuzzy_mappings": f"{_MAPPING_FIELDS}, correct_desc string",
    # The category taxonomy, one row per path through the hierarchy.
    "taxonomy": f"row_id bigint, {_SHEET_FIELDS}",
    # Raw records of manually downloaded CSV extracts.
    "export_lines": "line_id bigint, file_name string, line_no bigint, record_text string",
    # A model checkpoint: its classes, its token vocabulary with embeddings, and its heads.
    "saved_labels": VOCABULARY,
    "word_pieces": "piece_id bigint, piece string, piece_vector array<float>",
    "head_weights": "label_id bigint, bias double, weights array<double>",
    # A pretrained encoder: an ONNX file and its WordPiece vocabulary, ordered by token id.
    "pretrained_encoder": "encoder_id bigint, model_file binary, vocabulary array<string>",
    # Embeddings of a saved n-gram model, used instead of word pieces.
    "ngram_vectors": "bucket bigint, vector array<float>",
    # Labelled texts in the trainer's input format.
    "labelled_samples": f"sample_id bigint, split_name string, ocr string, {_CLASS_ID_FIELDS}",
    # Cached embeddings from an external encoder.
    "encoder_features": (
        "feature_id bigint, split_name string, targets array<int>, pooled array<float>, "
        "token_states array<array<float>>"
    ),
    # Logits from external models.
    "eval_scores": (
        "case_id bigint, model_name string, split_name string, mapping_group_id bigint, "
        "targets array<int>, logits array<array<float>>, scored_at timestamp"
    ),
    # Per-batch metrics logged by training runs.
    "training_logs": (
        "log_id bigint, run_id bigint, epoch_no int, split_name string, batch_no int, "
        "batch_rows int, loss double, right_rows array<int>, logged_at timestamp"
    ),
}
