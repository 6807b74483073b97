"""Filter and deduplicate the verified extract to produce training records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, length, struct, when, xxhash64

from shelfmark.conventions import SEGMENT_WIDTH
from shelfmark.functions.codes import MAX_CODE_LENGTH, is_valid_code
from shelfmark.functions.text import is_non_empty
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ranking import first_per_key
from shelfmark.operators.trusted import (
    MACHINE_SOURCE,
    TEXT_KEY,
    count_open_reviews,
    with_open_reviews,
)

DEDUP_KEY = [*TEXT_KEY, "category_code"]
RECORD_KEY = [*TEXT_KEY, "category"]

# The extract has no row order, so these columns decide which of several duplicates is kept.
_DEDUP_ORDER = ["ocr_value_verified", "category_info_source"]


def is_complete() -> Column:
    """Return whether an extract row has a text id, a text and a category code."""
    return (
        col("verified_ocr_value_id").isNotNull()
        & is_non_empty(col("ocr_value_verified"))
        & is_non_empty(col("category_code"))
    )


def clean_extract(extract_df: DataFrame) -> DataFrame:
    """Keep complete rows with 1-5 whole code segments, deduplicated by group, text id and code."""
    valid_df = extract_df.filter(is_complete() & is_valid_code(col("category_code")))
    return first_per_key(valid_df, DEDUP_KEY, _DEDUP_ORDER)


def training_records(extract_df: DataFrame) -> DataFrame:
    """Return cleaned rows with the downstream column names ``category`` and ``verified_ocr``."""
    return clean_extract(extract_df).select(
        *TEXT_KEY,
        col("category_code").alias("category"),
        col("ocr_value_verified").alias("verified_ocr"),
    )


def trusted_records(sightings_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Compute ``training_records`` for trusted labels without building the intermediate extract.

    Each record is pre-aggregated to its minimum text and its minimum non-machine text before the
    join with the review log. If the caller selects no text, column pruning avoids shuffling it.
    """
    text = col("ocr_value_verified")
    code = col("category_code")
    is_machine_labeled = col("category_info_source") == MACHINE_SOURCE
    candidates_df = (
        sightings_df.filter(
            is_complete() & is_valid_code(code) & is_machine_labeled.isNotNull()
        )
        # min() on strings uses a sort-based aggregate; the leading hash key speeds up the sort.
        .groupBy(xxhash64(*DEDUP_KEY), *TEXT_KEY, code.alias("category")).agg(
            bool_and(is_machine_labeled).alias("only_by_machine"),
            F.min(text).alias("any_text"),
            F.min(when(~is_machine_labeled, text)).alias("vouched_text"),
        )
    )
    is_under_review = col("open_reviews") > 0
    selected_text = when(is_under_review, col("vouched_text")).otherwise(
        col("any_text")
    )
    return (
        with_open_reviews(candidates_df, count_open_reviews(reviews_df))
        .filter(~(is_under_review & col("only_by_machine")))
        .select(*RECORD_KEY, selected_text.alias("verified_ocr"))
    )


def rejected_records(extract_df: DataFrame) -> DataFrame:
    """Return the rows that ``clean_extract`` removes, each with the first applicable ``reason``."""
    keyed_df = extract_df.withColumn("_record", struct(*DEDUP_KEY))
    sort_key = struct(*_DEDUP_ORDER)
    duplicate_keys_df = (
        keyed_df.filter(is_complete())
        .groupBy("_record")
        .agg(F.min(sort_key).alias("_kept"), count("*").alias("_rows"))
        .filter(col("_rows") > 1)
    )
    code_length = length("category_code")
    reason = (
        when(col("verified_ocr_value_id").isNull(), "missing_id")
        .when(~is_non_empty(col("ocr_value_verified")), "missing_text")
        .when(~is_non_empty(col("category_code")), "missing_code")
        .when(sort_key != col("_kept"), "duplicate")
        .when(code_length % SEGMENT_WIDTH != 0, "odd_code")
        .when(code_length > MAX_CODE_LENGTH, "long_code")
    )
    return (
        lookup_join(keyed_df, duplicate_keys_df, ["_record"])
        .select(*extract_df.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
