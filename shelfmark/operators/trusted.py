"""Filter labels by source and review status.

A machine label is untrusted while the review log has an open review for its text and retailer
group. Labels from all other sources are always trusted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    sort_array,
    when,
)

from shelfmark.functions.text import normalize_text
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ranking import add_row_numbers

# The category_info_source value for machine-assigned labels.
MACHINE_SOURCE = "OCRClassification"
# The category_info_source value for human-assigned labels.
HUMAN_SOURCE = "Manual"

TEXT_KEY = ["mapping_group_id", "verified_ocr_value_id"]
LABEL_TEXTS = ["ocr_value_verified", "category_code", "category_info_source"]
LABEL_KEY = [*TEXT_KEY, *LABEL_TEXTS]


def count_open_reviews(reviews: DataFrame) -> DataFrame:
    """Count ``open_reviews`` per group and text id. Null keys never match and are dropped."""
    return (
        reviews.filter(col("last_user_updated").isNull())
        .filter(col("mapping_group_id").isNotNull() & col("ocr_value_id").isNotNull())
        .groupBy("mapping_group_id", col("ocr_value_id").alias("verified_ocr_value_id"))
        .agg(count("*").alias("open_reviews"))
    )


def aggregate_receipts(observations: DataFrame) -> DataFrame:
    """Sum ``receipts`` per label with a non-null code and source. Supports streaming input."""
    return (
        observations.filter(col("category_code").isNotNull())
        .filter(col("category_info_source").isNotNull())
        .groupBy(*LABEL_KEY)
        .agg(F.sum("receipt_count").alias("receipts"))
    )


def with_open_reviews(labels: DataFrame, review_counts: DataFrame) -> DataFrame:
    """Add ``open_reviews`` to each label, defaulting to 0."""
    return lookup_join(labels, review_counts, TEXT_KEY).fillna(0, subset="open_reviews")


def is_pending_review(machine_source: str = MACHINE_SOURCE) -> Column:
    """Return whether a label is machine-assigned and still has ``open_reviews``."""
    return (col("category_info_source") == machine_source) & (col("open_reviews") > 0)


def extract_columns(*, distinct_reviews: bool = False) -> dict[str, Column]:
    """Derive ``ocr_value_id`` and ``sum_receipts`` given ``receipts`` and ``open_reviews``.

    The standard extract counts receipts once per open review, matching the fan-out of a direct
    join with the review log. With ``distinct_reviews``, receipts are counted only once.
    """
    open_reviews = col("open_reviews")
    multiplier = lit(1) if distinct_reviews else greatest(open_reviews, lit(1))
    return {
        "ocr_value_id": when(open_reviews > 0, col("verified_ocr_value_id")),
        "sum_receipts": col("receipts") * multiplier,
    }


def trusted_labels(
    observations: DataFrame,
    reviews: DataFrame,
    *,
    distinct_reviews: bool = False,
    ignore_case: bool = False,
) -> DataFrame:
    """Build the verified extract: one row per trusted label, with its receipt total.

    Both inputs are aggregated to one row per key before the join, so a text that is frequent in
    both needs only a multiplication rather than a many-to-many fan-out.

    With ``distinct_reviews``, receipts are counted once and ``open_reviews`` is also returned.
    With ``ignore_case``, text, code and source are compared and returned in normalized form.
    """
    machine_source = MACHINE_SOURCE
    if ignore_case:
        observations = observations.withColumns(
            {name: normalize_text(col(name)) for name in LABEL_TEXTS}
        )
        machine_source = machine_source.lower()
    derived_cols = extract_columns(distinct_reviews=distinct_reviews)
    return (
        with_open_reviews(aggregate_receipts(observations), count_open_reviews(reviews))
        .filter(~is_pending_review(machine_source))
        .withColumns(derived_cols)
        .select(
            *LABEL_KEY, *derived_cols, *(["open_reviews"] if distinct_reviews else [])
        )
    )


def unreviewed_machine_labels(observations: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the machine labels excluded from the extract, with ``receipts`` counted once."""
    totals = aggregate_receipts(
        observations.filter(col("category_info_source") == MACHINE_SOURCE)
    )
    return lookup_join(totals, count_open_reviews(reviews), TEXT_KEY, "left_semi")


def review_backlog(observations: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rank each retailer group's unreviewed texts by descending receipt count."""
    without_text = observations.withColumn("ocr_value_verified", lit(""))
    pending_texts = (
        unreviewed_machine_labels(without_text, reviews)
        .groupBy(*TEXT_KEY)
        .agg(
            sort_array(collect_list("category_code")).alias("category_codes"),
            coalesce(F.sum("receipts"), lit(0)).alias("sum_receipts"),
        )
    )
    return add_row_numbers(
        pending_texts,
        "queue_no",
        [desc("sum_receipts"), "verified_ocr_value_id"],
        within=["mapping_group_id"],
        running_totals={"running_receipts": "sum_receipts"},
    )
