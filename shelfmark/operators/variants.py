"""Clean OCR variants (known misreadings of verified texts) and augment training data with them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    element_at,
    forall,
    lit,
    size,
    sort_array,
)

from shelfmark.functions.codes import common_prefix_depth
from shelfmark.functions.text import is_non_empty
from shelfmark.operators.joins import salted_join
from shelfmark.operators.ranking import first_per_key


class NoMisreadingsError(ValueError):
    """Raised when the training data has no OCR variants, suggesting the two extracts mismatch."""


def build_variant_extract(mappings: DataFrame) -> DataFrame:
    """Select the mappings with a non-null correction id, leaving their values unchanged."""
    return mappings.filter(col("ocr_value_id_correct").isNotNull()).select(
        "row_id",
        "ocr_value_id",
        "ocr_value",
        "ocr_value_id_correct",
        col("correct_desc").alias("ocr_value_correct"),
    )


def filter_complete_variants(extract: DataFrame) -> DataFrame:
    """Keep rows with both ids and texts; rename the texts to ``fuzzy_ocr`` and ``verified_ocr``."""
    ocr_text = col("ocr_value")
    corrected_text = col("ocr_value_correct")
    return (
        extract.filter(
            col("ocr_value_id").isNotNull() & col("ocr_value_id_correct").isNotNull()
        )
        .filter(is_non_empty(ocr_text) & is_non_empty(corrected_text))
        .select(
            "row_id",
            "ocr_value_id",
            ocr_text.alias("fuzzy_ocr"),
            corrected_text.alias("verified_ocr"),
        )
    )


def is_self_mapping() -> Column:
    """Return whether a complete mapping's OCR text equals its corrected text."""
    return col("fuzzy_ocr") == col("verified_ocr")


def clean_variants(extract: DataFrame) -> DataFrame:
    """Deduplicate to the first complete row per ``ocr_value_id``, then drop self-mappings."""
    return _select_valid_mappings(extract).drop("row_id")


def flag_kept_variants(extract: DataFrame) -> DataFrame:
    """Add a ``kept`` flag marking the rows that ``clean_variants`` retains."""
    valid_ids = _select_valid_mappings(extract).select(
        "row_id", lit(True).alias("kept")
    )
    return extract.join(valid_ids, "row_id", "left").fillna({"kept": False})


def _select_valid_mappings(extract: DataFrame) -> DataFrame:
    deduplicated = first_per_key(
        filter_complete_variants(extract), ["ocr_value_id"], ["row_id"]
    )
    return deduplicated.filter(~is_self_mapping())


def distinct_spellings(variants: DataFrame) -> DataFrame:
    """Return the distinct text pairs in the cleaned variants, ignoring ids."""
    return variants.select("fuzzy_ocr", "verified_ocr").distinct()


def is_misreading() -> Column:
    """Return whether a training row comes from an OCR variant rather than the verified text."""
    return col("ocr") != col("verified_ocr")


def augment_with_misreadings(
    records: DataFrame, variant_pairs: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Build training rows from records and their variants, unique by ``ocr`` and ``category``.

    Deduplication prefers a verified text to an identical variant; ties between variants go to the
    lowest ``verified_ocr``. Each group defined by ``within``, such as a dataset split, is handled
    separately. ``records`` and ``variant_pairs`` (from ``distinct_spellings``) are each read twice.
    """
    labels = records.select(*within, "category", "verified_ocr")
    variants = variant_pairs.select("verified_ocr", col("fuzzy_ocr").alias("ocr"))
    labelled_variants = salted_join(labels.distinct(), variants, ["verified_ocr"])
    candidates = labels.withColumn("ocr", col("verified_ocr")).unionByName(
        labelled_variants
    )
    dedup_key = [*within, "ocr", "category"]
    deduplicated = first_per_key(
        candidates, dedup_key, [is_misreading(), "verified_ocr"]
    )
    return deduplicated.select(*dedup_key, "verified_ocr")


def require_misreadings(training_rows: DataFrame) -> None:
    """Raise ``NoMisreadingsError`` if no row is an OCR variant. Stops at the first match."""
    if training_rows.filter(is_misreading()).isEmpty():
        raise NoMisreadingsError("no misreading was added to the training rows")


def find_label_conflicts(training_rows: DataFrame) -> DataFrame:
    """Find training texts with multiple categories, and those categories' common prefix depth.

    ``nested`` is true when the categories lie on one taxonomy path and differ only in depth.
    """
    categories = col("categories")
    # The common prefix of the first and last sorted codes is shared by every code between them.
    first_code = categories[0]
    last_code = element_at(categories, -1)
    return (
        training_rows.groupBy("ocr")
        .agg(
            sort_array(collect_list("category")).alias("categories"),
            count_if(~is_misreading()).alias("original_count"),
        )
        .filter(size(categories) > 1)
        .withColumn("shared_depth", common_prefix_depth(first_code, last_code))
        .withColumn(
            "nested",
            forall(categories, lambda category: last_code.startswith(category)),
        )
    )
