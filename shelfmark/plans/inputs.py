"""Load the inputs and intermediate results shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.model.labels import LabelSet
from shelfmark.operators.cleaning import trusted_records
from shelfmark.operators.trusted import trusted_labels
from shelfmark.operators.variants import clean_variants, build_variant_extract
from shelfmark.sources.tables import read_table


def load_label_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the OCR observations and the review log."""
    return read_table(spark, data_dir, "sub_ocrs"), read_table(
        spark, data_dir, "classified_ocrs"
    )


def load_verified_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trusted labels from the source tables."""
    return trusted_labels(*load_label_sources(spark, data_dir))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned, trusted records from the source tables."""
    return trusted_records(*load_label_sources(spark, data_dir))


def load_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw OCR variant mappings."""
    return read_table(spark, data_dir, "fuzzy_mappings")


def load_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned, deduplicated OCR variants."""
    return clean_variants(build_variant_extract(load_mappings(spark, data_dir)))


def load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled samples for all three splits."""
    return read_table(spark, data_dir, "labelled_samples")


def saved_labels(spark: SparkSession, data_dir: str) -> LabelSet:
    """Load the label vocabulary of the saved checkpoint."""
    return LabelSet.from_table(read_table(spark, data_dir, "saved_labels"))
