"""Extract labels and OCR variants from the source tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfmark.jobs import export
from shelfmark.jobs.label_store import TrustedLabelStore
from shelfmark.operators import chains, profiling, trusted, variants
from shelfmark.plans import inputs
from shelfmark.sources import schemas
from shelfmark.sources.csv import read_csv, read_csv_inferred, write_csv
from shelfmark.sources.manual_exports import OK
from shelfmark.sources.tables import read_table
from shelfmark.workspace import scratch_folder

# The incremental load covers rows at or after this timestamp, plus rows with a null timestamp.
LAST_LOAD_TIMESTAMP = "2024-10-01T00:00:00Z"


def trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled texts with receipt totals, excluding machine labels pending review."""
    return inputs.load_verified_extract(spark, data_dir)


def trusted_labels_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trusted labels without letting duplicate review rows inflate the totals."""
    return trusted.trusted_labels(
        *inputs.load_label_sources(spark, data_dir), distinct_reviews=True
    )


def trusted_labels_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trusted labels, emulating a collation that ignores case and trailing spaces."""
    return trusted.trusted_labels(
        *inputs.load_label_sources(spark, data_dir), ignore_case=True
    )


def refresh_trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store trusted labels as of the last load, merge the increment, and return the changes."""
    observations, reviews = inputs.load_label_sources(spark, data_dir)

    def is_before_cutoff(timestamp_col: str) -> Column:
        return col(timestamp_col).isNotNull() & (
            col(timestamp_col) < lit(LAST_LOAD_TIMESTAMP).cast("timestamp_ltz")
        )

    seen_before_cutoff = is_before_cutoff("seen_at")
    updated_before_cutoff = is_before_cutoff("updated_at")
    store = TrustedLabelStore(spark, scratch_folder(spark, "label-store"))
    store.apply(
        0,
        observations.filter(seen_before_cutoff),
        reviews.filter(updated_before_cutoff),
    )
    store.apply(
        1,
        observations.filter(~seen_before_cutoff),
        reviews.filter(~updated_before_cutoff),
    )
    return store.changes(1)


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each retailer group's unreviewed machine labels by the number of receipts affected."""
    return trusted.review_backlog(*inputs.load_label_sources(spark, data_dir))


def approx_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of texts and codes per retailer group."""
    return profiling.approx_label_profile(read_table(spark, data_dir, "sub_ocrs"))


def variant_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OCR variants that have a correction."""
    return variants.build_variant_extract(inputs.load_mappings(spark, data_dir))


def resolve_variant_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each correction chain to its final target and flag cyclic chains."""
    return chains.resolve_chains(inputs.load_mappings(spark, data_dir))


def export_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the two standard extracts as CSV, and profile every column of the written files."""
    export.register_source_tables(spark, data_dir)
    queries_dir = export.standard_queries(spark)
    paths = export.export_extracts(spark, queries_dir, scratch_folder(spark, "raw"))
    profiles = [
        profiling.profile_columns(read_csv(spark, path)).select(
            lit(name).alias("extract_name"), "*"
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.union, profiles)


def read_variants_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the OCR variants as CSV and read them back with schema inference.

    Types cannot be inferred for all-null columns, so only those are cast to their original types.
    """
    path = scratch_folder(spark, "variant-extract")
    extract = variant_extract(spark, data_dir)
    write_csv(extract, path)
    inferred = read_csv_inferred(spark, path)
    non_null_counts = inferred.agg(*map(F.count, inferred.columns)).first()
    all_null_columns = [
        column for column, count in zip(extract.dtypes, non_null_counts) if not count
    ]
    return inferred.withColumns(
        {name: col(name).cast(dtype) for name, dtype in all_null_columns}
    )


def ingest_manual_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest manual exports and return the union of the stored valid and quarantined records."""
    output_dir = scratch_folder(spark, "manual-export")
    lines = read_table(spark, data_dir, "export_lines")
    valid, quarantined = export.ingest_export_lines(
        lines, f"{output_dir}/records", f"{output_dir}/quarantine"
    )
    fields = StructType.fromDDL(schemas.VERIFIED_EXTRACT).names
    return valid.select(
        "line_id", "file_name", lit(OK).alias("status"), *fields
    ).unionByName(
        quarantined.select("line_id", "file_name", col("reason").alias("status")),
        allowMissingColumns=True,
    )
