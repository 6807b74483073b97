"""Data profiling statistics and row counts for each preparation stage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    when,
    xxhash64,
)

from shelfmark.operators.cleaning import DEDUP_KEY, is_complete, training_records
from shelfmark.operators.splits import HOLDOUT_FRACTION
from shelfmark.operators.trusted import LABEL_KEY, trusted_labels
from shelfmark.operators.variants import (
    augment_with_misreadings,
    clean_variants,
    distinct_spellings,
    build_variant_extract,
)
from shelfmark.workspace import materialize, run_concurrently

# Each HyperLogLog sketch has 2 ** SKETCH_BITS registers, for a standard error of about 0.6%.
SKETCH_BITS = 15


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows, non-null and distinct values, and characters per column of a string table."""
    value, frequency = col("value"), col("rows")
    value_counts = (
        df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", value)
        .agg(count("*").alias("rows"))
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)), lit(None), lit(0)
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNotNull(), frequency)).alias("filled_count"),
            count(value).alias("distinct_count"),
            F.sum(length(value) * frequency).alias("total_chars"),
        )
        .fillna(0)
    )


def approx_label_profile(observations: DataFrame) -> DataFrame:
    """Estimate distinct counts of text ids, texts and codes, per retailer group and overall.

    Only HyperLogLog sketches are shuffled. The total is the union of the per-group sketches.
    """
    source_cols = {
        "approx_ids": "verified_ocr_value_id",
        "approx_texts": "ocr_value_verified",
        "approx_codes": "category_code",
    }
    # Hash first because the sketch ignores empty strings. This also keeps the rows narrow.
    hashes = [
        when(col(column).isNotNull(), xxhash64(column)).alias(name)
        for name, column in source_cols.items()
    ]
    sketches = [hll_sketch_agg(name, SKETCH_BITS).alias(name) for name in source_cols]
    group_sketches = (
        observations.select("mapping_group_id", *hashes)
        .groupBy("mapping_group_id")
        .agg(count("*").alias("row_count"), *sketches)
    )
    total = group_sketches.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in source_cols],
    )
    return (
        group_sketches.select(lit(False).alias("is_total"), "*")
        .unionByName(total.withColumn("is_total", lit(True)), allowMissingColumns=True)
        .withColumns({name: hll_sketch_estimate(name) for name in source_cols})
    )


def stage_counts(
    observations: DataFrame, reviews: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Return the ``row_count`` after each preparation stage, keyed by ``stage_name``."""
    extracted_variants = build_variant_extract(mappings)
    extract, variants = run_concurrently(
        observations.sparkSession,
        lambda: materialize(trusted_labels(observations, reviews).select(LABEL_KEY)),
        lambda: materialize(clean_variants(extracted_variants)),
    )
    records = materialize(training_records(extract))
    labels_per_key = extract.groupBy(*DEDUP_KEY).agg(
        count("*").alias("labels"), count_if(is_complete()).alias("complete_labels")
    )

    row_count = count("*")
    category_count = count_distinct("category")
    holdout_count = bround(
        category_count * lit(HOLDOUT_FRACTION).cast("decimal(9, 8)")
    ).cast("bigint")
    stages = [
        observations.agg(row_count.alias("source")),
        labels_per_key.agg(
            F.sum("labels").alias("extracted"),
            F.sum("complete_labels").alias("complete"),
            count_if(col("complete_labels") > 0).alias("deduplicated"),
        ),
        records.agg(
            row_count.alias("cleaned"),
            category_count.alias("categories"),
            holdout_count.alias("held_out_categories"),
        ),
        extracted_variants.agg(row_count.alias("variants_extracted")),
        variants.agg(row_count.alias("variants_cleaned")),
        augment_with_misreadings(records, distinct_spellings(variants)).agg(
            row_count.alias("augmented")
        ),
    ]
    unpivoted = [stage.unpivot([], None, "stage_name", "row_count") for stage in stages]
    return reduce(DataFrame.union, unpivoted).fillna(0)
