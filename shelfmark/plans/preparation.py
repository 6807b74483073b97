"""Plans that turn the extracts into encoded, split and augmented training datasets."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    isnotnull,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
)

from shelfmark.conventions import LEVEL_COLUMNS
from shelfmark.jobs import dataset, encode, export
from shelfmark.jobs.train import all_training_rows
from shelfmark.operators import cleaning, profiling, splits, variants, vocabulary
from shelfmark.operators.ranking import add_row_numbers
from shelfmark.operators.trusted import LABEL_KEY
from shelfmark.plans import inputs
from shelfmark.sources import schemas
from shelfmark.sources.csv import read_csv, write_csv
from shelfmark.sources.datasets import (
    DatasetFolders,
    read_category_list,
    write_category_list,
    write_vocabulary,
)
from shelfmark.sources.tables import read_table, write_table
from shelfmark.workspace import materialize, run_concurrently, scratch_folder


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete trusted labels with valid codes, deduplicated by group, text id and code."""
    return cleaning.clean_extract(inputs.load_verified_extract(spark, data_dir))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the trusted labels dropped during cleaning, with their rejection reasons."""
    rejected_df = cleaning.rejected_records(
        materialize(inputs.load_verified_extract(spark, data_dir))
    )
    return write_table(rejected_df, scratch_folder(spark, "quarantine"))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each preparation stage."""
    sources = inputs.load_label_sources(spark, data_dir)
    return profiling.stage_counts(*sources, inputs.load_mappings(spark, data_dir))


def split_code_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each trusted label's category code into per-level segments."""
    return vocabulary.split_levels(
        inputs.load_verified_extract(spark, data_dir).select(LABEL_KEY)
    )


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a label id and a class id to each level's observed segments, plus UNKNOWN."""
    return vocabulary.build_vocabulary(_load_category_counts(spark, data_dir))


def level_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class count and label id range per level, used to size the model heads."""
    return vocabulary.level_layout(
        vocabulary.class_counts(_load_category_counts(spark, data_dir))
    )


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted category list, verify the round trip and return it with record counts."""
    path = scratch_folder(spark, "categories")
    numbered_df = add_row_numbers(
        _load_category_counts(spark, data_dir), "sort_no", ["category"]
    )
    write_category_list(numbered_df, path)
    stored_df = read_category_list(spark, path).withColumn("is_stored", lit(True))
    joined_df = stored_df.join(numbered_df, "category", "full")
    message = concat_ws(" ", lit("the category list does not read back at"), "category")
    category = when(col("is_stored") & isnotnull("sort_no"), col("category"))
    return joined_df.withColumn(
        "category", category.otherwise(raise_error(message))
    ).drop("is_stored")


def vocabulary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the current and saved vocabularies to check if a model's class ids are still valid."""
    saved_labels_df = read_table(spark, data_dir, "saved_labels")
    return vocabulary.diff_vocabulary(
        _load_category_counts(spark, data_dir), saved_labels_df
    )


def multi_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record's category as label ids and a multi-hot vector over the vocabulary."""
    records_df = materialize(
        inputs.records(spark, data_dir).select(cleaning.RECORD_KEY)
    )
    vocabulary_df = vocabulary.build_vocabulary(vocabulary.category_counts(records_df))
    return vocabulary.with_multi_hot(records_df, vocabulary_df)


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the verified extract, encode it with its own vocabulary and read back the output."""
    folder = scratch_folder(spark, "encoding")
    outputs = _encoding_outputs(folder)
    write_csv(inputs.load_verified_extract(spark, data_dir), f"{folder}/extract")
    encode.encode_extract(spark, f"{folder}/extract", outputs)
    return read_csv(spark, outputs.records, schemas.ENCODED_RECORDS)


def encode_with_saved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the extract with the saved vocabulary and return the encoded and quarantined rows."""
    folder = scratch_folder(spark, "encoding")
    outputs = _encoding_outputs(folder)
    extract_path, vocabulary_path, quarantine_path = (
        f"{folder}/{name}" for name in ("extract", "saved", "quarantine")
    )
    run_concurrently(
        spark,
        partial(write_csv, inputs.load_verified_extract(spark, data_dir), extract_path),
        partial(
            write_vocabulary,
            read_table(spark, data_dir, "saved_labels"),
            vocabulary_path,
        ),
    )
    encode.encode_with_vocabulary(
        spark, extract_path, vocabulary_path, outputs, quarantine_path
    )
    return read_csv(spark, outputs.records, schemas.ENCODED_RECORDS).unionByName(
        spark.read.parquet(quarantine_path), allowMissingColumns=True
    )


def clean_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one correction per OCR variant id, excluding texts that map to themselves."""
    return inputs.load_variants(spark, data_dir)


def augment_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment the encoded records with a labelled copy for each known OCR variant of their text."""
    sources = inputs.load_label_sources(spark, data_dir)
    augmented_df, _ = all_training_rows(*sources, inputs.load_mappings(spark, data_dir))
    return augmented_df


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training texts with conflicting categories and report the common prefix depth."""
    records_df, variants_df = run_concurrently(
        spark,
        partial(materialize, inputs.records(spark, data_dir)),
        partial(
            materialize,
            variants.distinct_spellings(inputs.load_variants(spark, data_dir)),
        ),
    )
    return variants.find_label_conflicts(
        variants.augment_with_misreadings(records_df, variants_df)
    )


def holdout_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observed category codes, flagging the 5% held out from training."""
    categories_df = materialize(_load_category_counts(spark, data_dir))
    holdout = splits.sample_holdout(categories_df)
    return categories_df.withColumns(
        {
            "held_out_total": lit(holdout.size).cast("bigint"),
            "held_out": holdout.includes,
        }
    )


def split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clean records to train, validation and unseen-category splits of exact sizes."""
    return _split_records(spark, data_dir, cleaning.RECORD_KEY)


def split_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split clean records by text so that no text appears in both train and validation."""
    return _split_records(spark, data_dir, ["verified_ocr"])


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the extracts and build the three dataset splits from them.

    Returns one row per stored text and category, with its splits listed in ``split_names``.
    """
    folder = scratch_folder(spark, "dataset")
    folders = DatasetFolders(f"{folder}/train", f"{folder}/validation")
    export.register_source_tables(spark, data_dir)
    export.export_extracts(spark, export.standard_queries(spark), f"{folder}/raw")
    dataset.build_dataset(spark, f"{folder}/raw", folders, check_misreadings=False)

    source_text = F.min(struct(variants.is_misreading(), "verified_ocr"))[
        "verified_ocr"
    ]
    return (
        folders.read_splits(spark)
        .groupBy("ocr", "category", *LEVEL_COLUMNS)
        .agg(
            source_text.alias("verified_ocr"),
            sort_array(collect_list("split_name")).alias("split_names"),
        )
        .select("ocr", "category", "verified_ocr", *LEVEL_COLUMNS, "split_names")
    )


def load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled samples as three CSV splits and read each one back by name."""
    folder = scratch_folder(spark, "sets")
    folders = DatasetFolders(folder, folder, schemas.NUMBERED_SAMPLES)
    samples_df = inputs.load_samples(spark, data_dir)
    folders.write_splits(samples_df)
    return folders.read_splits(spark).select(samples_df.columns)


def class_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per class and split, flagging classes seen only outside the training split."""
    saved_labels_df = read_table(spark, data_dir, "saved_labels")
    return vocabulary.class_support(
        inputs.load_samples(spark, data_dir), saved_labels_df
    )


def _load_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.category_counts(inputs.records(spark, data_dir))


def _encoding_outputs(folder: str) -> encode.EncodingOutputs:
    names = ("vocabulary", "records", "categories")
    return encode.EncodingOutputs(*(f"{folder}/{name}" for name in names))


def _split_records(
    spark: SparkSession, data_dir: str, unit: Sequence[str]
) -> DataFrame:
    records_df = materialize(inputs.records(spark, data_dir))
    holdout = splits.sample_holdout(vocabulary.category_counts(records_df))
    return splits.assign_splits(records_df, holdout, unit=unit)
