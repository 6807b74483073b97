"""Clean the verified extract and encode its category codes as class ids."""

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from shelfmark.bounded import compute_once
from shelfmark.conventions import LEVEL_COLUMNS
from shelfmark.functions.codes import MAX_CODE_LENGTH
from shelfmark.operators.cleaning import training_records
from shelfmark.operators.vocabulary import (
    build_vocabulary,
    category_counts,
    encode_by_category,
    encode_categories,
    mark_unencodable,
    with_class_ids,
)
from shelfmark.sources import schemas
from shelfmark.sources.csv import write_csv
from shelfmark.sources.datasets import (
    read_vocabulary,
    write_category_list,
    write_vocabulary,
)
from shelfmark.sources.outside_extracts import ExtractFormat
from shelfmark.sources.tables import write_table
from shelfmark.workspace import materialize_observed, run_concurrently, scratch_scope

log = logging.getLogger(__name__)


class UnknownSegmentError(ValueError):
    """Raised when a category code has a segment missing from the supplied vocabulary."""


@dataclass(frozen=True)
class EncodingOutputs:
    """Paths of the three CSV outputs."""

    vocabulary: str
    records: str
    categories: str


@dataclass(frozen=True)
class EncodingReport:
    """Row counts for an encoding run. ``too_deep`` counts loaded rows with more than five levels.

    Input counts are observed metrics, so rows recomputed after executor loss may be counted twice.
    """

    loaded: int
    too_deep: int
    too_deep_example: str | None
    cleaned: int
    saved: int


def load_records(
    spark: SparkSession,
    extract_path: str,
    extract_format: ExtractFormat = ExtractFormat(),
) -> tuple[DataFrame, EncodingReport]:
    """Read and clean a verified extract, collecting row counts in the same pass."""
    observation = Observation()
    too_deep_code = when(
        length("category_code") > MAX_CODE_LENGTH, col("category_code")
    )
    metric_exprs = [
        count("*").alias("loaded"),
        count(too_deep_code).alias("too_deep"),
        F.min(too_deep_code).alias("too_deep_example"),
    ]
    raw_df = extract_format.read(spark, extract_path, schemas.VERIFIED_EXTRACT)
    cleaned_df = training_records(raw_df.observe(observation, *metric_exprs))
    records_df, output_metrics = materialize_observed(cleaned_df, rows=count("*"))

    cleaned_count = output_metrics["rows"]
    # Spark prunes empty stages from the plan at runtime, along with their observations.
    input_metrics = (
        observation.get if cleaned_count else raw_df.agg(*metric_exprs).first().asDict()
    )
    report = EncodingReport(**input_metrics, cleaned=cleaned_count, saved=cleaned_count)
    log.info("loaded %d rows, %d left after cleaning", report.loaded, report.cleaned)
    if report.too_deep:
        message = (
            "%d rows are not encoded as their code has too many levels, such as %s"
        )
        log.warning(message, report.too_deep, report.too_deep_example)
    return records_df, report


@scratch_scope()
def encode_extract(
    spark: SparkSession,
    extract_path: str,
    outputs: EncodingOutputs,
    extract_format: ExtractFormat = ExtractFormat(),
) -> EncodingReport:
    """Encode an extract with a vocabulary built from its own codes."""
    records_df, report = load_records(spark, extract_path, extract_format)
    categories_df = compute_once(category_counts(records_df))

    def encode() -> None:
        vocab_df = compute_once(build_vocabulary(categories_df))
        run_concurrently(
            spark,
            lambda: write_csv(
                encode_by_category(records_df, categories_df, vocab_df), outputs.records
            ),
            lambda: write_vocabulary(vocab_df, outputs.vocabulary),
        )

    run_concurrently(
        spark, encode, partial(write_category_list, categories_df, outputs.categories)
    )
    log.info("saved %d encoded rows", report.saved)
    return report


@scratch_scope()
def encode_with_vocabulary(
    spark: SparkSession,
    extract_path: str,
    vocabulary_path: str,
    outputs: EncodingOutputs,
    quarantine_path: str,
    *,
    strict: bool = False,
    extract_format: ExtractFormat = ExtractFormat(),
) -> EncodingReport:
    """Encode an extract with an existing vocabulary so that class ids remain stable.

    Records with an out-of-vocabulary segment are quarantined with their ``missing_level``.
    With ``strict``, they fail the job before any output is written.
    """
    records_df, report = load_records(spark, extract_path, extract_format)
    # Materialize a copy, since the output may overwrite the vocabulary's source path.
    vocab_df = compute_once(with_class_ids(read_vocabulary(spark, vocabulary_path)))
    is_unencodable = col("missing_level").isNotNull()

    categories_df = compute_once(
        mark_unencodable(encode_categories(category_counts(records_df), vocab_df))
    )
    unencodable_df = categories_df.filter(is_unencodable)
    rejected_count, example = unencodable_df.agg(
        F.sum("record_count"), F.min("category")
    ).first()
    if rejected_count:
        message = f"{rejected_count} records have a segment that the vocabulary lacks, such as {example}"
        if strict:
            raise UnknownSegmentError(message)
        log.warning(message)
        report = replace(report, saved=report.cleaned - rejected_count)

    encoded_df = mark_unencodable(
        encode_by_category(records_df, categories_df, vocab_df)
    )
    run_concurrently(
        spark,
        partial(
            write_csv,
            encoded_df.filter(~is_unencodable).drop("missing_level"),
            outputs.records,
        ),
        partial(
            write_table,
            encoded_df.filter(is_unencodable).drop(*LEVEL_COLUMNS),
            quarantine_path,
        ),
        partial(write_vocabulary, vocab_df, outputs.vocabulary),
        partial(
            write_category_list,
            categories_df.filter(~is_unencodable),
            outputs.categories,
        ),
    )
    log.info("saved %d encoded rows", report.saved)
    return report
