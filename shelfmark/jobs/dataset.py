"""Build the train, validation and unseen-category splits from the two raw extracts."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit

from shelfmark.bounded import compute_once
from shelfmark.conventions import SEED, SPLITS
from shelfmark.jobs.encode import load_records
from shelfmark.jobs.export import VARIANT_EXTRACT_NAME, VERIFIED_EXTRACT_NAME
from shelfmark.operators.cleaning import RECORD_KEY
from shelfmark.operators.splits import assign_splits, sample_holdout
from shelfmark.operators.variants import (
    NoMisreadingsError,
    augment_with_misreadings,
    clean_variants,
    distinct_spellings,
    is_misreading,
)
from shelfmark.operators.vocabulary import (
    build_vocabulary,
    category_counts,
    encode_by_category,
)
from shelfmark.sources import schemas
from shelfmark.sources.datasets import (
    DatasetFolders,
    write_category_list,
    write_vocabulary,
)
from shelfmark.sources.files import exists
from shelfmark.sources.outside_extracts import ExtractFormat
from shelfmark.workspace import (
    materialize,
    materialize_observed,
    run_concurrently,
    scratch_scope,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DatasetReport:
    """Holdout sizes, plus row and OCR misreading counts per split."""

    held_out_categories: int
    held_out_records: int
    rows: dict[str, int]
    misreadings: dict[str, int]


@scratch_scope()
def build_dataset(
    spark: SparkSession,
    raw_dir: str,
    dataset: DatasetFolders,
    *,
    seed: int = SEED,
    split_by_text: bool = False,
    check_misreadings: bool = True,
    verified_format: ExtractFormat = ExtractFormat(),
    variant_format: ExtractFormat = ExtractFormat(),
) -> DatasetReport:
    """Clean, split, augment and encode the records, then write the splits and their vocabulary.

    The vocabulary includes the held-out categories. OCR misreadings are added after splitting, so
    they stay in the same split as their verified text. A split with no misreadings suggests
    mismatched extracts; with ``check_misreadings``, the job fails before writing any output.

    Each extract is either a ``<name>`` directory of CSV files or a single ``<name>.csv`` file.
    Misreadings without row ids are ordered by their position in the file.
    """

    def resolve_path(name: str) -> str:
        folder = f"{raw_dir}/{name}"
        return folder if exists(spark, folder) else f"{folder}.csv"

    def load_spellings() -> DataFrame:
        df = variant_format.read(
            spark, resolve_path(VARIANT_EXTRACT_NAME), schemas.VARIANT_EXTRACT
        )
        return materialize(distinct_spellings(clean_variants(df)))

    (records_df, _), spellings_df = run_concurrently(
        spark,
        partial(
            load_records, spark, resolve_path(VERIFIED_EXTRACT_NAME), verified_format
        ),
        load_spellings,
    )
    categories_df = compute_once(category_counts(records_df))
    unit = ["verified_ocr"] if split_by_text else RECORD_KEY
    (augmented_df, report), vocab_df = run_concurrently(
        spark,
        lambda: _split_and_augment(records_df, categories_df, spellings_df, unit, seed),
        lambda: compute_once(build_vocabulary(categories_df)),
    )

    unaugmented_splits = [
        name for name, count in report.misreadings.items() if not count
    ]
    if unaugmented_splits:
        message = f"no misreading was added to {', '.join(unaugmented_splits)}"
        if check_misreadings:
            raise NoMisreadingsError(message)
        log.warning(message)

    run_concurrently(
        spark,
        lambda: dataset.write_splits(
            encode_by_category(augmented_df, categories_df, vocab_df)
        ),
        lambda: write_vocabulary(vocab_df, dataset.vocabulary_path),
        lambda: write_category_list(categories_df, dataset.categories_path),
    )
    return report


def _split_and_augment(
    records_df: DataFrame,
    categories_df: DataFrame,
    spellings_df: DataFrame,
    unit: list[str],
    seed: int,
) -> tuple[DataFrame, DatasetReport]:
    holdout = sample_holdout(categories_df, seed=seed)
    (held_out_count,), split_df = run_concurrently(
        records_df.sparkSession,
        categories_df.filter(holdout.includes)
        .agg(coalesce(F.sum("record_count"), lit(0)))
        .first,
        partial(assign_splits, records_df, holdout, unit=unit, seed=seed),
    )
    log.info("held out %d categories with %d records", holdout.size, held_out_count)

    split_filters = [col("split_name") == name for name in SPLITS]
    augmented_df, counts = materialize_observed(
        augment_with_misreadings(split_df, spellings_df, within=["split_name"]),
        "split_name",
        rows=array(*[count_if(cond) for cond in split_filters]),
        misreadings=array(
            *[count_if(cond & is_misreading()) for cond in split_filters]
        ),
    )
    counts_by_split = {
        name: dict(zip(SPLITS, values)) for name, values in counts.items()
    }
    return augmented_df, DatasetReport(holdout.size, held_out_count, **counts_by_split)
