"""Read and write a prepared dataset: three splits, a vocabulary and a category list."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfmark.bounded import coalesce_if_in_memory
from shelfmark.conventions import SPLITS, TRAIN
from shelfmark.sources import schemas
from shelfmark.sources.csv import read_csv, write_csv
from shelfmark.workspace import run_concurrently


def validate_split_name(name: str) -> str:
    """Return ``name`` if it is a known split, otherwise raise ``ValueError``."""
    if name not in SPLITS:
        raise ValueError(f"unknown set {name!r}; the sets are {', '.join(SPLITS)}")
    return name


@dataclass(frozen=True)
class DatasetFolders:
    """Directory layout of a dataset, with training and evaluation data stored separately."""

    train_dir: str
    validation_dir: str
    schema: str = schemas.TRAINING_ROWS

    @property
    def vocabulary_path(self) -> str:
        return f"{self.train_dir}/vocabulary"

    @property
    def categories_path(self) -> str:
        return f"{self.train_dir}/categories"

    def split_path(self, name: str) -> str:
        """Return the path to the CSV data for the given split."""
        folder = self.train_dir if name == TRAIN else self.validation_dir
        return f"{folder}/{validate_split_name(name)}"

    def write_splits(self, samples_df: DataFrame) -> None:
        """Write each split separately, including empty ones. Scans ``samples_df`` three times."""
        columns = StructType.fromDDL(self.schema).names

        def write_split(name: str) -> None:
            split_df = samples_df.filter(col("split_name") == name)
            write_csv(split_df.select(columns), self.split_path(name))

        run_concurrently(
            samples_df.sparkSession, *[partial(write_split, name) for name in SPLITS]
        )

    def read_split(self, spark: SparkSession, name: str) -> DataFrame:
        """Read only the given split and add a ``split_name`` column."""
        split_df = read_csv(spark, self.split_path(name), self.schema)
        return split_df.withColumn("split_name", lit(name))

    def read_splits(self, spark: SparkSession) -> DataFrame:
        """Read all three splits and union them into one DataFrame."""
        return reduce(
            DataFrame.unionByName, [self.read_split(spark, name) for name in SPLITS]
        )


def write_vocabulary(vocabulary: DataFrame, path: str) -> None:
    """Write a label vocabulary, sorted by ``label_id``."""
    labels_df = coalesce_if_in_memory(vocabulary).select("level_no", "cat", "label_id")
    write_csv(labels_df.orderBy("label_id"), path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a label vocabulary with columns ``level_no``, ``cat`` and ``label_id``."""
    return read_csv(spark, path, schemas.VOCABULARY)


def write_category_list(categories: DataFrame, path: str) -> None:
    """Write distinct category codes in sorted order, one per line, without a header.

    If any code starts with U+FEFF, all are quoted so readers don't treat it as a byte order mark.
    """
    is_bom_free = categories.filter(col("category").startswith("\ufeff")).isEmpty()
    codes_df = coalesce_if_in_memory(categories).select("category")
    write_csv(
        codes_df.orderBy("category"), path, header=False, quote_all=not is_bom_free
    )


def read_category_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a category list, preserving leading zeros."""
    return read_csv(spark, path, schemas.CATEGORY_LIST, header=False)
