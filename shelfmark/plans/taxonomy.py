"""Plans that flatten, validate and aggregate over the category taxonomy."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.jobs.taxonomy import flatten_taxonomy
from shelfmark.operators import taxonomy
from shelfmark.plans import inputs
from shelfmark.sources.csv import write_csv
from shelfmark.sources.tables import read_table
from shelfmark.workspace import scratch_folder


def taxonomy_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the taxonomy sheet to CSV and flatten it into sorted codes with breadcrumbs."""
    folder = scratch_folder(spark, "taxonomy")
    write_csv(read_table(spark, data_dir, "taxonomy"), f"{folder}/sheet")
    return flatten_taxonomy(spark, f"{folder}/sheet", f"{folder}/breadcrumbs")


def taxonomy_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell-level validation errors for the taxonomy sheet."""
    return taxonomy.find_sheet_problems(read_table(spark, data_dir, "taxonomy"))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trusted labels and receipts by category, including empty nodes and unknown codes."""
    nodes_df = taxonomy.build_tree_nodes(read_table(spark, data_dir, "taxonomy"))
    return taxonomy.roll_up(inputs.load_verified_extract(spark, data_dir), nodes_df)
