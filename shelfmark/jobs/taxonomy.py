"""Flatten the category sheet."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from shelfmark.operators.ranking import add_row_numbers
from shelfmark.operators.taxonomy import build_breadcrumbs
from shelfmark.sources.csv import read_csv, write_csv


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the sheet from CSV, keeping every code as a string.

    Headers such as ``Level1Code`` are normalised to ``level1_code``. Row order is defined by
    ``row_id``. If that column is missing, it is derived from the file name and position in the file.
    """
    sheet = read_csv(spark, path)
    if "row_id" in sheet.columns:
        sheet = sheet.withColumn("row_id", col("row_id").cast("bigint"))
    else:
        position = struct(col("_metadata.file_path"), monotonically_increasing_id())
        sheet = add_row_numbers(
            sheet.withColumn("_line", position), "row_id", ["_line"]
        ).drop("_line")
    header_pattern = re.compile(r"(level\d)_?(code|name)")
    return sheet.toDF(
        *[header_pattern.sub(r"\1_\2", name.lower()) for name in sheet.columns]
    )


def flatten_taxonomy(
    spark: SparkSession, sheet_path: str, output_path: str
) -> DataFrame:
    """Write ``code`` and ``breadcrumb`` as CSV, parents before their children.

    Returns those rows with their ``level_no`` and sort position, ``sort_no``.
    """
    paths = add_row_numbers(
        build_breadcrumbs(read_sheet(spark, sheet_path)),
        "sort_no",
        ["code", "level_no"],
    )
    write_csv(paths.orderBy("sort_no").select("code", "breadcrumb"), output_path)
    return paths
