"""Read CSV extracts from external systems, which use their own headers and may lack row ids."""

import csv
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    url_decode,
)
from pyspark.sql.types import StructType

from shelfmark.operators.ranking import add_row_numbers
from shelfmark.sources.csv import csv_reader, read_csv
from shelfmark.sources.files import read_first_line
from shelfmark.workspace import materialize

ROW_ID = "row_id"
_FILE_ORDER = ["_file_name", "_file_path", "_block_start", "_tick_in_block"]


class MissingHeaderError(ValueError):
    """Raised when a file's header is missing a required column."""


@dataclass(frozen=True)
class ExtractFormat:
    """The CSV format of an external extract.

    ``headings`` maps source headers to column names; unmapped headers keep their own name. Set
    ``line_breaks`` to ``False`` if no field is multiline, so Spark can split a file across tasks.
    """

    headings: Mapping[str, str] = field(default_factory=dict)
    line_breaks: bool = True

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a CSV file or folder as ``schema``, resolving columns from each file's header.

        Extra columns are ignored, and a missing one raises ``MissingHeaderError``. ``row_id`` is
        optional: unless all files have it, records are numbered from 1, by file name in code
        point order and then by their position in the file.
        """
        fields = StructType.fromDDL(schema)
        default_df = read_csv(spark, path, schema, line_breaks=self.line_breaks)
        files = default_df.inputFiles()
        header_matches = files and read_first_line(
            spark, unquote(files[0])
        ) == ",".join(fields.names)
        if header_matches and not self.headings:
            return default_df

        layouts = [
            (self._names(header), group)
            for header, group in _group_files_by_header(spark, path)
        ]
        skip_numbering = ROW_ID not in fields.names or all(
            ROW_ID in names for names, _ in layouts
        )
        required = [
            column for column in fields if skip_numbering or column.name != ROW_ID
        ]
        dfs = [
            self._read_files(spark, StructType(required), *layout) for layout in layouts
        ]
        if not dfs:
            return default_df
        df = reduce(DataFrame.union, dfs)
        if not skip_numbering:
            df = add_row_numbers(materialize(df), ROW_ID, _FILE_ORDER)
        return df.select(fields.names)

    def _names(self, header: str) -> list[str]:
        headings = next(csv.reader([header.removeprefix("\ufeff")]))
        return [self.headings.get(heading, heading).lower() for heading in headings]

    def _read_files(
        self,
        spark: SparkSession,
        schema: StructType,
        names: list[str],
        files: list[str],
    ) -> DataFrame:
        missing = [name for name in schema.names if name not in names]
        if missing:
            raise MissingHeaderError(
                f"{min(files)} has no heading for {', '.join(missing)}"
            )
        raw_schema = ", ".join(f"_{index} string" for index in range(len(names)))
        reader = csv_reader(spark, self.line_breaks).option("enforceSchema", True)
        df = reader.csv(
            [unquote(file) for file in files], schema=raw_schema, header=True
        )
        sort_keys = [
            url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))),
            col("_metadata.file_path"),
            col("_metadata.file_block_start"),
            monotonically_increasing_id(),
        ]
        return df.select(
            *[
                df[names.index(column.name)].cast(column.dataType).alias(column.name)
                for column in schema
            ],
            *[sort_key.alias(name) for sort_key, name in zip(sort_keys, _FILE_ORDER)],
        )


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[str, list[str]]]:
    """Return each distinct header line with the files that start with it."""
    lines = spark.read.text(path).filter(col("_metadata.file_block_start") == 0)
    indexed_lines = lines.select(
        "_metadata.file_path", "value", monotonically_increasing_id()
    )
    headers = indexed_lines.toDF("file", "line", "place").groupBy("file")
    headers = headers.agg(min_by("line", "place").alias("header"))
    return headers.groupBy("header").agg(collect_list("file")).collect()
