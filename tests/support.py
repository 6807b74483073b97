"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.sources.schemas import TABLES
from shelfmark.sources.tables import table_path


def make_arrow_table(schema: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    """Build an Arrow table from a DDL schema or known table name, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def read_stored_rows(data_dir: str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def collect_sorted(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def assert_close(actual: Sequence[Any], expected: Sequence[Any]) -> None:
    """Assert that row counts are equal and rows match in order within floating-point tolerance."""
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    expected = run_sql(statement, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_close(collect_sorted(result), collect_sorted(expected))


@contextmanager
def settings(spark: SparkSession, values: dict[str, Any]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.6g}"))
    return (1, value.timestamp() if isinstance(value, datetime) else value)


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
