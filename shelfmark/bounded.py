"""Size checks for the few tables that are collected or broadcast."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from shelfmark.workspace import materialize, materialize_observed

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 2**20


class MeasuredTable(NamedTuple):
    """A scratch table, with its rows and roughly the bytes that they take in memory."""

    table: DataFrame
    rows: int
    size: int

    @property
    def is_small(self) -> bool:
        return self.rows <= BROADCAST_ROWS and self.size <= BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        """The table, marked for broadcast if it is small. Joins with an empty one fall away."""
        if not self.rows:
            return self.table.limit(0)
        return broadcast(self.table) if self.is_small else self.table


def measure(table: DataFrame) -> MeasuredTable:
    """Compute a table of any size into scratch. Its size is taken while it is written."""
    stored, found = materialize_observed(
        table, rows=count("*"), size=_total_bytes(table)
    )
    return MeasuredTable(stored, found["rows"], found["size"])


def collect_bounded(table: DataFrame, max_rows: int, what: str) -> pa.Table:
    """Collect a table that is part of a model, refusing one that is larger than a model can be."""
    head = table.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        raise ValueError(f"{what} has more than {max_rows:,} rows")
    return head


def compute_once(table: DataFrame) -> DataFrame:
    """Compute a table that is expected to be small: into memory if it is, else into scratch."""
    return _collect_or_spill(table)[0]


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Compute a lookup table once. A small one is broadcast; a larger one is joined by shuffle."""
    computed, is_small = _collect_or_spill(table)
    return broadcast(computed) if is_small else computed


def fits_broadcast(stored: DataFrame) -> bool:
    """Whether a table that is cheap to read again is small enough to be broadcast."""
    (is_small,) = (
        stored.limit(BROADCAST_ROWS + 1).agg(_within_broadcast_limits(stored)).first()
    )
    return is_small


def broadcast_stored_if_small(stored: DataFrame) -> DataFrame:
    """A table that is cheap to read again, marked for broadcast if it is small."""
    return broadcast(stored) if fits_broadcast(stored) else stored


def coalesce_if_in_memory(table: DataFrame) -> DataFrame:
    """A table that ``compute_once`` found small as one partition, on which no step shuffles."""
    return table.coalesce(1) if table.isLocal() else table


def _collect_or_spill(table: DataFrame) -> tuple[DataFrame, bool]:
    """The rows leave the executors only if they pass the check; a cache spares a second run."""
    if table.isLocal():
        # Its rows are in this process already, so measuring them takes no job.
        sizes = [size for (size,) in table.select(_row_bytes(table)).collect()]
        is_small = len(sizes) <= BROADCAST_ROWS and sum(sizes) <= BROADCAST_BYTES
        return table if is_small else materialize(table), is_small
    all_if_few = when(_within_broadcast_limits(table), collect_list(struct("*")))
    cached_here = not table.is_cached
    table.persist()
    try:
        rows = table.limit(BROADCAST_ROWS + 1).agg(all_if_few).toArrow()[0][0]
        if not rows.is_valid:
            return materialize(table), False
        in_memory = pa.Table.from_arrays(rows.values.flatten(), table.columns)
        return table.sparkSession.createDataFrame(in_memory, table.schema), True
    finally:
        if cached_here:
            table.unpersist()


def _within_broadcast_limits(table: DataFrame) -> Column:
    return (count("*") <= BROADCAST_ROWS) & (_total_bytes(table) <= BROADCAST_BYTES)


def _total_bytes(table: DataFrame) -> Column:
    return coalesce(F.sum(_row_bytes(table)), lit(0))


def _row_bytes(table: DataFrame) -> Column:
    widths = [
        (
            lit(8)
            if isinstance(field.dataType, NumericType)
            else coalesce(octet_length(col(field.name).cast("string")), lit(0))
        )
        for field in table.schema
    ]
    return sum(widths, lit(0).cast("bigint"))
