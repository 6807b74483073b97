"""Upserts and deletes on plain Parquet, for incrementally maintained tables."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from textwrap import wrap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfmark.bounded import fits_broadcast, broadcast_stored_if_small
from shelfmark.operators.joins import semi_join, anti_join
from shelfmark.operators.ranking import first_per_key
from shelfmark.sources.files import (
    folder_size,
    list_names,
    read_text,
    write_file,
    write_json,
)

_VERSION_DIGITS = 10


class _TablePart(NamedTuple):
    """A Parquet folder inside the table, with at most one row per key."""

    folder: str
    size: int
    buckets: int = 1


class _Snapshot(NamedTuple):
    """A table version: the part its commit wrote, and the parts to read (base, then deltas)."""

    version: int = -1
    committed: _TablePart | None = None
    parts: Sequence[_TablePart] = ()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base and a few delta folders.

    A commit writes its delta, then a manifest of the new version's parts, and finally an empty
    marker, so each version becomes visible atomically. Markers are nested in folders by the digits
    of their version, so no directory listing exceeds 100 entries.

    Deltas are compacted together to keep their count below ``compact_after``, and into a new base
    once they outgrow the old one. The base is hash-partitioned on ``bucket_by`` (default: the key)
    into buckets of about ``bucket_bytes``. Reads sort only the deltas and anti-join the base
    against them, which needs no shuffle as long as the delta keys can be broadcast.

    Deltas that are too large to broadcast, and at least half the size of the base, are sorted
    together with it instead, so that each row is shuffled once. Rows are then repartitioned by
    ``merge_by`` (default: the key). It may be a subset of the key that only a few rows share;
    those rows stay colocated and compress better.

    Superseded folders are only read for earlier versions; cleanup is left to the owner's retention
    policy. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    bucket_by: Sequence[str] = ()
    compact_after: int = 16
    bucket_bytes: int = 128 * 2**20
    merge_by: Sequence[str] = ()

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 for a new table."""
        return self._state().version

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of version ``as_of``.

        ``matching`` filters the result and must hold distinct values of a subset of the key
        columns. If it includes all of ``bucket_by``, the other buckets are pruned.
        """
        return self._merged(self._state(as_of).parts, matching).select(
            self._fields.names
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by one commit, with deletes flagged by ``is_deleted``."""
        snapshot = self._state(version)
        df = self._scan(
            [snapshot.committed]
            if snapshot.committed and snapshot.version == version
            else []
        )
        return df.select(*self._fields.names, col("_deleted").alias("is_deleted"))

    def commit(
        self,
        changes: DataFrame,
        *,
        deleted: Column | None = None,
        version: int | None = None,
    ) -> bool:
        """Upsert ``changes`` (one row per key) and delete the keys where ``deleted`` is true.

        Passing ``version`` makes retries idempotent: if the table has already reached that
        version, the commit is skipped and ``False`` is returned.
        """
        previous = self._state()
        version = previous.version + 1 if version is None else version
        if version <= previous.version:
            return False
        commit_id = f"{version:0{_VERSION_DIGITS}d}-{uuid.uuid4().hex}"
        delta_df = changes.select(
            *[col(field.name).cast(field.dataType) for field in self._fields],
            lit(version).cast("bigint").alias("_version"),
            (lit(False) if deleted is None else deleted.eqNullSafe(True)).alias(
                "_deleted"
            ),
        )
        committed = self._write(delta_df, f"data/{commit_id}/changes")
        parts = self._compacted(
            [*previous.parts, committed], f"data/{commit_id}/compacted"
        )
        write_json(
            self.spark,
            f"{self.path}/data/{commit_id}/state.json",
            [version, committed, parts],
        )
        marker_dir = "/".join(wrap(commit_id[: _VERSION_DIGITS - 2], 2))
        write_file(
            self.spark,
            f"{self.path}/log/{marker_dir}/{commit_id[_VERSION_DIGITS - 2 :]}",
        )
        return True

    @property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _compacted(self, parts: list[_TablePart], folder: str) -> list[_TablePart]:
        """Compact the parts if needed, rewriting small parts more often than large ones."""
        base, *deltas = parts
        sizes = [part.size for part in deltas]
        buckets = 1 + (base.size + sum(sizes)) // self.bucket_bytes
        too_many_deltas = len(deltas) >= max(self.compact_after, 2)
        if buckets > 2 * base.buckets or (too_many_deltas and sum(sizes) >= base.size):
            return [self._write_base(self._merged(parts), folder, buckets)]
        if not too_many_deltas:
            return parts
        merge_start = 0
        while merge_start < len(sizes) - 2 and sizes[merge_start] > sum(
            sizes[merge_start + 1 :]
        ):
            merge_start += 1
        return [
            base,
            *deltas[:merge_start],
            self._write(self._latest(deltas[merge_start:]), folder),
        ]

    def _merged(
        self, parts: Sequence[_TablePart], matching: DataFrame | None = None
    ) -> DataFrame:
        if not parts:
            return self._scan(parts)
        base, *deltas = parts
        matching = None if matching is None else broadcast_stored_if_small(matching)
        df = self._scan_base(base, matching).filter(~col("_deleted"))
        if deltas:
            delta_df = _filter_by_keys(self._scan(deltas), matching)
            delta_keys = delta_df.select(*self.key)
            can_broadcast = fits_broadcast(delta_keys)
            if can_broadcast or 2 * sum(part.size for part in deltas) < base.size:
                df = anti_join(
                    df, broadcast(delta_keys) if can_broadcast else delta_keys
                )
                df = df.unionByName(self._latest(deltas, matching))
            else:
                df = self._latest_in_one_shuffle(df.unionByName(delta_df))
        return df.filter(~col("_deleted"))

    def _latest_in_one_shuffle(self, rows: DataFrame) -> DataFrame:
        """Return the latest row per key using a single shuffle.

        A key has at most one row per part, so there is no skew to reduce by pre-aggregating.
        """
        # The rows compress well, so coalescing partitions by size would make them costly to sort.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = rows.repartition(num_partitions, *(self.merge_by or self.key))
        return first_per_key(partitioned_df, self.key, [desc("_version")])

    def _latest(
        self, deltas: Sequence[_TablePart], matching: DataFrame | None = None
    ) -> DataFrame:
        df = _filter_by_keys(self._scan(deltas), matching)
        return (
            first_per_key(df, self.key, [desc("_version")]) if len(deltas) > 1 else df
        )

    def _scan_base(self, base: _TablePart, matching: DataFrame | None) -> DataFrame:
        df = self._scan([base])
        filter_columns = [] if matching is None else matching.columns
        if base.buckets > 1 and set(self.bucket_by or self.key) <= set(filter_columns):
            (bucket_ids,) = matching.agg(
                collect_set(self._bucket(base.buckets))
            ).first()
            df = df.filter(col("_bucket").isin(bucket_ids))
        return _filter_by_keys(df.drop("_bucket"), matching)

    def _scan(self, parts: Sequence[_TablePart]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _version bigint, _deleted boolean"
        )
        df = reader.parquet(*[f"{self.path}/{part.folder}" for part in parts])
        # limit(0) tells the optimizer that a new table is empty, so it can eliminate joins with it.
        return df if parts else df.limit(0)

    def _bucket(self, buckets: int) -> Column:
        fields = [self._fields[name] for name in self.bucket_by or self.key]
        typed_columns = [col(field.name).cast(field.dataType) for field in fields]
        return pmod(xxhash64(*typed_columns), lit(buckets))

    def _write(
        self, rows: DataFrame, folder: str, partition_by: str | None = None
    ) -> _TablePart:
        rows.write.parquet(f"{self.path}/{folder}", partitionBy=partition_by)
        return _TablePart(folder, folder_size(self.spark, f"{self.path}/{folder}"))

    def _write_base(self, rows: DataFrame, folder: str, buckets: int) -> _TablePart:
        if buckets == 1:
            return self._write(rows.hint("rebalance"), folder)
        bucketed_df = rows.withColumn("_bucket", self._bucket(buckets)).hint(
            "rebalance", "_bucket"
        )
        part = self._write(bucketed_df, folder, "_bucket")
        names = list_names(self.spark, f"{self.path}/{folder}")
        has_rows = any(name.startswith("_bucket=") for name in names)
        return part._replace(buckets=buckets) if has_rows else part

    def _state(self, as_of: int | None = None) -> _Snapshot:
        """Load the latest snapshot, or the latest one at or before version ``as_of``."""
        max_version = (
            "9" * _VERSION_DIGITS if as_of is None else f"{as_of:0{_VERSION_DIGITS}d}"
        )

        def find_latest_commit(subdirs: list[str]) -> str | None:
            for name in reversed(
                list_names(self.spark, "/".join([self.path, "log", *subdirs]))
            ):
                prefix = "".join([*subdirs, name])
                if prefix[:_VERSION_DIGITS] <= max_version:
                    found = (
                        prefix
                        if len(prefix) > _VERSION_DIGITS
                        else find_latest_commit([*subdirs, name])
                    )
                    if found:
                        return found
            return None

        commit_id = find_latest_commit([]) if as_of is None or as_of >= 0 else None
        if commit_id is None:
            return _Snapshot()
        manifest = read_text(self.spark, f"{self.path}/data/{commit_id}/state.json")
        version, committed, parts = json.loads(manifest)
        return _Snapshot(
            version, _TablePart(*committed), [_TablePart(*part) for part in parts]
        )


def _filter_by_keys(rows: DataFrame, matching: DataFrame | None) -> DataFrame:
    return rows if matching is None else semi_join(rows, matching)
