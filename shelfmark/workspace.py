"""Scratch space on shared storage, and helpers to materialize DataFrames and run Spark actions."""

import re
import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfmark.sources.files import hadoop_path

_scoped_scratch_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "made_in_scope"
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    is_local = re.fullmatch(r"local(\[.*\])?", context.master)
    if not checkpoint_dir:
        if not is_local:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        return _temporary_folder().name
    if checkpoint_dir.startswith("file:") and not is_local:
        warnings.warn(
            f"{checkpoint_dir} must be one shared mount on every executor", stacklevel=1
        )
    return checkpoint_dir.rstrip("/")


@cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary folder, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="shelfmark-", ignore_cleanup_errors=True)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path inside the shared folder."""
    folder = f"{shared_folder(spark)}/shelfmark-{purpose}-{uuid.uuid4().hex}"
    _scoped_scratch_folders.get([]).append((spark, folder))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block or decorated function when it exits.

    DataFrames that read those folders must not be used afterwards.
    """
    created_folders: list[tuple[SparkSession, str]] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for spark, folder in created_folders:
            filesystem, path = hadoop_path(spark, folder)
            filesystem.delete(path, True)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``spark`` session if given.

    The table survives executor loss, allows column pruning in later steps, and gives the planner
    an accurate size for joins. Filters on ``partition_by`` benefit from partition pruning.
    """
    spark = spark or rows.sparkSession
    folder = scratch_folder(spark, "table")
    rows.write.parquet(folder, partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    return materialized_df.select(rows.columns) if partition_by else materialized_df


def materialize_observed(
    rows: DataFrame, partition_by: str | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the named aggregates, computed in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    materialized_df = materialize(
        rows.observe(observation, *metrics), partition_by=partition_by
    )
    return materialized_df, observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not wait for large ones."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
