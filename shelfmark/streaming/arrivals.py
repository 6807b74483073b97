"""Streaming sources for incoming Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from shelfmark.sources.schemas import TABLES
from shelfmark.sources.tables import read_table
from shelfmark.workspace import scratch_folder


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream files from ``folder`` and its subfolders with the declared schema of ``table``."""
    reader = spark.readStream.schema(TABLES[table]).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, to backfill or test a streaming job.

    Rows are distributed round-robin, so duplicates and updates of a row arrive separately and in
    no particular order, as they may in production.
    """
    folder = scratch_folder(spark, "deliveries")
    batch_index = pmod(monotonically_increasing_id(), lit(num_batches))
    df = read_table(spark, data_dir, table).withColumn("delivery", batch_index)
    df.write.partitionBy("delivery").parquet(folder)
    num_files = len(spark.read.schema(TABLES[table]).parquet(folder).inputFiles())
    return read_file_stream(spark, folder, table, math.ceil(num_files / num_batches))
