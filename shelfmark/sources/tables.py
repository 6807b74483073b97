"""Read and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources.files import require_safe_overwrite
from shelfmark.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    require_safe_overwrite(spark, path, partition_by)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
