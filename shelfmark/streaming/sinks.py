"""Streaming sinks that upsert changed rows into a keyed table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.sources.files import exists
from shelfmark.sources.keyed_table import KeyedTable

# Without a watermark, state is never evicted, so use RocksDB to keep it off the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: KeyedTable

    def when_finished(self) -> DataFrame:
        """Wait for the query to terminate and return the table's contents."""
        self.query.awaitTermination()
        return self.table.read()


def start_upsert_stream(
    table: KeyedTable,
    updates: DataFrame,
    interval: str | None,
    merge_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingTable:
    """Upsert each micro-batch's changed rows, or pass them to ``merge_batch`` with the batch id.

    With a trigger ``interval`` such as ``"1 minute"`` the query runs indefinitely. Otherwise it
    stops after processing all available data. Restarts resume from a checkpoint next to the table.
    """
    spark = updates.sparkSession
    checkpoint_dir = f"{table.path}-progress"
    if table.latest_version() >= 0 and not exists(spark, checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is missing, so it is unknown what {table.path} holds"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = updates.writeStream.outputMode("update").trigger(**trigger)
    writer = writer.foreachBatch(merge_batch or partial(upsert, table))
    with _state_store_defaults(spark):
        return StreamingTable(writer.start(checkpointLocation=checkpoint_dir), table)


def upsert(
    table: KeyedTable,
    changes: DataFrame,
    delivery_no: int,
    deleted: Column | None = None,
) -> None:
    """Commit a micro-batch idempotently, using its batch id ``delivery_no`` as the version."""
    if not table.commit(changes, deleted=deleted, version=delivery_no):
        # Spark only commits a micro-batch's state if its rows are consumed.
        changes.write.format("noop").mode("append").save()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
