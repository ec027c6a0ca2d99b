"""Helpers for starting stateful streaming queries and deduplicating streams by key."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareloom.sources import storage

# State grows with key cardinality, so keep it on disk instead of the heap. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query that stores its offsets and state in ``<folder>/checkpoint``.

    With an ``interval`` such as ``"1 minute"``, it runs until stopped. Otherwise it processes the available
    data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        return (
            writer.option("checkpointLocation", storage.join(folder, "checkpoint"))
            .trigger(**trigger)
            .start()
        )
    finally:
        # The query runs on a cloned session, so it is safe to restore the caller's configuration.
        for key in unset_keys:
            spark.conf.unset(key)


def get_batch_key(spark: SparkSession, folder: str, batch_id: int) -> str:
    """Build a unique, replay-stable key from the query and batch IDs. Batch IDs restart after a checkpoint reset."""
    return f"{storage.read_json(spark, storage.join(folder, 'checkpoint', 'metadata'))['id']}_{batch_id}"


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``. No watermark is used because duplicates can arrive arbitrarily late.

    Streaming deduplication has no map-side step and would send every duplicate of a key to one task.
    Deduplicating each Arrow batch before the shuffle reduces the rows for a hot key by orders of magnitude.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), value_set=batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
