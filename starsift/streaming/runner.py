"""Read incoming files as a stream and commit each micro-batch to a store exactly once.

No job sets a watermark. Changes can arrive days late and reviews years late, and none may be
dropped, so state is retained indefinitely on disk in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.changes import get_valid_upserts
from starsift.schema import FEED_SCHEMA, RAW_SCHEMA
from starsift.session import overriding
from starsift.sources.filesystem import is_local, join_path
from starsift.sources.store import Batch, Store
from starsift.sources.workspace import cached

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk, Spark's default checkpoint file manager spawns several processes for every file it renames.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# By default Spark skips files last modified more than a week before the newest file.
_UNBOUNDED_DELAY = "36500d"


def read_file_stream(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from the directory ``path``, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNBOUNDED_DELAY)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)


def review_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Read raw review files as a stream."""
    return read_file_stream(spark, path, RAW_SCHEMA, max_files)


def feed_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Read review change feed files as a stream."""
    return read_file_stream(spark, path, FEED_SCHEMA, max_files)


def deduplicate_upserts(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``change_id`` and the given columns of valid upserts, deduplicated across micro-batches.

    Duplicates are exact copies, so the state needs only the change IDs. Streaming deduplication
    shuffles before dropping any rows, so a map-side pass runs first to limit skew from a hot change ID.
    """

    def deduplicate_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            _, first_indices = np.unique(record_batch["change_id"], return_index=True)
            yield record_batch.take(first_indices)

    upserts = get_valid_upserts(feed).select("change_id", *columns)
    return upserts.mapInArrow(deduplicate_batches, upserts.schema).dropDuplicates(
        ["change_id"]
    )


def start_job(
    stream: DataFrame,
    store_dir: str,
    process_batch: Callable[[Store, Batch], object],
    interval: str | None = None,
    output_mode: str = "append",
    stateful: bool = True,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``process_batch`` and commits its writes.

    With an ``interval`` such as ``"1 minute"`` the query runs until it is stopped; without one it
    processes the available files and terminates. The checkpoint is kept inside the store, so a restarted
    query resumes from it. Commits are idempotent: a replayed batch that was already committed is skipped.
    Pass ``stateful=False`` for a stateless stream, whose batches do not need to be cached.
    """
    spark = stream.sparkSession
    store = Store(spark, store_dir)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_label = f"batch-{batch_id}"
        # Stateful operators must run exactly once per batch, even a replayed one, to save their state.
        with cached(batch_df) if stateful else nullcontext():
            row_count = batch_df.count() if stateful else None
            if row_count != 0 and not store.has(commit_label):
                process_batch(store, Batch(batch_df, row_count))
                store.commit(commit_label)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", join_path(store_dir, "_checkpoint"))
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    defaults = STATE_SETTINGS | (
        LOCAL_DISK_SETTINGS if is_local(spark, store_dir) else {}
    )
    with overriding(
        spark,
        {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        },
    ):
        return writer.start()
