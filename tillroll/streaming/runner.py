"""Shared streaming utilities for reading file sources, deduplicating streams and starting checkpointed queries."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.sources.files import ManagedFolder, join_path, exists, make_folder
from tillroll.sources.schemas import SOURCE_TABLES, Schema, to_ddl
from tillroll.sources.scratch import temporary_stages

FILES_PER_BATCH = 1000
_STAGING_POLL_INTERVAL = "200 milliseconds"


@dataclass(frozen=True)
class RunningJob:
    """A running ``query``, a ``read`` function for its output table, and an optional downstream query (``follower``)."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    follower: StreamingQuery | None = None

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then return the output table."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job. Restarting it with the same folders resumes from the checkpoint."""
        self.query.stop()
        if self.follower:
            self.follower.stop()


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream, using the source table's declared schema."""
    reader = spark.readStream.schema(to_ddl(SOURCE_TABLES[table]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row received for each key.

    Spark shuffles all rows for a key to the task that holds its state, with no map-side aggregation. Each Arrow batch
    is therefore deduplicated before the shuffle so that a burst of retries does not cause skew.
    """
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its ID, then releases the batch's staged tables."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(stream_df.sparkSession):
            handler(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_with_cleanup)


def start_query(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``folder``.

    ``trigger_interval`` is a processing-time interval such as '1 minute'. If None, the query processes all available
    data and stops.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", join_path(folder, "_checkpoint"))
        .trigger(**trigger)
        .start()
    )


def start_chained_queries(
    stream_df: DataFrame,
    prepare_batch: Callable[[DataFrame], DataFrame],
    schema: Schema,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    folder: str,
    trigger_interval: str | None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start an upstream query that applies ``prepare_batch`` and feeds a downstream query defined by ``build_writer``.

    This lets batch-only operations run before a stateful operator. Each prepared batch is published by renaming its
    folder, so the downstream query reads it in full and exactly once. The upstream query waits for downstream
    processing to finish before committing the batch.
    """
    spark = stream_df.sparkSession
    work_dir = join_path(folder, "_relay")
    published_batches = deque()
    staging_dir = join_path(folder, "relayed_batches")
    make_folder(spark, staging_dir)
    # A processed batch may be deleted while the downstream query is listing the folder.
    reader = spark.readStream.schema(to_ddl(schema)).options(
        recursiveFileLookup=True, ignoreMissingFiles=True
    )
    downstream = start_query(
        build_writer(reader.parquet(staging_dir)), work_dir, _STAGING_POLL_INTERVAL
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        destination = join_path(staging_dir, f"{batch_id:012d}")
        if not exists(spark, destination):
            batch_folder = ManagedFolder(spark, join_path(work_dir, uuid.uuid4().hex))
            prepare_batch(batch_df).write.mode("append").parquet(batch_folder.path)
            batch_folder.move_to(destination)
            published_batches.append(batch_folder)
        # Wait twice: the first call may return based on a file listing that started before the batch was published.
        downstream.processAllAvailable()
        downstream.processAllAvailable()
        while len(published_batches) > 1:
            published_batches.popleft().remove()

    return (
        start_query(for_each_batch(stream_df, publish_batch), folder, trigger_interval),
        downstream,
    )
