"""Run streaming queries that write to a store with exactly-once semantics."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from toposift.session import STREAMING_SETTINGS
from toposift.sources.files import HadoopFileSystem
from toposift.sources.readers import read_table
from toposift.sources.scratch import materialize, scratch_path, short_lived_scratch
from toposift.sources.store import Release, Store

LAST_BATCH_KEY = "last_stream_batch"
REPLAY_BATCHES = 3


def _create_stream_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of `spark`, defaulting to a disk-backed state store."""
    session = spark.newSession()
    for key, value in {**STREAMING_SETTINGS, **spark.conf.getAll}.items():
        if (
            session.conf.isModifiable(key)
            or key in STREAMING_SETTINGS
            or ".toposift." in key
        ):
            session.conf.set(key, value)
    return session


def read_folder_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from a directory.

    At least one file must already exist for schema inference.
    """
    reader = _create_stream_session(spark).readStream.schema(
        spark.read.parquet(folder).schema
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession,
    path: str,
    arrival_column: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a streaming job.

    The table is first copied to scratch space, range-partitioned by `arrival_column`.
    """
    folder = scratch_path(spark, "replay")
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    read_table(spark, path).repartitionByRange(
        num_batches * int(shuffle_partitions), arrival_column
    ).write.parquet(folder)
    fs = HadoopFileSystem(spark, folder)
    fs.stamp_in_order(folder)
    part_files = [name for name in fs.children(folder) if name.startswith("part-")]
    return read_folder_stream(spark, folder, math.ceil(len(part_files) / num_batches))


def start_store_stream(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[Release, DataFrame], None],
    interval: str | None = None,
    reread: bool = False,
) -> StreamingQuery:
    """Start a query that publishes one release per micro-batch, written by `process_batch`.

    Without a trigger `interval`, such as "1 minute", the query stops after processing all available
    data. It resumes from its checkpoint in the store's directory. Set `reread` if `process_batch`
    reads its batch more than once; it then receives a materialized copy in the store's session,
    which it can use as in any batch job.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.current().notes.get(LAST_BATCH_KEY, -1):
            # Already published before a restart, but it must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(store.spark), store.release() as release:
            process_batch(
                release,
                materialize(batch_df, "batch", store.spark) if reread else batch_df,
            )
            release.notes[LAST_BATCH_KEY] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .trigger(**trigger)
        .start(checkpointLocation=store.resolve("_checkpoint"))
    )
