"""Sources, sinks and query startup helpers shared by the streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fieldfuse.runtime import MIB, create_local_df, task_count, temporary_defaults
from fieldfuse.sources import files
from fieldfuse.sources.tables import SCHEMAS, write_table

BATCH_COLUMN = "batch"
SNAPSHOT_BATCHES = 30

# By default Spark ignores files that are a week older than the newest it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Caps the micro-batch size when processing a backlog, which limits the work lost if the query stops.
BATCH_BYTES_PER_TASK = 128 * MIB

# Streaming state outgrows the heap, so use the RocksDB state store unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive at `path`, with the schema of the standard table `name`."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        folder, _, file_name = files.escape_glob(
            files.qualify_path(spark, path)
        ).rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return file_reader(spark, SCHEMAS[name], files_per_batch).parquet(path)


def file_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that processes each file once, limiting batches by `files_per_batch` or else `batch_bytes`."""
    reader = spark.readStream.schema(schema).options(**MAX_FILE_AGE_OPTIONS)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", batch_bytes(spark))


def batch_bytes(spark: SparkSession) -> int:
    return task_count(spark) * BATCH_BYTES_PER_TASK


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start the streaming query, resuming from the checkpoint in `folder`.

    With a trigger `interval` such as "1 minute", the query keeps running. Otherwise it processes the available
    data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session config on startup, so these settings are only needed during this call.
    with temporary_defaults(spark, STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )


def await_any_and_stop(queries: Sequence[StreamingQuery]) -> None:
    """Wait until any query terminates or fails, then stop the others."""
    try:
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


def foreach_update_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new and updated rows to `process_batch`, which must be idempotent."""
    return start(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
        interval,
    )


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one partition per micro-batch.

    A batch replayed after a restart overwrites its own partition, so no rows are lost or duplicated. With a `key`,
    writes are upserts: reads return each key's row from the latest batch that contains it. Every
    `SNAPSHOT_BATCHES`th partition then holds a full snapshot, so reads never scan earlier partitions.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch and return its partition, read back from storage."""
        df = df.select(StructType.fromDDL(self.schema).names)
        if self.key and batch_id and batch_id % SNAPSHOT_BATCHES == 0:
            df = self._newest(
                self._versions(batch_id - 1).unionByName(
                    df.withColumn(BATCH_COLUMN, lit(batch_id))
                )
            )
        return write_table(df, self._partition(batch_id))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the table as of `batch_id`, which defaults to the latest fully written batch."""
        if batch_id is None:
            batch_ids = reversed(
                files.list_child_numbers(self.spark, self.folder, f"{BATCH_COLUMN}=")
            )
            batch_id = next(
                (
                    n
                    for n in batch_ids
                    if files.is_write_complete(self.spark, self._partition(n))
                ),
                -1,
            )
        if batch_id < 0:
            return create_local_df(self.spark, [], self.schema)
        versions_df = self._versions(batch_id)
        return (
            self._newest(versions_df)
            if self.key and batch_id % SNAPSHOT_BATCHES
            else versions_df.drop(BATCH_COLUMN)
        )

    def _versions(self, batch_id: int) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {BATCH_COLUMN} bigint").option(
            "basePath", self.folder
        )
        if not self.key:
            return reader.parquet(self.folder).filter(col(BATCH_COLUMN) <= batch_id)
        return reader.parquet(
            *map(
                self._partition,
                range(batch_id - batch_id % SNAPSHOT_BATCHES, batch_id + 1),
            )
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(BATCH_COLUMN))
        )
        return (
            versions_df.withColumn("_age", recency_rank)
            .filter(col("_age") == 1)
            .drop(BATCH_COLUMN, "_age")
        )

    def _partition(self, batch_id: int) -> str:
        return f"{self.folder}/{BATCH_COLUMN}={batch_id}"
