"""Streaming ingestion and preprocessing of photos as they arrive in the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from fieldfuse.operators.joins import get_latest_versions
from fieldfuse.operators.photos import list_photos
from fieldfuse.plans.stores import PHOTO_SCHEMA, prepare_photos, with_status
from fieldfuse.runtime import task_count
from fieldfuse.sources.archive import is_parquet_path
from fieldfuse.sources.packed_pixels import pack_pixels, packed_schema, unpack_pixels
from fieldfuse.sources.tables import get_write_options
from fieldfuse.streaming.inbox import ARRIVAL_COLUMN, PhotoInbox
from fieldfuse.streaming.io import read_stream, start
from fieldfuse.vocabulary import Vocabulary


def ingest_archive(
    spark: SparkSession,
    path: str,
    vocabulary: Vocabulary,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Start ingesting from a photo table if `path` ends in `.parquet`, otherwise from a photo folder.

    `files_per_batch` counts Parquet files for a table and photos for a folder. If `interval` is set, a second query
    polls the folder for changes. Pass the returned queries to `await_any_and_stop`.
    """
    if is_parquet_path(path):
        return [
            ingest_photos(
                read_stream(spark, path, "photo_files", files_per_batch),
                vocabulary,
                output_dir,
                interval,
            )
        ]
    inbox = PhotoInbox(spark, path, f"{output_dir}/inbox", files_per_batch)
    inbox.discover()
    ingest_query = _start_photo_sink(
        list_photos(inbox.read_stream(), vocabulary), output_dir, interval
    )
    return [ingest_query, inbox.watch(interval)] if interval else [ingest_query]


def ingest_photos(
    photos_df: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each listed photo once to `{output_dir}/photos`, as `status=stored` or `status=quarantined` if unreadable.

    Spark's file sink commits both partitions atomically. A micro-batch is often a single file, so its photos are
    first repartitioned across all cores, while they are still compressed.
    """
    listed_df = list_photos(photos_df, vocabulary).repartition(
        task_count(photos_df.sparkSession), "path"
    )
    return _start_photo_sink(
        listed_df.withColumn(ARRIVAL_COLUMN, lit(1)), output_dir, interval
    )


def read_ingested_photos(
    spark: SparkSession, output_dir: str, status: str = "stored"
) -> DataFrame:
    """Return the latest ingested version of each path, if that version has the given `status`."""
    schema = packed_schema(f"{PHOTO_SCHEMA}, {ARRIVAL_COLUMN} int, status string")
    latest_df = get_latest_versions(
        spark.read.schema(schema).parquet(f"{output_dir}/photos"),
        "path",
        ARRIVAL_COLUMN,
    )
    return unpack_pixels(latest_df.filter(col("status") == status)).drop(
        "status", ARRIVAL_COLUMN
    )


def _start_photo_sink(
    listed_df: DataFrame, output_dir: str, interval: str | None
) -> StreamingQuery:
    prepared_df = with_status(pack_pixels(prepare_photos(listed_df, ARRIVAL_COLUMN)))
    writer = (
        prepared_df.writeStream.format("parquet")
        .partitionBy("status")
        .options(**get_write_options(prepared_df))
    )
    return start(
        listed_df.sparkSession,
        writer.option("path", f"{output_dir}/photos"),
        output_dir,
        interval,
    )
