"""Streaming inference for diagnosis requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fieldfuse.models.disease import DiseaseModel
from fieldfuse.operators.joins import filter_by_keys
from fieldfuse.operators.requests import distinct_requests
from fieldfuse.plans.prediction import (
    as_answers,
    prepare_requests,
    score_prepared,
    unanswered,
)
from fieldfuse.runtime import checkpoint_to_shared_dir, task_count
from fieldfuse.sources.archive import PHOTO_VERSION_COLUMNS, read_photos_by_path
from fieldfuse.sources.store import ResumableStore
from fieldfuse.streaming.io import BatchTable, foreach_update_batch

ANSWER_SCHEMA = """
    request_id bigint, image_path string, status string, unknown_category boolean,
    top3 array<struct<label: string, probability: double>>, risk_score double, raw_logits array<double>"""

EMBEDDINGS_PER_FILE = 10_000


def answer_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/answers", ANSWER_SCHEMA)


def quarantine_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(
        spark,
        f"{folder}/quarantine",
        "request_id bigint, image_path string, status string",
    )


def embedding_store(
    spark: SparkSession, folder: str, model: DiseaseModel
) -> ResumableStore:
    """Return the model's embedding cache, with one row per requested photo version.

    The embedding is null if the photo cannot be decoded.
    """
    schema = (
        "path string, modified_at timestamp_ntz, n_bytes bigint, embedding array<float>"
    )
    return ResumableStore(
        spark, f"{folder}/embeddings/{model.fingerprint()}", "path", schema
    )


def serve_requests(
    requests_df: DataFrame,
    photos_path: str,
    model: DiseaseModel,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each request's result to `answer_table` exactly once, and copy failed requests to `quarantine_table`.

    Results match batch prediction against the archive as of each request's arrival. A photo is decoded only when a
    micro-batch references it and `embedding_store` has no entry with the same path, modification time and size.
    """
    answers = answer_table(requests_df.sparkSession, folder)
    quarantine = quarantine_table(requests_df.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared_df = prepare_requests(batch_df, model)
        store = embedding_store(prepared_df.sparkSession, folder, model)
        embeddings_df = _get_or_compute_embeddings(
            prepared_df.select(col("image_path").alias("path")),
            photos_path,
            model,
            store,
        )
        answers_df = answers.write(
            as_answers(score_prepared(prepared_df, embeddings_df, model), model),
            batch_id,
        )
        quarantine.write(unanswered(answers_df), batch_id)

    return foreach_update_batch(
        distinct_requests(requests_df), process_batch, folder, interval
    )


def _get_or_compute_embeddings(
    paths_df: DataFrame, photos_path: str, model: DiseaseModel, store: ResumableStore
) -> DataFrame:
    versions_df = checkpoint_to_shared_dir(
        read_photos_by_path(paths_df.dropna().distinct(), photos_path).select(
            PHOTO_VERSION_COLUMNS
        )
    )

    def read_cached_embeddings() -> DataFrame:
        return filter_by_keys(store.all_versions(), versions_df.select("path"))

    uncached_df = checkpoint_to_shared_dir(
        versions_df.join(read_cached_embeddings(), PHOTO_VERSION_COLUMNS, "left_anti")
    )
    if not uncached_df.isEmpty():
        photos_df = read_photos_by_path(uncached_df, photos_path).select(
            col("path").alias("image_path"), "content"
        )
        embeddings_df = model.embed_photos(
            photos_df.repartition(task_count(store.spark), "image_path")
        )
        store.append(
            uncached_df.join(
                embeddings_df.withColumnRenamed("image_path", "path").hint("merge"),
                "path",
                "left",
            )
        )
        store.tidy(EMBEDDINGS_PER_FILE)
    current_df = read_cached_embeddings().join(
        versions_df, PHOTO_VERSION_COLUMNS, "left_semi"
    )
    return current_df.select(col("path").alias("image_path"), "embedding")
