"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldfuse.images.table import CHANNEL_MEAN_COLUMNS, STATISTICS, map_images
from fieldfuse.inputs import Inputs
from fieldfuse.plans.prediction import top_answers
from fieldfuse.queries.runs import BEST_EPOCHS_SQL, EPOCH_METRICS_SQL
from fieldfuse.queries.shared_sql import (
    FOREST_SQL,
    MEASURED_REQUESTS_SQL,
    in_vocabulary_sql,
    scaled_features_sql,
)
from fieldfuse.runtime import new_shared_path
from fieldfuse.streaming import ingest, monitoring, serving
from fieldfuse.streaming.io import await_any_and_stop, read_stream


def epoch_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update accuracy and macro-F1 per run, epoch and split as scores arrive."""
    output_dir = new_shared_path(spark, "epoch-metrics")
    monitoring.track_epoch_metrics(
        _read_input_stream(Inputs(spark, data_dir), "epoch_scores"), output_dir
    ).awaitTermination()
    return monitoring.metrics_table(spark, output_dir).read()


EPOCH_METRICS_STREAM_SQL = f"SELECT * EXCLUDE n_labels FROM ({EPOCH_METRICS_SQL})"


def best_checkpoint_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's best epoch as validation scores arrive."""
    output_dir = new_shared_path(spark, "best-epochs")
    monitoring.track_best_epochs(
        _read_input_stream(Inputs(spark, data_dir), "epoch_scores"), output_dir
    ).awaitTermination()
    return monitoring.registry_table(spark, output_dir).read()


BEST_CHECKPOINT_STREAM_SQL = f"SELECT * EXCLUDE n_epochs FROM ({BEST_EPOCHS_SQL})"


def daily_forest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming requests with the climate forest model and average disease probabilities per day and region."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_shared_path(spark, "daily-forest")
    requests = _read_input_stream(inputs, "diagnosis_requests")
    monitoring.track_daily_forest(
        requests, inputs.climate, inputs.vocabulary, output_dir
    ).awaitTermination()
    return monitoring.daily_forest_table(spark, output_dir).read()


DAILY_FOREST_STREAM_SQL = f"""
WITH RECURSIVE {MEASURED_REQUESTS_SQL}, {scaled_features_sql("measured")}, {FOREST_SQL}
SELECT sent_at::DATE AS day, region, term AS label, count(*) AS n, avg(probability) AS mean_probability
FROM forest JOIN measured USING (id) JOIN vocab_terms ON kind = 'class' AND code = class_idx
GROUP BY day, region, label"""


def risk_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update mean risk and label balance per region and season as samples arrive."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_shared_path(spark, "regional-risk")
    monitoring.track_regional_risk(
        _read_input_stream(inputs, "leaf_samples"), inputs.vocabulary, output_dir
    ).awaitTermination()
    return monitoring.risk_table(spark, output_dir).read()


RISK_TABLE_STREAM_SQL = f"""
SELECT region, season, count(*) AS n, count(*) FILTER (disease_probability >= 0.45) AS n_positive,
       avg(disease_probability) AS mean_risk
FROM leaf_samples
WHERE {in_vocabulary_sql("region", "region")} AND {in_vocabulary_sql("season", "season")} AND isfinite(disease_probability)
GROUP BY region, season"""


def predict_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming requests and return the stored model's top prediction for each one it can score."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_shared_path(spark, "serving")
    requests = _read_input_stream(inputs, "diagnosis_requests")
    serving.serve_requests(
        requests, inputs.archive_path(), inputs.model(), output_dir
    ).awaitTermination()
    return (
        top_answers(serving.answer_table(spark, output_dir).read())
        .filter(col("status") == "ok")
        .drop("status")
    )


def photo_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each incoming photo at 224 x 224 and return its original size and stored channel means."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_shared_path(spark, "ingest")
    await_any_and_stop(
        ingest.ingest_archive(
            spark, inputs.archive_path(), inputs.vocabulary, output_dir
        )
    )
    photo_stats = map_images(
        ingest.read_ingested_photos(spark, output_dir), output=STATISTICS
    )
    return photo_stats.select(
        "path", "label", "source_height", "source_width", *CHANNEL_MEAN_COLUMNS
    )


def _read_input_stream(inputs: Inputs, table_name: str) -> DataFrame:
    return read_stream(inputs.spark, inputs.path(table_name), table_name)
