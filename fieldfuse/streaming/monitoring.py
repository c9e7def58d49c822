"""Streaming jobs that maintain monitoring tables for training runs, incoming requests and new samples.

Late rows must be counted and duplicates can arrive arbitrarily far apart, so these jobs set no watermark.
Deduplication state is partitioned by row key, never by run or region.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, get, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from fieldfuse.models.climate import ClimateModel
from fieldfuse.models.forest import PROBABILITIES
from fieldfuse.operators.history import best_epochs, validation_scores
from fieldfuse.operators.metrics import summary_metrics
from fieldfuse.operators.requests import measured_requests
from fieldfuse.operators.risk import regional_risk
from fieldfuse.operators.score_logs import DEFAULT_CLASSES, logged_predictions
from fieldfuse.streaming.io import BatchTable, foreach_update_batch
from fieldfuse.vocabulary import Vocabulary


def metrics_table(spark: SparkSession, folder: str) -> BatchTable:
    schema = "run_id bigint, epoch int, split string, n bigint, accuracy double, macro_f1 double"
    return BatchTable(
        spark, f"{folder}/metrics", schema, key=["run_id", "epoch", "split"]
    )


def track_epoch_metrics(
    scores_df: DataFrame,
    folder: str,
    n_classes: int = DEFAULT_CLASSES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert accuracy and macro-F1 per run, epoch and split into `metrics_table`."""
    table = metrics_table(scores_df.sparkSession, folder)
    metrics_df = summary_metrics(
        logged_predictions(scores_df, n_classes), table.key, n_classes
    )
    return foreach_update_batch(metrics_df, table.write, folder, interval)


def registry_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(
        spark,
        f"{folder}/registry",
        "run_id bigint, best_epoch int, val_f1 double, n bigint",
        ["run_id"],
    )


def track_best_epochs(
    scores_df: DataFrame,
    folder: str,
    n_classes: int = DEFAULT_CLASSES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each run's best epoch by validation macro-F1 into `registry_table`.

    Late data can lower the best epoch's score, so every epoch's score is stored and the best epoch is recomputed
    for each run updated in a micro-batch.
    """
    spark = scores_df.sparkSession
    schema = "run_id bigint, epoch int, val_f1 double, n bigint"
    epochs = BatchTable(spark, f"{folder}/epochs", schema, ["run_id", "epoch"])
    registry = registry_table(spark, folder)

    def upsert_best_epochs(updates_df: DataFrame, batch_id: int) -> None:
        updated_runs_df = epochs.write(updates_df, batch_id).select("run_id")
        registry.write(
            best_epochs(
                epochs.read(batch_id).join(updated_runs_df, "run_id", "left_semi")
            ),
            batch_id,
        )

    return foreach_update_batch(
        validation_scores(scores_df, n_classes), upsert_best_epochs, folder, interval
    )


def daily_forest_table(spark: SparkSession, folder: str) -> BatchTable:
    schema = "day date, region string, label string, n bigint, mean_probability double"
    return BatchTable(spark, f"{folder}/daily", schema, key=["day", "region", "label"])


def track_daily_forest(
    requests_df: DataFrame,
    climate_model: ClimateModel,
    vocabulary: Vocabulary,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the random forest's mean probability per day, region and disease into `daily_forest_table`."""
    scored_df = climate_model.score(measured_requests(requests_df, vocabulary))
    class_means = (
        struct(
            lit(term).alias("label"),
            avg(get(PROBABILITIES, code)).alias("mean_probability"),
        )
        for code, term in enumerate(vocabulary.classes)
    )
    group_keys = col("sent_at").cast("date").alias("day"), vocabulary.or_unknown(
        "region", "region"
    ).alias("region")
    daily_df = scored_df.groupBy(*group_keys).agg(
        count("*").alias("n"), array(*class_means).alias("classes")
    )
    per_class_df = daily_df.select("day", "region", "n", inline("classes"))
    return foreach_update_batch(
        per_class_df,
        daily_forest_table(requests_df.sparkSession, folder).write,
        folder,
        interval,
    )


def risk_table(spark: SparkSession, folder: str) -> BatchTable:
    schema = (
        "region string, season string, n bigint, n_positive bigint, mean_risk double"
    )
    return BatchTable(spark, f"{folder}/risk", schema, key=["region", "season"])


def track_regional_risk(
    samples_df: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert mean risk and label balance per region and season into `risk_table`."""
    table = risk_table(samples_df.sparkSession, folder)
    return foreach_update_batch(
        regional_risk(samples_df, vocabulary), table.write, folder, interval
    )
