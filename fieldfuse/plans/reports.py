"""Report tables for the four training charts."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from fieldfuse.functions.numeric import finite_or, total
from fieldfuse.models.climate import load_feature_importance
from fieldfuse.models.disease import climate_folder
from fieldfuse.models.forest import feature_importance
from fieldfuse.operators.history import history_long
from fieldfuse.operators.metrics import confusion_matrix, normalize_confusion
from fieldfuse.operators.risk import risk_pivot
from fieldfuse.operators.score_logs import DEFAULT_CLASSES, logged_predictions
from fieldfuse.runtime import run_in_parallel
from fieldfuse.sources import files
from fieldfuse.sources.tables import SCHEMAS, read_table, table_path, write_table
from fieldfuse.sources.text import read_json
from fieldfuse.vocabulary import Vocabulary

CONFUSION_SCHEMA = "run_id bigint, y_true int, y_pred int, n bigint"


def confusion_counts(scores: DataFrame, n_classes: int = DEFAULT_CLASSES) -> DataFrame:
    """Compute each run's test confusion matrix from its logged scores."""
    return confusion_matrix(
        logged_predictions(scores.filter(col("split") == "test"), n_classes), ["run_id"]
    )


def read_logs(
    spark: SparkSession, log_dir: str, n_classes: int, counts_path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the histories and test confusion counts of either a single training job or multiple logged runs.

    For multiple runs, `log_dir` holds `run_histories` and `epoch_scores`, and counts are written to `counts_path`.
    """
    if files.exists(spark, f"{log_dir}/reports/history.json"):
        history = read_json(
            spark,
            f"{log_dir}/reports/history.json",
            SCHEMAS["run_histories"],
            one_per_file=True,
        )
        counts = spark.read.schema(CONFUSION_SCHEMA).parquet(
            f"{log_dir}/reports/confusion_matrix"
        )
        return history.fillna({"history_id": 0}), counts.fillna({"run_id": 0})
    counts = write_table(
        confusion_counts(read_table(spark, log_dir, "epoch_scores"), n_classes),
        counts_path,
    )
    return read_table(spark, log_dir, "run_histories"), counts


def write_reports(
    log_dir: str,
    model_dir: str,
    samples: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
) -> DataFrame:
    """Overwrite the learning curves, normalized confusion matrices, feature importances and risk pivot in `output_dir`.

    `model_dir` holds a saved model or the table `forest_trees`. Returns one summary row per `report`, computed from
    the written table: its `n_rows`, and the count and sum of its finite plotted values.
    """
    spark = samples.sparkSession
    seasons = vocabulary.terms["season"]
    histories, confusion = read_logs(
        spark, log_dir, vocabulary.n_classes, f"{output_dir}/confusion_counts"
    )
    reports = {
        "history_long": (history_long(histories), ["value"]),
        "confusion_normalized": (
            normalize_confusion(confusion, ["run_id"], vocabulary),
            ["share"],
        ),
        "feature_importance": (_load_importance(spark, model_dir), ["importance"]),
        "risk_pivot": (
            risk_pivot(samples, seasons),
            [season.lower() for season in seasons],
        ),
    }

    def write_report(name: str) -> DataFrame:
        report, value_cols = reports[name]
        values = [finite_or(column) for column in value_cols]
        return write_table(report, f"{output_dir}/{name}").agg(
            lit(name).alias("report"),
            count("*").alias("n_rows"),
            total(map(count, values)).alias("n_values"),
            total(coalesce(F.sum(value), lit(0.0)) for value in values).alias(
                "value_sum"
            ),
        )

    summaries = run_in_parallel(
        spark, (functools.partial(write_report, name) for name in reports)
    )
    return functools.reduce(DataFrame.unionByName, summaries)


def _load_importance(spark: SparkSession, model_dir: str) -> DataFrame:
    if files.exists(spark, table_path(model_dir, "forest_trees")):
        return feature_importance(read_table(spark, model_dir, "forest_trees"))
    return load_feature_importance(spark, climate_folder(model_dir))
