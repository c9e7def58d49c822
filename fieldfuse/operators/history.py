"""Training histories and best-epoch selection.

The best epoch is the earliest one with the run's highest validation F1, or the last one if F1 never exceeds 0.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from fieldfuse.functions.numeric import finite_or, is_finite
from fieldfuse.operators.metrics import summary_metrics
from fieldfuse.operators.ranking import rank_descending
from fieldfuse.operators.score_logs import DEFAULT_CLASSES, logged_predictions
from fieldfuse.runtime import checkpoint_to_shared_dir

# Array columns of a history, named {split}_{metric}. The first element of each is epoch 1.
SERIES = ("train_loss", "val_loss", "train_acc", "val_acc", "train_f1", "val_f1")

# Round scores to this precision before comparing, so floating-point summation order cannot break a tie.
F1_DECIMALS = 9


def history_long(histories: DataFrame) -> DataFrame:
    """Unpivot histories to one row per finite value: `history_id`, `epoch`, `split`, `metric` and `value`."""
    stack_args = ", ".join(
        "'{}', '{}', {}".format(*name.split("_"), name) for name in SERIES
    )
    series_df = histories.selectExpr(
        "history_id", f"stack({len(SERIES)}, {stack_args}) AS (split, metric, series)"
    )
    exploded_df = series_df.select(
        "history_id", "split", "metric", posexplode("series").alias("index", "value")
    )
    epoch = (col("index") + 1).alias("epoch")
    return exploded_df.filter(is_finite("value")).select(
        "history_id", epoch, "split", "metric", "value"
    )


def summarize_histories(histories: DataFrame) -> DataFrame:
    """Return each history's epoch count, counts of finite, NaN and null values, and last finite loss and F1."""
    array_exprs = [f"coalesce({name}, array())" for name in SERIES]
    values_sql = f"concat({', '.join(array_exprs)})"
    is_finite_sql = "value -> abs(value) < double('inf')"
    return histories.selectExpr(
        "history_id",
        f"greatest({', '.join(f'size({series})' for series in array_exprs)}) AS n_epochs",
        f"size(filter({values_sql}, {is_finite_sql})) AS n_finite",
        f"size(filter({values_sql}, value -> isnan(value))) AS n_nan",
        f"size(filter({values_sql}, value -> value IS NULL)) AS n_null",
        f"try_element_at(filter(train_loss, {is_finite_sql}), -1) AS last_train_loss",
        f"try_element_at(filter(val_f1, {is_finite_sql}), -1) AS last_val_f1",
    )


def mark_checkpoints(histories: DataFrame) -> DataFrame:
    """Return one row per epoch, flagged `improved` if `val_f1` exceeds `best_before` and `kept` for the best epoch."""
    exploded_df = histories.select(
        "history_id", posexplode("val_f1").alias("index", "value")
    )
    epochs_df = exploded_df.select(
        "history_id",
        (col("index") + 1).alias("epoch"),
        finite_or("value").alias("val_f1"),
    )
    run_window = Window.partitionBy("history_id")
    preceding_window = run_window.orderBy("epoch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_best_df = epochs_df.withColumn(
        "best_before", greatest(F.max("val_f1").over(preceding_window), lit(0.0))
    )
    flagged_df = running_best_df.withColumn(
        "improved", (col("val_f1") > col("best_before")).eqNullSafe(True)
    )
    last_improved = F.max(when(col("improved"), col("epoch"))).over(run_window)
    return flagged_df.withColumn(
        "kept", col("epoch") == coalesce(last_improved, F.max("epoch").over(run_window))
    )


def validation_scores(scores: DataFrame, n_classes: int = DEFAULT_CLASSES) -> DataFrame:
    """Compute `val_f1` and `n` per run and epoch from logged scores. Supports streaming DataFrames."""
    predictions_df = logged_predictions(scores.filter(col("split") == "val"), n_classes)
    metrics_df = summary_metrics(predictions_df, ["run_id", "epoch"], n_classes)
    return metrics_df.select(
        "run_id", "epoch", F.round("macro_f1", F1_DECIMALS).alias("val_f1"), "n"
    )


def best_epochs(epoch_scores: DataFrame) -> DataFrame:
    """Reduce `validation_scores` output to each run's `n_epochs`, `best_epoch`, and that epoch's `val_f1` and `n`."""
    tiebreaker = when(col("val_f1") > 0, -col("epoch")).otherwise(col("epoch"))
    runs_df = epoch_scores.groupBy("run_id").agg(
        count("*").cast("int").alias("n_epochs"),
        F.max(struct("val_f1", tiebreaker.alias("preference"), "epoch", "n")).alias(
            "best"
        ),
    )
    return runs_df.select(
        "run_id",
        "n_epochs",
        col("best.epoch").alias("best_epoch"),
        "best.val_f1",
        "best.n",
    )


def leaderboard(scores: DataFrame, n_classes: int = DEFAULT_CLASSES) -> DataFrame:
    """Return each run's best epoch and its `rank` among all runs. Ties share a rank."""
    runs_df = checkpoint_to_shared_dir(
        best_epochs(validation_scores(scores, n_classes)).drop("n")
    )
    return rank_descending(runs_df, "val_f1", "run_id").select(*runs_df.columns, "rank")
