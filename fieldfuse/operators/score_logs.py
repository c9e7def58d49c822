"""Validation and deduplication of the per-sample scores logged by training runs.

Loggers emit duplicate rows, so each operator projects a score down to the columns it needs before deduplicating.
This keeps logits out of the shuffle. The shuffle key includes the sample, so a large run spreads across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from fieldfuse.functions.numeric import is_finite
from fieldfuse.functions.scores import (
    RISK_LOSS_WEIGHT,
    are_valid_logits,
    class_loss,
    predicted_class,
)
from fieldfuse.operators.repeats import deduplicate_rows

DEFAULT_CLASSES = 8
SCORE_KEY = ["run_id", "epoch", "sample_id"]


def logged_logits(scores: DataFrame, n_classes: int = DEFAULT_CLASSES) -> DataFrame:
    """Return the key and `logits` of each score with valid logits, regardless of its true class."""
    return deduplicate_rows(
        scores.filter(are_valid_logits("logits", n_classes)).select(
            *SCORE_KEY, "logits"
        ),
        SCORE_KEY,
    )


def logged_predictions(
    scores: DataFrame, n_classes: int = DEFAULT_CLASSES, *extra_cols: Column
) -> DataFrame:
    """Return the key, `split`, `y_true`, `y_pred` and `extra_cols` of each valid score. Supports streaming."""
    y_pred = predicted_class("logits").alias("y_pred")
    return deduplicate_rows(
        _filter_valid_scores(scores, n_classes).select(
            *SCORE_KEY, "split", "y_true", y_pred, *extra_cols
        ),
        SCORE_KEY,
    )


def logged_losses(scores: DataFrame, n_classes: int = DEFAULT_CLASSES) -> DataFrame:
    """Return the key, `split`, `class_loss`, `risk_loss` and `loss` of each valid score with finite risks."""
    valid_scores = _filter_valid_scores(scores, n_classes).filter(
        is_finite("risk_true") & is_finite("risk_pred")
    )
    losses = with_losses(valid_scores, n_classes).select(
        *SCORE_KEY, "split", "class_loss", "risk_loss"
    )
    return deduplicate_rows(losses, SCORE_KEY).withColumn("loss", _combined_loss())


def with_losses(scores: DataFrame, n_classes: int) -> DataFrame:
    """Add `class_loss`, `risk_loss` and `loss` to rows with `logits`, `y_true`, `risk_pred` and `risk_true`."""
    losses = scores.withColumns(
        {
            "class_loss": class_loss("logits", "y_true", n_classes),
            "risk_loss": expr("(risk_pred - risk_true) * (risk_pred - risk_true)"),
        }
    )
    return losses.withColumn("loss", _combined_loss())


def _combined_loss() -> Column:
    """Return the training objective: the class loss plus the weighted risk loss."""
    return expr(f"class_loss + {RISK_LOSS_WEIGHT}D * risk_loss")


def _filter_valid_scores(scores: DataFrame, n_classes: int) -> DataFrame:
    return scores.filter(
        col("y_true").between(0, n_classes - 1) & are_valid_logits("logits", n_classes)
    )
