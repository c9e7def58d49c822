"""Error analysis: metrics from logged scores, grouped by sample attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fieldfuse.functions.scores import is_in_top_k
from fieldfuse.operators.metrics import summary_metrics
from fieldfuse.operators.score_logs import logged_predictions
from fieldfuse.vocabulary import Vocabulary

GROUP_COLUMNS = ["region", "season"]


def metrics_by_region_season(
    scores: DataFrame, samples: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute `n`, `accuracy`, `top3_accuracy` and `macro_f1` by sample region and season.

    Out-of-vocabulary values and scores with no matching sample are grouped under `unknown`.
    """
    n_classes = vocabulary.n_classes
    in_top3 = is_in_top_k("logits", "y_true", n_classes, 3).alias("in_top3")
    # Pre-aggregate so the join sees at most one row per sample and class pair, however often the sample was scored.
    counts_df = (
        logged_predictions(scores, n_classes, in_top3)
        .groupBy("sample_id", "y_true", "y_pred")
        .agg(count("*").alias("times"), count_if("in_top3").alias("top3_hits"))
    )
    joined_df = counts_df.join(
        samples.select("sample_id", *GROUP_COLUMNS), "sample_id", "left"
    ).withColumns({name: vocabulary.or_unknown(name, name) for name in GROUP_COLUMNS})
    metrics_df = summary_metrics(
        joined_df,
        GROUP_COLUMNS,
        n_classes,
        F.sum("top3_hits").alias("top3_hits"),
        weight="times",
    )
    top3_accuracy = (col("top3_hits") / col("n")).alias("top3_accuracy")
    return metrics_df.select(*GROUP_COLUMNS, "n", "accuracy", top3_accuracy, "macro_f1")
