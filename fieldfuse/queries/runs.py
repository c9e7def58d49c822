"""Queries over training run logs: per-sample scores and per-epoch histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, posexplode_outer

from fieldfuse.functions.scores import predicted_class
from fieldfuse.inputs import Inputs
from fieldfuse.operators import breakdown, history, metrics
from fieldfuse.operators.probabilities import with_softmax, with_top_classes
from fieldfuse.operators.score_logs import (
    DEFAULT_CLASSES,
    SCORE_KEY,
    logged_logits,
    logged_losses,
    logged_predictions,
)
from fieldfuse.plans.reports import confusion_counts, write_reports
from fieldfuse.queries.samples import RISK_PIVOT_SQL
from fieldfuse.queries.scoring import FEATURE_IMPORTANCE_SQL
from fieldfuse.queries.shared_sql import (
    SCORES_SQL,
    in_vocabulary_sql,
    class_metrics_sql,
)
from fieldfuse.runtime import new_shared_path
from fieldfuse.sources.tables import SCHEMAS, write_table
from fieldfuse.sources.text import read_json, write_json

EPOCH_GROUP_COLUMNS = ["run_id", "epoch", "split"]


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro-F1 per run, epoch and split."""
    return metrics.summary_metrics(
        logged_predictions(Inputs(spark, data_dir).scores()),
        EPOCH_GROUP_COLUMNS,
        DEFAULT_CLASSES,
    )


EPOCH_METRICS_SQL = f"""
WITH {SCORES_SQL}, {class_metrics_sql("valid", "run_id, epoch, split")}
SELECT run_id, epoch, split, sum(support)::BIGINT AS n, count(*)::INT AS n_labels,
       sum(hits) / sum(support) AS accuracy, avg(f1) AS macro_f1
FROM tallies GROUP BY run_id, epoch, split"""


def label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the true and predicted classes per run, epoch and split, to find absent or never-predicted classes."""
    return metrics.label_domain(
        logged_predictions(Inputs(spark, data_dir).scores()), EPOCH_GROUP_COLUMNS
    )


LABEL_DOMAIN_SQL = f"""
WITH {SCORES_SQL}
SELECT run_id, epoch, split, list_sort(list(DISTINCT y_true)) AS true_labels,
       list_sort(list(DISTINCT y_pred)) AS predicted_labels,
       list_sort(list_distinct(true_labels || predicted_labels)) AS labels
FROM valid GROUP BY run_id, epoch, split"""


def multitask_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean class loss, risk loss and combined loss per run, epoch and split."""
    return metrics.mean_losses(
        logged_losses(Inputs(spark, data_dir).scores()), EPOCH_GROUP_COLUMNS
    )


LOSSES_SQL = """
losses AS (
    SELECT *, -0.9 * logs[y_true + 1] - 0.1 * list_avg(logs) AS class_loss, (risk_pred - risk_true) ^ 2 AS risk_loss
    FROM valid WHERE isfinite(risk_true) AND isfinite(risk_pred)
)"""

MULTITASK_LOSS_SQL = f"""
WITH {SCORES_SQL}, {LOSSES_SQL}
SELECT run_id, epoch, split, count(*) AS n, avg(losses.class_loss) AS class_loss, avg(losses.risk_loss) AS risk_loss,
       avg(losses.class_loss + 0.1 * losses.risk_loss) AS loss
FROM losses GROUP BY run_id, epoch, split"""


def loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of the per-sample loss for each run and split."""
    return metrics.loss_quantiles(
        logged_losses(Inputs(spark, data_dir).scores()), ["run_id", "split"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's test report: precision, recall, F1 and support per true class, plus averages."""
    inputs = Inputs(spark, data_dir)
    vocabulary = inputs.vocabulary
    predictions = logged_predictions(
        _read_split_scores(inputs, "test"), vocabulary.n_classes
    )
    return metrics.class_report(
        predictions,
        ["run_id"],
        vocabulary.n_classes,
        vocabulary.display_name,
        only_true=True,
    )


def _report_sql(split: str, group_by: str, name_expr: str, listed: str) -> str:
    return f"""
WITH {SCORES_SQL}, {class_metrics_sql(f"(FROM valid WHERE split = '{split}')", group_by)},
lines AS (
    SELECT *, {name_expr} AS name, if(predicted = 0, 0, hits / predicted) AS precision,
           if(support = 0, 0, hits / support) AS recall
    FROM tallies WHERE {listed}
)
SELECT {group_by}, name, precision, recall, f1, support FROM lines
UNION ALL
SELECT {group_by}, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM lines GROUP BY {group_by}
UNION ALL
SELECT {group_by}, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM lines GROUP BY {group_by}
UNION ALL
SELECT {group_by}, if(sum(predicted) < sum(support), 'micro avg', 'accuracy'),
       if(sum(predicted) = 0, 0, sum(hits) / sum(predicted)), sum(hits) / sum(support),
       2 * sum(hits) / sum(support + predicted), sum(support)::BIGINT
FROM lines GROUP BY {group_by}"""


DISPLAY_NAME_SQL = """(
    SELECT replace(replace(term, '___', ' | '), '_', ' ') FROM vocab_terms terms
    WHERE kind = 'class' AND terms.code = tallies.code)"""

CLASSIFICATION_REPORT_SQL = _report_sql(
    "test", "run_id", DISPLAY_NAME_SQL, listed="support > 0"
)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validation report per run and epoch by class code, including classes seen only in predictions."""
    predictions = logged_predictions(_read_split_scores(Inputs(spark, data_dir), "val"))
    return metrics.class_report(predictions, ["run_id", "epoch"], DEFAULT_CLASSES)


VALIDATION_REPORT_SQL = _report_sql(
    "val", "run_id, epoch", "code::VARCHAR", listed="true"
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's test confusion matrix, including zero-count cells."""
    return write_table(
        confusion_counts(Inputs(spark, data_dir).scores()),
        new_shared_path(spark, "confusion"),
    )


CONFUSION_MATRIX_SQL = f"""
WITH {SCORES_SQL},
tested AS (FROM valid WHERE split = 'test'),
classes AS (SELECT run_id, y_true AS code FROM tested UNION SELECT run_id, y_pred FROM tested)
SELECT run_id, y_true, y_pred, count(sample_id) AS n
FROM (SELECT run_id, code AS y_true FROM classes)
JOIN (SELECT run_id, code AS y_pred FROM classes) USING (run_id)
LEFT JOIN tested USING (run_id, y_true, y_pred)
GROUP BY run_id, y_true, y_pred"""


def confusion_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's test confusion matrix normalized by true class, with short names as axis labels."""
    inputs = Inputs(spark, data_dir)
    counts = confusion_counts(inputs.scores(), inputs.vocabulary.n_classes)
    return metrics.normalize_confusion(counts, ["run_id"], inputs.vocabulary)


CONFUSION_NORMALIZED_SQL = f"""
WITH names AS (
    SELECT code, replace(string_split(term, '___')[-1], '_', ' ') AS name FROM vocab_terms WHERE kind = 'class'
)
SELECT run_id, y_true, y_pred, truths.name AS true_name, guesses.name AS pred_name,
       n / (sum(n) OVER (PARTITION BY run_id, y_true) + 1e-8) AS share
FROM ({CONFUSION_MATRIX_SQL})
JOIN names truths ON truths.code = y_true
JOIN names guesses ON guesses.code = y_pred"""


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the softmax probabilities, predicted class and confidence for each logged score."""
    scores = with_softmax(
        logged_logits(Inputs(spark, data_dir).scores()),
        DEFAULT_CLASSES,
        "probabilities",
    )
    y_pred = predicted_class("logits")
    confidence = array_max("probabilities")
    return scores.select(
        *SCORE_KEY,
        y_pred.alias("y_pred"),
        confidence.alias("confidence"),
        "probabilities",
    )


CLASS_PROBABILITIES_SQL = f"""
WITH {SCORES_SQL}
SELECT run_id, epoch, sample_id, y_pred, exp(list_max(logs)) AS confidence, [exp(l) FOR l IN logs] AS probabilities
FROM logged"""


def top_k_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three disease classes by probability for each logged score."""
    inputs = Inputs(spark, data_dir)
    vocabulary = inputs.vocabulary
    scores = with_top_classes(
        logged_logits(inputs.scores(), vocabulary.n_classes), vocabulary, 3, "top"
    )
    ranked = scores.select(*SCORE_KEY, posexplode_outer("top"))
    return ranked.select(
        *SCORE_KEY, (col("pos") + 1).alias("rank"), "col.label", "col.probability"
    )


TOP_K_CLASSES_SQL = f"""
WITH {SCORES_SQL}
SELECT run_id, epoch, sample_id,
       (row_number() OVER (PARTITION BY run_id, epoch, sample_id ORDER BY logit DESC, code DESC))::INT AS rank,
       term AS label, round(exp(log_share), 4) AS probability
FROM (SELECT *, unnest(range(8)) AS code, unnest(logits) AS logit, unnest(logs) AS log_share FROM logged)
JOIN (FROM vocab_terms WHERE kind = 'class') USING (code)
QUALIFY rank <= 3"""


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs by the validation macro-F1 of their best epoch."""
    return history.leaderboard(Inputs(spark, data_dir).scores())


BEST_EPOCHS_SQL = f"""
SELECT run_id, (count(*) OVER (PARTITION BY run_id))::INT AS n_epochs, epoch AS best_epoch,
       round(macro_f1, 9) AS val_f1, n
FROM ({EPOCH_METRICS_SQL})
WHERE split = 'val'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_f1 DESC, if(val_f1 > 0, epoch, -epoch)) = 1"""

RUN_LEADERBOARD_SQL = f"SELECT * EXCLUDE n, rank() OVER (ORDER BY val_f1 DESC) AS rank FROM ({BEST_EPOCHS_SQL})"


def metrics_by_region_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy, top-3 accuracy and macro-F1 by region and season, pooled across all runs."""
    inputs = Inputs(spark, data_dir)
    return breakdown.metrics_by_region_season(
        _read_split_scores(inputs, "test"), inputs.samples(), inputs.vocabulary
    )


METRICS_BY_REGION_SEASON_SQL = f"""
WITH {SCORES_SQL},
placed AS (
    SELECT if({in_vocabulary_sql("region", "region")}, region, 'unknown') AS region,
           if({in_vocabulary_sql("season", "season")}, season, 'unknown') AS season, y_true, y_pred,
           len([i FOR i IN range(8) IF (logits[i + 1], i) > (logits[y_true + 1], y_true)]) < 3 AS in_top3
    FROM valid LEFT JOIN leaf_samples USING (sample_id) WHERE split = 'test'
),
{class_metrics_sql("placed", "region, season")}
SELECT region, season, count(*) AS n, avg((y_true = y_pred)::INT) AS accuracy, avg(in_top3::INT) AS top3_accuracy,
       macro_f1
FROM placed JOIN (SELECT region, season, avg(f1) AS macro_f1 FROM tallies GROUP BY ALL) USING (region, season)
GROUP BY region, season, macro_f1"""


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, for every epoch of each history, whether a checkpoint would be saved and whether it is retained."""
    return history.mark_checkpoints(Inputs(spark, data_dir).table("run_histories"))


BEST_EPOCH_SQL = """
WITH epochs AS (
    SELECT history_id, epoch, if(isfinite(value), value, NULL) AS val_f1
    FROM (SELECT history_id, generate_subscripts(val_f1, 1)::INT AS epoch, unnest(val_f1) AS value FROM run_histories)
),
compared AS (
    SELECT *, greatest(0, (
        SELECT max(val_f1) FROM epochs earlier WHERE earlier.history_id = own.history_id AND earlier.epoch < own.epoch
    )) AS best_before
    FROM epochs own
)
SELECT *, coalesce(val_f1 > best_before, false) AS improved,
       row_number() OVER (PARTITION BY history_id ORDER BY improved DESC, epoch DESC) = 1 AS kept
FROM compared"""


def history_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each history to long format for learning curves, with one row per split, metric and epoch."""
    return history.history_long(Inputs(spark, data_dir).table("run_histories"))


HISTORY_LONG_SQL = """
FROM (
    SELECT history_id, generate_subscripts(series, 1)::INT AS epoch, split_part(name, '_', 1) AS split,
           split_part(name, '_', 2) AS metric, unnest(series) AS value
    FROM (UNPIVOT run_histories ON COLUMNS(* EXCLUDE history_id) INTO NAME name VALUE series)
)
WHERE isfinite(value)"""


def history_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the histories as JSON, read them back and summarize each one."""
    path = new_shared_path(spark, "histories")
    write_json(Inputs(spark, data_dir).table("run_histories"), path)
    return history.summarize_histories(read_json(spark, path, SCHEMAS["run_histories"]))


HISTORY_JSON_ROUND_TRIP_SQL = """
SELECT history_id, list_max([coalesce(len(series), 0) FOR series IN lists])::INT AS n_epochs,
       len([v FOR v IN flatten(lists) IF isfinite(v)])::INT AS n_finite,
       len([v FOR v IN flatten(lists) IF isnan(v)])::INT AS n_nan,
       len([v FOR v IN flatten(lists) IF v IS NULL])::INT AS n_null,
       [v FOR v IN train_loss IF isfinite(v)][-1] AS last_train_loss,
       [v FOR v IN val_f1 IF isfinite(v)][-1] AS last_val_f1
FROM (SELECT *, [train_loss, val_loss, train_acc, val_acc, train_f1, val_f1] AS lists FROM run_histories)"""


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source tables for the four training charts and return a summary of each."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_shared_path(spark, "reports")
    return write_reports(
        data_dir, data_dir, inputs.samples(), inputs.vocabulary, output_dir
    )


REPORT_TABLES_SQL = " UNION ALL ".join(
    f"""
SELECT '{report}' AS report, count(*) AS n_rows, coalesce(sum(list_count([{value_columns}])), 0)::BIGINT AS n_values,
       coalesce(sum(list_sum([{value_columns}])), 0) AS value_sum
FROM ({query})"""
    for report, value_columns, query in (
        ("history_long", "value", HISTORY_LONG_SQL),
        ("confusion_normalized", "share", CONFUSION_NORMALIZED_SQL),
        ("feature_importance", "importance", FEATURE_IMPORTANCE_SQL),
        ("risk_pivot", "spring, summer, autumn, winter", RISK_PIVOT_SQL),
    )
)


def _read_split_scores(inputs: Inputs, split: str) -> DataFrame:
    return inputs.scores().filter(col("split") == split)
