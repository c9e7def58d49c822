"""Classification metrics over rows with the class codes `y_true` and `y_pred`.

Operators take `group_cols`, so one pass evaluates any number of runs, epochs or splits. Each group is partially
aggregated to a few counters per class before the shuffle, regardless of its row count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    percentile_approx,
    sort_array,
    struct,
    try_element_at,
)

from fieldfuse.functions.naming import short_label_name
from fieldfuse.functions.scores import repeat_sql_per_class
from fieldfuse.vocabulary import Vocabulary

ROW_SUM_EPSILON = 1e-8
QUANTILE_ACCURACY = 2000

_CLASS_COUNTS_SQL = """struct(
    {{code}} AS code,
    sum(if(y_true = {{code}}, {weight}, 0)) AS support,
    sum(if(y_pred = {{code}}, {weight}, 0)) AS predicted,
    sum(if(y_true = {{code}} AND y_pred = {{code}}, {weight}, 0)) AS hits)"""

# SQL for each metric, given a per-class counts struct `t`; 0 / 0 is treated as 0.
_METRIC_EXPRESSIONS = {
    "precision": "coalesce(try_divide(t.hits, t.predicted), 0)",
    "recall": "coalesce(try_divide(t.hits, t.support), 0)",
    "f1": "coalesce(try_divide(2 * t.hits, t.support + t.predicted), 0)",
}


def aggregate_class_counts(
    predictions: DataFrame,
    group_cols: Sequence[str],
    n_classes: int,
    *extra_aggs: Column,
    weight: str = "1",
) -> DataFrame:
    """Build a `classes` array per group, with (code, support, predicted, hits) for each true or predicted class.

    `extra_aggs` are additional aggregates. `weight` names a count column if the rows are pre-aggregated.
    This is a single aggregation, so it also supports streaming DataFrames.
    """
    counts_sql = repeat_sql_per_class(
        _CLASS_COUNTS_SQL.format(weight=weight), n_classes
    )
    observed_classes = expr(
        f"filter(array({counts_sql}), t -> t.support + t.predicted > 0) AS classes"
    )
    return predictions.groupBy(*group_cols).agg(observed_classes, *extra_aggs)


def summary_metrics(
    predictions: DataFrame,
    group_cols: Sequence[str],
    n_classes: int,
    *extra_aggs: Column,
    weight: str = "1",
) -> DataFrame:
    """Compute `n`, `n_labels`, `accuracy` and `macro_f1` per group, averaging F1 over its observed classes."""
    return aggregate_class_counts(
        predictions, group_cols, n_classes, *extra_aggs, weight=weight
    ).selectExpr(
        "* EXCEPT (classes)",
        f"{_sum_counts_sql('support')} AS n",
        "size(classes) AS n_labels",
        f"try_divide({_sum_counts_sql('hits')}, {_sum_counts_sql('support')}) AS accuracy",
        f"{_weighted_mean_sql('f1')} AS macro_f1",
    )


def label_domain(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the sorted class codes per group: `true_labels`, `predicted_labels` and their union, `labels`."""
    true_labels = collect_set("y_true")
    predicted_labels = collect_set("y_pred")
    return (
        predictions.select(*group_cols, "y_true", "y_pred")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            sort_array(true_labels).alias("true_labels"),
            sort_array(predicted_labels).alias("predicted_labels"),
            sort_array(array_union(true_labels, predicted_labels)).alias("labels"),
        )
    )


def class_report(
    predictions: DataFrame,
    group_cols: Sequence[str],
    n_classes: int,
    code_to_name: Callable[[Column], Column] = lambda code: code.cast("string"),
    only_true: bool = False,
) -> DataFrame:
    """Report `name`, `precision`, `recall`, `f1` and `support` per group and class, followed by three summary rows.

    The summary rows are `macro avg`, `weighted avg` and `accuracy`. `only_true` drops classes absent from `y_true`;
    if any are dropped, the pooled metrics no longer equal accuracy and that row is named `micro avg`.
    """
    counts_df = aggregate_class_counts(predictions, group_cols, n_classes)
    if only_true:
        counts_df = counts_df.withColumn(
            "classes", expr("filter(classes, t -> t.support > 0)")
        )
    metrics_sql = ", ".join(
        f"{formula} AS {name}" for name, formula in _METRIC_EXPRESSIONS.items()
    )
    totals_sql = ", ".join(
        f"{_sum_counts_sql(name)} AS {name}"
        for name in ("support", "predicted", "hits")
    )

    def build_average_sql(title: str, weight: str) -> str:
        means_sql = ", ".join(
            f"{_weighted_mean_sql(name, weight)} AS {name}"
            for name in _METRIC_EXPRESSIONS
        )
        return f"struct(-1 AS code, '{title}' AS title, {means_sql}, {_sum_counts_sql('support')} AS support)"

    report_rows = expr(f"""inline(if(size(classes) = 0, NULL, concat(
        transform(classes, t -> struct(t.code AS code, string(NULL) AS title, {metrics_sql}, t.support AS support)),
        array({build_average_sql("macro avg", "1")}, {build_average_sql("weighted avg", "t.support")}),
        transform(array(struct({totals_sql})), t -> struct(
            -1 AS code, if(t.predicted < t.support, 'micro avg', 'accuracy') AS title, {metrics_sql}, t.support AS support
        ))
    )))""")
    name = coalesce("title", code_to_name(col("code"))).alias("name")
    return counts_df.select(*group_cols, report_rows).select(
        *group_cols, name, *_METRIC_EXPRESSIONS, "support"
    )


def class_results(predictions: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute `support`, `n_correct`, `recall`, `f1` and mean `loss` per `label`, plus an overall `all` row."""
    losses = expr(
        f"array({repeat_sql_per_class('avg(if(y_true = {code}, loss, NULL))', vocabulary.n_classes)}) AS losses"
    )
    counts_df = aggregate_class_counts(
        predictions, [], vocabulary.n_classes, losses, avg("loss").alias("loss")
    )
    results_df = counts_df.selectExpr(f"""inline(concat(
        transform(classes, t -> struct(
            t.code AS code, t.support AS support, t.hits AS n_correct, {_METRIC_EXPRESSIONS["f1"]} AS f1, losses[t.code] AS loss
        )),
        array(struct(
            -1 AS code, {_sum_counts_sql("support")} AS support, {_sum_counts_sql("hits")} AS n_correct, {_weighted_mean_sql("f1")} AS f1, loss
        ))
    ))""")
    label = coalesce(vocabulary.decode("class", "code"), lit("all")).alias("label")
    recall = expr("coalesce(try_divide(n_correct, support), 0) AS recall")
    return results_df.select(label, "support", "n_correct", recall, "f1", "loss")


def confusion_matrix(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the count `n` for every (`y_true`, `y_pred`) pair of a group's observed classes, including zeros."""
    cell = struct("y_true", "y_pred")
    matrices_df = (
        predictions.groupBy(*group_cols, "y_true", "y_pred")
        .count()
        .groupBy(*group_cols)
        .agg(
            map_from_entries(collect_list(struct(cell, "count"))).alias("counts"),
            array_union(collect_set("y_true"), collect_set("y_pred")).alias("codes"),
        )
    )
    cells_df = matrices_df.withColumn("y_true", explode("codes")).withColumn(
        "y_pred", explode("codes")
    )
    return cells_df.select(
        *group_cols,
        "y_true",
        "y_pred",
        coalesce(try_element_at("counts", cell), lit(0)).alias("n"),
    )


def normalize_confusion(
    matrix: DataFrame, group_cols: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Normalise each cell to a `share` of its true class and add short class names. Unknown codes appear as digits."""

    def get_display_name(code_col: str) -> Column:
        return coalesce(
            short_label_name(vocabulary.decode("class", code_col)),
            col(code_col).cast("string"),
        )

    share = col("n") / (
        F.sum("n").over(Window.partitionBy(*group_cols, "y_true")) + ROW_SUM_EPSILON
    )
    name_cols = get_display_name("y_true").alias("true_name"), get_display_name(
        "y_pred"
    ).alias("pred_name")
    return matrix.select(
        *group_cols, "y_true", "y_pred", *name_cols, share.alias("share")
    )


def mean_losses(losses: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `n` and the unweighted means of `class_loss`, `risk_loss` and `loss` per group."""
    means = (avg(name).alias(name) for name in ("class_loss", "risk_loss", "loss"))
    return losses.groupBy(*group_cols).agg(count("*").alias("n"), *means)


def loss_quantiles(
    losses: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute `n` and approximate `loss` quantiles (`p50`, `p90`, ...) per group using bounded, mergeable sketches."""
    quantiles = percentile_approx(
        "loss", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    grouped_df = losses.groupBy(*group_cols).agg(
        count("*").alias("n"), quantiles.alias("quantiles")
    )
    return grouped_df.select(
        *group_cols,
        "n",
        *(col("quantiles")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
    )


def _sum_counts_sql(field: str) -> str:
    """Build SQL that sums one count field over the `classes` array."""
    return f"aggregate(classes, 0L, (so_far, t) -> so_far + t.{field})"


def _weighted_mean_sql(metric: str, weight: str = "1") -> str:
    """Build SQL for the weighted mean of a metric over the `classes` array."""
    return f"""try_divide(
        aggregate(classes, 0D, (so_far, t) -> so_far + {weight} * {_METRIC_EXPRESSIONS[metric]}),
        aggregate(classes, 0D, (so_far, t) -> so_far + {weight}))"""
