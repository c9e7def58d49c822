"""Dataset manifest: a single-row summary of a dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    grouping,
    lit,
    sort_array,
    struct,
    when,
)

from fieldfuse.operators.risk import RISK_THRESHOLD, disease_label


def describe_dataset(
    samples: DataFrame, threshold: float = RISK_THRESHOLD
) -> DataFrame:
    """Summarise `samples` in one row: row count, label balance, and classes and regions in first-seen order."""
    label = disease_label(threshold=threshold)
    # Grouping sets aggregate by class and by region in one pass; summing either set gives the overall totals.
    grouped_df = samples.groupingSets([["label"], ["region"]], "label", "region").agg(
        (grouping("label") == 0).alias("is_class"),
        F.min("sample_id").alias("first_seen"),
        count("*").alias("total_rows"),
        count_if(label == 1).alias("n_positive"),
        count_if(label == 0).alias("n_negative"),
    )
    return grouped_df.agg(
        _sum_over_classes("total_rows"),
        count("label").alias("num_classes"),
        _sum_over_classes("n_positive"),
        _sum_over_classes("n_negative"),
        _collect_in_first_seen_order("label").alias("diseases"),
        _collect_in_first_seen_order("region").alias("regions"),
    )


def _sum_over_classes(count_col: str) -> Column:
    return coalesce(F.sum(when(col("is_class"), col(count_col))), lit(0)).alias(
        count_col
    )


def _collect_in_first_seen_order(column: str) -> Column:
    return sort_array(
        collect_list(when(col(column).isNotNull(), struct("first_seen", column)))
    )[column]
