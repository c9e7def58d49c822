"""Exact row numbers and ranks within groups that are too large for one task.

A window partitioned by eight classes would sort on at most eight cores. Instead, each group is split into range
buckets along its sort order. Rows are numbered within their bucket and offset by the sizes of preceding buckets.
The input rows are shuffled once, and the result doesn't depend on the number of buckets.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, floor, lit, struct

from fieldfuse.functions.draws import RandomDraws
from fieldfuse.operators.joins import join_lookup, materialize_join_side
from fieldfuse.runtime import task_count

BUCKETS_PER_TASK = 8
MAX_BUCKETS = 32_768


def shuffled_positions(
    df: DataFrame, group_cols: Sequence[str], key: str, seed: int, purpose: str
) -> DataFrame:
    """Add the group size as `pool` and a random permutation of 1..`pool` within each group as `position`.

    `key` must be unique within a group. Different values of `purpose` give independent permutations.
    """
    randomized = df.withColumn(
        "_draw", RandomDraws(seed, key, *group_cols).uniform(purpose)
    )
    bucket = floor(col("_draw") * _bucket_count(df.sparkSession))
    return running_totals(randomized, group_cols, bucket, ["_draw", key]).drop("_draw")


def ordered_positions(
    df: DataFrame, group_cols: Sequence[str], key: str, section: Column | None = None
) -> DataFrame:
    """Add the group size as `pool` and the 1-based row number per group, by ascending numeric `key`, as `position`.

    `section` is a small non-negative code that takes precedence over `key` in the sort order. Bucket boundaries
    are quantiles of the key, so gaps and clusters in its values don't skew the buckets.
    """
    n_buckets = _bucket_count(df.sparkSession)
    quantiles = df.approxQuantile(
        key, [i / n_buckets for i in range(1, n_buckets)], 0.5 / n_buckets
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol=key, outputCol="_range").transform(df)
    bucket = col("_range").cast("bigint")
    if section is not None:
        bucket += section.cast("bigint") * n_buckets
    return running_totals(bucketed, group_cols, bucket, [key]).drop("_range")


def rank_descending(df: DataFrame, score: str, key: str) -> DataFrame:
    """Add `rank`: 1 plus the number of rows with a higher `score`. Scores must be between 0 and 1.

    Ties are aggregated before sorting, so any number of rows may share a score.
    """
    score_counts = df.groupBy(score).agg(count("*").alias("ties"))
    bucket = floor((1 - col(score)) * _bucket_count(df.sparkSession))
    cumulative_counts = running_totals(
        score_counts, [], bucket, [desc(score)], weight=col("ties")
    )
    ranks = cumulative_counts.select(
        score, (col("position") - col("ties") + 1).alias("rank")
    )
    return join_lookup(df, ranks, on=score, row_key=key)


def _bucket_count(spark: SparkSession) -> int:
    return min(task_count(spark) * BUCKETS_PER_TASK, MAX_BUCKETS)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    weight: Column | None = None,
) -> DataFrame:
    """Add the running total of `weight` (1 by default) as `position`, and the group's total as `pool`.

    `bucket` must be non-decreasing in `order` and split each group into partitions small enough for one task.
    """
    weight = lit(1) if weight is None else weight
    # A struct join key makes the join null-safe for the group columns.
    bucketed = df.withColumns(
        {"_bucket": bucket, "_group": struct(*group_cols or [lit(0)])}
    )
    bucket_key = ["_bucket", "_group"]

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy(bucket_key)
        .agg(F.sum(weight).alias("_size"))
        .select(
            *bucket_key,
            coalesce(F.sum("_size").over(preceding_window), lit(0)).alias("_offset"),
            F.sum("_size").over(group_window).alias("pool"),
        )
    )

    window = (
        Window.partitionBy(bucket_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative = bucketed.withColumn("_within", F.sum(weight).over(window))
    position = (col("_offset") + col("_within")).alias("position")
    # The window partitions rows by the join key, so they aren't reshuffled even if offsets are too large to broadcast.
    return cumulative.join(materialize_join_side(offsets), bucket_key).select(
        *df.columns, position, "pool"
    )
