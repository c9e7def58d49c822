"""Join helpers for size-aware broadcasting, avoiding image shuffles, and salting hot keys."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from fieldfuse.functions.numeric import any_of
from fieldfuse.runtime import (
    MIB,
    checkpoint_to_shared_dir,
    estimate_size_bytes,
    measure_size_bytes,
    repartition_if_small,
    task_count,
)

MAX_BROADCAST_BYTES = 16 * MIB
HIGH_COVERAGE_THRESHOLD = 0.8
MAX_PUSHDOWN_KEYS = 1_000

ROWS_PER_SALT = 2_000
SALTS_PER_TASK = 4
MAX_HOT_KEYS = 200

# Approximate Parquet row size. Used to skip hot key detection for tables too small to fill one task's salt buckets.
STORED_ROW_BYTES = 24


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is small; otherwise leave the DataFrame for a shuffle join."""
    return (
        broadcast(lookup)
        if estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES
        else lookup
    )


def materialize_join_side(keys: DataFrame) -> DataFrame:
    """Checkpoint a narrow join side and add a broadcast hint if its measured size is small.

    With only a size estimate, Spark would start shuffling the other side, such as a whole table of photos, before
    discovering that the keys are small enough to broadcast.
    """
    return _broadcast_if_measured_small(checkpoint_to_shared_dir(keys))


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` to rows matching `keys`, a single-column DataFrame of distinct values.

    Small key sets are pushed down as a filter so the scan can skip row groups with no matches.
    """
    (key_col,) = keys.columns
    key_values = keys.limit(MAX_PUSHDOWN_KEYS + 1).toArrow()[key_col].to_pylist()
    if len(key_values) > MAX_PUSHDOWN_KEYS:
        return df.join(materialize_join_side(keys), key_col, "left_semi")
    return df.filter(col(key_col).isin(key_values))


def get_latest_versions(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the rows with the highest `version_col` for each `key`.

    Only duplicated keys are joined back, and `key` is the sole join key, so input bucketed by it is not shuffled.
    """
    key_stats_df = df.groupBy(col(key).alias("_key")).agg(
        F.max(version_col).alias("_newest"), F.count("*").alias("_n")
    )
    is_older = (col(key) == col("_key")) & (col(version_col) < col("_newest"))
    return df.join(
        materialize_join_side(key_stats_df.filter("_n > 1").drop("_n")),
        is_older,
        "left_anti",
    )


def prefilter_referenced_images(images: DataFrame, references: DataFrame) -> DataFrame:
    """Return the images whose `image_path` appears in `references`, possibly along with unreferenced ones.

    The filter is skipped if the paths are too large to broadcast and cover nearly all images, because embedding
    the extra images is cheaper than shuffling the whole table.
    """
    paths_df = checkpoint_to_shared_dir(references.select("image_path").distinct())
    if measure_size_bytes(paths_df) <= MAX_BROADCAST_BYTES:
        filtered_df = images.join(broadcast(paths_df), "image_path", "left_semi")
    elif paths_df.count() < HIGH_COVERAGE_THRESHOLD * images.count():
        filtered_df = images.join(paths_df, "image_path", "left_semi")
    else:
        filtered_df = images
    return repartition_if_small(filtered_df, "image_path", source=images)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    row_key: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner, left or semi join on one column, salting hot keys in `df` to mitigate skew.

    An initial pass over the join key finds the hot keys. Their rows are salted by `row_key`, and only their
    lookup rows are replicated, once per salt. Other keys join as usual, so the result matches a plain join.
    Null can be a hot key too: it matches nothing, but would still overload one task.
    """
    # Force a sort-merge join: both sides grow with the data and may be far larger than their file sizes suggest.
    lookup = lookup.hint("merge")
    hot_keys = _find_hot_keys(df, on, rows_per_salt)
    if not hot_keys:
        return df.join(lookup, on, how)
    salted_df, replicated_df = _salt_join_sides(
        df, lookup, on, row_key, hot_keys, rows_per_salt
    )
    return salted_df.join(replicated_df, [on, "_salt"], how).drop("_salt")


def join_wide(
    df: DataFrame,
    wide_df: DataFrame,
    on: str,
    row_key: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join to a table of large payloads, such as images, ahead of expensive per-row processing.

    Rows with non-skewed keys go to the task that reads their payload, by broadcast if small enough. That would put
    all rows of a hot key in one task, so those are salted across all tasks and their payload is replicated instead.
    """
    df = checkpoint_to_shared_dir(df.filter(col(on).isNotNull()))
    wide_df = wide_df.hint("merge")
    hot_keys = _collect_frequent_keys(df, on, rows_per_salt)
    if not hot_keys:
        return _broadcast_if_measured_small(df).join(wide_df, on)
    is_hot = any_of(col(on) == value for value, _ in hot_keys)
    n_partitions = SALTS_PER_TASK * task_count(df.sparkSession)
    salted_df, replicated_df = _salt_join_sides(
        df.filter(is_hot), wide_df.filter(is_hot), on, row_key, hot_keys, rows_per_salt
    )
    hot_joined_df = (
        salted_df.repartition(n_partitions, on, "_salt")
        .join(replicated_df, [on, "_salt"])
        .drop("_salt")
    )
    return (
        _broadcast_if_measured_small(df.filter(~is_hot))
        .join(wide_df, on)
        .unionByName(hot_joined_df)
    )


def _broadcast_if_measured_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if measure_size_bytes(df) <= MAX_BROADCAST_BYTES else df


def _salt_join_sides(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    row_key: str,
    hot_keys: list[Row],
    rows_per_salt: int,
) -> tuple[DataFrame, DataFrame]:
    max_salts = SALTS_PER_TASK * task_count(df.sparkSession)
    salt_counts = [
        when(
            col(on).eqNullSafe(value), min(math.ceil(count / rows_per_salt), max_salts)
        )
        for value, count in hot_keys
    ]
    n_salts = coalesce(*salt_counts, lit(1))
    salted_df = df.withColumn("_salt", pmod(F.hash(row_key), n_salts))
    return salted_df, lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))


def _find_hot_keys(df: DataFrame, on: str, rows_per_salt: int) -> list[Row]:
    is_small = (
        estimate_size_bytes(df) < SALTS_PER_TASK * rows_per_salt * STORED_ROW_BYTES
    )
    return [] if is_small else _collect_frequent_keys(df, on, rows_per_salt)


def _collect_frequent_keys(df: DataFrame, on: str, rows_per_salt: int) -> list[Row]:
    """Collect the most frequent keys and their counts. Any key beyond the limit has under 0.5% of the rows."""
    frequent_df = df.groupBy(on).count().filter(col("count") > rows_per_salt)
    return frequent_df.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
