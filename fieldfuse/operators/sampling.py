"""Reproducible splits, samples and batches with exact sizes."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, sequence, when

from fieldfuse.functions.draws import DEFAULT_SEED
from fieldfuse.functions.numeric import integer_divide
from fieldfuse.operators.ranking import ordered_positions, shuffled_positions

log = logging.getLogger(__name__)

SPLITS = ("train", "val", "test")


def stratified_split(
    df: DataFrame,
    label_col: str = "label",
    key: str = "sample_id",
    train_percent: int = 70,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split`, assigning `train_percent` of each class to train, half the remainder to val and the rest to test.

    Train and val sizes round down. Spark's `randomSplit` and `sampleBy` only match the requested sizes on average.
    """
    position = col("position")
    n_train = _percent_of_class_size(train_percent)
    n_val = integer_divide(col("pool") - n_train, 2)
    split = (
        when(position <= n_train, "train")
        .when(position <= n_train + n_val, "val")
        .otherwise("test")
    )
    return shuffled_positions(df, [label_col], key, seed, "split").select(
        *df.columns, split.alias("split")
    )


def stratified_holdout(
    df: DataFrame,
    label_col: str = "label",
    key: str = "sample_id",
    train_percent: int = 80,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split`, assigning `train_percent` of each class (rounded down) to train and the rest to val."""
    split = when(
        col("position") <= _percent_of_class_size(train_percent), "train"
    ).otherwise("val")
    return shuffled_positions(df, [label_col], key, seed, "holdout").select(
        *df.columns, split.alias("split")
    )


def stratified_sample(
    df: DataFrame,
    percent: int,
    label_col: str = "label",
    key: str = "sample_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample `percent` of each class, rounded up, without replacement. Adds the class size as `pool`."""
    shuffled = shuffled_positions(df, [label_col], key, seed, "sample")
    return shuffled.filter((col("position") - 1) * 100 < col("pool") * percent).drop(
        "position"
    )


def split_sizes(df: DataFrame) -> dict[str, int]:
    """Log and return the row count of each split."""
    sizes = (
        df.agg(*(count_if(col("split") == name).alias(name) for name in SPLITS))
        .first()
        .asDict()
    )
    log.info("split sizes: %s", sizes)
    return sizes


def assign_batches(
    df: DataFrame,
    epochs: int,
    key: str = "sample_id",
    batch_size: int = 32,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per input row and `epoch`, with 0-based batch indices. Only the last batch may be partial.

    `eval_batch` is assigned in `key` order. `train_batch` is assigned in a new random order each epoch.
    """
    batch_index = integer_divide(col("position") - 1, batch_size)
    per_epoch = ordered_positions(df, [], key).select(
        *df.columns,
        batch_index.alias("eval_batch"),
        explode(epoch_numbers(epochs)).alias("epoch"),
    )
    shuffled = shuffled_positions(per_epoch, ["epoch"], key, seed, "batches")
    return shuffled.select(
        *df.columns, "epoch", batch_index.alias("train_batch"), "eval_batch"
    )


def epoch_numbers(epochs: int) -> Column:
    """Return an array column containing 1..`epochs`."""
    if epochs < 1:
        raise ValueError("there must be at least one epoch")
    return sequence(lit(1), lit(epochs))


def _percent_of_class_size(percent: int) -> Column:
    if not 0 <= percent <= 100:
        raise ValueError(f"{percent} is not a percentage")
    return integer_divide(col("pool") * percent, 100)
