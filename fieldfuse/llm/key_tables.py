"""Count 64-bit keys across a corpus, and sum a lookup table's weights over each document's keys.

The tables grow with the corpus. A bounded number of the most frequent keys are broadcast and looked up map-side.
All other keys go through a shuffle join, which cannot be skewed because the hot keys are excluded.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
)

from fieldfuse.llm.arrays import to_list_array, segment_sums, count_by_key
from fieldfuse.llm.frames import Columns, Store, map_texts
from fieldfuse.runtime import MIB

# Maps texts to a flat array of signed integer keys and the offsets of each text in that array.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_KEYS = 1_000_000
COUNTING_SLICE_BYTES = 4 * MIB


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count the occurrences of each `key` in all texts (`n_all`) and in those not `held_out` (`n_train`)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        (train_keys, train_counts), (held_out_keys, held_out_counts) = (
            count_by_key(extract_keys(batch["text"].filter(mask))[0])
            for mask in (~held_out, held_out)
        )
        return {
            "key": np.concatenate([train_keys, held_out_keys]),
            "n_train": np.concatenate([train_counts, np.zeros_like(held_out_counts)]),
            "n_all": np.concatenate([train_counts, held_out_counts]),
        }

    partial_counts = map_texts(
        texts,
        count_batch,
        "key bigint, n_train bigint, n_all bigint",
        slice_bytes=COUNTING_SLICE_BYTES,
    )
    return partial_counts.groupBy("key").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")
    )


def sum_weights(
    texts: DataFrame, extract_keys: KeyExtractor, key_table: DataFrame, store: Store
) -> DataFrame:
    """For each row of `texts`, return `doc_id`, `held_out`, `n_keys` and the sum of each weight over its keys.

    `key_table` must contain every `key` in the texts with its `n_all` count; its other columns are the weights.
    """
    weight_cols = [name for name in key_table.columns if name not in ("key", "n_all")]
    frequent_keys = key_table.where(
        col("n_all") >= _find_broadcast_threshold(key_table)
    ).toArrow()
    # Append a sentinel weight of 0 for keys that are not broadcast, which `get_indexer` maps to -1.
    weights = {
        name: np.append(frequent_keys[name].to_numpy(), 0.0) for name in weight_cols
    }
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        (pd.Index(frequent_keys["key"].to_numpy()), weights)
    )

    def sum_frequent_weights(batch: pa.RecordBatch) -> Columns:
        (keys, offsets), (index, columns) = (
            extract_keys(batch["text"]),
            broadcast_lookup.value,
        )
        weight_indices = index.get_indexer(keys)
        rare_positions = np.flatnonzero(weight_indices < 0)
        return {
            **{name: batch[name] for name in ("row_id", "doc_id", "held_out")},
            **{
                name: segment_sums(column[weight_indices], offsets, np.float64)
                for name, column in columns.items()
            },
            "n_keys": np.diff(offsets),
            "rare_keys": to_list_array(
                keys[rare_positions], np.searchsorted(rare_positions, offsets)
            ),
        }

    schema = "row_id bigint, doc_id bigint, held_out boolean, n_keys bigint, rare_keys array<bigint>"
    schema += "".join(f", {name} double" for name in weight_cols)
    try:
        partial_sums = store(
            map_texts(
                texts.withColumn("row_id", monotonically_increasing_id()),
                sum_frequent_weights,
                schema,
            )
        )
    finally:
        broadcast_lookup.destroy()
    rare_weights = partial_sums.select(
        "row_id", explode("rare_keys").alias("key")
    ).join(key_table.hint("merge"), "key")
    rare_sums = rare_weights.groupBy("row_id").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in weight_cols)
    )
    total_cols = [
        (col(name) + coalesce(f"rare_{name}", lit(0.0))).alias(name)
        for name in weight_cols
    ]
    return partial_sums.join(rare_sums, "row_id", "left").select(
        "doc_id", "held_out", "n_keys", *total_cols
    )


def _find_broadcast_threshold(key_table: DataFrame) -> int:
    """Return the smallest power of two such that at most `MAX_BROADCAST_KEYS` keys have `n_all` at or above it."""
    n_keys = 0
    for bit_length, count in sorted(
        key_table.groupBy(length(F.bin("n_all"))).count().collect(), reverse=True
    ):
        n_keys += count
        if n_keys > MAX_BROADCAST_KEYS:
            return 2**bit_length
    return 1
