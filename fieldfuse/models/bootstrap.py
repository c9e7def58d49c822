"""Exact bootstrap sampling for random forests, reproducible on any cluster.

Each tree samples n of the n rows with replacement. Rows are hashed into blocks by `sample_id`. A tree's n draws are
first allocated to blocks by a multinomial weighted by block size, then sampled from each block's rows, sorted by ID.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from fieldfuse.functions.draws import RandomDraws
from fieldfuse.models.matrices import to_column
from fieldfuse.runtime import checkpoint_to_shared_dir, ship_package

DRAWS = "draws"

# As with the seed, changing either value changes the samples.
ROWS_PER_BLOCK = 16_384
MIN_BLOCKS = 8


def add_bootstrap_counts(
    df: DataFrame, n_rows: int, n_trees: int, seed: int
) -> DataFrame:
    """Add `draws`, the number of times each tree sampled the row. A tree's sample is independent of `n_trees`."""
    ship_package(df.sparkSession)
    n_blocks = max(MIN_BLOCKS, math.ceil(n_rows / ROWS_PER_BLOCK))
    bucketed_df = df.withColumn(
        "_block",
        pmod(RandomDraws(seed, "sample_id").bits("bootstrap"), lit(n_blocks)).cast(
            "int"
        ),
    )
    block_ids, block_sizes = np.array(
        sorted(bucketed_df.groupBy("_block").count().collect())
    ).T
    block_draws = [
        np.random.default_rng([seed, tree]).multinomial(n_rows, block_sizes / n_rows)
        for tree in range(n_trees)
    ]
    block_draws_bc = df.sparkSession.sparkContext.broadcast(
        dict(zip(block_ids.tolist(), np.array(block_draws, np.int32).T))
    )

    def sample_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block_id = key[0].as_py()
        block = (
            pa.concat_batches(list(batches)).sort_by("sample_id").drop_columns("_block")
        )
        counts = np.empty((len(block), n_trees), np.int8)
        for tree, n_draws in enumerate(block_draws_bc.value[block_id]):
            sampled_idx = np.random.default_rng([seed, tree, block_id + 1]).integers(
                len(block), size=n_draws
            )
            counts[:, tree] = np.bincount(sampled_idx, minlength=len(block))
        yield block.append_column(DRAWS, to_column(counts))

    grouped = bucketed_df.repartitionById(n_blocks, "_block").groupBy("_block")
    return checkpoint_to_shared_dir(
        grouped.applyInArrow(
            sample_block, f"{df.schema.toDDL()}, {DRAWS} array<tinyint>"
        )
    )
