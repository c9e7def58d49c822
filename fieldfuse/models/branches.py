"""Distributed forests, split into in-memory top levels (`crown`) and a table of subtrees (`branches`).

Fully grown trees have about as many nodes as training rows, so they cannot be broadcast. Rows traverse the broadcast
crown and are then shuffled to their subtrees. Adjacent subtrees are grouped into shards (the `team` column), and a
row is sent to each shard at most once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from fieldfuse.models.bootstrap import DRAWS
from fieldfuse.models.forest import PROBABILITIES, Forest
from fieldfuse.models.matrices import to_column, to_matrix
from fieldfuse.models.scaler import SCALED
from fieldfuse.runtime import (
    MAX_FETCH_BYTES,
    MIB,
    checkpoint_to_shared_dir,
    run_in_parallel,
    ship_package,
)
from fieldfuse.sources import files
from fieldfuse.sources.tables import SCHEMAS, read_committed_table, write_table

BRANCH_SCHEMA = f"{SCHEMAS['forest_trees']}, branch bigint"

# Approximate number of (row, tree) pairs a task processes at a time.
PAIRS_PER_BATCH = 1_000_000

# Limit the pairs held in memory at once: with large trees, nearly every pair is routed with its own copy of the row.
PAIRS_PER_SLICE = 50_000

# Approximate number of nodes per shard. Each scoring task holds the subtrees of one shard.
NODES_PER_SHARD = 40_000


@dataclass(frozen=True)
class BranchedForest:
    """A distributed forest. Each row of `branches` is a subtree of `tree_id`, rooted at `crown` leaf index `branch`."""

    crown: Forest
    branches: DataFrame

    def in_memory(self) -> Forest:
        """Collect the full forest to the driver for broadcasting. Raise ValueError if it is too large."""
        n_nodes = self.branches.agg(F.sum(size("nodes"))).first()[0]
        if n_nodes * (32 + 8 * self.crown.n_classes) > MAX_FETCH_BYTES:
            raise ValueError(
                f"the forest is larger than {MAX_FETCH_BYTES // MIB} MiB; limit its depth"
            )
        subtrees = self.branches.toArrow()
        return self.crown.grafted(
            subtrees["branch"].to_numpy(),
            Forest.from_arrow(subtrees, self.crown.n_classes),
        )

    def parts(self) -> DataFrame:
        """Return the crown and subtrees as one tree table, with multiple rows per `tree_id`."""
        return self.crown.to_table(self.branches.sparkSession).union(
            self.branches.drop("branch")
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Return the class `probabilities` and `leaves` (the node reached in each tree) for each `sample_id`."""
        sizes = (
            self.branches.select("branch", "tree_id", size("nodes"))
            .toArrow()
            .sort_by("branch")
        )
        branch_ids, tree_ids, n_nodes = (column.to_numpy() for column in sizes.columns)
        global_offsets = np.cumsum(n_nodes) - n_nodes
        node_offsets = np.zeros(len(self.crown.feature), np.int32)
        node_offsets[branch_ids] = (
            global_offsets - global_offsets[np.searchsorted(tree_ids, tree_ids)]
        )
        node_offsets_bc = df.sparkSession.sparkContext.broadcast(node_offsets)
        n_classes = self.crown.n_classes
        shard_by_node = assign_shards_by_size(
            self.crown, branch_ids, n_nodes, NODES_PER_SHARD
        )
        routed_df = checkpoint_to_shared_dir(
            route_rows_to_shards(
                df.select("sample_id", SCALED), self.crown, shard_by_node
            )
        )
        grouped_rows, grouped_subtrees = (
            side.groupBy("task") for side in self._meet(routed_df, shard_by_node)
        )

        def score_shard(routed_rows: pa.Table, subtrees: pa.Table) -> pa.Table:
            return _traverse_subtrees(
                routed_rows,
                subtrees.sort_by("branch"),
                n_classes,
                node_offsets_bc.value,
            )

        schema = f"{routed_df.select('sample_id', 'team').schema.toDDL()}, leaves array<int>, votes array<double>"
        partial_scores_df = grouped_rows.cogroup(grouped_subtrees).applyInArrow(
            score_shard, schema
        )
        sorted_parts = sort_array(
            collect_list(struct("team", "leaves", "votes"))
        ).alias("parts")
        votes = aggregate(
            "parts.votes",
            lit([0.0] * n_classes),
            lambda acc, part: zip_with(acc, part, lambda x, y: x + y),
        )
        return (
            partial_scores_df.groupBy("sample_id")
            .agg(sorted_parts)
            .select(
                "sample_id",
                flatten("parts.leaves").alias("leaves"),
                transform(votes, lambda vote: vote / len(self.crown.roots)).alias(
                    PROBABILITIES
                ),
            )
        )

    def save(self, folder: str) -> None:
        run_in_parallel(
            self.branches.sparkSession,
            [
                lambda: write_table(
                    self.crown.to_table(self.branches.sparkSession), f"{folder}/crown"
                ),
                lambda: write_table(self.branches, f"{folder}/branches"),
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, n_classes: int) -> "BranchedForest":
        crown = Forest.from_table(
            read_committed_table(spark, f"{folder}/crown", "forest_trees"), n_classes
        )
        if not files.is_write_complete(spark, f"{folder}/branches"):
            raise FileNotFoundError(f"{folder}/branches is missing or incomplete")
        return cls(
            crown, spark.read.schema(BRANCH_SCHEMA).parquet(f"{folder}/branches")
        )

    def _meet(self, routed_df: DataFrame, shard_by_node: np.ndarray) -> list[DataFrame]:
        """Co-partition routed rows and subtrees by `task`, replicating hot shards across tasks to reduce skew."""
        pairs_by_shard = dict(
            routed_df.groupBy("team").agg(F.sum(size("branches"))).collect()
        )
        n_tasks = np.array(
            [
                math.ceil(pairs_by_shard.get(shard, 1) / PAIRS_PER_BATCH)
                for shard in range(shard_by_node.max() + 1)
            ]
        )
        branch_ids = np.flatnonzero(shard_by_node >= 0)
        task_ends = np.cumsum(n_tasks)
        task_ranges = {
            "first": (task_ends - n_tasks)[shard_by_node[branch_ids]],
            "last": task_ends[shard_by_node[branch_ids]] - 1,
        }
        # Safe to broadcast: this table is smaller than the crown, which already fits in memory.
        task_ranges_df = broadcast(
            routed_df.sparkSession.createDataFrame(
                pa.table({"branch": branch_ids, **task_ranges})
            )
        )
        joined_df = routed_df.withColumn("branch", col("branches")[0]).join(
            task_ranges_df, "branch"
        )
        sides = (
            joined_df.withColumn(
                "task", expr("first + pmod(hash(sample_id), last - first + 1)")
            ),
            self.branches.join(task_ranges_df, "branch").withColumn(
                "task", explode(sequence("first", "last"))
            ),
        )
        return [
            side.drop("first", "last").repartition(int(task_ends[-1]), "task")
            for side in sides
        ]


def assign_shards_by_size(
    crown: Forest, branch_ids: np.ndarray, sizes: np.ndarray, shard_size: int
) -> np.ndarray:
    """Return the shard ID of each crown node, or -1 for nodes not in `branch_ids`, which must be sorted ascending.

    Only a shard's last subtree can push it over `shard_size`.
    """
    shard_by_node = np.full(len(crown.feature), -1, np.int32)
    shard_by_node[branch_ids] = np.unique(
        (np.cumsum(sizes) - sizes) // shard_size, return_inverse=True
    )[1]
    return shard_by_node


def slice_batches_by_pairs(
    batches: Iterator[pa.RecordBatch], crown: Forest, n_pairs: int = PAIRS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    step = max(1, n_pairs // len(crown.roots))
    return (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    )


def route_rows_to_shards(
    df: DataFrame, crown: Forest, shard_by_node: np.ndarray
) -> DataFrame:
    """Emit each row once per shard (`team`) it reaches, along with the `branches` it reaches in that shard.

    If `draws` is present, only trees that sampled the row are used, and `draws` is filtered to match `branches`.
    """
    ship_package(df.sparkSession)
    routing_bc = df.sparkSession.sparkContext.broadcast((crown, shard_by_node))

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_crown, shard_lookup = routing_bc.value
        for batch in slice_batches_by_pairs(batches, local_crown, PAIRS_PER_SLICE):
            crown_leaves = local_crown.leaves(to_matrix(batch[SCALED]))
            draws = (
                to_matrix(batch[DRAWS])
                if DRAWS in batch.column_names
                else np.ones(crown_leaves.shape, np.int8)
            )
            row_idx, tree_idx = np.nonzero(
                (shard_lookup[crown_leaves] >= 0) & (draws > 0)
            )
            shard_ids = shard_lookup[crown_leaves[row_idx, tree_idx]]
            group_starts = np.flatnonzero(
                np.diff(row_idx, prepend=-1) | np.diff(shard_ids, prepend=-1)
            )
            offsets = np.append(group_starts, len(row_idx))
            columns = {
                name: (
                    pa.ListArray.from_arrays(offsets, draws[row_idx, tree_idx])
                    if name == DRAWS
                    else column.take(row_idx[group_starts])
                )
                for name, column in zip(batch.column_names, batch.columns)
            }
            branch_lists = pa.ListArray.from_arrays(
                offsets, crown_leaves[row_idx, tree_idx]
            )
            yield pa.record_batch(
                columns | {"team": shard_ids[group_starts], "branches": branch_lists}
            )

    return df.mapInArrow(
        route_batches, f"{df.schema.toDDL()}, team int, branches array<bigint>"
    )


def _traverse_subtrees(
    routed_rows: pa.Table, subtrees: pa.Table, n_classes: int, node_offsets: np.ndarray
) -> pa.Table:
    """Return the leaves each routed row reaches and the sum of their class probabilities."""
    forest = Forest.from_arrow(subtrees, n_classes)
    shard_branch_ids = subtrees["branch"].to_numpy()
    step = max(1, PAIRS_PER_SLICE // len(subtrees["tree_id"].unique()))
    slices = (
        routed_rows.slice(start, step)
        for start in range(0, max(len(routed_rows), 1), step)
    )
    return pa.concat_tables(
        _traverse_slice(row_slice, forest, shard_branch_ids, node_offsets)
        for row_slice in slices
    )


def _traverse_slice(
    routed_rows: pa.Table,
    forest: Forest,
    shard_branch_ids: np.ndarray,
    node_offsets: np.ndarray,
) -> pa.Table:
    branch_lists = routed_rows["branches"].combine_chunks()
    branch_ids = branch_lists.flatten().to_numpy()
    row_idx = branch_lists.value_parent_indices().to_numpy()
    roots = leaves = forest.roots[np.searchsorted(shard_branch_ids, branch_ids)]
    if len(routed_rows):
        leaves = forest.descend(
            roots, to_matrix(routed_rows[SCALED].combine_chunks()), row_idx
        )
    offsets = np.searchsorted(row_idx, np.arange(len(routed_rows) + 1))
    leaf_ids = pa.ListArray.from_arrays(
        offsets, (node_offsets[branch_ids] + leaves - roots).astype(np.int32)
    )
    votes = to_column(np.add.reduceat(forest.shares[leaves], offsets[:-1]))
    return (
        routed_rows.select(["sample_id", "team"])
        .append_column("leaves", leaf_ids)
        .append_column("votes", votes)
    )
