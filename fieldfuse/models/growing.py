"""Train a class-balanced random forest (Breiman, 2001) with exact splits and identical results on any cluster.

The upper levels of each tree are built one at a time without shuffling the training rows: tasks count classes by node
and value, and Spark aggregates these histograms to select each node's split. Once a node is small enough, its rows are
shuffled to a single task, which builds the entire subtree (Panda et al., 2009). Both phases use `SplitCriterion`, so
the point at which training switches between them does not affect the result.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lead,
    lit,
    percentile_approx,
    posexplode,
    row_number,
)

from fieldfuse.functions.draws import DEFAULT_SEED, splitmix64
from fieldfuse.models.bootstrap import DRAWS, add_bootstrap_counts
from fieldfuse.models.branches import (
    BRANCH_SCHEMA,
    BranchedForest,
    slice_batches_by_pairs,
    assign_shards_by_size,
    route_rows_to_shards,
)
from fieldfuse.models.cuts import SplitCriterion, NodeSplits, ForestBuilder
from fieldfuse.models.forest import LEAF
from fieldfuse.models.matrices import to_matrix
from fieldfuse.models.scaler import SCALED
from fieldfuse.operators.encoding import CLASS_CODE, class_weights
from fieldfuse.runtime import checkpoint_to_shared_dir, run_in_parallel, task_count

# Subtrees are packed into shards of roughly this many rows, with one task per shard.
ROWS_PER_SHARD = 50_000


@dataclass(frozen=True)
class ForestSettings:
    """Forest training settings. With `max_depth=None`, trees grow until their leaves are pure or cannot be split.

    Subtrees of up to `task_rows` distinct rows are built in one task. This bounds memory without affecting the trees.
    """

    n_trees: int = 300
    max_depth: int | None = 12
    min_leaf_rows: int = 3
    task_rows: int = 250_000
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.n_trees, self.min_leaf_rows, self.task_rows) < 1:
            raise ValueError("n_trees, min_leaf_rows and task_rows must be at least 1")


DEFAULT_FOREST = ForestSettings()


def grow_forest(
    df: DataFrame, n_features: int, n_classes: int, settings: ForestSettings
) -> tuple[BranchedForest, DataFrame]:
    """Fit a forest to the `scaled` features and class codes in `df`, which must have a unique `sample_id`.

    Also returns those three columns with the per-tree bootstrap counts in `draws`.
    """
    df, n_bins = df.select("sample_id", CLASS_CODE, SCALED), task_count(df.sparkSession)
    quantiles = [step / n_bins for step in range(1, n_bins + 1)]
    class_stats, bin_edges = run_in_parallel(
        df.sparkSession,
        [
            class_weights(df, CLASS_CODE).collect,
            df.agg(
                *(
                    percentile_approx(col(SCALED)[feature], quantiles)
                    for feature in range(n_features)
                )
            ).first,
        ],
    )
    if not class_stats:
        raise ValueError("there are no rows to fit the forest on")
    weights = [
        next((row.weight for row in class_stats if row[CLASS_CODE] == code), 0.0)
        for code in range(n_classes)
    ]
    max_depth = math.inf if settings.max_depth is None else settings.max_depth
    criterion = SplitCriterion(weights, n_features, settings.min_leaf_rows, max_depth)
    samples = add_bootstrap_counts(
        df, sum(row.n for row in class_stats), settings.n_trees, settings.seed
    )

    roots = np.arange(settings.n_trees)
    keys = splitmix64(
        splitmix64(np.full_like(roots, settings.seed)) + roots.view(np.uint64)
    )
    builder = ForestBuilder(
        criterion,
        keys,
        np.zeros_like(roots),
        _compute_root_counts(samples, criterion, settings.n_trees),
    )
    level = roots
    while len(level := level[builder.may_split(level)]):
        children = _split_level(samples, builder, level, np.array(bin_edges))
        level = children[builder.tallies[children, -1] > settings.task_rows]
    return _grow_subtrees(samples, builder, settings.task_rows), samples


def _compute_root_counts(
    samples: DataFrame, criterion: SplitCriterion, n_trees: int
) -> np.ndarray:
    grouped = samples.select(CLASS_CODE, posexplode(DRAWS).alias("tree", "n")).groupBy(
        "tree", CLASS_CODE
    )
    counts = np.zeros((n_trees, criterion.n_classes + 1), np.int64)
    for tree, code, n_draws, n_rows in grouped.agg(
        F.sum("n"), count_if(col("n") > 0)
    ).collect():
        counts[tree, [code, -1]] += n_draws, n_rows
    return counts


def _split_level(
    samples: DataFrame, builder: ForestBuilder, level: np.ndarray, bin_edges: np.ndarray
) -> np.ndarray:
    """Split the nodes in `level` and return their children.

    A node evaluates the remaining features only if its initial feature subset has no valid split.
    """
    criterion, children = builder.rule, []
    for attempts in (
        np.arange(criterion.n_tried),
        np.arange(criterion.n_tried, criterion.n_features),
    ):
        if len(attempts) and len(level := level[builder.feature[level] == LEAF]):
            attempt_lookup = np.full(
                (len(builder.keys), criterion.n_features), -1, np.int16
            )
            attempt_lookup[
                level[:, None], builder.feature_orders(level)[:, attempts]
            ] = attempts
            state_bc = samples.sparkSession.sparkContext.broadcast(
                (*builder.as_forest(), attempt_lookup)
            )
            histograms = checkpoint_to_shared_dir(
                _build_histograms(samples, criterion, state_bc, bin_edges)
            )
            best_splits = _best_cuts(histograms, criterion).toArrow().sort_by("node")
            state_bc.destroy()
            nodes, features, below, above, *left = (
                column.to_numpy() for column in best_splits.columns
            )
            children.append(
                builder.split(
                    NodeSplits(nodes, features, below, above, np.column_stack(left))
                )
            )
    return np.concatenate(children)


def _count_column_names(criterion: SplitCriterion) -> list[str]:
    return [*(f"draws_{code}" for code in range(criterion.n_classes)), "n_rows"]


def _build_histograms(
    samples: DataFrame,
    criterion: SplitCriterion,
    state_bc: Broadcast,
    bin_edges: np.ndarray,
) -> DataFrame:
    """Aggregate class and row counts by `node`, candidate `feature` and `value`.

    `turn` is the feature's position in the node's evaluation order. Values increase with `bin`.
    """
    key_cols = ["node", "turn", "feature", "bin", "value"]
    count_cols = _count_column_names(criterion)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        forest, node_ids, attempt_lookup = state_bc.value
        for batch in slice_batches_by_pairs(batches, forest):
            values = to_matrix(batch[SCALED])
            labels = batch[CLASS_CODE].to_numpy()
            draws = to_matrix(batch[DRAWS])
            nodes = node_ids[forest.leaves(values)]
            for feature, edges in enumerate(bin_edges):
                distinct, ranks = np.unique(values[:, feature], return_inverse=True)
                rows, trees = np.nonzero(
                    (attempt_lookup[nodes, feature] >= 0) & (draws > 0)
                )
                group_keys, group_ids = np.unique(
                    nodes[rows, trees] * len(distinct) + ranks[rows],
                    return_inverse=True,
                )
                node = group_keys // len(distinct)
                value = distinct[group_keys % len(distinct)]
                attempt = attempt_lookup[node, feature].astype(np.int64)
                bins = np.searchsorted(edges, value)
                counts = criterion.tallies(
                    group_ids, len(group_keys), labels[rows], draws[rows, trees]
                )
                yield pa.record_batch(
                    [
                        node,
                        attempt,
                        np.full_like(node, feature),
                        bins,
                        value,
                        *counts.T,
                    ],
                    key_cols + count_cols,
                )

    schema = ", ".join(
        f"{name} {'double' if name == 'value' else 'bigint'}"
        for name in key_cols + count_cols
    )
    return (
        samples.drop("sample_id")
        .mapInArrow(compute_partial_counts, schema)
        .groupBy(key_cols)
        .agg(*(F.sum(c).alias(c) for c in count_cols))
    )


def _best_cuts(histograms: DataFrame, criterion: SplitCriterion) -> DataFrame:
    """Select the best split for each node, with columns in `NodeSplits` field order.

    Cumulative counts are computed in parallel per bin, then offset by the totals of the preceding bins.
    """
    count_cols = _count_column_names(criterion)
    bin_keys = ["node", "turn", "bin"]
    feature_window = Window.partitionBy("node", "turn").orderBy("bin")
    bin_window = Window.partitionBy(bin_keys).orderBy("value")
    preceding_bins, all_bins = (
        feature_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    bins = histograms.groupBy(bin_keys).agg(
        F.min("value").alias("least"), *(F.sum(name).alias(name) for name in count_cols)
    )
    bins = bins.select(
        *bin_keys,
        lead("least").over(feature_window).alias("next_bin"),
        *(
            coalesce(F.sum(name).over(preceding_bins), lit(0)).alias(f"earlier_{name}")
            for name in count_cols
        ),
        *(F.sum(name).over(all_bins).alias(f"whole_{name}") for name in count_cols),
    )
    running_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidates = histograms.join(bins.hint("shuffle_hash"), bin_keys).select(
        "node",
        "turn",
        "feature",
        "value",
        coalesce(lead("value").over(bin_window), "next_bin").alias("above"),
        *(
            (col(f"earlier_{name}") + F.sum(name).over(running_window)).alias(
                f"left_{name}"
            )
            for name in count_cols
        ),
        *(f"whole_{name}" for name in count_cols),
    )
    left = [col(f"left_{name}") for name in count_cols]
    right = [col(f"whole_{name}") - col(f"left_{name}") for name in count_cols]
    sort_keys = (
        greatest("turn", lit(criterion.n_tried - 1)),
        desc("merit"),
        "turn",
        "value",
    )
    valid_splits = candidates.filter(criterion.allows(left, right)).withColumn(
        "merit", criterion.merit(left, right)
    )
    ranked = valid_splits.withColumn(
        "place", row_number().over(Window.partitionBy("node").orderBy(*sort_keys))
    )
    return ranked.filter("place = 1").select("node", "feature", "value", "above", *left)


def _grow_subtrees(
    samples: DataFrame, builder: ForestBuilder, max_subtree_rows: int
) -> BranchedForest:
    spark, (forest, node_ids) = samples.sparkSession, builder.as_forest()
    leaves = np.flatnonzero(forest.feature == LEAF)
    n_rows = builder.tallies[node_ids[leaves], -1]
    # Leaves above the row limit are final; otherwise the distributed phase would have split them.
    is_splittable = builder.may_split(node_ids[leaves]) & (n_rows <= max_subtree_rows)
    shard_ids = assign_shards_by_size(
        forest, leaves[is_splittable], n_rows[is_splittable], ROWS_PER_SHARD
    )
    state_bc = spark.sparkContext.broadcast((builder, node_ids))

    def train_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = pa.concat_batches(list(batches))
        rows = shard["branches"].value_parent_indices().to_numpy()
        subtree_ids, nodes = np.unique(shard["branches"].flatten(), return_inverse=True)
        sample_arrays = (
            to_matrix(shard[SCALED])[rows],
            shard[CLASS_CODE].to_numpy()[rows],
            shard[DRAWS].flatten().to_numpy(),
        )
        yield _build_subtree_batch(
            *state_bc.value, subtree_ids, (nodes, *sample_arrays)
        )

    routed = route_rows_to_shards(
        samples.select(CLASS_CODE, SCALED, DRAWS), forest, shard_ids
    )
    tables = [
        routed.repartitionById(int(shard_ids.max()) + 1 or 1, "team")
        .groupBy("team")
        .applyInArrow(train_shard, BRANCH_SCHEMA)
    ]
    if not is_splittable.all():
        tables.append(
            spark.createDataFrame(
                pa.table(
                    _build_subtree_batch(builder, node_ids, leaves[~is_splittable])
                )
            )
        )
    return BranchedForest(
        forest, checkpoint_to_shared_dir(functools.reduce(DataFrame.union, tables))
    )


def _build_subtree_batch(
    builder: ForestBuilder,
    node_ids: np.ndarray,
    subtree_ids: np.ndarray,
    training_data: tuple = (),
) -> pa.RecordBatch:
    """Build a subtree at each leaf index in `subtree_ids`. Without `training_data`, each subtree is a single leaf."""
    nodes = node_ids[subtree_ids]
    subtree_builder = ForestBuilder(
        builder.rule, builder.keys[nodes], builder.depths[nodes], builder.tallies[nodes]
    )
    if training_data:
        subtree_builder.grow_out(*training_data)
    return (
        subtree_builder.as_forest()[0]
        .to_arrow(builder.trees[nodes])
        .append_column("branch", pa.array(subtree_ids))
    )
