"""Random forests stored as tables of trees.

Each row holds one tree's `class_codes` and `nodes`, root first. Any forest with this schema can be scored,
regardless of how it was trained.
"""

import functools
import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit, posexplode, sort_array, struct

from fieldfuse.models.matrices import matrix_udf, to_column
from fieldfuse.models.scaler import SCALED
from fieldfuse.operators.encoding import FEATURES
from fieldfuse.runtime import MIB, broadcast_once, collect_small_table

PROBABILITIES = "probabilities"
LEAF = -1
MAX_TREES = 10_000
PATHS_PER_BLOCK = 8_192
NODES_PER_BLOCK = 32_768

# Spark serializes each batch of a local table into a task, and clusters reject tasks over `spark.rpc.message.maxSize`.
BATCH_BYTES = 8 * MIB


@dataclass(frozen=True, eq=False)
class TreeNodes:
    """Flat node arrays. `roots` and `children` (left, right) hold node indices; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray

    def leaves(self, scaled: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches in each tree, with shape (rows, trees)."""
        return self.descend(self.roots, scaled, np.arange(len(scaled))[:, None])

    def descend(
        self, nodes: np.ndarray, scaled: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Traverse from `nodes` to the leaves for the given `rows` of `scaled`, one vectorized step per level."""
        nodes, row_offsets = np.broadcast_arrays(nodes, rows * scaled.shape[1])
        while (feature := self.feature.take(nodes)).max() > LEAF:
            goes_right = scaled.take(row_offsets + feature) > self.threshold.take(nodes)
            nodes = self.children.take(2 * nodes + goes_right)
        return nodes


@dataclass(frozen=True, eq=False)
class ForestScorer(TreeNodes):
    """Compact forest for scoring on Python workers. Leaves come first, with their class probabilities in `shares`."""

    shares: np.ndarray

    def probabilities(self, scaled: np.ndarray) -> np.ndarray:
        """Return each row's leaf class probabilities, averaged over all trees."""
        # Process a few trees at a time so their nodes stay in the CPU cache.
        step = max(1, PATHS_PER_BLOCK // len(scaled))
        votes = np.zeros((len(scaled), self.shares.shape[1]))
        for start in range(0, len(self.roots), step):
            for leaves in self.descend(
                self.roots[start : start + step, None], scaled, np.arange(len(scaled))
            ):
                votes += self.shares.take(leaves, axis=0)
        return votes / len(self.roots)


@dataclass(frozen=True, eq=False)
class Forest(TreeNodes):
    """A random forest with each tree's nodes stored contiguously.

    `weights` has one column per class, which is 0 for trees trained without that class.
    """

    weights: np.ndarray

    @classmethod
    def from_table(cls, trees: DataFrame, n_classes: int) -> "Forest":
        table = collect_small_table(trees, "the forest", MAX_TREES).sort_by("tree_id")
        if not table.num_rows:
            raise ValueError("there is no fitted forest")
        return cls.from_arrow(table, n_classes)

    @classmethod
    def from_arrow(cls, table: pa.Table, n_classes: int) -> "Forest":
        node_lists = (
            table["nodes"].chunk(0)
            if table["nodes"].num_chunks == 1
            else table["nodes"].combine_chunks()
        )
        nodes = node_lists.flatten()
        tree_indices = node_lists.value_parent_indices().to_numpy()
        roots = np.searchsorted(tree_indices, np.arange(table.num_rows))

        feature = nodes.field("feature").to_numpy()
        children = (
            np.stack([nodes.field("left_child"), nodes.field("right_child")], axis=1)
            + roots[tree_indices, None]
        )
        leaves = np.flatnonzero(feature == LEAF)
        children[leaves] = leaves[:, None]

        # Fill in blocks, because the index arrays use several times as much memory as the weights.
        weights = np.zeros((len(nodes), n_classes))
        for start in range(0, len(nodes), NODES_PER_BLOCK):
            block = slice(start, start + NODES_PER_BLOCK)
            weight_lists = nodes.field("weights")[block]
            codes = pc.list_flatten(
                table["class_codes"].take(tree_indices[block])
            ).to_numpy()
            weights[start + weight_lists.value_parent_indices().to_numpy(), codes] = (
                weight_lists.flatten().to_numpy()
            )
        return cls(
            roots, feature, nodes.field("threshold").to_numpy(), children, weights
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree. Each batch stays within roughly `BATCH_BYTES`, not counting its last tree."""
        trees = self.to_arrow(np.arange(len(self.roots)))
        _, starts = np.unique(
            self.roots * (trees.nbytes / len(self.feature)) // BATCH_BYTES,
            return_index=True,
        )
        batches = [
            trees[start:stop]
            for start, stop in itertools.pairwise([*starts, len(trees)])
        ]
        return spark.createDataFrame(pa.Table.from_batches(batches))

    def to_arrow(self, tree_ids: np.ndarray) -> pa.RecordBatch:
        offsets = np.append(self.roots, len(self.feature))
        node_roots = np.repeat(self.roots, np.diff(offsets))
        left, right = np.where(
            self.feature == LEAF, LEAF, self.children.T - node_roots
        ).astype(np.int32)
        nodes = {
            "feature": self.feature,
            "threshold": self.threshold,
            "left_child": left,
            "right_child": right,
        }
        all_classes = np.arange(self.n_classes, dtype=np.int32)
        return pa.record_batch(
            {
                "tree_id": tree_ids,
                "class_codes": to_column(np.tile(all_classes, (len(self.roots), 1))),
                "nodes": pa.ListArray.from_arrays(
                    offsets, to_column(nodes | {"weights": self.weights})
                ),
            }
        )

    @property
    def n_classes(self) -> int:
        return self.weights.shape[1]

    def score(
        self,
        df: DataFrame,
        features_col: Column | str = SCALED,
        output_col: str = PROBABILITIES,
    ) -> DataFrame:
        """Add class probabilities computed from an array column of scaled features."""
        predict_bc = broadcast_once(
            df.sparkSession, self, PROBABILITIES, self.voter.probabilities
        )
        return df.withColumn(
            output_col,
            matrix_udf(df.sparkSession, predict_bc, "array<double>")(features_col),
        )

    def probabilities(self, scaled: np.ndarray) -> np.ndarray:
        return self.voter.probabilities(scaled)

    def cut(self, n_trees: int, max_depth: float = math.inf) -> "Forest":
        """Return the first `n_trees` trees, pruned to `max_depth`, with each tree's nodes in breadth-first order."""
        levels = [self.roots[:n_trees]]
        tree_ids = [np.arange(len(self.roots))[:n_trees]]
        while len(levels) <= max_depth and len(levels[-1]):
            is_internal = self.feature[levels[-1]] != LEAF
            levels.append(self.children[levels[-1][is_internal]].ravel())
            tree_ids.append(tree_ids[-1][is_internal].repeat(2))
        feature = self.feature.copy()
        threshold = self.threshold.copy()
        children = self.children.copy()
        feature[levels[-1]], threshold[levels[-1]], children[levels[-1]] = (
            LEAF,
            0,
            levels[-1][:, None],
        )
        retained_nodes = np.concatenate(levels)[
            np.argsort(np.concatenate(tree_ids), kind="stable")
        ]
        return Forest(levels[0], feature, threshold, children, self.weights).rearranged(
            retained_nodes
        )

    def grafted(self, leaves: np.ndarray, subtrees: "Forest") -> "Forest":
        """Return a forest with each of `leaves` replaced by the corresponding tree in `subtrees`."""
        index_map = np.arange(len(self.feature))
        index_map[leaves] = len(self.feature) + subtrees.roots
        return Forest(
            index_map[self.roots],
            np.concatenate([self.feature, subtrees.feature]),
            np.concatenate([self.threshold, subtrees.threshold]),
            np.concatenate(
                [index_map[self.children], len(self.feature) + subtrees.children]
            ),
            np.concatenate([self.weights, subtrees.weights]),
        ).cut(len(self.roots))

    def rearranged(self, nodes: np.ndarray) -> "Forest":
        """Return a forest of `nodes`, reindexed in the given order. They must include every root and child."""
        index_map = np.empty(len(self.feature), np.int64)
        index_map[nodes] = np.arange(len(nodes))
        roots = index_map[self.roots]
        children = index_map[self.children[nodes]]
        return Forest(
            roots,
            self.feature[nodes],
            self.threshold[nodes],
            children,
            self.weights[nodes],
        )

    @functools.cached_property
    def shares(self) -> np.ndarray:
        """Normalized class weights for each node."""
        return _normalize_weights(self.weights)

    @functools.cached_property
    def voter(self) -> ForestScorer:
        order = np.argsort(self.feature != LEAF, kind="stable")
        index_map = np.empty(len(order), np.int32)
        index_map[order] = np.arange(len(order))
        roots = index_map[self.roots]
        children = index_map[self.children][order]
        leaf_probabilities = _normalize_weights(self.weights[self.feature == LEAF])
        return ForestScorer(
            roots,
            self.feature[order],
            self.threshold[order],
            children,
            leaf_probabilities,
        )


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    totals = weights.sum(axis=1, keepdims=True)
    return weights / np.where(totals > 0, totals, 1.0)


def feature_importance(
    trees: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each feature's `importance` (mean fraction of per-tree Gini gain) and `rank`, most important first.

    A tree may span multiple rows, each holding part of it.
    """
    if trees.isEmpty():
        raise ValueError("there is no fitted forest")
    weight_sum = "aggregate(node.weights, 0D, (so_far, w) -> so_far + w)"
    sum_sq = "aggregate(node.weights, 0D, (so_far, w) -> so_far + w * w)"
    impurities = expr(
        f"transform(nodes, node -> {weight_sum} - coalesce(try_divide({sum_sq}, {weight_sum}), 0))"
    )
    nodes = trees.withColumn("impurity", impurities).select(
        "tree_id", "impurity", posexplode("nodes")
    )
    splits = nodes.filter(f"col.feature != {LEAF}").selectExpr(
        "tree_id",
        "col.feature",
        "impurity[pos] - impurity[col.left_child] - impurity[col.right_child] AS gain",
    )
    # Trees with zero total gain produce nulls, which `avg` ignores.
    tree_importances = splits.groupBy("tree_id").agg(
        *(
            expr(f"try_divide(sum(if(feature = {i}, gain, 0)), sum(gain)) AS share_{i}")
            for i in range(len(features))
        )
    )
    entries = (
        struct(
            expr(f"-coalesce(avg(share_{i}), 0) AS negated"), lit(name).alias("feature")
        )
        for i, name in enumerate(features)
    )
    ranked = tree_importances.agg(sort_array(array(*entries)).alias("entries")).select(
        posexplode("entries")
    )
    return ranked.selectExpr(
        "col.feature", "-col.negated AS importance", "pos + 1 AS rank"
    )
