"""Decision tree split selection, shared by distributed splitting of large nodes and task-local splitting of small ones.

Each node evaluates features in a random order determined by its path. Among the first `n_tried` features, it selects
the split with the highest weighted Gini gain that leaves enough distinct rows on both sides. If there is none, it falls
back to the next feature with a valid split. Ties go to the earlier feature, then the lower value. Counts are integers,
so results do not depend on aggregation order.

A count vector (one row of `tallies`) holds the bootstrap count of each class, followed by the distinct row count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column

from fieldfuse.functions.draws import splitmix64
from fieldfuse.functions.numeric import total
from fieldfuse.models.forest import LEAF, Forest

Numbers = TypeVar("Numbers", np.ndarray, Column)


@dataclass(frozen=True)
class SplitCriterion:
    class_weights: Sequence[float]
    n_features: int
    min_leaf_rows: int
    max_depth: float

    @property
    def n_tried(self) -> int:
        return math.isqrt(self.n_features)

    @property
    def n_classes(self) -> int:
        return len(self.class_weights)

    def allows(self, left: Sequence[Numbers], right: Sequence[Numbers]) -> Numbers:
        return (left[-1] >= self.min_leaf_rows) & (right[-1] >= self.min_leaf_rows)

    def merit(self, left: Sequence[Numbers], right: Sequence[Numbers]) -> Numbers:
        """Return the Gini gain plus a per-node constant. Spark and NumPy give bit-identical results."""

        def purity(counts: Sequence[Numbers]) -> Numbers:
            weighted_counts = [
                count * weight for count, weight in zip(counts, self.class_weights)
            ]
            return total(count * count for count in weighted_counts) / total(
                weighted_counts
            )

        return purity(left) + purity(right)

    def tallies(
        self,
        group_ids: np.ndarray,
        n_groups: int,
        labels: np.ndarray,
        draws: np.ndarray,
    ) -> np.ndarray:
        """Compute the count vector for each group of rows."""
        width = self.n_classes + 1
        counts = (
            np.bincount(group_ids * width + labels, draws, n_groups * width)
            .astype(np.int64)
            .reshape(-1, width)
        )
        counts[:, -1] = np.bincount(group_ids, minlength=n_groups)
        return counts


class NodeSplits(NamedTuple):
    """Splits for `nodes`, each between feature values `below` and `above`. `left` holds the left child's counts."""

    nodes: np.ndarray
    features: np.ndarray
    below: np.ndarray
    above: np.ndarray
    left: np.ndarray


class ForestBuilder:
    """Builds trees incrementally. Node IDs follow creation order, roots first; `trees` maps each node to its root."""

    def __init__(
        self,
        criterion: SplitCriterion,
        keys: np.ndarray,
        depths: np.ndarray,
        counts: np.ndarray,
    ):
        self.rule = criterion
        self.keys = keys
        self.depths = depths
        self.tallies = counts
        self.n_trees = len(keys)
        self.trees = np.arange(len(keys))
        self.feature = np.full(len(keys), LEAF, np.int32)
        self.threshold = np.zeros(len(keys))
        self.children = np.column_stack([self.trees, self.trees])

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        class_counts = self.tallies[nodes, :-1]
        n_rows = self.tallies[nodes, -1]
        is_impure = np.count_nonzero(class_counts, axis=1) > 1
        return (
            is_impure
            & (n_rows >= 2 * self.rule.min_leaf_rows)
            & (self.depths[nodes] < self.rule.max_depth)
        )

    def feature_orders(self, nodes: np.ndarray) -> np.ndarray:
        """Return all feature indices in evaluation order for each node."""
        return np.argsort(
            splitmix64(
                self.keys[nodes, None] ^ splitmix64(np.arange(self.rule.n_features))
            ),
            axis=1,
        )

    def split(self, splits: NodeSplits) -> np.ndarray:
        """Add two children to each node in `splits` and return the new node IDs."""
        child_ids = len(self.keys) + np.arange(2 * len(splits.nodes))
        midpoints = splits.below / 2 + splits.above / 2
        self.threshold[splits.nodes] = np.where(
            midpoints < splits.above, midpoints, splits.below
        )
        self.feature[splits.nodes], self.children[splits.nodes] = (
            splits.features,
            child_ids.reshape(2, -1).T,
        )
        parents = np.tile(splits.nodes, 2)
        self.keys = np.concatenate(
            [
                self.keys,
                splitmix64(self.keys[splits.nodes]),
                splitmix64(~self.keys[splits.nodes]),
            ]
        )
        self.tallies = np.concatenate(
            [self.tallies, splits.left, self.tallies[splits.nodes] - splits.left]
        )
        self.depths = np.append(self.depths, self.depths[parents] + 1)
        self.trees = np.append(self.trees, self.trees[parents])
        self.feature = np.pad(self.feature, (0, len(child_ids)), constant_values=LEAF)
        self.threshold = np.pad(self.threshold, (0, len(child_ids)))
        self.children = np.concatenate(
            [self.children, np.column_stack([child_ids, child_ids])]
        )
        return child_ids

    def grow_out(
        self,
        nodes: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray,
        draws: np.ndarray,
    ) -> None:
        """Grow trees level by level until no node can be split. Input row i starts in node `nodes[i]`."""
        ranks = np.column_stack(
            [np.unique(column, return_inverse=True)[1] for column in values.T]
        )
        rows = np.arange(len(nodes))
        level = np.arange(self.n_trees)
        while len(level := level[self.may_split(level)]):
            positions = np.full(len(self.keys), -1)
            positions[level] = np.arange(len(level))
            rows = rows[positions[nodes] >= 0]
            nodes = nodes[positions[nodes] >= 0]
            splits = self._best_cuts(
                level,
                positions[nodes],
                values[rows],
                ranks[rows],
                labels[rows],
                draws[rows],
            )
            level = self.split(splits)
            nodes = self.children[
                nodes,
                (values[rows, self.feature[nodes]] > self.threshold[nodes]).astype(
                    np.intp
                ),
            ]

    def as_forest(self) -> tuple[Forest, np.ndarray]:
        """Return the current forest and a mapping from its node indices to this builder's node IDs."""
        order = np.argsort(self.trees, kind="stable")
        weights = self.tallies[:, :-1] * np.array(self.rule.class_weights)
        forest = Forest(
            np.arange(self.n_trees),
            self.feature,
            self.threshold,
            self.children,
            weights,
        )
        return forest.rearranged(order), order

    def _best_cuts(
        self,
        level: np.ndarray,
        positions: np.ndarray,
        values: np.ndarray,
        ranks: np.ndarray,
        labels: np.ndarray,
        draws: np.ndarray,
    ) -> NodeSplits:
        """Find the best valid split, if any, for each node in `level`. Row i belongs to `level[positions[i]]`."""
        criterion = self.rule
        orders = self.feature_orders(level)
        node_counts = self.tallies[level]
        best_scores = np.zeros(len(level))
        features = np.zeros(len(level), np.int32)
        (below, above), best_left = np.zeros((2, len(level))), np.zeros_like(
            node_counts
        )
        for attempt in range(criterion.n_features):
            rows = np.flatnonzero(
                (attempt < criterion.n_tried) | (best_scores[positions] == 0)
            )
            if not len(rows):
                break
            # Group rows by node and feature value.
            group_keys = (
                positions[rows] << 32 | ranks[rows, orders[positions[rows], attempt]]
            )
            group_keys, group_ids = np.unique(group_keys, return_inverse=True)
            group_row, node_idx = np.empty(len(group_keys), np.intp), group_keys >> 32
            group_row[group_ids] = rows
            counts = criterion.tallies(
                group_ids, len(group_keys), labels[rows], draws[rows]
            )
            node_ends = np.flatnonzero(node_idx[1:] != node_idx[:-1])
            counts[node_ends + 1] -= node_counts[node_idx[node_ends]]
            left = np.cumsum(counts, axis=0)
            right = node_counts[node_idx] - left

            valid = np.flatnonzero(criterion.allows(left.T, right.T))
            scores = criterion.merit(left[valid].T, right[valid].T)
            previous_best = best_scores[node_idx[valid]]
            np.maximum.at(best_scores, node_idx[valid], scores)
            best = valid[
                (scores > previous_best) & (scores == best_scores[node_idx[valid]])
            ]
            improved, first = np.unique(node_idx[best], return_index=True)
            features[improved], best_left[improved] = (
                orders[improved, attempt],
                left[best[first]],
            )
            below[improved], above[improved] = (
                values[group_row[best[first] + i], features[improved]] for i in (0, 1)
            )
        return NodeSplits(
            *(
                column[best_scores > 0]
                for column in (level, features, below, above, best_left)
            )
        )
