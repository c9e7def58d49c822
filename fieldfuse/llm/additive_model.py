"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of table lookups: one table per feature and one per selected feature pair. The tables are
learnt by cyclic gradient boosting, where each shallow tree is fitted to a single term.
"""

import itertools
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from fieldfuse.sources import files

N_BINS = 64
N_PAIR_BINS = 16
TREE_DEPTH = 2
LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    edges: np.ndarray
    intercept: float
    tables: np.ndarray
    pairs: np.ndarray
    pair_tables: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_cycles: int = 60,
        n_pairs: int = 8,
        rate: float = 0.1,
    ) -> Self:
        """Fit main effects, then the interactions that best explain the residuals. Empty input gives a constant 0.5."""
        quantiles = np.arange(1, N_BINS) / N_BINS
        edges = np.quantile(
            features if len(labels) else np.zeros((1, features.shape[1])),
            quantiles,
            axis=0,
        ).T
        bins = _bin_features(features, edges)
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        log_odds = np.full(len(labels), intercept)

        def boost(term_bins: np.ndarray, n_bins: int, fit_tree) -> np.ndarray:
            tables = np.zeros((len(term_bins), n_bins))
            for _, (table, bin_ids) in itertools.product(
                range(n_cycles), zip(tables, term_bins)
            ):
                step = rate * fit_tree(
                    *_build_histograms(bin_ids, n_bins, labels, log_odds)
                )
                table += step
                log_odds[:] += step[bin_ids]
            return tables

        def score_interaction(pair: tuple[int, int]) -> float:
            gradient, curvature = _build_histograms(
                _bin_feature_pairs(bins, np.array([pair]))[0],
                N_PAIR_BINS**2,
                labels,
                log_odds,
            )
            return gradient @ _fit_interaction_tree(gradient, curvature)

        tables = boost(bins, N_BINS, _fit_main_effect_tree)
        top_pairs = sorted(
            itertools.combinations(range(len(bins)), 2),
            key=score_interaction,
            reverse=True,
        )[:n_pairs]
        pairs = np.array(top_pairs, int).reshape(-1, 2)
        return cls(
            edges,
            intercept,
            tables,
            pairs,
            boost(
                _bin_feature_pairs(bins, pairs), N_PAIR_BINS**2, _fit_interaction_tree
            ),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of `features`."""
        bins = _bin_features(features, self.edges)
        main_effects = np.take_along_axis(self.tables, bins, axis=1).sum(axis=0)
        interactions = np.take_along_axis(
            self.pair_tables, _bin_feature_pairs(bins, self.pairs), axis=1
        ).sum(axis=0)
        return _sigmoid(self.intercept + main_effects + interactions)

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_document(
            spark,
            path,
            {name: np.asarray(value).tolist() for name, value in asdict(self).items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        params = files.read_json_document(spark, path)
        return cls(
            np.array(params["edges"]),
            params["intercept"],
            np.array(params["tables"]),
            np.array(params["pairs"], int).reshape(-1, 2),
            np.array(params["pair_tables"]).reshape(-1, N_PAIR_BINS**2),
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))


def _bin_features(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return bin indices, with one row per feature."""
    return np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, features.T)
        ]
    )


def _bin_feature_pairs(bins: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    first_bins, second_bins = (
        bins[feature_ids] // (N_BINS // N_PAIR_BINS) for feature_ids in pairs.T
    )
    return first_bins * N_PAIR_BINS + second_bins


def _build_histograms(
    bin_ids: np.ndarray, n_bins: int, labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum the gradient and curvature (negative Hessian) of the log-likelihood per bin."""
    probs = _sigmoid(log_odds)
    return np.bincount(bin_ids, labels - probs, n_bins), np.bincount(
        bin_ids, probs * (1 - probs), n_bins
    )


def _gain(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return gradient**2 / (curvature + LEAF_L2_PENALTY)


def _fit_main_effect_tree(
    gradient: np.ndarray, curvature: np.ndarray, depth: int = TREE_DEPTH
) -> np.ndarray:
    """Greedily fit a tree on one feature and return the Newton step for each bin."""
    if depth == 0 or len(gradient) == 1:
        return np.full(
            len(gradient), gradient.sum() / (curvature.sum() + LEAF_L2_PENALTY)
        )
    left_sums = np.cumsum([gradient, curvature], axis=1)
    split = 1 + np.argmax(
        (_gain(*left_sums) + _gain(*(left_sums[:, -1:] - left_sums)))[:-1]
    )
    children = slice(split), slice(split, None)
    return np.concatenate(
        [
            _fit_main_effect_tree(gradient[child], curvature[child], depth - 1)
            for child in children
        ]
    )


def _fit_interaction_tree(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split per feature and return the Newton step for each 2D bin.

    The two splits are chosen jointly, because in a pure interaction neither improves the fit on its own.
    """
    top_left = (
        np.reshape([gradient, curvature], (2, N_PAIR_BINS, N_PAIR_BINS))
        .cumsum(axis=1)
        .cumsum(axis=2)
    )
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrant_sums = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )
    split_row, split_col = divmod(
        np.argmax(_gain(*quadrant_sums).sum(axis=0)), N_PAIR_BINS
    )
    steps = quadrant_sums[0, :, split_row, split_col] / (
        quadrant_sums[1, :, split_row, split_col] + LEAF_L2_PENALTY
    )
    rows, cols = np.divmod(np.arange(N_PAIR_BINS**2), N_PAIR_BINS)
    return steps[2 * (rows > split_row) + (cols > split_col)]
