"""Tests that trained trees match an exhaustive split search and are independent of partitioning."""

import statistics
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from fieldfuse.inputs import Inputs
from fieldfuse.models import bootstrap, branches
from fieldfuse.models.climate import ClimateModel
from fieldfuse.models.forest import LEAF, Forest
from fieldfuse.models.growing import ForestSettings, grow_forest
from fieldfuse.models.matrices import to_column, to_matrix
from fieldfuse.models.scaler import Scaler
from tests.helpers import measure_peak_memory


def gains_by_threshold(values, labels, weights):
    """Return the Gini gain of every split threshold that leaves at least three rows on each side."""

    def impurity(mask):
        class_weights = np.bincount(labels[mask], weights[mask])
        return class_weights.sum() - (class_weights**2).sum() / class_weights.sum()

    distinct = np.unique(values)
    return {
        threshold: impurity(slice(None))
        - impurity(values <= threshold)
        - impurity(values > threshold)
        for threshold in (distinct[:-1] + distinct[1:]) / 2
        if 3 <= (values <= threshold).sum() <= len(values) - 3
    }


def assert_fully_grown(forest, node, values, labels, weights):
    assert forest.weights[node] == pytest.approx(
        np.bincount(labels, weights, forest.n_classes)
    )
    gains = [gains_by_threshold(column, labels, weights) for column in values.T]
    if forest.feature[node] == LEAF:
        assert len(set(labels)) == 1 or not any(gains)
        return
    selected_gains = gains.pop(forest.feature[node])
    assert len(set(labels)) > 1 and selected_gains[
        forest.threshold[node]
    ] == pytest.approx(max(selected_gains.values()))
    assert (
        min(max(other_gains.values(), default=0) for other_gains in gains)
        <= max(selected_gains.values()) + 1e-9
    )
    left_mask = values[:, forest.feature[node]] <= forest.threshold[node]
    for child, mask in zip(forest.children[node], (left_mask, ~left_mask)):
        assert_fully_grown(forest, child, values[mask], labels[mask], weights[mask])


def test_nodes_use_best_split_and_fall_back_to_more_features(spark):
    # Two features are constant and half the rows share the other two values, so no split can separate those rows.
    features = "array(0D, if(id < 150, 0, hash(id) / 7), 1D, if(id < 150, 0, id % 4)) AS scaled"
    label = "int(sqrt(pmod(hash(id, 1), 9))) AS disease_class_idx"
    train_df = spark.range(300).selectExpr("string(id) AS sample_id", label, features)
    trained, points_df = grow_forest(
        train_df, 4, 4, ForestSettings(n_trees=6, max_depth=None, task_rows=90)
    )
    _, labels, values, bootstrap_counts = map(np.array, zip(*points_df.collect()))
    forest = trained.in_memory()
    weights = 100 / np.bincount(labels)[labels]
    assert len(trained.crown.feature) > 3 * 6
    for root, counts in zip(forest.roots, bootstrap_counts.T, strict=True):
        assert_fully_grown(
            forest,
            root,
            values[counts > 0],
            labels[counts > 0],
            (weights * counts)[counts > 0],
        )


def test_forest_is_independent_of_partitioning_and_task_row_threshold(spark, small_dir):
    train_df = Inputs(spark, small_dir).complete_samples()
    settings = ForestSettings(n_trees=20, max_depth=None)
    baseline = ClimateModel.fit(train_df.repartition(2), 8, settings)
    variant = ClimateModel.fit(
        train_df.orderBy("soil_ph").repartition(32),
        8,
        replace(settings, n_trees=21, task_rows=150),
    )
    assert (
        replace(variant, forest=variant.forest.cut(20)).fingerprint()
        == baseline.fingerprint()
    )


def test_bootstrap_sample_size_equals_row_count_for_each_tree(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "ROWS_PER_BLOCK", 100)
    bootstrap_df = bootstrap.add_bootstrap_counts(
        spark.range(2000).toDF("sample_id"), 2000, n_trees=100, seed=1
    )
    counts = np.array([row.draws for row in bootstrap_df.collect()])
    assert counts.shape == (2000, 100) and (counts.sum(axis=0) == 2000).all()
    assert (counts == 0).mean() == pytest.approx(
        1 / np.e, abs=0.005
    ) and counts.var() == pytest.approx(1, abs=0.02)
    assert counts.sum(axis=1).var() == pytest.approx(100, rel=0.1)


def test_scaler_is_exact_for_extreme_magnitudes(spark):
    columns = (
        [0.1, -0.3, 1e-320, 0.0, 4.0],
        [1e308, -1e308, 1.0, 2.0, 1.7e308],
        [1e9 + n / 1000 for n in range(5)],
    )
    df = spark.createDataFrame(
        [*zip(*columns), (None, float("nan"), float("inf"))],
        "a double, b double, c double",
    )
    scaler = Scaler.fit(df, "abc")
    assert scaler.means == list(map(statistics.mean, columns))
    assert scaler.scales == list(map(statistics.pstdev, columns))


def test_subtree_traversal_has_low_memory_overhead_for_many_rows():
    children = np.array([[1, 2], [1, 1], [2, 2]])
    values = np.random.default_rng(0).normal(size=(500_000, 7))
    stump = Forest(
        np.array([0]), np.int32([0, LEAF, LEAF]), np.zeros(3), children, np.eye(3, 8)
    )
    subtrees = pa.table(stump.to_arrow(np.array([0]))).append_column("branch", [[0]])
    zeros = np.zeros(len(values), int)
    columns = [
        np.arange(len(values)),
        zeros,
        to_column(values),
        to_column(zeros[:, None]),
    ]
    samples = pa.table(columns, ["sample_id", "team", "scaled", "branches"])
    result, peak = measure_peak_memory(
        lambda: branches._traverse_subtrees(samples, subtrees, 8, np.int32([0]))
    )
    leaves, votes = (
        to_matrix(result[name].combine_chunks()) for name in ("leaves", "votes")
    )
    assert np.array_equal(leaves[:, 0], 1 + (values[:, 0] > 0)) and np.array_equal(
        votes, stump.weights[leaves[:, 0]]
    )
    assert peak < 1.5 * result.nbytes
