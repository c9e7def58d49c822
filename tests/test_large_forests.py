"""Tests for forests as large as those trained on a few hundred thousand rows."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import size, spark_partition_id

from fieldfuse.models.forest import LEAF, Forest
from fieldfuse.runtime import MIB
from tests.helpers import measure_peak_memory


def make_complete_trees(n_trees, depth, n_classes=8):
    rng = np.random.default_rng(0)
    tree_size = 2 ** (depth + 1) - 1
    nodes = np.arange(n_trees * tree_size)
    is_leaf = nodes % tree_size >= tree_size // 2
    return Forest(
        nodes[::tree_size],
        np.where(is_leaf, LEAF, nodes % 3).astype(np.int32),
        np.where(is_leaf, 0, rng.normal(size=len(nodes))),
        np.where(
            is_leaf[:, None],
            nodes[:, None],
            (nodes + nodes % tree_size)[:, None] + [1, 2],
        ),
        rng.integers(0, 3, (len(nodes), n_classes)).astype(np.float64),
    )


def test_large_forest_is_split_into_bounded_partitions(spark):
    forest = make_complete_trees(80, 12)
    node_bytes = forest.to_arrow(np.arange(80)).nbytes / len(forest.feature)
    trees_df = forest.to_table(spark).select(
        "tree_id", size("nodes").alias("n"), spark_partition_id().alias("task")
    )
    trees_pdf = trees_df.toPandas()
    assert trees_pdf.tree_id.tolist() == list(range(80)) and trees_pdf.n.sum() == len(
        forest.feature
    )
    assert trees_pdf.groupby("task").n.sum().max() * node_bytes < 10 * MIB


def test_loading_forest_has_low_memory_overhead():
    forest = make_complete_trees(40, 12)
    table = pa.table(forest.to_arrow(np.arange(40)))
    loaded, peak = measure_peak_memory(lambda: Forest.from_arrow(table, 8))
    assert all(
        np.array_equal(values, vars(loaded)[name])
        for name, values in vars(forest).items()
    )
    assert peak < 1.5 * sum(values.nbytes for values in vars(forest).values())


def test_worker_scoring_peak_memory_is_below_forest_size(spark, monkeypatch):
    forest = make_complete_trees(10, 12)
    payloads = []
    broadcast = spark.sparkContext.broadcast
    points = np.random.default_rng(1).normal(size=(50, 3))
    expected = forest.shares[forest.leaves(points)].mean(axis=1)
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: payloads.append(value) or broadcast(value),
    )
    scored_df = forest.score(
        spark.createDataFrame([(point,) for point in points.tolist()], ["scaled"])
    )
    assert np.array(
        [row.probabilities for row in scored_df.collect()]
    ) == pytest.approx(expected)

    (pickled,) = (pickle.dumps(value, pickle.HIGHEST_PROTOCOL) for value in payloads)
    _, peak = measure_peak_memory(lambda: pickle.loads(pickled)(points))
    assert peak < forest.weights.nbytes
