import math

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from fieldfuse.llm import neighbours, queries
from fieldfuse.llm.frames import scratch
from fieldfuse.llm.hilbert import hilbert_keys
from fieldfuse.llm.neighbours import SearchSettings, nearest_neighbours
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def recall(result, embeddings, query_ids, k=20):
    """Assert that ranks and scores are exact, then return recall@k against a brute-force search."""
    matches_by_query = (
        result.toPandas().sort_values(["query_id", "rank"]).groupby("query_id")
    )
    n_hits = 0
    assert list(matches_by_query.groups) == list(query_ids)
    for query_id, matches in matches_by_query:
        scores = (embeddings.astype(float) * embeddings[query_id]).sum(axis=1)
        assert matches["rank"].tolist() == list(range(1, k + 1))
        neighbour_ids = set(matches.vec_id) - {query_id}
        assert list(zip(-matches.score, matches.vec_id)) == sorted(
            (-scores[vec_id], vec_id) for vec_id in neighbour_ids
        )
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        n_hits += len(set(exact_top_k) & set(matches.vec_id))
    return n_hits / (k * len(query_ids))


@pytest.mark.parametrize(("n_axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(np.ndindex(*[2**bits] * n_axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_with_varying_norms_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_RANGES", 64)
    monkeypatch.setattr(neighbours, "CELL_ROWS", 40)
    rng = np.random.default_rng(0)
    embeddings = (rng.normal(size=(6000, 4)) @ rng.normal(size=(4, 24))).astype(
        np.float32
    )
    embeddings[::3] = 3 * embeddings[0]
    vectors = spark.createDataFrame(list(enumerate(embeddings.tolist())), SCHEMA)
    result = nearest_neighbours(
        vectors, vectors.where("vec_id % 10 = 0"), SearchSettings(n_trial_queries=150)
    )
    assert recall(result, embeddings, range(0, 6000, 10)) >= 0.9


def test_result_is_independent_of_segment_size(spark, monkeypatch):
    embeddings = np.random.default_rng(1).normal(size=(1500, 6)).astype(np.float32)
    embeddings[::3] = 2 * embeddings[0]
    vectors = spark.createDataFrame(list(enumerate(embeddings.tolist())), SCHEMA)
    expected = sorted(
        nearest_neighbours(vectors, vectors, SearchSettings(k=3)).collect()
    )
    monkeypatch.setattr(neighbours, "STRETCH_VALUES", 3000)
    assert (
        sorted(nearest_neighbours(vectors, vectors, SearchSettings(k=3)).collect())
        == expected
    )


def test_queries_skewed_to_one_segment_are_split_across_partitions(spark):
    corpus_df = spark.range(1000).selectExpr("id AS vec_id", "id div 100 AS stretch")
    queries_df = spark.range(900).selectExpr(
        "id AS vec_id", "if(id < 800, 0L, id % 10) AS stretch"
    )
    with scratch(spark) as store:
        partitioned = (
            neighbours._partition_query_groups(corpus_df, queries_df, 100, store)
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    query_rows = partitioned[partitioned.is_query]
    corpus_rows = partitioned[~partitioned.is_query]
    assert sorted(query_rows.vec_id) == list(range(900))
    assert query_rows.groupby("task").size().max() < 300
    assert corpus_rows.groupby(["stretch", "team"]).size().tolist() == [100] * 18
    assert (partitioned.groupby(["stretch", "team"]).task.nunique() == 1).all()


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 7.0]),
        (4, [-1.0, 0.0]),
        (4, [-3.0, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    vectors = with_clashing_columns(
        spark.createDataFrame(
            [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [9.0, 9.0])],
            SCHEMA,
        )
    )
    result = nearest_neighbours(vectors, vectors.where("vec_id = 0 OR vec_id >= 10"))
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 4, -1.0),
    ]


def test_duplicate_queries_can_far_exceed_trial_sample_size(spark):
    vectors = spark.createDataFrame(
        [(0, [1.0, 0.0])] * 2000 + [(1, [2.0, 1.0]), (2, [3.0, 1.0])], SCHEMA
    )
    result = nearest_neighbours(
        vectors, vectors.where("vec_id = 0"), SearchSettings(n_trial_queries=1)
    )
    assert sorted(map(tuple, result.collect())) == [(0, 1, 2, 3.0), (0, 2, 1, 2.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert nearest_neighbours(vectors, vectors).count() == 0


def test_query_recall_is_at_least_90_percent(spark, large_dir):
    embeddings = np.stack(
        queries.read_table(spark, large_dir, "embeddings")
        .orderBy("vec_id")
        .toPandas()
        .embedding
    )
    assert (
        recall(
            queries.nearest_neighbours(spark, large_dir),
            embeddings,
            range(0, len(embeddings), 20),
        )
        >= 0.9
    )
