from collections import Counter

import numpy as np
import pytest

from fieldfuse.llm import queries
from fieldfuse.llm.additive_model import AdditiveModel
from fieldfuse.llm.quality_classifier import classify_documents
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    make_prose,
    make_document_rows,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def test_pairwise_interactions_learn_xor_but_main_effects_do_not(spark, tmp_path):
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)
    pairwise_model, main_effects_model = (
        AdditiveModel.fit(features[:4000], labels[:4000], n_pairs=n_pairs)
        for n_pairs in (1, 0)
    )
    assert pairwise_model.pairs.tolist() == [[1, 3]]
    assert (
        pairwise_model.probabilities(features[4000:]).round() == labels[4000:]
    ).mean() > 0.95
    assert (
        main_effects_model.probabilities(features[4000:]).round() == labels[4000:]
    ).mean() < 0.6

    pairwise_model.save(spark, f"{tmp_path}/model.json")
    loaded_model = AdditiveModel.load(spark, f"{tmp_path}/model.json")
    assert (
        loaded_model.probabilities(features).tolist()
        == pairwise_model.probabilities(features).tolist()
    )


def test_edge_case_row_scores_depend_only_on_text(spark):
    rows = (
        make_document_rows(
            [
                make_prose(n, 80).upper() if n % 2 else make_prose(n, 80)
                for n in range(200)
            ]
        )
        + make_edge_case_rows()
    )
    docs = with_clashing_columns(documents(spark, rows))
    edge_case_labels = [(0, 1), (1, None), (None, 1), (999, 0)]
    labels = spark.createDataFrame(
        [(n, 1 - n % 2) for n in range(150)] + edge_case_labels, LABEL_SCHEMA
    )
    scores = collect_row_counts(
        classify_documents(docs, labels, max_training_rows=100), "doc_id", "score"
    )
    assert Counter(doc_id for doc_id, _ in scores.elements()) == Counter(
        row[0] for row in rows
    )
    scores_by_id = dict(scores.keys())
    assert all(0 <= score <= 1 for score in scores_by_id.values())
    assert all(round(scores_by_id[n]) == 1 - n % 2 for n in range(150, 200))
    assert scores_by_id[1000] == scores_by_id[1001]
    assert scores == collect_row_counts(
        classify_documents(docs.repartition(3), labels, max_training_rows=100),
        "doc_id",
        "score",
    )


@pytest.mark.parametrize("texts", [[], ["some words"]])
def test_scores_default_to_one_half_without_labels(spark, texts):
    scores = classify_documents(
        documents(spark, make_document_rows(texts)),
        spark.createDataFrame([], LABEL_SCHEMA),
    )
    assert [row.score for row in scores.collect()] == [0.5] * len(texts)


def test_query_is_accurate_on_the_held_out_fold(spark, large_dir):
    scored = queries.quality_classifier(spark, large_dir).join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    )
    positive_rates = (
        scored.where("held_out").toPandas().groupby("quality").predicted.mean()
    )
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.05
