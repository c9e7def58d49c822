from collections import Counter

import numpy as np
import pytest

from fieldfuse.operators import sampling
from fieldfuse.queries import features
from tests.helpers import collect_by_key, load


def classes(spark, **sizes):
    labels = [label for label, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(enumerate(labels), "sample_id bigint, label string")


def get_split_sizes(rows, label):
    counts = Counter(row.split for row in rows if row.label == label)
    return [counts[name] for name in sampling.SPLITS]


def test_split_sizes_are_exact(spark):
    split_df = sampling.stratified_split(classes(spark, a=480, b=10, c=3, d=1))
    rows = split_df.collect()
    assert [get_split_sizes(rows, label) for label in "abcd"] == [
        [336, 72, 72],
        [7, 1, 2],
        [2, 0, 1],
        [0, 0, 1],
    ]
    assert sampling.split_sizes(split_df) == {"train": 345, "val": 73, "test": 76}


def test_holdout_sizes_are_exact(spark):
    rows = sampling.stratified_holdout(classes(spark, a=480, b=7, c=1)).collect()
    assert [get_split_sizes(rows, label) for label in "abc"] == [
        [384, 96, 0],
        [5, 2, 0],
        [0, 1, 0],
    ]


def test_sample_sizes_round_up(spark):
    sampled = sampling.stratified_sample(
        classes(spark, a=100, b=101, c=1), percent=10
    ).collect()
    assert Counter((row.label, row.pool) for row in sampled) == {
        ("a", 100): 10,
        ("b", 101): 11,
        ("c", 1): 1,
    }


def test_split_is_uncorrelated_with_ids_and_varies_with_seed(spark):
    def get_train_mask(seed):
        rows = (
            sampling.stratified_split(classes(spark, a=3000), seed=seed)
            .orderBy("sample_id")
            .collect()
        )
        return np.array([row.split == "train" for row in rows])

    train_mask = get_train_mask(42)
    for other in (np.arange(3000), np.roll(train_mask, 1), get_train_mask(43)):
        assert abs(np.corrcoef(train_mask, other)[0, 1]) < 0.07


@pytest.mark.parametrize(
    "query", [features.stratified_split, features.stratified_holdout]
)
def test_splits_cover_exactly_the_samples_with_a_known_label(
    spark, odd_dir, vocabulary, query
):
    labelled_ids = {
        row["sample_id"]
        for row in load(odd_dir, "leaf_samples")
        if row["label"] in vocabulary.classes
    }
    assert set(collect_by_key("sample_id", query(spark, odd_dir))) == labelled_ids


def test_batches_are_full_and_reshuffled_each_epoch(spark, odd_dir):
    ids = sorted(row["sample_id"] for row in load(odd_dir, "leaf_samples"))
    expected_batches = [position // 32 for position in range(len(ids))]
    rows = features.assign_batches(spark, odd_dir).orderBy("sample_id").collect()
    train_assignments = set()
    for epoch in range(1, 6):
        epoch_rows = [row for row in rows if row.epoch == epoch]
        assert [(row.sample_id, row.eval_batch) for row in epoch_rows] == list(
            zip(ids, expected_batches)
        )
        assert sorted(row.train_batch for row in epoch_rows) == expected_batches
        train_assignments.add(tuple(row.train_batch for row in epoch_rows))
    assert len(train_assignments) == 5 and len(rows) == 5 * len(ids)


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="percentage"):
        sampling.stratified_split(classes(spark, a=1), train_percent=101)
    with pytest.raises(ValueError, match="at least one epoch"):
        sampling.assign_batches(classes(spark, a=1), epochs=0)
