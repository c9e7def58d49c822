"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from fieldfuse.queries import archive, features, runs, samples
from tests.helpers import get_executed_plan

EXPECTED_SHUFFLES = {
    archive.image_index: 0,
    archive.asset_counts: 1,
    archive.slot_coverage: 1,
    archive.expand_grid: 1,
    archive.seeded_shuffle: 3,
    features.ordinal_encode: 0,
    features.one_hot_encode: 0,
    features.request_features: 1,
    samples.attach_profile: 0,
    samples.profile_noise: 0,
    samples.risk_jitter: 0,
    samples.risk_pivot: 1,
    runs.history_long: 0,
    runs.best_epoch: 1,
    runs.top_k_classes: 1,
    runs.epoch_metrics: 2,
    runs.multitask_loss: 2,
    runs.classification_report: 2,
    runs.confusion_normalized: 3,
}


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=lambda query: query.__name__)
def test_table_queries_run_in_jvm_with_bounded_shuffles(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert not re.search(
        "Python|InArrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )
    assert plan.count("Exchange hashpartitioning") <= EXPECTED_SHUFFLES[query]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    runs.classification_report(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(split,test)" in plan and "risk_true" not in plan

    archive.slot_coverage(spark, small_dir).explain("formatted")
    assert "ReadSchema: struct<path:string>" in capsys.readouterr().out
