import itertools
import math
from collections import Counter

import pytest

from fieldfuse.llm import mixing, queries
from fieldfuse.llm.frames import scratch
from fieldfuse.llm.mixing import cycled_weights, mix_documents, named_weights, plan_mix
from fieldfuse.runtime import temporary_defaults
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    split_words,
)


def test_targets_are_capped_and_redistributed_and_rates_are_exponential_in_size(spark):
    counts = {"B": 10, "a": 400, "é": 200, None: 390}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = documents(
        spark,
        [
            (i, "w " * (5 + 10 * (i % 2)), "en", source, 0)
            for i, source in enumerate(sources)
        ],
    )
    plan = plan_mix(docs, cycled_weights([5, 2, 1])).collect()

    # B has weight 5 but is capped at three times its 100 words. The remaining 9,700 words are split 2 : 1 : 5.
    for source, target in {"B": 300, "a": 2425, "é": 1212.5, None: 6062.5}.items():
        source_rows = [row for row in plan if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * counts[source]
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=2e-4
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= 5
        if source != "B":
            log_rates_per_word = [math.log(row.rate) / row.size for row in source_rows]
            assert log_rates_per_word == pytest.approx(
                [log_rates_per_word[0]] * len(source_rows)
            )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in plan
    )
    assert Counter(plan) == Counter(
        plan_mix(docs.repartition(3), cycled_weights([5, 2, 1])).collect()
    )


def test_targets_for_many_sources_are_allocated_across_multiple_partitions(spark):
    sizes = {f"site-{number}": 1 + number**3 % 997 for number in range(3000)} | {
        "\U0001f600": 5,
        "\uffff": 0,
        None: 9,
    }
    names = [*sorted(sizes.keys() - {None}), None]
    weights = dict(zip(names, itertools.cycle([5, 2, 1])))
    expected = {}
    remaining_budget = sum(sizes.values())
    remaining_weight = sum(weights.values())
    for name in sorted(names, key=lambda name: sizes[name] / weights[name]):
        expected[name] = min(
            3 * sizes[name], remaining_budget * weights[name] / remaining_weight
        )
        remaining_budget = remaining_budget - expected[name]
        remaining_weight = remaining_weight - weights[name]

    rows = [((name,), size) for name, size in sizes.items()]
    word_counts = spark.createDataFrame(
        rows, "group struct<source: string>, words bigint"
    )
    with scratch(spark) as store, temporary_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        targets = mixing._allocate_targets(
            word_counts, cycled_weights([5, 2, 1]), 1.0, 3, store
        )
        assert len(targets.inputFiles()) > 1
        assert {
            row.group.source: row.target for row in targets.collect()
        } == pytest.approx(expected)


def test_short_documents_fill_budget_left_by_skipped_long_document(spark):
    sizes = [10_000] + [3] * 1000
    docs = documents(
        spark,
        [(doc_id, "w " * size, "en", "s", 0) for doc_id, size in enumerate(sizes)],
    )
    plan = plan_mix(docs, cycled_weights([1]), budget_share=7000 / sum(sizes)).collect()
    assert sum(row.copies * row.size for row in plan) == 6999
    assert {row.copies for row in plan if row.size == 3} == {2, 3}


def test_budget_above_all_caps_assigns_max_copies(spark):
    docs = documents(
        spark,
        [
            (doc_id, "w " * (1 + doc_id), "en", f"s{doc_id % 2}", 0)
            for doc_id in range(6)
        ],
    )
    assert collect_row_counts(
        plan_mix(docs, cycled_weights([0.7, 0.1]), budget_share=10), "copies"
    ) == {(3,): 6}


def test_edge_case_rows_are_replicated_as_planned(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    weight = named_weights({"s0": 1, None: 1, "s2": 2})
    plan = plan_mix(docs, weight).collect()
    sizes = Counter((row[0], len(split_words(row[1]))) for row in make_edge_case_rows())
    assert Counter((row.doc_id, row.size) for row in plan) == sizes
    assert all(row.copies == 0 for row in plan if row.source == "s1")
    assert all(row.copies == 1 for row in plan if row.size == 0 and row.source != "s1")

    mixed = mix_documents(docs, weight)
    assert mixed.columns == docs.columns
    assert collect_row_counts(mixed, "doc_id", "copies") == Counter(
        (row.doc_id, "mine") for row in plan for _ in range(row.copies)
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(documents(spark, []), cycled_weights([1])).count() == 0


def test_query_meets_source_targets_within_tolerance(spark, small_dir):
    mix = queries.source_mix(spark, small_dir).toPandas()
    sources = mix.groupby("source").agg({"taken": "sum", "target": "max"})
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.02)
    assert (mix.taken <= 3 * mix["size"]).all()
