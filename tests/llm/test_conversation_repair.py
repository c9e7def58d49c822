"""Tests for conversation repair. All chat turns are synthetic."""

import itertools
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from fieldfuse.llm import conversation_repair
from fieldfuse.llm.conversation_repair import (
    plan_repairs,
    build_repair_report,
    apply_repairs,
    hash_transcripts,
)
from fieldfuse.llm.turn_alignment import END, START, Aligner, EditCosts, find_best_paths
from tests.llm.conversations import (
    SCHEMA,
    make_conversation,
    brute_force_min_cost_repair,
    digest,
    reference_repair,
)
from tests.llm.corpus import with_clashing_columns

TURNS = st.lists(
    st.tuples(st.sampled_from("uauas?"), st.sampled_from("---tbd")),
    min_size=1,
    max_size=8,
)
COSTS = st.tuples(*[st.integers(1, 9)] * 3, st.integers(0, 9)) | st.just((3, 4, 3, 3))


def unzip_turns(turns):
    return ["".join(column) for column in zip(*turns)]


def assert_matches_reference_repair(plan_df, rows):
    conversations = defaultdict(list)
    repaired = defaultdict(list)
    for row in rows:
        conversations[row[0]].append(row)
    expected = {
        conv_id: reference_repair(conv_rows)
        for conv_id, conv_rows in conversations.items()
        if conv_id is not None
    }
    assert sorted(map(tuple, build_repair_report(plan_df).collect())) == sorted(
        (conv_id, *result[0]) for conv_id, result in expected.items()
    )
    for row in apply_repairs(plan_df).orderBy("turn").collect():
        assert row.turn == len(repaired[row.conv_id])
        repaired[row.conv_id].append((row.role, row.text))
    assert repaired == {
        conv_id: turns for conv_id, (_, turns) in expected.items() if turns
    }
    digests = dict(hash_transcripts(apply_repairs(plan_df)).collect())
    assert digests == {conv_id: digest(turns) for conv_id, turns in repaired.items()}


def test_alignment_matches_brute_force_for_all_short_conversations():
    for n_turns in range(1, 4):
        for turns in itertools.product(
            itertools.product("sua?", "-tb"), repeat=n_turns
        ):
            assert Aligner(
                *unzip_turns(turns), EditCosts()
            ).align() == brute_force_min_cost_repair(*unzip_turns(turns))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(TURNS, min_size=1, max_size=5), COSTS)
def test_banded_and_segmented_alignments_match_brute_force_for_any_costs(
    segments, cost_values
):
    costs = EditCosts(*cost_values)
    conversation = unzip_turns(sum(segments, []))
    expected = brute_force_min_cost_repair(*conversation, *cost_values)
    assert Aligner(*conversation, costs).align() == expected

    aligners = [Aligner(*unzip_turns(turns), costs) for turns in segments]
    best_path = find_best_paths([aligner.crossings() for aligner in aligners], START)[
        END
    ]
    segment_costs, audits, targets = zip(
        *(
            aligner.align(transition.before, transition.after)
            for aligner, transition in zip(aligners, best_path)
        )
    )
    assert (sum(segment_costs), "".join(audits), "".join(targets)) == expected


def test_example_conversation_produces_expected_report_and_turns(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (3, "user", "Hello"),
        (4, "user", " "),
    ]
    plan_df = plan_repairs(spark.createDataFrame([(7, *row) for row in rows], SCHEMA))
    assert build_repair_report(plan_df).first().asDict() == dict(
        conv_id=7,
        gaps=1,
        blank=1,
        duplicate=1,
        truncated=1,
        illegal=3,
        cost=14,
        audit="KKDRD",
    )
    assert [
        tuple(row)[1:] for row in apply_repairs(plan_df).orderBy("turn").collect()
    ] == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Hi!", "K", 1),
        (2, "assistant", "Hello", "R", 3),
    ]


def test_edge_case_repairs_match_brute_force(spark):
    rows = [
        row
        for conv_id in range(200)
        for row in make_conversation(conv_id, 1 + conv_id % 9, conv_id)
    ]
    rows += [
        *rows[:40],
        (None, 0, "user", "Lost."),
        (900, None, None, None),
        (901, 0, "user", "long " * 500_000 + "?"),
    ]
    assert_matches_reference_repair(
        plan_repairs(with_clashing_columns(spark.createDataFrame(rows, SCHEMA))), rows
    )


def test_segmenting_long_conversations_does_not_change_repairs(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SEGMENT_TURNS", 5)
    monkeypatch.setattr(conversation_repair, "SEGMENTS_JOINED", 6)
    monkeypatch.setattr(conversation_repair, "TURNS_PER_TASK", 100)
    rows = [
        row
        for conv_id, n_rows in enumerate([150, 60, *range(1, 30)])
        for row in make_conversation(conv_id, n_rows, conv_id)
    ]
    rows += [(100, None, "user", "Again.")] * 120 + [
        (101, n, "system", "." * (n == 17)) for n in range(20)
    ]
    plan_df = plan_repairs(spark.createDataFrame(rows, SCHEMA))
    assert plan_df.filter("size(turns) > 5").isEmpty()
    assert_matches_reference_repair(plan_df, rows)


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference_repair(plan_repairs(spark.createDataFrame([], SCHEMA)), [])
