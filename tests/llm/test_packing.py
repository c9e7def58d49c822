import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldfuse.llm import queries
from fieldfuse.llm.packing import (
    assemble_sequences,
    find_exact_patterns,
    fit_repeat_counts,
    pack_pieces,
    plan_sequences,
)
from fieldfuse.llm.tokens import tokenize_and_chunk, tokenizer_path
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)


def count_sequence_tokens(plan: np.ndarray) -> Counter:
    token_counts = Counter()
    for length, first_id, n_sequences, pieces_per_sequence in plan.tolist():
        token_counts.update(
            {
                sequence_id: length * pieces_per_sequence
                for sequence_id in range(first_id, first_id + n_sequences)
            }
        )
    return token_counts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=24))
def test_plan_assigns_every_piece_without_exceeding_capacity(counts):
    plan = plan_sequences(np.array([0, *counts]))
    assert np.bincount(
        plan[:, 0], plan[:, 2] * plan[:, 3], len(counts) + 1
    ).tolist() == [0, *counts]
    assert sorted(count_sequence_tokens(plan)) == list(
        range(len(count_sequence_tokens(plan)))
    )
    assert all(
        n_tokens <= len(counts) for n_tokens in count_sequence_tokens(plan).values()
    )


def test_exact_patterns_find_packing_missed_by_best_fit():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert find_exact_patterns(histogram).tolist() == [[4, 3, 3]]
    assert fit_repeat_counts(
        find_exact_patterns(histogram), histogram
    ) == pytest.approx([600])
    assert len(count_sequence_tokens(plan_sequences(histogram))) == 600


def test_plan_size_is_bounded_for_large_counts():
    assert len(plan_sequences(np.array([0, *[10**10] * 64]))) < 2000


@pytest.mark.parametrize(
    ("name", "capacity"), [("word_bpe_49k.json", 64), ("byte_bpe_50k.json", 5001)]
)
def test_sequences_preserve_tokens_of_edge_case_rows(spark, name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = Counter()
    for doc_id, text, *_ in make_edge_case_rows():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            expected[doc_id, piece, start, ids[start : start + capacity].tobytes()] += 1

    pieces = tokenize_and_chunk(
        with_clashing_columns(documents(spark, make_edge_case_rows())),
        tokenizer_path(name),
        capacity,
    )
    packed = pack_pieces(with_clashing_columns(pieces), capacity)
    assert collect_row_counts(packed, "doc_id", "piece", "start", "ids") == expected

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert max(map(len, sequences.values())) <= 4 * capacity
    assert all(
        sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
        for row in packed.collect()
    )


def test_empty_input_returns_no_rows_and_oversized_pieces_are_rejected(spark):
    assert queries.packing_layout(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


def test_query_sequence_count_is_near_optimal(spark, small_dir):
    token_counts = (
        queries.sequence_packing(spark, small_dir)
        .toPandas()
        .groupby("sequence_id")["length"]
        .sum()
    )
    assert token_counts.max() <= 2048
    assert len(token_counts) <= math.ceil(token_counts.sum() / 2048 * 1.005)
