from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldfuse.llm import line_blocks
from fieldfuse.llm.frames import scratch
from fieldfuse.llm.line_blocks import Block, Codebook, EncodedLines, halves
from fieldfuse.llm.packs import (
    OVERFLOW_SENTINELS,
    encode_pack,
    packed,
    task_of,
    decode_packs,
)
from fieldfuse.llm.word_shapes import fingerprints_with_shapes
from fieldfuse.llm.words import Words, window_hashes
from tests.llm.corpus import make_edge_case_rows, make_prose

NUMBERS = (
    st.integers(-200, 200)
    | st.integers(-(2**63), 2**63 - 1)
    | st.sampled_from(list(OVERFLOW_SENTINELS.values()))
)


def make_words(*texts):
    return Words(pa.array(texts, pa.string()))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.sampled_from([-1, 0, 127, 128, 2**62]), NUMBERS, NUMBERS)))
def test_packs_group_records_by_task_and_preserve_order(records):
    tasks, *fields = np.array(records, np.int64).reshape(-1, 3).T
    packs = packed(0, tasks, fields)
    expected = defaultdict(list)
    for task, *values in records:
        expected[task].append(values)
    assert {
        task: decode_packs([data], 2).T.tolist()
        for task, data in zip(packs["task"], packs["data"])
    } == expected


def test_outliers_do_not_increase_encoded_field_width():
    field = np.arange(1000)
    field[::100] = 2**60
    assert len(encode_pack([field])) < 2.1 * len(field)


def test_consecutive_keys_are_partitioned_evenly():
    assert np.ptp(np.bincount(task_of(np.arange(-7000, 7000), 14), minlength=14)) < 10


def test_line_split_assignment_is_independent_of_batch():
    texts = [
        None,
        "",
        "one",
        *(make_prose(n, 1 + n) for n in range(40)),
        "two words",
        " ",
    ]
    hashes_per_line = [make_words(text).hashes for text in texts]
    expected = [
        int(min(window_hashes(hashes, 2), default=hashes.sum())) & 1
        for hashes in hashes_per_line
    ]
    assert halves(make_words(*texts)).tolist() == expected
    assert [halves(make_words(text))[0] for text in texts] == expected


def test_blocks_deduplicate_lines_and_preserve_all_words(spark, monkeypatch):
    monkeypatch.setattr(line_blocks, "RANKS_PER_LANGUAGE", 20)
    monkeypatch.setattr(line_blocks, "LEAST_PASS_BYTES", 100)
    rows = [(key, key % 3 - 1, row[1]) for key, row in enumerate(make_edge_case_rows())]
    df = spark.createDataFrame(
        2 * rows, "line_key long, language_key long, text string"
    )
    actual = []
    with scratch(spark) as store:
        lines = EncodedLines.of(df, Codebook.choose(df, store), store)
        for block in (Block(row.lines, row.symbols) for row in lines.blocks.collect()):
            fingerprints_per_line = np.split(
                block.fingerprints(lines.codebook.value)[0], np.cumsum(block.n_words)
            )
            actual += zip(
                block.line_keys, block.models // 2 - 1, map(list, fingerprints_per_line)
            )
    assert sorted(actual) == [
        (key, language, list(fingerprints_with_shapes(make_words(text))))
        for key, language, text in rows
    ]
