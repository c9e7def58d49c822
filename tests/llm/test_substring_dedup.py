import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldfuse.llm import queries, substring_dedup
from fieldfuse.llm.substring_dedup import (
    deduplicate_substrings_with_stats,
    deduplicate_substrings,
)
from fieldfuse.llm.suffix_automaton import SuffixAutomaton, build_automaton
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    make_prose,
    make_document_rows,
    texts_by_id,
    with_clashing_columns,
    split_words,
)

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=30)


def brute_force_dedup(rows, width=20):
    null_id_docs = [split_words(row[1]) for row in rows if row[0] is None]
    seen = set()
    results = [(None, len(words), 0, " ".join(words)) for words in null_id_docs]
    for doc_id, text in texts_by_id(rows).items():
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return Counter(results)


def collect_dedup_results(df):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in df.collect()
    )


@settings(deadline=None, database=None)
@given(WORDS, WORDS, st.integers(1, 6))
def test_matching_statistics_return_longest_match_and_first_occurrence(
    reference, text, limit
):
    lengths, ends = SuffixAutomaton(build_automaton(reference)).matching_statistics(
        text, limit
    )
    reference_bytes = b"".join(reference)
    for stop, (length, end) in enumerate(zip(lengths, ends), 1):
        suffixes = (
            b"".join(text[start:stop])
            for start in range(max(stop - limit, 0), stop + 1)
        )
        longest = next(suffix for suffix in suffixes if suffix in reference_bytes)
        assert (length, end) == (
            len(longest),
            reference_bytes.find(longest) + len(longest) - 1,
        )


def test_deduplicates_edge_case_rows_and_passages_near_length_threshold(spark):
    passage = split_words(make_prose(1, 60))
    long_text = make_prose(2, 5000)
    texts = [
        f"{make_prose(10 + n, 30)}\n{' '.join(passage[:n])}\n\nend{n} of  text"
        for n in (19, 20, 21, 60, 59)
    ]
    rows = (
        make_document_rows(
            [
                *texts,
                long_text,
                apply_random_edits(long_text, 1, 40),
                long_text + " " + long_text,
            ]
        )
        + make_edge_case_rows()
    )
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = deduplicate_substrings_with_stats(docs_df)
    assert collect_dedup_results(result_df) == brute_force_dedup(rows)

    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert (
        rows_by_id[2].text == f"{make_prose(31, 30)}\n{passage[20]}\n\nend21 of  text"
    )
    assert all(
        rows_by_id[doc_id].text == text
        for doc_id, text in texts_by_id(rows).items()
        if not rows_by_id[doc_id].n_removed
    )
    assert rows_by_id[2].spans == "mine"


@pytest.mark.parametrize(("width", "broadcast_bytes"), [(1, 10**9), (7, 0)])
def test_matches_brute_force_with_multiple_shards_and_streams(
    spark, monkeypatch, width, broadcast_bytes
):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 300)
    monkeypatch.setattr(substring_dedup, "STREAM_WORDS", 500)
    monkeypatch.setattr(substring_dedup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(200)
    ] + [make_prose(3, 50)] * 100
    rows = rng.sample(make_document_rows(rng.sample(texts, 300)), 300)
    assert collect_dedup_results(
        deduplicate_substrings_with_stats(documents(spark, rows), width)
    ) == brute_force_dedup(rows, width)


def test_drops_documents_emptied_by_deduplication(spark):
    deduped_df = deduplicate_substrings(
        documents(
            spark,
            make_document_rows(
                [make_prose(1, 20), make_prose(1, 20), "", None, make_prose(1, 21)]
            ),
        )
    )
    assert sorted(collect_row_counts(deduped_df, "doc_id")) == [(0,), (2,), (3,), (4,)]
    assert deduplicate_substrings(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_dedup(
        queries.read_table(spark, small_dir, "documents").collect()
    )
    expected_hashed = Counter(
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in expected
    )
    assert (
        collect_row_counts(
            queries.substring_dedup(spark, small_dir),
            "doc_id",
            "n_words",
            "n_removed",
            "kept_sha256",
        )
        == expected_hashed
    )
