import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldfuse.llm.frames import slice_batches
from fieldfuse.llm.words import Words, normalize_whitespace, window_hashes, word_count
from tests.llm.corpus import documents, make_edge_case_rows, split_words

TEXTS = st.lists(
    st.none() | st.text("ab\x00é \n\t\x1f", max_size=30), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.as_array().to_pylist() == [
        word.encode() for doc_words in expected for word in doc_words
    ]

    windows = [
        tuple(doc_words[start : start + width])
        for doc_words in expected
        for start in range(len(doc_words) - width + 1)
    ]
    hashes = window_hashes(words.hashes, width)[words.window_starts(width)].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_column_functions_match_reference(spark):
    result_df = documents(spark, make_edge_case_rows()).select(
        "text", word_count("text"), normalize_whitespace("text")
    )
    for text, count, normalized_text in result_df.collect():
        assert (count, normalized_text) == (
            len(split_words(text)),
            " ".join(split_words(text)),
        )


def test_slice_batches_splits_on_row_boundaries():
    batch = pa.record_batch({"text": ["aaaa", None, "b" * 50, "c", "d"]})
    assert [
        chunk["text"].to_pylist() for chunk in slice_batches([batch], "text", 10)
    ] == [["aaaa", None, "b" * 50], ["c", "d"]]
