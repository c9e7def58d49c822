import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fieldfuse.llm import language_id, queries
from fieldfuse.llm.chain_field import LinearChainCRF, SequenceBatch, forward_backward
from fieldfuse.llm.language_id import (
    LanguageSettings,
    fit_languages,
    identify_languages,
)
from fieldfuse.llm.spellings import LowercaseWords
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    make_document_rows,
    with_clashing_columns,
)

# Three synthetic languages, two of which share an alphabet. All contain the word "na".
SYLLABLES = {
    "open": "ka lo mi te su ra",
    "closed": "ak ol im et us ar",
    "greek": "κα λο μι τε σου",
}


def make_language_text(lang, seed, n_words):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(
        "na" if position % 7 == 3 else word for position, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, make_language_text(lang, n, 150), lang, "s", 0)
        for n, lang in enumerate(["open", "open", "closed", "greek"] * 60)
    ]
    return documents(
        spark,
        [
            *rows,
            (1, None, "void", "s", 0),
            (2, "12", "digits", "s", 0),
            (3, "kalo", None, "s", 0),
        ],
    )


@pytest.fixture(scope="module")
def languages(labelled):
    return fit_languages(with_clashing_columns(labelled))


def enumerate_labellings(scores, transitions):
    """Map every possible labelling of a sequence to its probability."""
    labellings = list(itertools.product(range(scores.shape[1]), repeat=len(scores)))
    weights = np.exp(
        [
            scores[range(len(scores)), labels].sum()
            + sum(transitions[pair] for pair in itertools.pairwise(labels))
            for labels in labellings
        ]
    )
    return dict(zip(labellings, weights / weights.sum()))


@pytest.mark.parametrize("stickiness", [0, 30])
def test_forward_backward_matches_brute_force(stickiness):
    rng = np.random.default_rng(0)
    bounds = [0, 1, 9, 11, 17]
    scores = rng.normal(size=(17, 3))
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    marginals = np.zeros((17, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in itertools.pairwise(bounds):
        for labels, probability in enumerate_labellings(
            scores[start:stop], transitions
        ).items():
            marginals[range(start, stop), labels] += probability
            for pair in itertools.pairwise(labels):
                transition_counts[pair] += probability
    actual = forward_backward(scores, transitions, np.isin(range(17), bounds))
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    labels = (0, 1, 1, 0)
    token_features = [[0, 2], [2, 2, 4], [0, 2], [1]]
    batch = SequenceBatch(
        np.arange(4) == 0,
        np.array([0, 1, 0, 2]),
        np.array([0, 2, 2, 2, 4, 1]),
        np.array([0, 2, 5, 6]),
    )
    params = rng.normal(size=(7, 2))
    step = rng.normal(size=(7, 2)) * 1e-6

    def loss(theta):
        return -np.log(
            enumerate_labellings(
                np.array([theta[features].sum(axis=0) for features in token_features]),
                theta[5:],
            )[labels]
        )

    gradient = LinearChainCRF(params[:5], params[5:]).gradient(batch, np.array(labels))
    slope = np.vdot(gradient.by_weights, step[gradient.features]) + np.vdot(
        gradient.by_transitions, step[5:]
    )
    assert slope == pytest.approx(
        (loss(params + step) - loss(params - step)) / 2, rel=1e-5
    )


def test_chunked_identification_matches_unchunked(spark, languages, monkeypatch):
    mixed_text = ", ".join(
        make_language_text(lang, n, 1 + n % 9)
        for n, lang in enumerate([*SYLLABLES] * 12)
    )
    texts = [
        mixed_text,
        "na " * 40 + "κα",
        "12 " * 50,
        f"kalo {'- ' * 50}e\u0301{'ka' * 40} na",
        "kalo",
        None,
        "",
    ]
    docs = documents(spark, make_document_rows(texts * 3))
    unchunked = sorted(identify_languages(docs, languages).collect())
    monkeypatch.setattr(language_id, "SLICE_BYTES", 24)
    chunked = sorted(identify_languages(docs, languages).collect())
    assert len(unchunked[0].spans) > 10
    assert list(map(tuple, chunked)) == [
        (*row[:2], pytest.approx(row.score, abs=1e-8), row.spans) for row in unchunked
    ]


def test_peak_memory_stays_below_input_size_for_20mb_text(languages):
    open_text = f"{make_language_text('open', 1, 1000)} " * 28
    closed_text = f"{make_language_text('closed', 2, 1000)} " * 12
    text = open_text * 100 + closed_text * 100
    boundary = len(open_text) * 100
    tracemalloc.start()
    try:
        result = languages.identify_in_parts(text, 2**18)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    spans = [tuple(span.values()) for span in result["spans"][0].as_py()]
    assert spans == [(0, boundary - 1, "open"), (boundary, len(text) - 1, "closed")]
    assert result["score"] == pytest.approx(
        languages.identify(pa.array([open_text + closed_text]))["score"], abs=1e-4
    )
    assert peak < 20_000_000 < len(text)


def test_words_are_runs_of_letters_and_combining_marks():
    texts = ["Été, ÉTÉ 42x", None, "́ é 😀 हिन्दी"]
    words = LowercaseWords(pa.array(texts))
    tokens = [
        text[start:stop]
        for text, start, stop in zip(
            np.repeat(texts, words.counts), words.starts, words.stops
        )
    ]
    assert tokens == ["Été", "ÉTÉ", "x", "é", "हिन्दी"] and words.kinds.tolist() == [
        0,
        0,
        1,
        2,
        3,
    ]
    assert np.diff(words.features(1000)[1]).tolist() == [
        5 + 4 + 3 + 2 + 1,
        3 + 2 + 1,
        4 + 3 + 2 + 1,
        8 + 7 + 6 + 2 + 2,
    ]


def test_mixed_text_is_segmented_at_language_boundaries(spark, languages):
    segments = [("closed", 12), ("open", 40), ("greek", 5), ("closed", 9)]
    phrases = [
        make_language_text(lang, 1000 + n_words, n_words) for lang, n_words in segments
    ]
    (result,) = identify_languages(
        documents(spark, make_document_rows([". ".join(phrases)])), languages
    ).collect()
    assert [
        (". ".join(phrases)[start:stop], lang) for start, stop, lang in result.spans
    ] == [(phrase, lang) for phrase, (lang, _) in zip(phrases, segments)]
    assert result.lang_pred == "open" and result.score == pytest.approx(
        40 / 66, abs=0.03
    )


def test_edge_case_rows_get_a_language_iff_they_contain_a_letter(spark, languages):
    rows = make_edge_case_rows() + make_document_rows(
        ["12 + 34 😀", "́", make_language_text("greek", 5000, 200_000)]
    )
    result = identify_languages(
        with_clashing_columns(documents(spark, rows)), languages
    )
    has_letter = [(row[0], any(map(str.isalpha, row[1] or ""))) for row in rows]
    assert sorted(
        collect_row_counts(
            result.selectExpr("doc_id", "lang_pred != 'und' AS known"), "*"
        ).elements(),
        key=str,
    ) == sorted(has_letter, key=str)
    assert result.where(
        "NOT score BETWEEN 0 AND 1 OR (lang_pred = 'und') != (size(spans) + score = 0)"
    ).isEmpty()
    assert (
        set(languages.languages) == set(SYLLABLES)
        and result.where("doc_id = 2").first().lang_pred == "greek"
    )
    assert result.where("doc_id = -7").distinct().count() == 1


def test_training_is_invariant_to_partitioning_and_duplicates(labelled, languages):
    retrained = fit_languages(
        labelled.union(labelled.where("doc_id < 9")).repartition(5)
    )
    assert np.array_equal(retrained.field.weights, languages.field.weights)


def test_training_sample_is_bounded_and_includes_rare_languages(spark):
    rows = [
        (n, make_language_text("open", n, 100), "open", "s", 0) for n in range(2000)
    ]
    rows += [(0, "κα λο μι τε", "greek", "s", 0)]
    model = fit_languages(
        documents(spark, rows), LanguageSettings(max_training_bytes=4000)
    )
    assert len(model.lexicon) < 200
    assert model.identify(pa.array(["λο κα τε μι", "kalo mite"]))[
        "lang_pred"
    ].to_pylist() == ["greek", "open"]


def test_missing_model_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, languages
):
    assert fit_languages(documents(spark, [])) is None
    undetermined_df = identify_languages(
        documents(spark, make_document_rows(["one"])), None
    )
    empty_df = identify_languages(documents(spark, []), languages)
    assert list(map(tuple, undetermined_df.collect())) == [(0, "und", 0.0, [])]
    assert empty_df.count() == 0 and empty_df.dtypes == undetermined_df.dtypes


def test_query_identifies_language_of_held_out_documents(spark, small_dir):
    labels = queries.read_table(spark, small_dir, "documents").select("doc_id", "lang")
    predictions = (
        queries.language_id(spark, small_dir)
        .join(labels, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (
        len(predictions) > 200
        and (predictions.lang == predictions.lang_pred)
        .groupby(predictions.lang)
        .mean()
        .min()
        > 0.9
    )
    assert (predictions.lang == predictions.lang_pred).mean() > 0.97
