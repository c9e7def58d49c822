import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from fieldfuse.llm import (
    kneser_ney,
    lexicon,
    line_blocks,
    quality_rules,
    queries,
    word_model,
)
from fieldfuse.llm.frames import scratch
from fieldfuse.llm.kneser_ney import BEGIN, END, NgramSpace
from fieldfuse.llm.line_blocks import Codebook, EncodedLines
from fieldfuse.llm.quality_rules import (
    COUNT_COLUMNS,
    LOG_PERPLEXITY_COLUMNS,
    QualityRules,
    filter_documents,
    evaluate_documents,
)
from fieldfuse.llm.word_model import word_log_perplexities
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    make_prose,
    make_document_rows,
    with_clashing_columns,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)


def reference_kneser_ney(texts, n_symbols):
    """Return a function that computes trigram probabilities using the recursive Kneser-Ney definition."""
    padded = [(BEGIN, BEGIN, *text, END) for text in texts]
    counts = {
        3: Counter(
            text[start : start + 3] for text in padded for start in range(len(text) - 2)
        )
    }
    for order in (2, 1):
        counts[order] = Counter()
        for ngram, count in counts[order + 1].items():
            counts[order][ngram[1:]] += count if ngram[1] == BEGIN else 1

    def discount(order, count):
        count_freqs = Counter(counts[order].values())
        k = min(count, 3)
        if not count_freqs[k] or not count_freqs[1] + count_freqs[2]:
            return k / 2
        estimate = (
            k
            - (k + 1)
            * count_freqs[1]
            / (count_freqs[1] + 2 * count_freqs[2])
            * count_freqs[k + 1]
            / count_freqs[k]
        )
        return estimate if 0 < estimate < k else k / 2

    def probability(ngram):
        if not ngram:
            return 1 / n_symbols
        order = len(ngram)
        lower_order_prob = probability(ngram[1:])
        context_counts = [
            count for other, count in counts[order].items() if other[:-1] == ngram[:-1]
        ]
        discounted = counts[order][ngram] - discount(order, counts[order][ngram])
        return (
            (
                discounted
                + lower_order_prob
                * sum(discount(order, count) for count in context_counts)
            )
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    return probability


def test_hashed_models_match_reference_kneser_ney(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "MAX_GROUP_ENTRIES", 1)
    rng = random.Random(0)
    space = NgramSpace(order=3, n_symbols=9)
    texts_by_language = defaultdict(list)
    for i in range(60):
        texts_by_language[1 + i % 2].append(
            rng.choices(range(2, 8), [9, 5, 3, 2, 1, 1], k=rng.randint(0, 20))
        )
    rows = [
        (language, bytes(text))
        for language, texts in texts_by_language.items()
        for text in texts
    ]
    with scratch(spark) as store:
        entries = kneser_ney.estimate_models(
            spark.createDataFrame(rows, "language long, symbols binary"), space, store
        )
        models = list(kneser_ney.load_models(entries, space))
    assert [languages for languages, _ in models] == [[1], [2]]
    for (language,), model in models:
        actual = np.exp(
            model.log_probabilities(language * space.size + np.arange(space.size))
        )
        assert actual == pytest.approx(
            list(
                map(
                    reference_kneser_ney(texts_by_language[language], 9),
                    np.ndindex(9, 9, 9),
                )
            ),
            rel=1e-5,
        )
        assert actual.reshape(-1, 9).sum(axis=1) == pytest.approx(1, rel=1e-5)


def test_word_models_match_reference_kneser_ney(spark, monkeypatch):
    monkeypatch.setattr(word_model, "LEAST_PASS_WORDS", 500)
    monkeypatch.setattr(word_model, "WORDS_PER_TASK", 10_000)
    monkeypatch.setattr(line_blocks, "LEAST_PASS_BYTES", 1000)
    monkeypatch.setattr(line_blocks, "BLOCK_TEXT_BYTES", 1000)
    rng, words = random.Random(2), range(2, 900)
    texts = [
        (
            i % 2,
            i // 2 % 2,
            rng.choices(words, [1 / word for word in words], k=rng.randint(0, 40)),
        )
        for i in range(100)
    ]
    texts += [(0, 0, []), (0, 1, [901] * 80), (2, 0, [2, 3, 2])]
    rows = [
        (key, language, fold, " ".join(map(str, text)) or None)
        for key, (language, fold, text) in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "line_key long, language_key long, half long, text string"
    )
    with scratch(spark) as store:
        lines = EncodedLines.of(df, Codebook.choose(df, store), store)
        actual = dict(
            word_log_perplexities(lines, store)
            .select("line_key", "word_log_perplexity")
            .collect()
        )

    def reference_log_perplexity(language, fold, text):
        n_symbols = 1 + len(
            {word for other in texts if other[0] == language for word in other[2]}
        )
        probability = reference_kneser_ney(
            [other[2] for other in texts if other[:2] == (language, 1 - fold)],
            n_symbols,
        )
        padded = (BEGIN, BEGIN, *text, END)
        return -np.mean(
            [
                math.log(probability(padded[start : start + 3]))
                for start in range(len(text) + 1)
            ]
        )

    assert actual == pytest.approx(
        {key: reference_log_perplexity(*text) for key, text in enumerate(texts)}
    )


def test_rejects_gibberish_with_normal_word_shapes(spark):
    rng = random.Random(3)
    vocabulary = split_words(make_prose(0, 4000))
    texts = [" ".join(rng.choices(vocabulary, k=1000)) for _ in range(300)]
    frequent_words = dict(
        Counter(word for text in texts for word in split_words(text)).most_common(400)
    )

    # Synthetic junk: randomize the letters of all but the frequent words, preserving case, length and punctuation.
    def scramble_letters(word):
        letters = "".join(rng.sample(string.ascii_lowercase, 26))
        return word.translate(
            str.maketrans(string.ascii_letters, letters + letters.upper())
        )

    junk = [
        " ".join(
            word if word in frequent_words else scramble_letters(word)
            for word in split_words(text)
        )
        for text in texts[:5]
    ]
    results = evaluate_documents(
        documents(spark, make_document_rows(junk + texts[5:]))
    ).collect()
    assert {row.doc_id for row in results if not row.kept} == set(range(5))
    assert all(row.lowest < row.perplexity < row.highest for row in results)
    assert all(row.kept == (row.word_perplexity <= row.word_highest) for row in results)


def test_counts_and_filters_edge_case_rows(spark):
    rows = make_edge_case_rows() + make_document_rows(
        [make_prose(n, 19 + n) for n in range(30)]
    )
    docs_df = with_clashing_columns(documents(spark, rows))
    evaluated_df = evaluate_documents(docs_df)
    assert collect_row_counts(
        evaluated_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == Counter((row[0], *reference_counts(row[1])) for row in rows)
    assert evaluated_df.where("kept IS NULL OR (kept AND base_failed)").isEmpty()

    filtered_df = filter_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(filtered_df, "doc_id") == collect_row_counts(
        evaluated_df.where("kept"), "doc_id"
    )
    assert {(None,), (-7,), (2001,)} <= set(collect_row_counts(filtered_df, "doc_id"))


def test_perplexity_bands_are_two_sided_and_per_language(spark):
    rng = random.Random(1)

    # Synthetic junk: all-caps texts, frequent enough for the model to learn, and one with random case and punctuation.
    def make_all_caps_text(seed):
        return "!! ".join(split_words(make_prose(seed, 200))).upper()

    word_transforms = str.upper, str.title, "7{}".format
    noisy_text = " ".join(
        rng.choice(word_transforms)(word) + rng.choice(".,#x")
        for word in split_words(make_prose(0, 200))
    )
    rows = make_document_rows(
        [
            noisy_text,
            *map(make_all_caps_text, range(1, 12)),
            *(make_prose(n, 2000) for n in range(400)),
        ]
    )
    rows += [(1000 + n, make_all_caps_text(n), "loud", "s", 0) for n in range(20)]
    results = {
        row.doc_id: row for row in evaluate_documents(documents(spark, rows)).collect()
    }
    assert results[0].perplexity > results[0].highest
    assert all(
        results[doc_id].perplexity < results[doc_id].lowest for doc_id in range(1, 12)
    )
    assert {doc_id for doc_id, row in results.items() if not row.kept} == set(range(12))


@pytest.mark.parametrize(
    "addition", ["\n" + make_prose(999, 100), " buy now {}" * 60], ids=["line", "pair"]
)
def test_shared_boilerplate_does_not_widen_perplexity_band(spark, addition):
    # Synthetic junk: keyword lists.
    junk = [" | ".join(split_words(make_prose(500 + n, 200))) for n in range(12)]
    clean_texts = [make_prose(n, 200) for n in range(200)]
    boilerplate_texts = [
        make_prose(200 + n, 100)
        + addition.format(*split_words(make_prose(600 + n, 60)))
        for n in range(100)
    ]
    results = evaluate_documents(
        documents(spark, make_document_rows(junk + clean_texts + boilerplate_texts))
    ).collect()
    rejected_ids = {row.doc_id for row in results if not row.kept}
    assert rejected_ids & set(range(212)) == set(range(12))
    if addition.startswith("\n"):
        assert len(rejected_ids) == 12


def test_near_duplicates_and_rare_languages_are_kept_without_skewing_bands(
    spark, monkeypatch
):
    monkeypatch.setattr(lexicon, "MAX_LEXICON_WORDS", 300)
    rng = random.Random(4)
    vocabulary = split_words(make_prose(0, 2000))
    texts = [" ".join(rng.choices(vocabulary, k=400)) for _ in range(150)]
    # Synthetic junk: out-of-vocabulary words and stop-word stuffing.
    junk = [
        make_prose(7, 400).replace("e", "q").replace("n", "x"),
        " ".join(rng.choices(["the", "of", "and", "a"], k=400)),
    ]
    rows = make_document_rows(
        junk + texts + [apply_random_edits(texts[0], seed, 25) for seed in range(200)]
    )
    rows += [(1000 + n, make_prose(n, 400)[::-1], f"thin{n}", "s", 0) for n in range(2)]
    results = {
        row.doc_id: row for row in evaluate_documents(documents(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {0, 1}
    assert results[0].word_perplexity > results[0].word_highest
    assert results[1].word_perplexity < results[1].word_lowest
    assert results[2].quoted and results[2].word_perplexity < results[2].word_lowest
    assert results[3].word_highest / results[3].word_lowest < 6


def reference_filter_decisions(scored_pdf, rules):
    """Yield the IDs of the scored documents that pass the quality rules, for a single language."""

    def fit_bands(scores):
        percentiles = np.percentile(scores.round(3), range(101), axis=0)
        shortest_half_widths = (percentiles[50:] - percentiles[:51]).min(axis=0)
        return percentiles[50], np.maximum(
            rules.band_iqrs * shortest_half_widths, math.log(rules.min_band_factor)
        )

    passes_base_rules = (scored_pdf.n_words >= 20) & (
        100 * scored_pdf.n_repeat_words <= 30 * scored_pdf.n_words
    )
    calibration_scores = (
        scored_pdf[passes_base_rules]
        .sort_values("content_key")
        .drop_duplicates("kin")[list(LOG_PERPLEXITY_COLUMNS)]
        .to_numpy()
    )
    medians, margins = fit_bands(calibration_scores)
    medians, margins = fit_bands(
        calibration_scores[
            (abs(calibration_scores - medians) <= margins)[:, :2].all(axis=1)
        ]
    )
    for row in scored_pdf[passes_base_rules].itertuples():
        shape_delta, word_delta, unigram_delta = (
            getattr(row, name) - median
            for name, median in zip(LOG_PERPLEXITY_COLUMNS, medians)
        )
        limits = margins + rules.chance_width / math.sqrt(row.n_words + 1)
        is_quoted = (
            unigram_delta - word_delta > margins[1] / 2 and unigram_delta >= -limits[2]
        )
        if (
            shape_delta <= limits[0]
            and word_delta <= limits[1]
            and (is_quoted or (shape_delta >= -limits[0] and word_delta >= -limits[1]))
        ):
            yield row.doc_id


def test_perplexity_band_decisions_match_reference(spark):
    rng = np.random.default_rng(5)
    rules = QualityRules()
    ids = np.arange(600)
    keys = {
        "doc_id": ids,
        "content_key": rng.permutation(ids),
        "language_key": ids % 2,
        "kin": np.minimum(ids, 400),
    }
    counts = dict.fromkeys(COUNT_COLUMNS, 0) | {
        "n_words": rng.integers(0, 300, 600),
        "n_repeat_words": ids % 20,
    }
    scores = {
        name: 5 + 3 * (ids % 2) + 0.3 * rng.standard_t(2, 600)
        for name in LOG_PERPLEXITY_COLUMNS
    }
    scored_pdf = pd.DataFrame(keys | counts | scores)
    with scratch(spark) as store:
        results = quality_rules._apply_perplexity_bands(
            spark.createDataFrame(scored_pdf), rules, store
        ).collect()
    expected = {
        doc_id
        for _, language_pdf in scored_pdf.groupby("language_key")
        for doc_id in reference_filter_decisions(language_pdf, rules)
    }
    assert {row.doc_id for row in results if row.kept} == expected
    assert 400 < len(expected) < sum(not row.base_failed for row in results)


def test_empty_input_returns_no_rows(spark):
    assert filter_documents(documents(spark, [])).count() == 0


def test_query_keeps_good_documents_and_drops_bad_ones(spark, large_dir):
    labeled_df = queries.quality_rules(spark, large_dir).join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    )
    retention_rates = (
        labeled_df.where("NOT base_failed").toPandas().groupby("quality").kept.mean()
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.2


def test_explode_lines_drops_blank_lines_without_higher_order_filter(spark):
    texts = [None, "", " \n\t\n", "a\n\n a\r\na\n", "\n\x01", " \n \n "]
    rows = [(key, 0, text) for key, text in enumerate(texts)]
    lines_df = quality_rules._explode_lines(
        spark.createDataFrame(rows, "content_key long, language_key long, text string")
    )
    expected_lines = [
        [line for line in (text or "").split("\n") if split_words(line)] or [None]
        for text in texts
    ]
    assert collect_row_counts(lines_df, "content_key", "text") == Counter(
        (key, line)
        for key, doc_lines in enumerate(expected_lines)
        for line in doc_lines
    )
    assert (
        "lambdafunction" not in lines_df._jdf.queryExecution().executedPlan().toString()
    )
