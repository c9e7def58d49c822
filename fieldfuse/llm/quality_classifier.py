"""Score document quality with an interpretable additive model over a few document-level features."""

import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from fieldfuse.functions.draws import DEFAULT_SEED
from fieldfuse.llm.additive_model import AdditiveModel
from fieldfuse.llm.arrays import segment_sums, count_by_key
from fieldfuse.llm.frames import (
    Columns,
    map_batches,
    map_texts,
    sample_rows,
    repartition_if_small,
    stored,
    select_texts,
)
from fieldfuse.llm.text_statistics import (
    byte_histograms,
    count_repeated_words,
    text_statistics,
)
from fieldfuse.llm.words import Words

CHARACTER_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": string.punctuation.encode(),
    "full_stop_share": b".",
    "comma_share": b",",
    "exclamation_share": b"!?",
    "non_ascii_share": bytes(range(0xC0, 0x100)),
}

FEATURES = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "short_word_share",
    "long_word_share",
    "vocabulary_richness",
    "top_word_share",
    "repeated_pair_share",
    "repeated_window_share",
    "repeated_line_share",
    "symbol_share",
    *CHARACTER_CLASSES,
)

MAX_TRAINING_ROWS = 100_000


def classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on `labels` (`doc_id`, `label` 0 or 1) and return `doc_id` and `score` for every row of `docs`.

    A score depends only on the full, untruncated text, so identical texts score the same. Null text is scored as an
    empty string. Rows with duplicate or null ids are scored individually. Null labels are ignored and duplicate labels
    are averaged; with no labels, every score is 0.5. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    features = stored(text_features(docs), "features")
    return score_features(
        features, fit_classifier(features, labels, max_training_rows, seed)
    )


def text_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and one column per feature in `FEATURES`."""
    schema = ", ".join(["doc_id bigint", *(f"{name} float" for name in FEATURES)])
    return map_texts(
        repartition_if_small(select_texts(docs)), _extract_batch_features, schema
    )


def fit_classifier(
    features: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = DEFAULT_SEED,
) -> AdditiveModel:
    """Fit on the labelled rows of `features`, or on a seeded sample of `max_training_rows` if there are more."""
    targets = (
        labels.filter(col("label").between(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sample = sample_rows(
        features.join(targets, "doc_id"), max_training_rows, "doc_id", seed
    ).toArrow()
    return AdditiveModel.fit(_to_feature_matrix(sample), sample["label"].to_numpy())


def score_features(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return `doc_id` and `score`, the predicted probability of label 1."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "score": model.probabilities(_to_feature_matrix(batch)),
            }

    return map_batches(features, score_batches, "doc_id bigint, score double")


def _to_feature_matrix(features: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([features[name].to_numpy() for name in FEATURES])


def _extract_batch_features(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    histograms = byte_histograms(words)
    counts = text_statistics(words, histograms)
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    lengths = words.stops - words.starts
    frequencies = [
        count_by_key(words.hashes[start:stop])[1]
        for start, stop in itertools.pairwise(words.bounds)
    ]
    features = {
        "n_words": counts["n_words"],
        "mean_word_length": counts["word_chars"] / n_words,
        "words_per_line": counts["n_words"] / n_lines,
        "short_word_share": segment_sums(lengths <= 3, words.bounds) / n_words,
        "long_word_share": segment_sums(lengths > 12, words.bounds) / n_words,
        # Herdan's C, which, unlike the plain type-token ratio, barely decreases with text length.
        "vocabulary_richness": np.log1p([len(frequency) for frequency in frequencies])
        / np.log1p(n_words),
        "top_word_share": np.array(
            [frequency.max(initial=0) for frequency in frequencies]
        )
        / n_words,
        "repeated_pair_share": count_repeated_words(words, 2) / n_words,
        "repeated_window_share": counts["n_repeat_words"] / n_words,
        "repeated_line_share": counts["n_dup_lines"] / n_lines,
        "symbol_share": counts["n_symbols"] / n_chars,
        **{
            name: histograms[:, list(chars)].sum(axis=1) / n_chars
            for name, chars in CHARACTER_CLASSES.items()
        },
    }
    return {
        "doc_id": batch["doc_id"],
        **{name: values.astype(np.float32) for name, values in features.items()},
    }
