"""Filter documents with two heuristic checks, followed by a per-language n-gram perplexity band.

Text below the band is too predictable to be prose (menus, all-caps text, keyword lists); text above it is too
unpredictable (gibberish, or the wrong language). The models and bands are fitted on the entire input corpus.

A text must pass two models. The word-pattern model uses frequent words and the word shapes of the rest. The word-level
model distinguishes all words, so it catches junk with normal word shapes. Each has an upper and a lower bound. Quoted
text is exempt from the lower bounds: its unigram perplexity is normal, and only its word order is memorised. Such a
text is a near-duplicate or shares a passage with another, and deduplication must be able to keep one copy.

A model overfits its training text, especially outliers. The distinct lines of each language are therefore split into
two folds, a model is trained on each, and every line is scored out of fold. A line is thus never scored by a model
trained on it, however many texts contain it. Folds are assigned by MinHash, which keeps near-duplicates together so
that they don't leak across folds and lower each other's perplexity either.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    exp,
    explode_outer,
    greatest,
    lit,
    min_by,
    percentile,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from fieldfuse.functions.numeric import all_of, any_of
from fieldfuse.llm import kneser_ney
from fieldfuse.llm.arrays import to_binary_array, lengths_to_offsets
from fieldfuse.llm.frames import (
    Columns,
    Store,
    nest_rows,
    look_up,
    map_texts,
    scratch,
    repartition_if_small,
    stored,
    select_texts,
    unnest_rows,
)
from fieldfuse.llm.kneser_ney import NgramSpace, HashedModel
from fieldfuse.llm.lexicon import Lexicon
from fieldfuse.llm.line_blocks import Block, Codebook, EncodedLines
from fieldfuse.llm.text_statistics import byte_histograms, text_statistics
from fieldfuse.llm.word_model import word_log_perplexities
from fieldfuse.llm.words import WORD_PATTERN, Words
from fieldfuse.operators.joins import materialize_join_side

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRICS_SCHEMA = ", ".join(
    f"{name} bigint"
    for name in ("doc_id", "content_key", "language_key", "kin", *COUNT_COLUMNS)
)
ENCODED_SCHEMA = "line_key bigint, n_words bigint, language bigint"
LOG_PERPLEXITY_COLUMNS = (
    "log_perplexity",
    "word_log_perplexity",
    "unigram_log_perplexity",
)

# Shingle size, in words, for the MinHash similarity key (`kin`). Near-duplicates usually share this key.
SIMILARITY_KEY_WORDS = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and perplexity bands.

    A band is centred on its language's median log perplexity. Its half-width is `band_iqrs` times the shortest interval
    containing half of the texts, and at least `log(min_band_factor)`. That interval equals the interquartile range for
    a normal distribution, but is robust to a minority of outliers. For a text of n words, the half-width grows by
    `chance_width / sqrt(n)`, since the mean of a shorter text has more sampling error.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    grams: NgramSpace = NgramSpace()
    band_iqrs: float = 3.0
    min_band_factor: float = 1.8
    chance_width: float = 4.0


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `perplexity`, its band `lowest`..`highest`, and `kept` per row.

    `perplexity` comes from the word-pattern model. `word_perplexity` comes from the word-level model, with the band
    `word_lowest`..`word_highest`. Neither lower bound applies to a text flagged as `quoted`.

    A text fails the base rules if it is too short, or if too many of its words lie in repeated windows, so null and
    empty texts fail. Texts are never truncated. A null `lang` is treated as a separate language. Every row is
    evaluated, even with a null or duplicate id. Duplicate lines count once in the models. Duplicate texts get the same
    result and, together with their near-duplicates, count roughly once when fitting the bands. Bounds are inclusive.
    Bands are relative, so a language's only text is always within them, whatever its content. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    return _evaluate_rules(docs, rules).drop("content_key")


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_documents` marks as `kept`, with all their columns."""
    rejected = (
        _evaluate_rules(docs, rules)
        .filter(~col("kept"))
        .select(struct("doc_id", "content_key").alias("key"))
    )
    keyed = nest_rows(
        docs,
        struct(col("doc_id").cast("bigint").alias("doc_id"), _content_key()).alias(
            "key"
        ),
    )
    return unnest_rows(keyed.join(materialize_join_side(rejected), "key", "left_anti"))


def _content_key() -> Column:
    return xxhash64(xxhash64("lang"), "text").alias("content_key")


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = repartition_if_small(
        select_texts(docs, xxhash64("lang").alias("language_key"), _content_key())
    )
    with scratch(docs.sparkSession) as store:
        perplexities = _score_texts(texts, rules.grams, store)
        metrics = store(map_texts(texts, _compute_metrics, METRICS_SCHEMA))
        scored = store(look_up(metrics, perplexities, "content_key", "doc_id"))
        return stored(_apply_perplexity_bands(scored, rules, store), "verdicts")


def _compute_metrics(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    shingles = words.windows(SIMILARITY_KEY_WORDS).view(np.int64)
    spans = itertools.pairwise(words.bounds.tolist())
    min_hashes = [
        shingles[start : max(start, stop - SIMILARITY_KEY_WORDS + 1)].min(initial=0)
        for start, stop in spans
    ]
    return dict(
        zip(batch.column_names, batch.columns), kin=min_hashes
    ) | text_statistics(words, byte_histograms(words))


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its `line_key`. A text with no words produces a single null line."""
    text = col("text")
    # All whitespace sorts before "!", so comparing the first byte short-circuits the regex for most lines.
    has_word = (text >= "!") | ((text != "") & text.rlike(WORD_PATTERN))
    # Filter out blank lines after exploding, since Spark would interpret an array filter instead of using codegen.
    lines = explode_outer(when(has_word, split(text, "\n"))).alias("text")
    exploded = texts.select("content_key", "language_key", lines).filter(
        text.isNull() | has_word
    )
    return exploded.withColumn("line_key", xxhash64("language_key", "text"))


def _score_texts(texts: DataFrame, space: NgramSpace, store: Store) -> DataFrame:
    """Compute log perplexities per `content_key` over all its lines. A text with no words counts as one empty line."""
    exploded = _explode_lines(texts)
    with scratch(texts.sparkSession) as temp_store:
        lines = EncodedLines.of(
            exploded.drop("content_key"), Codebook.choose(texts, temp_store), temp_store
        )
        word_scores = word_log_perplexities(lines, store)
        encoded = store(_encode_lines(lines, Lexicon.count(lines, space, temp_store)))
        lines.codebook.destroy()
    with scratch(texts.sparkSession) as temp_store:
        scores = store(
            _score_word_patterns(encoded, space, temp_store).join(
                word_scores, "line_key"
            )
        )

    line_counts = store(exploded.groupBy("content_key", "line_key").count())
    weight = col("count") * (col("n_words") + 1)
    means = [
        (F.sum(weight * col(name)) / F.sum(weight)).alias(name)
        for name in LOG_PERPLEXITY_COLUMNS
    ]
    return store(
        look_up(line_counts, scores, "line_key", "content_key")
        .groupBy("content_key")
        .agg(*means)
    )


def _score_word_patterns(
    encoded: DataFrame, space: NgramSpace, store: Store
) -> DataFrame:
    entries = kneser_ney.estimate_models(
        store(encoded.select("language", "symbols").distinct()), space, store
    )
    unscored = encoded.withColumn("language", col("language").bitwiseXOR(1))
    scored_parts = []
    for fold_ids, model in kneser_ney.load_models(entries, space):
        scored_parts.append(
            _score_lines(unscored.filter(col("language").isin(fold_ids)), model, store)
        )
        unscored = unscored.filter(~col("language").isin(fold_ids))
    # Fall back to a uniform distribution over symbols when the other fold is empty.
    fallback_scores = unscored.drop("symbols").withColumn(
        "log_perplexity", lit(math.log(space.n_symbols))
    )
    return reduce(DataFrame.union, scored_parts, fallback_scores)


def _encode_lines(lines: EncodedLines, lexicon: Lexicon) -> DataFrame:
    """Encode the words of each line as symbols.

    The lowest bit of `language` is the line's fold, so each fold gets its own model as if it were a separate language.
    """
    broadcast_lexicon = lines.blocks.sparkSession.sparkContext.broadcast(lexicon)
    codebook = lines.codebook

    def encode_block(block: Block) -> Iterator[Columns]:
        symbols = to_binary_array(
            broadcast_lexicon.value.encode(*block.fingerprints(codebook.value)),
            lengths_to_offsets(block.n_words),
        )
        yield {
            "line_key": block.line_keys,
            "n_words": block.n_words,
            "language": block.models,
            "symbols": symbols,
        }

    return lines.map(encode_block, f"{ENCODED_SCHEMA}, symbols binary")


def _score_lines(encoded: DataFrame, model: HashedModel, store: Store) -> DataFrame:
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return dict(
            zip(batch.column_names, batch.columns),
            log_perplexity=broadcast_model.value.log_perplexities(batch),
        )

    try:
        return store(
            map_texts(
                encoded,
                score_batch,
                f"{ENCODED_SCHEMA}, log_perplexity double",
                "symbols",
            )
        )
    finally:
        broadcast_model.destroy()


def _apply_perplexity_bands(
    scored: DataFrame, rules: QualityRules, store: Store
) -> DataFrame:
    n_words, (pattern_col, word_col, unigram_col) = (
        col("n_words"),
        LOG_PERPLEXITY_COLUMNS,
    )
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )

    def with_bands(df: DataFrame, reference_docs: DataFrame) -> DataFrame:
        bands = (
            _band(col(name), rules).alias(f"{name}_band")
            for name in LOG_PERPLEXITY_COLUMNS
        )
        return look_up(
            df,
            store(reference_docs.groupBy("language_key").agg(*bands)),
            "language_key",
            "content_key",
            "left",
        )

    def deviation(name: str) -> Column:
        return col(name) - col(f"{name}_band.centre")

    def tolerance(name: str) -> Column:
        return col(f"{name}_band.reach") + rules.chance_width / sqrt(n_words + 1)

    def build_output_columns(name: str, prefix: str) -> list[Column]:
        centre = col(f"{name}_band.centre")
        values = {
            "perplexity": col(name),
            "lowest": centre - tolerance(name),
            "highest": centre + tolerance(name),
        }
        return [exp(value).alias(prefix + label) for label, value in values.items()]

    representative = min_by(
        struct("language_key", "content_key", *LOG_PERPLEXITY_COLUMNS), "content_key"
    ).alias("delegate")
    reference_docs = store(
        scored.filter(~base_failed)
        .groupBy("language_key", "kin")
        .agg(representative)
        .select("delegate.*")
    )
    # A cluster of outliers, such as one type of junk, still biases the bands, so refit them on the inliers.
    is_inlier = all_of(
        F.abs(deviation(name)) <= col(f"{name}_band.reach")
        for name in (pattern_col, word_col)
    )
    banded = with_bands(
        scored, with_bands(reference_docs, reference_docs).filter(is_inlier)
    )

    is_quoted = (
        deviation(unigram_col) - deviation(word_col) > col(f"{word_col}_band.reach") / 2
    ) & (deviation(unigram_col) >= -tolerance(unigram_col))
    fails_upper_bound = any_of(
        deviation(name) > tolerance(name) for name in (pattern_col, word_col)
    )
    fails_lower_bound = (
        any_of(deviation(name) < -tolerance(name) for name in (pattern_col, word_col))
        & ~is_quoted
    )
    return banded.select(
        "doc_id",
        "content_key",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~fails_upper_bound & ~fails_lower_bound).alias("kept"),
        *build_output_columns(pattern_col, ""),
        *build_output_columns(word_col, "word_"),
        is_quoted.alias("quoted"),
    )


def _band(log_perplexity: Column, rules: QualityRules) -> Column:
    """Build an aggregate of the band's `centre` and half-width (`reach`), excluding the sampling error margin."""
    # Rounding leaves a few thousand distinct values, so the exact percentiles use bounded memory.
    percentiles = percentile(
        F.round(log_perplexity, 3), [percent / 100 for percent in range(101)]
    )
    spans = zip_with(
        F.slice(percentiles, 1, 51),
        F.slice(percentiles, 51, 51),
        lambda low, high: high - low,
    )
    half_width = greatest(
        rules.band_iqrs * array_min(spans), lit(math.log(rules.min_band_factor))
    )
    return struct(percentiles[50].alias("centre"), half_width.alias("reach"))
