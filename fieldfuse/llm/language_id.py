"""Word- and document-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and lexicon entry. Learned transition weights give
adjacent words the same label unless there is strong evidence of a switch, which segments multilingual texts into spans.

Corpora label whole texts, not words. To learn language switches, labelled texts are split into phrases, which are then
concatenated across languages. The lexicon is built from a separate split of the texts, so the CRF's weights reflect
how well it generalizes to unseen text.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    array_repeat,
    avg,
    ceil,
    col,
    desc,
    expr,
    flatten,
    get,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    struct,
)

from fieldfuse.functions.draws import DEFAULT_SEED, RandomDraws
from fieldfuse.llm.arrays import to_list_array, owners, run_start_mask, count_by_key
from fieldfuse.llm.chain_field import AdaGrad, LinearChainCRF, SequenceBatch
from fieldfuse.llm.frames import (
    SLICE_BYTES,
    Columns,
    map_batches,
    map_texts,
    scratch,
    slice_batches,
    repartition_if_small,
    stored,
    select_texts,
)
from fieldfuse.llm.spellings import LowercaseWords, split_on_word_boundaries
from fieldfuse.llm.words import WORD_PATTERN
from fieldfuse.runtime import MIB

UNDETERMINED = "und"
RESULT_SCHEMA = """
    doc_id bigint, lang_pred string, score double, spans array<struct<start: int, stop: int, lang: string>>"""

# A lexicon entry encodes a word's most frequent language, binned by the word's count and by that language's share.
COUNT_BIN_EDGES = (2, 4, 16)
SHARE_BIN_EDGES = (0.6, 0.95)
N_BINS = (len(COUNT_BIN_EDGES) + 1) * (len(SHARE_BIN_EDGES) + 1)

PHRASE_WORDS = (3, 60)
PHRASES_PER_SEQUENCE = 4
PHRASES_PER_STEP = 32
LEARNING_RATE = 0.15

# Languages with less text than this are oversampled, so that every shard sees them in many training steps.
MIN_TRAINING_BYTES = 64 * 1024

# With more languages than this, tasks process smaller slices, since each word has a score per language.
LANGUAGES_PER_SLICE = 8


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for language identification.

    The model is fitted on a deduplicated sample of whole texts. Each of the `max_languages` most frequent languages is
    sampled until it reaches an equal share of `max_training_bytes`. `shards` tasks train in parallel, and their weights
    are averaged after each of `epochs` passes. Spelling features are hashed into `n_weights` weights in total across
    all languages.
    """

    max_training_bytes: int = 16 * MIB
    max_languages: int = 256
    n_weights: int = 2**20
    shards: int = 8
    epochs: int = 2
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier. `lexicon` maps word fingerprints to entries (0 if unknown), which are used as features."""

    languages: list[str]
    log_priors: np.ndarray
    lexicon: pd.Series
    n_buckets: int
    field: LinearChainCRF

    def chains(
        self, words: LowercaseWords, texts_per_sequence: int = 1
    ) -> SequenceBatch:
        """Build word features, grouping every `texts_per_sequence` consecutive texts into one sequence."""
        buckets, offsets = words.features(self.n_buckets)
        entries = self.lexicon.reindex(words.keys, fill_value=0).to_numpy()
        features = np.insert(buckets, offsets[:-1], self.n_buckets + entries)
        is_sequence_start = run_start_mask(owners(words.bounds) // texts_per_sequence)
        return SequenceBatch(
            is_sequence_start, words.kinds, features, offsets + np.arange(len(offsets))
        )

    def identify(self, texts: pa.Array) -> Columns:
        """Return the prediction columns described in `identify_languages`."""
        words = LowercaseWords(texts)
        sequences = self.chains(words)
        has_words = words.counts > 0
        marginals = self.field.marginals(sequences, self.log_priors)
        scores = np.zeros((len(texts), len(self.languages)))
        scores[has_words] = (
            np.add.reduceat(marginals, words.bounds[:-1][has_words])
            / words.counts[has_words, None]
        )
        # Round so that duplicate texts score equally: floating-point error depends on a text's position in the batch.
        scores = scores.round(9)
        labels = marginals.argmax(axis=1)
        names = pa.array([*self.languages, UNDETERMINED])
        is_start = sequences.opens | run_start_mask(labels)
        spans = (
            words.starts[is_start],
            words.stops[np.roll(is_start, -1)],
            names.take(labels[is_start]),
        )
        return {
            "lang_pred": names.take(
                np.where(has_words, scores.argmax(axis=1), len(self.languages))
            ),
            "score": scores.max(axis=1),
            "spans": to_list_array(
                pa.StructArray.from_arrays(spans, ["start", "stop", "lang"]),
                np.searchsorted(np.flatnonzero(is_start), words.bounds),
            ),
        }

    def identify_in_parts(self, text: str, chunk_size: int) -> Columns:
        """Return the result of `identify` for one text, with features for about `chunk_size` code points in memory."""
        chunks = list(split_on_word_boundaries(text, chunk_size))
        if not chunks:
            return {"lang_pred": [UNDETERMINED], "score": [0.0], "spans": [[]]}
        get_words = functools.lru_cache(maxsize=1)(
            lambda i: LowercaseWords(pa.array([text[chunks[i]]]))
        )
        marginals_iter = self.field.marginals_in_parts(
            lambda i: self.chains(get_words(i)), len(chunks), self.log_priors
        )
        totals, spans = np.zeros(len(self.languages)), []
        for i, marginals in enumerate(marginals_iter):
            words = get_words(i)
            offset = chunks[i].start
            labels = marginals.argmax(axis=1)
            totals += marginals.sum(axis=0)
            is_start = run_start_mask(labels)
            spans.append(
                [
                    offset + words.starts[is_start],
                    offset + words.stops[np.roll(is_start, -1)],
                    labels[is_start],
                ]
            )
        starts, stops, labels = np.hstack(spans)
        is_start = run_start_mask(labels)
        scores = (totals / totals.sum()).round(9)
        merged = (
            starts[is_start],
            stops[np.roll(is_start, -1)],
            pa.array(self.languages).take(labels[is_start]),
        )
        return {
            "lang_pred": [self.languages[scores.argmax()]],
            "score": [scores.max()],
            "spans": to_list_array(
                pa.StructArray.from_arrays(merged, ["start", "stop", "lang"]),
                [0, is_start.sum()],
            ),
        }


def identify_languages(docs_df: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return each row's `doc_id`, dominant language `lang_pred`, its expected share of words `score`, and `spans`.

    A span runs from code point `start` up to `stop` and covers consecutive words with the same most likely `lang`.
    Predictions depend only on the text, which is never truncated. Duplicate texts get identical results, and ties go
    to the more frequent language. Texts that are null or have no letters are labelled `und`, with score 0 and no spans,
    as are all texts if `model` is None. Rows with duplicate or null ids are labelled independently. Other columns are
    ignored, and empty input gives an empty result.

    Texts longer than a task's slice are processed in chunks, with the same result.
    """
    if model is None:
        unknown = struct("doc_id", lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{RESULT_SCHEMA}>"
        )
        return docs_df.select(unknown.alias("result")).select("result.*")
    model_bc = docs_df.sparkSession.sparkContext.broadcast(model)
    slice_bytes = (
        SLICE_BYTES // math.ceil(len(model.languages) / LANGUAGES_PER_SLICE) // 2
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", slice_bytes):
            if len(last_buffer := batch["text"][-1].as_buffer() or b"") > slice_bytes:
                text = str(last_buffer, "utf-8", "replace")
                yield {
                    "doc_id": batch["doc_id"][-1:],
                    **model_bc.value.identify_in_parts(text, slice_bytes),
                }
                batch = batch[:-1]
            if len(batch):
                yield {
                    "doc_id": batch["doc_id"],
                    **model_bc.value.identify(batch["text"]),
                }

    try:
        return stored(
            map_batches(
                repartition_if_small(select_texts(docs_df)),
                predict_batches,
                RESULT_SCHEMA,
            ),
            "languages",
        )
    finally:
        model_bc.destroy()


def fit_languages(
    labelled_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel | None:
    """Fit a model on `text` and `lang`, skipping rows with no language or no letters. Return None if no rows remain.

    Duplicate texts count once. The model does not depend on row order or partitioning.
    """
    valid_df = labelled_df.select(
        col("text").cast("string"), col("lang").cast("string")
    )
    valid_df = valid_df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    stats_df = valid_df.groupBy("lang").agg(
        approx_count_distinct("text").alias("n_texts"),
        avg(octet_length("text")).alias("mean_bytes"),
    )
    languages = (
        stats_df.orderBy(desc("n_texts"), "lang")
        .limit(settings.max_languages)
        .toArrow()
        .to_pandas()
    )
    if languages.empty:
        return None
    n_buckets = max(1, settings.n_weights // len(languages))
    crf = LinearChainCRF.blank(n_buckets + 1 + N_BINS * len(languages), len(languages))
    log_priors = np.log(languages.n_texts.to_numpy() / languages.n_texts.sum())
    with scratch(labelled_df.sparkSession) as store:
        sample_df = store(_sample_training_texts(valid_df, languages, settings))
        lexicon = _build_lexicon(
            repartition_if_small(sample_df.where("for_lexicon")), len(languages)
        )
        model = LanguageModel(
            languages.lang.tolist(), log_priors, lexicon, n_buckets, crf
        )
        phrases_df = store(
            _split_into_phrases(sample_df.where("NOT for_lexicon"), settings.seed)
        )
        for epoch in range(1, settings.epochs + 1):
            model = replace(
                model, field=_train_epoch(model, phrases_df, epoch, settings)
            )
    return model


def _sample_training_texts(
    valid_df: DataFrame, languages: pd.DataFrame, settings: LanguageSettings
) -> DataFrame:
    """Sample `text` with its language index `label` and oversampling factor `repeats`.

    Every second text of each language is held out with the `for_lexicon` flag.
    """
    quota = settings.max_training_bytes / len(languages)
    # Downsample each language to roughly its quota before the shuffles, with a margin for sampling variance.
    fractions = (1.5 * quota / languages.mean_bytes + 32) / languages.n_texts
    label = (
        (array_position(lit(languages.lang.tolist()), col("lang")) - 1)
        .cast("int")
        .alias("label")
    )
    draws_df = valid_df.select(
        "text",
        label,
        RandomDraws(settings.seed, "text").uniform("sample").alias("draw"),
    )
    sample_df = draws_df.where(
        col("draw") < get(lit(fractions.tolist()), col("label"))
    ).distinct()
    window = Window.partitionBy("label").orderBy("draw", "text")
    n_bytes = octet_length("text")
    capped_df = sample_df.withColumn(
        "bytes_before", F.sum(n_bytes).over(window) - n_bytes
    ).where(f"bytes_before < {quota}")
    return capped_df.select(
        "text",
        "label",
        (row_number().over(window) % 2 == 0).alias("for_lexicon"),
        ceil(MIN_TRAINING_BYTES / F.sum(n_bytes).over(Window.partitionBy("label")))
        .cast("int")
        .alias("repeats"),
    )


def _build_lexicon(sample_df: DataFrame, n_languages: int) -> pd.Series:
    """Build one entry per distinct word in the sample, so the sample size bounds the lexicon size."""

    def count_words(batch: pa.RecordBatch) -> Columns:
        words = LowercaseWords(batch["text"])
        pairs, counts = count_by_key(
            words.kinds * n_languages
            + np.repeat(batch["label"].to_numpy(), words.counts)
        )
        return {
            "key": words.keys[pairs // n_languages],
            "label": pairs % n_languages,
            "n": counts,
        }

    partial_counts_df = map_texts(
        sample_df.select("text", "label"),
        count_words,
        "key bigint, label bigint, n bigint",
    )
    counts_df = (
        partial_counts_df.repartition("key")
        .groupBy("key", "label")
        .agg(F.sum("n").alias("n"))
    )
    top_label = max_by("label", struct("n", -col("label")))
    total_count = F.sum("n")
    count_bin = sum((total_count >= edge).cast("int") for edge in COUNT_BIN_EDGES)
    share_bin = sum(
        (F.max("n") >= edge * total_count).cast("int") for edge in SHARE_BIN_EDGES
    )
    entry = 1 + N_BINS * top_label + (len(SHARE_BIN_EDGES) + 1) * count_bin + share_bin
    entries = counts_df.groupBy("key").agg(entry.cast("int").alias("entry")).toArrow()
    return pd.Series(entries["entry"].to_numpy(), entries["key"].to_numpy())


def _split_into_phrases(sample_df: DataFrame, seed: int) -> DataFrame:
    """Split each full text into phrases, using one random phrase length per text."""
    length = (
        RandomDraws(seed, "text")
        .uniform("phrase length", *PHRASE_WORDS)
        .cast("int")
        .alias("length")
    )
    tokenized_df = sample_df.select(
        "*", length, regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
    )
    phrases_sql = "transform(sequence(1, size(words), length), at -> array_join(slice(words, at, length), ' '))"
    repeated_phrases = flatten(array_repeat(expr(phrases_sql), col("repeats")))
    return tokenized_df.select(
        "label", posexplode(repeated_phrases).alias("place", "text")
    )


def _train_epoch(
    model: LanguageModel, phrases_df: DataFrame, epoch: int, settings: LanguageSettings
) -> LinearChainCRF:
    """Run one epoch of iterative parameter mixing (McDonald et al., 2010)."""
    model_bc = phrases_df.sparkSession.sparkContext.broadcast(model)

    def train_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = pa.concat_batches(list(batches)).sort_by(
            [("order", "ascending"), ("label", "ascending")]
        )
        optimizer = AdaGrad(model_bc.value.field, LEARNING_RATE / epoch)
        for batch in (
            shard.slice(start, PHRASES_PER_STEP)
            for start in range(0, len(shard), PHRASES_PER_STEP)
        ):
            words = LowercaseWords(batch["text"])
            labels = np.repeat(batch["label"].to_numpy(), words.counts)
            optimizer.step(model_bc.value.chains(words, PHRASES_PER_SEQUENCE), labels)
        weight_bytes = np.vstack(
            [optimizer.field.weights, optimizer.field.transitions]
        ).tobytes()
        yield pa.record_batch({"shard": pa.array(key), "values": [weight_bytes]})

    keyed_df = phrases_df.withColumn(
        "order",
        RandomDraws(settings.seed, "text", "place", lit(epoch)).bits("training order"),
    )
    sharded_df = keyed_df.withColumn(
        "shard", pmod("order", lit(settings.shards)).cast("int")
    )
    shards = sharded_df.repartitionById(settings.shards, "shard").groupBy("shard")
    try:
        shard_weights = (
            shards.applyInArrow(train_shard, "shard int, values binary")
            .toArrow()
            .sort_by("shard")["values"]
        )
    finally:
        model_bc.destroy()
    mean_weights = sum(
        np.frombuffer(weights.as_buffer(), np.float32) for weights in shard_weights
    ) / len(shard_weights)
    return LinearChainCRF(
        *np.split(
            mean_weights.reshape(-1, len(model.languages)), [len(model.field.weights)]
        )
    )
