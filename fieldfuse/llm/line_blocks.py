"""Integer encoding of a corpus's distinct lines, for models that make many passes over the data.

Lines are tokenized once. Frequent words are encoded as their 16-bit rank within their language and all other words as
their fingerprint, so distinct words remain distinguishable. This uses about three bytes per word on disk and in
shuffles.

Each language's lines are split into two folds (`half`) by MinHash, which keeps near-duplicates in the same fold.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, octet_length, pmod, xxhash64

from fieldfuse.llm.arrays import (
    lengths_to_offsets,
    factorize_keys,
    mix,
    positions_within_segments,
)
from fieldfuse.llm.frames import (
    Columns,
    Store,
    choose_iterative_task_count,
    map_batches,
    map_texts,
)
from fieldfuse.llm.kneser_ney import BEGIN, END, N_MARKERS
from fieldfuse.llm.packs import (
    OVERFLOW_SENTINELS,
    PACK_SCHEMA,
    Records,
    encode_pack,
    coalesce_and_pack,
    iter_patched_fields,
    decode_packs,
)
from fieldfuse.llm.word_shapes import fingerprints_with_shapes
from fieldfuse.llm.words import Words, window_hashes
from fieldfuse.runtime import MIB, collect_small_table

BLOCK_SCHEMA = "block bigint, n_symbols bigint, lines binary, symbols binary"
BLOCK_TEXT_BYTES = 4 * MIB
MAX_LANGUAGES = 1_000_000
SYMBOLS_PER_READER = 12_000_000

# Approximate size of the sample used to select ranked words. The selection affects block size but not results.
SAMPLE_BYTES = 48 * MIB
MAX_RANKED_WORDS = 2**19
RANKS_PER_LANGUAGE = 2**16 - N_MARKERS

# Deduplicate lines in up to this many passes, to avoid holding shuffle files for the entire corpus on disk at once.
DISTINCT_PASSES = 2
LEAST_PASS_BYTES = 64 * MIB


def language_offsets(languages: np.ndarray) -> np.ndarray:
    """Return the offsets added to symbols to distinguish them across languages. The low 16 bits are zero."""
    return mix(languages).view(np.int64) << 16


@dataclass(frozen=True)
class Codebook:
    """Per-language dictionary encoding for frequent words.

    Languages are indexed in sorted key order. The ranked words of language i are `keys[starts[i]:starts[i + 1]]`,
    where each key is a word's fingerprint plus its language index.
    """

    language_keys: np.ndarray
    keys: pd.Index
    starts: np.ndarray
    corpus_bytes: int

    @classmethod
    def choose(cls, texts: DataFrame, store: Store) -> Self:
        """Build a codebook from a DataFrame with `language_key` and `text` columns."""
        sizes = store(
            texts.groupBy("language_key").agg(
                F.sum(octet_length("text")).alias("n_bytes")
            )
        )
        sizes = collect_small_table(
            sizes, "the list of languages", MAX_LANGUAGES
        ).sort_by("language_key")
        language_keys = sizes["language_key"].to_numpy()
        n_bytes = int(sizes["n_bytes"].fill_null(0).to_numpy().sum())

        def count_words(batch: pa.RecordBatch) -> Columns:
            words = Words(batch["text"])
            languages = np.repeat(
                np.searchsorted(language_keys, batch["language_key"].to_numpy()),
                words.counts,
            )
            keys = fingerprints_with_shapes(words) + languages
            unique_idx, codes = factorize_keys(keys)
            return {
                "language": languages[unique_idx],
                "key": keys[unique_idx],
                "n": np.bincount(codes),
            }

        sample = texts.select("language_key", "text").where(
            xxhash64("text") % (1 + n_bytes // SAMPLE_BYTES) == 0
        )
        partial_counts = map_texts(
            sample.distinct(),
            count_words,
            "language bigint, key bigint, n bigint",
            "text",
            BLOCK_TEXT_BYTES,
        )
        counts = (
            partial_counts.groupBy("language", "key")
            .agg(F.sum("n").alias("n"))
            .where("n > 1")
        )
        top_words = (
            counts.orderBy(desc("n"), "key")
            .limit(MAX_RANKED_WORDS)
            .toArrow()
            .sort_by("language")
        )
        n_words = np.bincount(
            top_words["language"].to_numpy(), minlength=len(language_keys)
        )
        keys = top_words["key"].to_numpy()[
            positions_within_segments(n_words) < RANKS_PER_LANGUAGE
        ]
        return cls(
            language_keys,
            pd.Index(keys),
            lengths_to_offsets(np.minimum(n_words, RANKS_PER_LANGUAGE)),
            n_bytes,
        )

    def encode(self, fingerprints: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Encode word fingerprints as symbols."""
        indices = self.keys.get_indexer(fingerprints + languages)
        return np.where(
            indices < 0,
            fingerprints,
            (indices - self.starts[languages] + N_MARKERS).astype(np.int16),
        )

    def decode(self, symbols: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Decode symbols back to word fingerprints."""
        if self.keys.empty:
            return symbols.copy()
        # Most words are ranked, so look up every symbol and then restore the few unranked ones.
        symbols_int16 = symbols.astype(np.int16)
        indices = (self.starts - N_MARKERS).take(languages)
        indices += symbols_int16.view(np.uint16)
        fingerprints = self.keys.to_numpy().take(indices, mode="clip")
        unranked_idx = np.flatnonzero(symbols != symbols_int16)
        fingerprints -= languages
        fingerprints[unranked_idx] = symbols.take(unranked_idx)
        return fingerprints


class Block:
    """Encoded lines concatenated into `symbols`, each delimited by `BEGIN` and `END`. `key` is the first line's key.

    `line_keys`, `n_words` and `models` (`2 * language + half`) have one entry per line. A pass reads only a few of the
    symbols, so they stay in their compact storage dtype and are widened lazily.
    """

    def __init__(self, lines: bytes, symbols: bytes):
        self.line_keys, self.n_words, self.models = decode_packs([lines], 3)
        ((self._narrow, self._marked, self._in_full),) = iter_patched_fields(symbols, 1)
        self.key, self.bounds = int(self.line_keys[0]), lengths_to_offsets(
            self.n_words + N_MARKERS
        )

    @functools.cached_property
    def symbols(self) -> np.ndarray:
        return self._as_type(np.int64)

    @functools.cached_property
    def low_bits(self) -> np.ndarray:
        return self._as_type(np.uint16)

    def symbols_at(self, places: np.ndarray) -> np.ndarray:
        packed = self._narrow.take(places)
        symbols = packed.astype(np.int64)
        overflow_idx = np.flatnonzero(packed == OVERFLOW_SENTINELS[packed.itemsize])
        symbols[overflow_idx] = self._in_full.take(
            self._mark_numbers.take(places[overflow_idx])
        )
        return symbols

    def words_at(self, places: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions with their language offsets added."""
        return self.symbols_at(places) + self._offsets.take(self._lines.take(places))

    def before(self, places: np.ndarray) -> np.ndarray:
        """Return the previous positions, clamped at each line's `BEGIN` marker."""
        return places - (self._narrow.take(places) != BEGIN)

    def after(self, places: np.ndarray) -> np.ndarray:
        """Return the next positions, clamped at each line's `END` marker."""
        return places + (self._narrow.take(places) != END)

    def preceding(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one position within each line. The first position keeps its own value."""
        shifted = np.roll(values, 1)
        line_starts = self.bounds[:-1]
        shifted[line_starts] = values[line_starts]
        return shifted

    def following(self, values: np.ndarray) -> np.ndarray:
        """Lead `values` by one position within each line. The last position keeps its own value."""
        shifted = np.roll(values, -1)
        line_ends = self.bounds[1:] - 1
        shifted[line_ends] = values[line_ends]
        return shifted

    def lines_at(self, places: np.ndarray) -> np.ndarray:
        return self._lines.take(places).astype(np.int64)

    def fingerprints(self, codebook: Codebook) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint and language of every word, excluding `BEGIN` and `END` markers."""
        languages = np.repeat(self.models // 2, self.n_words)
        return (
            codebook.decode(
                self.symbols[(self.symbols != BEGIN) & (self.symbols != END)], languages
            ),
            languages,
        )

    def _as_type(self, dtype: type) -> np.ndarray:
        values = self._narrow.astype(dtype)
        values[self._marked] = self._in_full.astype(dtype)
        return values

    @functools.cached_property
    def _mark_numbers(self) -> np.ndarray:
        overflow_lookup = np.empty(
            len(self._narrow), np.min_scalar_type(len(self._marked))
        )
        overflow_lookup[self._marked] = np.arange(
            len(self._marked), dtype=overflow_lookup.dtype
        )
        return overflow_lookup

    @functools.cached_property
    def _lines(self) -> np.ndarray:
        n_lines = len(self.n_words)
        return np.repeat(
            np.arange(n_lines, dtype=np.min_scalar_type(n_lines)),
            self.n_words + N_MARKERS,
        )

    @functools.cached_property
    def _offsets(self) -> np.ndarray:
        return language_offsets(self.models // 2)


@dataclass(frozen=True)
class EncodedLines:
    """A materialized `BLOCK_SCHEMA` table and the broadcast `Codebook` used to encode it."""

    blocks: DataFrame
    codebook: Broadcast
    n_symbols: int

    @classmethod
    def of(cls, lines: DataFrame, codebook: Codebook, store: Store) -> Self:
        """Deduplicate and encode rows with `line_key`, `language_key`, `text` and an optional precomputed `half`."""
        codebook_bc = lines.sparkSession.sparkContext.broadcast(codebook)
        n_passes = min(
            DISTINCT_PASSES, math.ceil((1 + codebook.corpus_bytes) / LEAST_PASS_BYTES)
        )
        shards = (
            lines.where(pmod("line_key", lit(n_passes)) == pass_idx).distinct()
            for pass_idx in range(n_passes)
        )
        encode = functools.partial(_encode_block, codebook_bc)
        encoded_shards = (
            store(map_texts(shard, encode, BLOCK_SCHEMA, "text", BLOCK_TEXT_BYTES))
            for shard in shards
        )
        blocks = functools.reduce(DataFrame.union, encoded_shards)
        return cls(blocks, codebook_bc, blocks.agg(F.sum("n_symbols")).first()[0] or 0)

    def map(
        self, function: Callable[[Block], Iterable[Columns]], schema: str
    ) -> DataFrame:
        """Apply `function` to every block. It must yield the columns of `schema`, keyed by name."""
        return map_batches(
            self._in_long_tasks(), functools.partial(_apply_to_blocks, function), schema
        )

    def send(self, function: Callable[[Block], Iterable[Records]]) -> DataFrame:
        """Apply `function` to every block and serialize the records it yields into packs."""
        blocks = self._in_long_tasks()
        return map_batches(
            blocks,
            lambda batches: coalesce_and_pack(_apply_to_blocks(function, batches)),
            PACK_SCHEMA,
        )

    def _in_long_tasks(self) -> DataFrame:
        """Coalesce partitions so each task reads many blocks regardless of file size, since per-block work is small."""
        n_tasks = choose_iterative_task_count(
            self.blocks.sparkSession, self.n_symbols, SYMBOLS_PER_READER
        )
        return self.blocks.select("lines", "symbols").coalesce(n_tasks)


def _apply_to_blocks(
    function: Callable[[Block], Iterable], batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for row in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        yield from function(Block(**row))


def halves(words: Words) -> np.ndarray:
    """Assign each line to fold 0 or 1 by its minimum bigram hash, or by its word hash if it has only one word."""
    bigram_hashes = np.zeros(len(words), np.uint64)
    non_empty = words.counts > 0
    bigram_hashes[:-1], line_ends = (
        window_hashes(words.hashes, 2),
        words.bounds[1:][non_empty] - 1,
    )
    bigram_hashes[line_ends] = np.where(
        words.counts[non_empty] == 1, words.hashes[line_ends], ~np.uint64(0)
    )
    min_hashes = np.zeros(len(non_empty), np.uint64)
    min_hashes[non_empty] = np.minimum.reduceat(
        bigram_hashes, words.bounds[:-1][non_empty]
    )
    return min_hashes.view(np.int64) & 1


def _encode_block(codebook: Broadcast, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    line_keys = batch["line_key"].to_numpy()
    languages = np.searchsorted(
        codebook.value.language_keys, batch["language_key"].to_numpy()
    )
    models = 2 * languages + (
        batch["half"].to_numpy() if "half" in batch.column_names else halves(words)
    )
    line_offsets = lengths_to_offsets(words.counts + N_MARKERS)
    symbols = np.full(line_offsets[-1], END)
    word_positions = np.arange(len(words)) + N_MARKERS * words.owners + 1
    symbols[line_offsets[:-1]] = BEGIN
    symbols[word_positions] = codebook.value.encode(
        fingerprints_with_shapes(words), np.repeat(languages, words.counts)
    )
    return {
        "block": line_keys[:1],
        "n_symbols": [len(symbols)],
        "lines": [encode_pack([line_keys, words.counts, models])],
        "symbols": [encode_pack([symbols])],
    }
