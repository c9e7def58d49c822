"""A closed vocabulary per language: the most frequent words get their own symbols, and the rest map to word shapes.

Function words, capitalization and punctuation capture the structure of prose. A model over them distinguishes prose
from lists, all-caps text and gibberish, but has too few symbols to memorize passages. This matters when it is trained
on the same corpus it scores: with an open vocabulary, a few near-duplicates would give a good text suspiciously low
perplexity. Low-quality text with ordinary word shapes is handled by `word_model`, which distinguishes all words.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, row_number

from fieldfuse.llm.arrays import lengths_to_offsets, factorize_keys
from fieldfuse.llm.frames import Columns, Store, choose_iterative_task_count
from fieldfuse.llm.kneser_ney import N_MARKERS, SYMBOLS_PER_TASK, NgramSpace
from fieldfuse.llm.line_blocks import Block, EncodedLines
from fieldfuse.llm.packs import Records, sum_packed_counts, tallies
from fieldfuse.llm.word_shapes import N_SHAPES, extract_shapes

FIRST_WORD_SYMBOL = N_MARKERS + N_SHAPES
MAX_LEXICON_WORDS = 1_000_000


@dataclass(frozen=True)
class Lexicon:
    """A lookup table from `keys` (word fingerprint plus language index) to `symbols`."""

    space: NgramSpace
    keys: pd.Index
    symbols: np.ndarray

    @classmethod
    def count(cls, lines: EncodedLines, space: NgramSpace, store: Store) -> Self:
        """Build a lexicon from exact word counts per language.

        With thousands of languages, each is limited to an equal share of `MAX_LEXICON_WORDS`.
        """
        if space.n_symbols <= FIRST_WORD_SYMBOL:
            raise ValueError(
                f"more than {FIRST_WORD_SYMBOL} symbols are needed to leave room for words"
            )
        codebook = lines.codebook
        n_listed = space.n_symbols - FIRST_WORD_SYMBOL
        n_tasks = choose_iterative_task_count(
            lines.blocks.sparkSession, lines.n_symbols, SYMBOLS_PER_TASK
        )

        def count_words(block: Block) -> Iterator[Records]:
            fingerprints, languages = block.fingerprints(codebook.value)
            keys = fingerprints + languages
            unique_indices, codes = factorize_keys(keys)
            yield tallies(
                n_tasks,
                keys[unique_indices],
                languages[unique_indices],
                np.bincount(codes),
            )

        prune = functools.partial(_prune_vocabulary_candidates, n_listed)
        counts_df = sum_packed_counts(
            lines.send(count_words), n_tasks, "key", "language", "n", choose=prune
        )
        rank = row_number().over(
            Window.partitionBy("language").orderBy(desc("n"), "key")
        )
        top_words_df = counts_df.withColumn("rank", rank).where(col("rank") <= n_listed)
        vocab = (
            store(top_words_df)
            .orderBy("rank", "language")
            .limit(MAX_LEXICON_WORDS)
            .toArrow()
        )
        return cls(
            space,
            pd.Index(vocab["key"].to_numpy()),
            vocab["rank"].to_numpy() + FIRST_WORD_SYMBOL - 1,
        )

    def encode(self, fingerprints: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Return each word's symbol, using the shape symbol for out-of-vocabulary words."""
        symbols = (N_MARKERS + extract_shapes(fingerprints)).astype(
            self.space.symbol_type
        )
        vocab_indices = self.keys.get_indexer(fingerprints + languages)
        matched_indices = np.flatnonzero(vocab_indices >= 0)
        symbols[matched_indices] = self.symbols[vocab_indices[matched_indices]]
        return symbols


def _prune_vocabulary_candidates(n_listed: int, words: Columns) -> Columns:
    """Keep the `n_listed` most frequent words per language, including ties, as no others can enter the vocabulary."""
    languages, counts = words["language"], words["n"]
    scale = counts.max(initial=0) + 1
    offsets = lengths_to_offsets(np.bincount(languages))
    sort_keys = languages * scale + counts
    thresholds = np.sort(sort_keys)[np.maximum(offsets[:-1], offsets[1:] - n_listed)]
    candidate_indices = np.flatnonzero(sort_keys >= thresholds[languages])
    return {name: values[candidate_indices] for name, values in words.items()}
