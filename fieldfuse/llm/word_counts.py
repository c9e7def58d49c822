"""Per-partition computation for the full-vocabulary Kneser-Ney models: trigram counts, model entries and scores.

Each language is split into two folds, and every count is tracked per fold. A line is scored by the opposite fold, so
only n-grams and contexts seen in both folds need entries; pruning the rest does not change any score.

A context's spectrum is its counts of counts: the total count of its successors, and how many of them have a count of
one, two, or three or more. An entry has these fields: key, language, n-gram order, index of its context among the hot
keys (or -1), per-fold counts, and per-fold spectra of its context. An entry with zero counts describes its key as the
context of n-grams of that order.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fieldfuse.llm.arrays import KeySet, SortedHashes, factorize_keys, mix
from fieldfuse.llm.kneser_ney import BEGIN, END

ORDER = 3
N_ENTRY_FIELDS = 14
FOLD_INDICES = np.arange(2)

# Knuth's 64-bit LCG multiplier. It gives collision-free keys for trigrams of 16-bit symbols.
KEY_MULTIPLIER = np.int64(6364136223846793005)

# Model entries and their suffix keys, ordered from the shortest suffix to the entry's full key.
Entries = tuple[np.ndarray, list[np.ndarray]]


def suffix_keys(*words: np.ndarray) -> list[np.ndarray]:
    """Return the hash key of each suffix, shortest first. A key's low bits depend only on the words' low bits."""
    multiplier = KEY_MULTIPLIER.astype(words[0].dtype)
    return list(
        itertools.accumulate(reversed(words), lambda key, word: key * multiplier + word)
    )


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(sorted_keys.take(indices, mode="clip") == keys, indices, -1)


@dataclass(frozen=True)
class CorpusProfile:
    """Per-language symbol offsets and the sorted hot keys: n-grams too frequent for a single task."""

    languages: np.ndarray
    hot_keys: np.ndarray
    hot_languages: np.ndarray

    @functools.cached_property
    def _hot_set(self) -> KeySet:
        return KeySet(self.hot_keys)

    @functools.cached_property
    def _hot_low_bits(self) -> np.ndarray:
        return np.bincount(self.hot_keys.astype(np.uint16), minlength=2**16) > 0

    def is_hot(self, keys: np.ndarray) -> np.ndarray:
        return self._hot_set.holds(keys)

    def may_be_hot(self, low_bits: np.ndarray) -> np.ndarray:
        """Return whether each value matches the low 16 bits of any hot key."""
        return self._hot_low_bits.take(low_bits)


class GlobalCounts:
    """Cross-partition statistics, stored as views of a single `counters` array that Spark sums."""

    def __init__(self, profile: CorpusProfile, counters: np.ndarray | None = None):
        n_languages = len(profile.languages)
        n_hot = len(profile.hot_keys)
        shapes = (n_languages, ORDER, 2, 6), (n_languages,), (n_hot, 2), (n_hot, 2, 4)
        ends = np.cumsum(list(map(math.prod, shapes)))
        self.census = profile
        self.counters = np.zeros(ends[-1], np.int64) if counters is None else counters
        views = map(np.reshape, np.split(self.counters, ends[:-1]), shapes)
        self.spectra, self.n_cold_words, self.hot_counts, self.hot_spectra = views

    def discounts(self) -> np.ndarray:
        """Estimate the discounts for counts of 0, 1, 2 and 3+, by language, n-gram order and fold.

        Falls back to half the count when an estimate is undefined or out of range.
        """
        n_k, k = self.spectra[..., 1:5], np.arange(1, 4)
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = n_k[..., :1] / (n_k[..., :1] + 2 * n_k[..., 1:2])
            estimated = k - (k + 1) * scale * n_k[..., 1:] / n_k[..., :-1]
        return np.insert(
            np.where((estimated > 0) & (estimated < k), estimated, k / 2), 0, 0, axis=-1
        )

    def hot_word_entries(self) -> np.ndarray:
        keys = self.census.hot_keys
        languages = self.census.hot_languages
        is_word = self.hot_counts.any(axis=1)
        is_context = self.hot_spectra.any(axis=(1, 2))
        return np.hstack(
            [
                _build_entries(
                    keys[is_word],
                    languages[is_word],
                    1,
                    counts=self.hot_counts[is_word],
                ),
                _build_entries(
                    keys[is_context],
                    languages[is_context],
                    2,
                    spectra=self.hot_spectra[is_context],
                ),
            ]
        )


def aggregate_trigram_counts(records: np.ndarray) -> np.ndarray:
    """Sum partial counts by trigram and fold.

    Input fields are three words, `2 * language + fold` and a count. Output fields are three words, the language and
    one count per fold.
    """
    unique_idx, group_ids = factorize_keys(suffix_keys(*records[:3])[-1])
    counts = np.bincount(
        2 * group_ids + (records[3] & 1), records[4], 2 * len(unique_idx)
    ).astype(np.int64)
    return np.vstack(
        [
            records[:3].take(unique_idx, axis=1),
            records[3][unique_idx] // 2,
            counts[::2],
            counts[1::2],
        ]
    )


def entries_by_first_pair(
    trigrams: np.ndarray, totals: GlobalCounts
) -> Iterator[Entries]:
    """Yield trigram and unigram entries from distinct trigrams partitioned by their first two words."""
    first, middle, last, language = trigrams[:4]
    counts = trigrams[4:].T
    symbol = middle - totals.census.languages[language]
    bigram_idx, group_ids = factorize_keys(suffix_keys(first, middle)[-1])
    # Nothing is predicted after the end of a line.
    yield from _build_ngram_entries(
        trigrams[:3],
        language,
        (trigrams[4:] * (symbol != END)).T,
        (bigram_idx, group_ids),
        totals,
    )

    # Unigrams use continuation counts: the number of distinct preceding words.
    non_begin_idx = np.flatnonzero(symbol[bigram_idx] != BEGIN)
    is_seen = _take_rows(
        _sum_by_group(group_ids, len(bigram_idx), counts) > 0, non_begin_idx
    )
    bigram_idx = bigram_idx[non_begin_idx]
    unique_idx, group_ids = factorize_keys(middle[bigram_idx])
    words = middle[bigram_idx[unique_idx]]
    counts = _sum_by_group(group_ids, len(words), is_seen)
    language = language[bigram_idx[unique_idx]]
    hot_idx = find(totals.census.hot_keys, words)
    totals.hot_counts[hot_idx[hot_idx >= 0]] = counts[hot_idx >= 0]
    totals.n_cold_words += np.bincount(
        language[hot_idx < 0], minlength=len(totals.spectra)
    )
    totals.spectra[:, 0] = _counts_of_counts(
        language[hot_idx < 0], len(totals.spectra), counts[hot_idx < 0], 5
    )
    needs_entry = (hot_idx < 0) & counts.all(axis=1)
    yield _build_entries(
        words[needs_entry], language[needs_entry], 1, counts=counts[needs_entry]
    ), [words[needs_entry]]


def entries_by_last_pair(
    trigrams: np.ndarray, totals: GlobalCounts
) -> Iterator[Entries]:
    """Yield bigram entries from distinct trigrams partitioned by their last two words."""
    symbol = trigrams[1] - totals.census.languages[trigrams[3]]
    unique_idx, group_ids = factorize_keys(suffix_keys(*trigrams[1:3])[-1])
    # Bigrams use continuation counts, except at the start of a line, where no word precedes them and raw counts apply.
    counts = np.where(
        symbol == BEGIN, trigrams[4:], (trigrams[4:] > 0) & (symbol != END)
    )
    bigrams = trigrams[1:3].take(unique_idx, axis=1)
    yield from _build_ngram_entries(
        bigrams,
        trigrams[3][unique_idx],
        _sum_by_group(group_ids, len(unique_idx), counts.T),
        factorize_keys(bigrams[0]),
        totals,
    )


class ModelShard:
    """Model entries as sorted hashes with parallel weight arrays, whose last row is the default for missing keys."""

    def __init__(self, entries: np.ndarray, global_counts: GlobalCounts):
        profile = self._census = global_counts.census
        totals = GlobalCounts(profile, global_counts.counters.copy())
        is_word = global_counts.hot_counts.any(axis=1)
        totals.spectra[:, 0] += _counts_of_counts(
            profile.hot_languages, len(totals.spectra), totals.hot_counts, 5
        )
        self._n_words = totals.n_cold_words + np.bincount(
            profile.hot_languages, is_word, len(totals.spectra)
        )
        unigram_spectra = np.add.reduceat(totals.spectra[:, 0], range(4), axis=-1)
        discounts = totals.discounts()
        self._word_backoffs = _discount_mass_and_backoff(
            unigram_spectra, discounts[:, 0]
        )[1]

        entries = np.hstack([entries, totals.hot_word_entries()])
        (keys, language, order, hot_idx), counts, spectra = (
            entries[:4],
            entries[4:6].T,
            entries[6:].T.reshape(-1, 2, 4),
        )
        spectra[hot_idx >= 0], spectra[order == 1] = (
            totals.hot_spectra[hot_idx[hot_idx >= 0]],
            unigram_spectra[language[order == 1]],
        )
        discount_mass, backoffs = _discount_mass_and_backoff(
            spectra, discounts[language, order - 1]
        )
        discounted_counts = (
            counts
            - discounts[
                language[:, None],
                order[:, None] - 1,
                FOLD_INDICES,
                np.minimum(counts, 3),
            ]
        )
        hashes, rows = np.unique(mix(keys), return_inverse=True)
        self._hashes = SortedHashes(hashes)
        is_ngram = counts.any(axis=1)
        shape = (len(hashes) + 1, 2)
        self._odds = np.zeros(shape)
        self._own_backoffs = np.ones(shape)
        self._next_backoffs = np.ones(shape)
        self._odds[rows[is_ngram]] = (
            discounted_counts / np.where(discount_mass > 0, discount_mass, 1)
        )[is_ngram]
        self._own_backoffs[rows[is_ngram]], self._next_backoffs[rows[~is_ngram]] = (
            backoffs[is_ngram],
            backoffs[~is_ngram],
        )

    def log_probabilities(
        self, words: np.ndarray, language: np.ndarray, fold: np.ndarray
    ) -> list[np.ndarray]:
        """Return each trigram's contribution to its line's log probability under the full and unigram-only models.

        The backoff weights of contexts ending in a word are applied to that word's term instead of the next word's.
        Each trigram therefore needs only the entries of its own suffixes, and a line's terms still sum to its
        interpolated log probability.
        """
        unigram_idx, bigram_idx, trigram_idx = (
            2 * self._hashes.find(mix(key)) + fold for key in suffix_keys(*words)
        )
        unigram_prob = self._word_backoffs.take(2 * language + fold) * (
            self._odds.take(unigram_idx) + 1 / self._n_words[language]
        )
        unigram_prob[words[-1] - self._census.languages[language] == BEGIN] = 1
        interpolated = (
            unigram_prob
            + self._odds.take(bigram_idx)
            + self._odds.take(trigram_idx) / self._own_backoffs.take(bigram_idx)
        )
        return [
            np.log(
                interpolated
                * self._next_backoffs.take(unigram_idx)
                * self._next_backoffs.take(bigram_idx)
            ),
            np.log(unigram_prob),
        ]


def _build_ngram_entries(
    words: np.ndarray,
    language: np.ndarray,
    counts: np.ndarray,
    contexts: tuple[np.ndarray, np.ndarray],
    totals: GlobalCounts,
) -> Iterator[Entries]:
    """Yield entries for distinct bigrams or trigrams and their `contexts`, as grouped by `factorize_keys`.

    A partition sees only some of a hot word's successors, so those spectra go into `totals` to be summed globally.
    """
    order, (context_idx, group_ids) = len(words), contexts
    totals.spectra[:, order - 1] = _counts_of_counts(
        language, len(totals.spectra), counts, 5
    )
    hot_idx = (
        find(totals.census.hot_keys, words[0][context_idx])
        if order == 2
        else np.full(len(context_idx), -1)
    )
    is_needed = _sum_by_group(group_ids, len(context_idx), counts).all(axis=1) | (
        hot_idx >= 0
    )
    ngram_idx = np.flatnonzero(is_needed[group_ids])
    context_idx = context_idx[is_needed]
    hot_idx = hot_idx[is_needed]
    group_ids = np.cumsum(is_needed)[group_ids[ngram_idx]] - 1
    counts = _take_rows(counts, ngram_idx)
    spectra = _counts_of_counts(group_ids, len(context_idx), counts, 3)
    totals.hot_spectra[hot_idx[hot_idx >= 0]] = spectra[hot_idx >= 0]

    keys = suffix_keys(*words[:-1, context_idx[hot_idx < 0]])
    yield _build_entries(
        keys[-1],
        language[context_idx[hot_idx < 0]],
        order,
        spectra=spectra[hot_idx < 0],
    ), keys
    in_both_folds = counts.all(axis=1)
    keys = suffix_keys(*words[:, ngram_idx[in_both_folds]])
    entry_groups = group_ids[in_both_folds]
    yield _build_entries(
        keys[-1],
        language[ngram_idx[in_both_folds]],
        order,
        hot_idx[entry_groups],
        counts[in_both_folds],
        spectra[entry_groups],
    ), keys


def _build_entries(
    keys: np.ndarray,
    language: np.ndarray,
    order: int,
    hot_idx: np.ndarray | int = -1,
    counts: np.ndarray = np.zeros((1, 2)),
    spectra: np.ndarray = np.zeros((1, 2, 4)),
) -> np.ndarray:
    entries = np.empty((N_ENTRY_FIELDS, len(keys)), np.int64)
    entries[0], entries[1], entries[2], entries[3] = keys, language, order, hot_idx
    entries[4:6], entries[6:] = counts.T, spectra.reshape(-1, 8).T
    return entries


def _discount_mass_and_backoff(
    spectra: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's discount mass and backoff weight (mass / total count, or 1 for an unseen context)."""
    discount_mass = (spectra * discounts).sum(axis=-1)
    return discount_mass, np.where(
        discount_mass > 0, discount_mass / np.maximum(spectra[..., 0], 1), 1
    )


def _take_rows(counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select rows, keeping each fold contiguous in memory."""
    return counts.T.take(rows, axis=1).T


def _sum_by_group(
    group_ids: np.ndarray, n_groups: int, counts: np.ndarray
) -> np.ndarray:
    sums = np.zeros((len(FOLD_INDICES), n_groups), np.int64)
    for fold_sums, fold_counts in zip(sums, counts.T):
        np.add.at(fold_sums, group_ids, fold_counts.astype(np.int64, copy=False))
    return sums.T


def _counts_of_counts(
    group_ids: np.ndarray, n_groups: int, counts: np.ndarray, max_count: int
) -> np.ndarray:
    """Return the total and a histogram of counts (1, 2, ..., `max_count` or more) for each group and fold."""
    spectra = np.empty((n_groups, 2, max_count + 1), np.int64)
    for fold, fold_counts in enumerate(counts.T):
        bins = group_ids * (max_count + 1) + np.minimum(fold_counts, max_count)
        spectra[:, fold] = np.bincount(
            bins, minlength=n_groups * (max_count + 1)
        ).reshape(n_groups, max_count + 1)
    spectra[..., 0] = _sum_by_group(group_ids, n_groups, counts)
    return spectra
