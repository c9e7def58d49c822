"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import functools
import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fieldfuse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    positions_within_segments,
)
from fieldfuse.llm.frames import Columns, map_texts, repartition_if_small, select_texts
from fieldfuse.llm.words import Words
from fieldfuse.runtime import MIB

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

MAX_TOKENIZER_BYTES = 64 * MIB
MAX_CACHED_WORDS = 1_500_000
WORDS_PER_CALL = 256
SLICE_BYTES = 4 * MIB

# A tokenizer is assumed to ignore whitespace if encoding this text whole and word by word gives the same ids.
SPACING_PROBE = " It's  a\ttest,\n\nof 12 (gaps)\x0b.\x0c\r\n"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file `name` in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into chunks of `capacity` tokens plus a remainder.

    Returns `doc_id`, `piece` (zero-based chunk index), `start`, `length` and `ids` packed as little-endian uint32.
    A null or empty text produces one chunk containing only `end_id`. Each row is a separate document, even if its
    id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if os.path.getsize(tokenizer_file) > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{tokenizer_file} is larger than {MAX_TOKENIZER_BYTES // MIB} MiB"
        )
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = _get_encoder(definition.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        n_chunks = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_idx = positions_within_segments(n_chunks)
        chunk_lengths = np.minimum(
            doc_lengths[doc_idx] - chunk_idx * capacity, capacity
        )
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx,
            "start": chunk_idx * capacity,
            "length": chunk_lengths,
            "ids": to_binary_array(ids, lengths_to_offsets(chunk_lengths)),
        }

    return map_texts(
        repartition_if_small(select_texts(docs)),
        chunk_batch,
        PIECE_SCHEMA,
        slice_bytes=SLICE_BYTES,
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word when the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *ids_per_word = self._encode_texts(
            [SPACING_PROBE, *SPACING_PROBE.split()]
        ).to_pylist()
        self._by_word = text_ids == list(itertools.chain(*ids_per_word))
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids = self._encode_texts(
                _decode_strings(texts.cast(pa.large_binary()).fill_null(b""))
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = Words(texts)
        dict_encoded = pc.dictionary_encode(words.as_array())
        cache_idx = self._remember(dict_encoded.dictionary)
        ids = self._known_ids.take(cache_idx[dict_encoded.indices.to_numpy()])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds].astype(
            np.int64
        )

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, then return the cache index of every input word."""
        if len(self._known_words) > MAX_CACHED_WORDS:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self._known_words = self._known_words[: MAX_CACHED_WORDS // 2]
            self._known_ids = self._known_ids[: MAX_CACHED_WORDS // 2]
        match_idx = (
            pc.index_in(self._known_words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        new_words = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known_words) + np.arange(len(new_words))
        batches = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._encode_words, batches)]
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        return cache_idx

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            _decode_strings(words), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.array(encoding.ids, np.uint32)
        )

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        ids = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
            for text in texts
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


def _decode_strings(values: pa.Array) -> list[str]:
    return [
        value.decode(errors="replace")
        for value in values.to_numpy(zero_copy_only=False)
    ]


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return this Python worker's shared encoder, so its word cache is reused across tasks."""
    return CachingEncoder(definition)
