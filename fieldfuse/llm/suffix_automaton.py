"""Word-level suffix automaton construction (Blumer et al., 1985) and matching statistics."""

from collections.abc import Iterable, Sequence
from typing import Self

import numpy as np
import pyarrow as pa

from fieldfuse.llm.arrays import lengths_to_offsets, owners

# Schema of an automaton serialized as a single row.
AUTOMATON_SCHEMA = """
    vocabulary array<binary>, n_edges array<int>, symbols array<int>, targets array<int>,
    links array<int>, longest array<int>, first_ends array<int>"""


def build_automaton(words: Sequence[bytes]) -> dict[str, list]:
    """Build a suffix automaton as `AUTOMATON_SCHEMA` columns, in time and space linear in the number of words.

    Each state represents the substrings that share a set of end positions. It stores the length of its `longest`
    substring, its first end position, and a suffix link to the state of the longest suffix with more end positions.
    """
    vocabulary: dict[bytes, int] = {}
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    first_ends = [-1]

    def add_state(
        state_edges: dict[int, int], suffix_link: int, length: int, first_end: int
    ) -> int:
        edges.append(state_edges)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        first_ends.append(first_end)
        return len(edges) - 1

    last = 0
    for position, word in enumerate(words):
        symbol = vocabulary.setdefault(word, len(vocabulary))
        state = last
        last = add_state({}, 0, position + 1, position)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(edges[target]),
                suffix_links[target],
                max_lengths[state] + 1,
                first_ends[target],
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return {
        "vocabulary": list(vocabulary),
        "n_edges": [len(state_edges) for state_edges in edges],
        "symbols": [symbol for state_edges in edges for symbol in state_edges],
        "targets": [target for state_edges in edges for target in state_edges.values()],
        "links": suffix_links,
        "longest": max_lengths,
        "first_ends": first_ends,
    }


class SuffixAutomaton:
    """A suffix automaton deserialized from `AUTOMATON_SCHEMA` columns for matching."""

    def __init__(self, columns: dict[str, Sequence]):
        self._symbols = {
            word: symbol for symbol, word in enumerate(columns["vocabulary"])
        }
        edge_keys = owners(lengths_to_offsets(columns["n_edges"])) * len(
            self._symbols
        ) + np.asarray(columns["symbols"], np.int64)
        self._edges = dict(
            zip(edge_keys.tolist(), np.asarray(columns["targets"]).tolist())
        )
        self._links, self._longest = (
            np.asarray(columns[name]).tolist() for name in ("links", "longest")
        )
        self._first_ends = np.asarray(columns["first_ends"])

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row_idx: int) -> Self:
        names = [field.split()[0] for field in AUTOMATON_SCHEMA.split(",")]
        return cls(
            {
                name: batch[name][row_idx].values.to_numpy(zero_copy_only=False)
                for name in names
            }
        )

    def matching_statistics(
        self, words: Iterable[bytes], limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match of at most `limit` words ending at each input word.

        Return the match lengths and the end position of each match's first occurrence in the indexed sequence.
        """
        edges = self._edges
        suffix_links = self._links
        max_lengths = self._longest
        n_symbols = len(self._symbols)
        lengths, states, state, length = [], [], 0, 0
        for symbol in map(self._symbols.get, words):
            if symbol is None:
                state = length = 0
            else:
                while (target := edges.get(state * n_symbols + symbol)) is None:
                    state = suffix_links[state]
                    length = max_lengths[state]
                if length < limit:
                    state, length = target, length + 1
                else:
                    state = (
                        suffix_links[target]
                        if max_lengths[suffix_links[target]] >= limit
                        else target
                    )
            lengths.append(length)
            states.append(state)
        return np.array(lengths, np.int64), self._first_ends[np.array(states, np.int64)]
