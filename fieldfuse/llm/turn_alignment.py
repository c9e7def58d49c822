"""Find minimum-cost edits that make a conversation's roles alternate, using Wagner-Fischer within Ukkonen's band.

A valid conversation has role initials matching `(s?(ua)+)?`. Turns are passed as two strings with one character per
turn: role initials and fault codes. An `audit` is an edit script with one initial per edit: Delete, Insert, Keep or
Rerole.

Shorter targets are suffixes of longer ones, so a single dynamic programming (DP) table, filled backwards, aligns the
turns to every target length. All minimum-cost lengths are traced back, and ties are broken by choosing the
lexicographically smallest edit script.
"""

import bisect
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# The grammar state between turns is the previous role initial or one of these sentinels.
START, END = "^", "$"
NEXT_ROLE_INITIAL = {START: "u", "s": "u", "u": "a", "a": "u"}

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
ALWAYS_DELETED = (BLANK, DUPLICATE)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; a truncated turn adds the `truncated` penalty unless deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("every edit must cost something")


class Alignment(NamedTuple):
    """An edit script and its cost. Better alignments sort first. `target` holds the role initials after the edits."""

    cost: int
    audit: str
    target: str


class SegmentTransition(NamedTuple):
    """A segment's best alignment between two states. `rank` orders the segment's transitions by edit script."""

    before: str
    after: str
    cost: int
    rank: int
    n_turns: int


class Aligner:
    """Aligns a whole conversation, or one segment of a long one."""

    def __init__(self, initials: str, faults: str, costs: EditCosts):
        self._initials = initials
        self._faults = faults
        self._costs = costs
        self._surcharges = [costs.truncated * (fault == TRUNCATED) for fault in faults]
        self._bands = self._ukkonen_bands()
        self._tables = {}

    def align(self, from_state: str = START, to_state: str = END) -> Alignment | None:
        """Return the best alignment from `from_state` to `to_state`, or None if there is none.

        A turn inserted between two segments belongs to the later segment.
        """
        table, candidates = self._table(to_state), []
        for pos, state, prefix in self._openings(from_state):
            for length, cost in table[pos].items():
                if cost < math.inf and _is_feasible(state, length, to_state):
                    candidates.append((prefix.cost + cost, prefix, pos, length))
        min_cost = min((cost for cost, *_ in candidates), default=None)
        best_alignments = (
            Alignment(
                cost,
                prefix.audit + self._trace(to_state, pos, length),
                prefix.target + _build_target_roles(length, to_state),
            )
            for cost, prefix, pos, length in candidates
            if cost == min_cost
        )
        return min(best_alignments, default=None)

    def crossings(self) -> list[SegmentTransition]:
        results = (
            (self.align(*states), states)
            for states in itertools.product(
                NEXT_ROLE_INITIAL, [*NEXT_ROLE_INITIAL, END]
            )
        )
        return _rank_transitions(
            [
                (best.audit, *states, best.cost, len(best.target))
                for best, states in results
                if best
            ]
        )

    def _openings(self, from_state: str) -> Iterator[tuple[int, str, Alignment]]:
        """Yield the position, state and prefix alignment of each point where alternation can start.

        A system turn cannot be created. It can only be kept, which requires deleting all preceding turns.
        """
        yield 0, from_state, Alignment(0, "", "")
        for pos, (initial, fault) in enumerate(zip(self._initials, self._faults)):
            if from_state == START and initial == "s" and fault not in ALWAYS_DELETED:
                yield pos + 1, "s", Alignment(
                    pos * self._costs.delete + self._surcharges[pos],
                    "D" * pos + "K",
                    "s",
                )

    def _incumbent_cost(self, expected_role: str) -> int:
        """Return a greedy upper bound on the cost, excluding forced deletions, with a margin to end in any state."""
        costs = self._costs
        total = costs.insert + max(costs.insert, costs.rerole)
        for initial, fault, penalty in zip(
            self._initials, self._faults, self._surcharges
        ):
            if fault in ALWAYS_DELETED:
                continue
            if initial == NEXT_ROLE_INITIAL[expected_role]:
                total += penalty + costs.insert
            else:
                total += penalty + costs.rerole * (initial != expected_role)
                expected_role = NEXT_ROLE_INITIAL[expected_role]
        return total

    def _ukkonen_bands(self) -> list[range]:
        """Return the target lengths that each suffix of the turns can reach within the greedy upper bound."""
        can_keep = [fault not in ALWAYS_DELETED for fault in self._faults]
        min_costs = [
            min(penalty, self._costs.delete)
            for penalty in itertools.compress(self._surcharges, can_keep)
        ]
        slack = max(map(self._incumbent_cost, "ua")) - sum(min_costs)
        extra_delete_costs = itertools.accumulate(
            sorted(self._costs.delete - cost for cost in min_costs)
        )
        max_deletes = bisect.bisect_right(list(extra_delete_costs), slack)
        max_inserts = slack // self._costs.insert
        diagonals = reversed(list(itertools.accumulate(reversed(can_keep), initial=0)))
        return [
            range(max(1, diagonal - max_deletes), diagonal + max_inserts + 1)
            for diagonal in diagonals
        ]

    def _table(self, to_state: str) -> list[dict[int, float]]:
        """Return the memoized DP table for `to_state`.

        `table[pos][length]` is the minimum cost of aligning the turns from `pos` onward to the target of that length.
        """
        if to_state not in self._tables:
            n_turns = len(self._initials)
            table = self._tables[to_state] = [
                {0: (n_turns - pos) * self._costs.delete} for pos in range(n_turns + 1)
            ]
            for pos in (
                reversed(range(n_turns + 1)) if to_state not in (START, "s") else ()
            ):
                for length in self._bands[pos]:
                    table[pos][length] = min(
                        self._edits(to_state, pos, length), default=(math.inf,)
                    )[0]
        return self._tables[to_state]

    def _edits(
        self, to_state: str, pos: int, length: int
    ) -> Iterator[tuple[float, str]]:
        """Yield (minimum cost to finish, edit) for each edit allowed from a DP cell."""
        table = self._tables[to_state]
        costs = self._costs
        has_turn = pos < len(self._initials)
        if has_turn:
            yield costs.delete + table[pos + 1].get(length, math.inf), "D"
        if length and (has_turn or to_state == END):
            yield costs.insert + table[pos].get(length - 1, math.inf), "I"
        if length and has_turn and self._faults[pos] not in ALWAYS_DELETED:
            cost = self._surcharges[pos] + table[pos + 1].get(length - 1, math.inf)
            yield (
                (cost, "K")
                if self._initials[pos] == _first_role_initial(length, to_state)
                else (cost + costs.rerole, "R")
            )

    def _trace(self, to_state: str, pos: int, length: int) -> str:
        edits = []
        while length or pos < len(self._initials):
            edits.append(min(self._edits(to_state, pos, length))[1])
            pos = pos + (edits[-1] != "I")
            length = length - (edits[-1] != "D")
        return "".join(edits)


def find_best_paths(
    segments: Sequence[Sequence[SegmentTransition]], from_state: str
) -> dict[str, list[SegmentTransition]]:
    """Return the best path to each reachable end state, with one transition per consecutive segment."""
    best_paths = {from_state: (0, [], [])}
    for transitions in segments:
        candidates = [
            (cost + transition.cost, [*ranks, transition.rank], [*path, transition])
            for state, (cost, ranks, path) in best_paths.items()
            for transition in transitions
            if transition.before == state
        ]
        best_paths = {
            candidate[2][-1].after: candidate
            for candidate in sorted(candidates, reverse=True)
        }
    return {state: path for state, (_, _, path) in best_paths.items()}


def compose_transitions(
    segments: Sequence[Sequence[SegmentTransition]],
) -> list[SegmentTransition]:
    """Combine the transitions of consecutive segments into those of a single segment."""
    transitions = []
    for from_state in NEXT_ROLE_INITIAL:
        for to_state, path in find_best_paths(segments, from_state).items():
            _, _, costs, ranks, n_turns = zip(*path)
            transitions.append((ranks, from_state, to_state, sum(costs), sum(n_turns)))
    return _rank_transitions(transitions)


def _rank_transitions(transitions: list[tuple]) -> list[SegmentTransition]:
    return [
        SegmentTransition(*states, cost, rank, n_turns)
        for rank, (_, *states, cost, n_turns) in enumerate(sorted(transitions))
    ]


def _first_role_initial(length: int, to_state: str) -> str:
    return "ua"[(length + (to_state == "u")) % 2]


def _build_target_roles(length: int, to_state: str) -> str:
    return "".join(
        _first_role_initial(remaining, to_state) for remaining in range(length, 0, -1)
    )


def _is_feasible(from_state: str, length: int, to_state: str) -> bool:
    if length:
        return _first_role_initial(length, to_state) == NEXT_ROLE_INITIAL[from_state]
    return from_state == to_state or (to_state == END and from_state in (START, "a"))
