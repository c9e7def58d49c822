"""Predefined, ordered vocabularies and the categorical columns they encode."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    format_string,
    get,
    lit,
    nullifzero,
    raise_error,
    when,
)

from fieldfuse.functions import naming
from fieldfuse.runtime import collect_small_table

OnUnknown = Literal["null", "first", "error"]

MAX_TERMS = 10_000

# Maps each categorical column to its vocabulary kind.
CATEGORY_KINDS = {"soil_type": "soil", "season": "season", "region": "region"}
SAMPLE_KINDS = {"label": "class", **CATEGORY_KINDS}


@dataclass(frozen=True)
class Vocabulary:
    """Categorical terms grouped by kind (class, soil, season, region). A term's code is its zero-based index.

    Terms are inlined as literals in the query plan, so encoding needs no join. Matching is exact.
    """

    terms: Mapping[str, Sequence[str]]
    _arrays: dict[str, Column] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> "Vocabulary":
        terms = defaultdict(list)
        for row in (
            collect_small_table(terms_df, "the vocabulary", MAX_TERMS)
            .sort_by("code")
            .to_pylist()
        ):
            if row["code"] != len(terms[row["kind"]]):
                raise ValueError(
                    f"the codes of kind {row['kind']!r} must count up from 0"
                )
            terms[row["kind"]].append(row["term"])
        return cls(dict(terms))

    @property
    def classes(self) -> Sequence[str]:
        return self.terms["class"]

    @property
    def n_classes(self) -> int:
        return len(self.classes)

    def array(self, kind: str) -> Column:
        """Return the terms of `kind` as an array literal, ordered by code."""
        if kind not in self._arrays:
            self._arrays[kind] = lit(list(self.terms[kind]))
        return self._arrays[kind]

    def knows(self, kind: str, column: str) -> Column:
        """Return whether the value is in the `kind` vocabulary (false for null)."""
        return array_contains(self.array(kind), col(column)).eqNullSafe(True)

    def rejects(self, kind: str, column: str) -> Column:
        """Return whether the value is non-null and not in the `kind` vocabulary."""
        return array_contains(self.array(kind), col(column)).eqNullSafe(False)

    def or_unknown(self, kind: str, column: str) -> Column:
        """Replace null and out-of-vocabulary values with the string `unknown`, for grouping in reports."""
        return when(self.knows(kind, column), col(column)).otherwise("unknown")

    def encode(self, kind: str, column: str, on_unknown: OnUnknown = "null") -> Column:
        """Encode the value as its integer code.

        Depending on `on_unknown`, a null or unknown value maps to null, maps to the first code or raises an error.
        """
        code = (nullifzero(array_position(self.array(kind), col(column))) - 1).cast(
            "int"
        )
        if on_unknown == "null":
            return code
        if on_unknown == "first":
            return coalesce(code, lit(0))
        if on_unknown == "error":
            return coalesce(
                code, raise_error(format_string(f"unknown {kind}: %s", column))
            )
        raise ValueError(f"on_unknown must be null, first or error, not {on_unknown!r}")

    def decode(self, kind: str, code: Column | str) -> Column:
        """Return the term for `code`, or null if the code is out of range."""
        return get(self.array(kind), code)

    def display_name(self, class_code: Column) -> Column:
        """Return the class's display name for reports, including the crop."""
        return naming.display_name(self.decode("class", class_code))
