"""Numeric expressions with explicit handling of nulls, NaN and infinities."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    greatest,
    least,
    lit,
    rint,
    when,
)


def is_finite(name: str) -> Column:
    """Return false for null, NaN and infinite values; the result is never null. Spark orders NaN above infinity."""
    return expr(
        f"`{name}` IS NOT NULL AND `{name}` > double('-inf') AND `{name}` < double('inf')"
    )


def finite_or(name: str, default: float | None = None) -> Column:
    return when(is_finite(name), col(name)).otherwise(default)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to the bounds, preserving nulls, which `least` and `greatest` alone would skip."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def round_to(value: Column, decimals: int) -> Column:
    """Round in floating point. Spark's `round` converts through a decimal string, which is much slower."""
    return rint(value * 10**decimals) / 10**decimals + 0.0


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for values beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def total(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)
