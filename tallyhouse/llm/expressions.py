"""Helpers for column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, sequence, transform, when


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per element inside a lambda."""
    return transform(array(value), lambda computed: func(computed))[0]


def indices(stop: Column, first: int = 0) -> Column:
    """Return an array of the integers in `[first, stop)`, which is empty if `stop <= first`."""
    empty = array().cast("array<int>")
    return when(stop > first, sequence(lit(first), stop - 1)).otherwise(empty)
