"""Aggregates whose partial results can be merged. All of them ignore nulls."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    first,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from barloom.functions.numeric import ColumnOrName


@dataclass(frozen=True)
class Measure:
    """A value with the window, grouped and merge forms of its aggregate.

    Attributes:
        value: The column or expression to aggregate.
        over_frame: The aggregate as a window function over ordered rows.
        over_group: The aggregate over unordered rows, given the value and the order column.
        merge: Combines two adjacent partial aggregates, given the earlier and the later result.
    """

    value: ColumnOrName
    over_frame: Callable[[ColumnOrName], Column]
    over_group: Callable[[ColumnOrName, Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> Measure:
    """Build a measure for the sum."""
    return Measure(
        value, F.sum, lambda v, _: F.sum(v), lambda a, b: coalesce(a + b, a, b)
    )


def count(condition: Column | bool = True) -> Measure:
    """Build a measure that counts rows matching `condition` (all rows by default)."""
    return total(when(lit(condition), 1).otherwise(0))


def minimum(value: ColumnOrName) -> Measure:
    """Build a measure for the minimum."""
    return Measure(value, F.min, lambda v, _: F.min(v), least)


def maximum(value: ColumnOrName) -> Measure:
    """Build a measure for the maximum."""
    return Measure(value, F.max, lambda v, _: F.max(v), greatest)


def first_non_null(value: ColumnOrName) -> Measure:
    """Build a measure for the first non-null value."""
    return Measure(
        value,
        lambda v: first(v, ignorenulls=True),
        lambda v, order: min_by(v, when(isnotnull(v), order)),
        coalesce,
    )


def last_non_null(value: ColumnOrName) -> Measure:
    """Build a measure for the last non-null value."""
    return Measure(
        value,
        lambda v: last(v, ignorenulls=True),
        lambda v, order: max_by(v, when(isnotnull(v), order)),
        lambda earlier, later: coalesce(later, earlier),
    )
