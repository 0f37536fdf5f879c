"""Helpers that avoid evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute ``value``.

    Spark pushes a filter below a projection by inlining the projected expression, but it cannot
    do so for the output of a generator.
    """
    return F.explode(F.array(value))


def null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it satisfies ``predicate``, else null. Using ``when`` would evaluate it twice."""
    return F.get(F.filter(F.array(value), predicate), 0)
