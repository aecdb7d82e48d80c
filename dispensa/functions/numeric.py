"""Arithmetic helpers with the null rules the reports need."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)


def percent(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator * F.lit(100.0), denominator)


def change_percent(current: Column, prior: Column) -> Column:
    """100 x (current - prior) / prior, NULL when prior is 0 or NULL."""
    return F.try_divide((current - prior) * F.lit(100.0), prior)


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero; applied once, to the final unrounded value.

    The binary noise of sums goes first.  It depends on the order in which rows were added, and
    would send a value half-way between two steps now up and now down.
    """
    return F.round(F.round(value, places + 5), places)


def row_total(columns) -> Column:
    """Sum of several numeric columns in one row."""
    return reduce(lambda a, b: a + b, [F.col(c) for c in columns])


def within_tolerance(a: Column, b: Column, rel: float = 0.01) -> Column:
    """True when both exist and |a - b| <= rel x max(|a|, |b|), or both are 0."""
    both = a.isNotNull() & b.isNotNull()
    close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    zeros = (a == 0) & (b == 0)
    return F.when(both, close | zeros).otherwise(F.lit(False))
