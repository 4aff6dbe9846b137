"""Exact means.

Prices are ``decimal(10,2)``; a mean is the exact decimal sum of the non-null prices
cast to double and divided by their count, null when there are none.  Keeping the
sum and count apart also lets partial results be merged across batches exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_of(total: Column, count: Column) -> Column:
    """Mean from an exact sum and a count; null when the count is 0 or null."""
    return F.try_divide(total.cast("double"), count)


def exact_mean(measure: Column) -> Column:
    """Aggregate expression: exact mean of the non-null values of ``measure``."""
    return mean_of(F.sum(measure), F.count(measure))
