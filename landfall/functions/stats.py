"""Shares, ranks and correlations that return null instead of failing on degenerate input."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    desc_nulls_last,
    isnotnull,
    rank,
    stddev_pop,
    try_divide,
    when,
)


def share_of(column: str, *partition_by: str) -> Column:
    """Divide each value by its window partition's total. Intended for pre-aggregated rows."""
    return try_divide(column, F.sum(column).over(Window.partitionBy(*partition_by)))


def rank_by(column: str, *partition_by: str) -> Column:
    """Rank in descending order, nulls last. Ties share a rank and leave gaps.

    Intended for pre-aggregated rows.
    """
    return rank().over(
        Window.partitionBy(*partition_by).orderBy(desc_nulls_last(column))
    )


def has_multiple_values(column: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Exact, unlike a variance test."""
    return F.min(column) < F.max(column)


def pearson(x: str, y: str) -> Column:
    """Compute a group's Pearson correlation over non-null pairs; null if x or y is constant."""
    both_not_null = isnotnull(x) & isnotnull(y)
    left = when(both_not_null, col(x))
    right = when(both_not_null, col(y))
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(
        has_multiple_values(left) & has_multiple_values(right),
        try_divide(covar_pop(left, right), stddev_product),
    )
