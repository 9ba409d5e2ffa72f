"""Compute exact quantiles from a histogram of value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value: str, count: Column
) -> DataFrame:
    """Add cumulative and total counts within each group, ordered by value.

    ``last_place`` is the cumulative count up to and including the value, and ``value_count`` is the
    group total. The window runs over distinct values rather than the underlying rows.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "last_place": F.sum(count).over(cumulative_window),
            "value_count": F.sum(count).over(unbounded_window),
        }
    )


def value_at_percentile(value: str, percentile: Column | int) -> Column:
    """Aggregate :func:`with_cumulative_counts` output to the value at rank ``ceil(percentile / 100 * count)``."""
    return F.min(
        F.when(
            F.col("last_place") * 100 >= F.col("value_count") * percentile, F.col(value)
        )
    )
