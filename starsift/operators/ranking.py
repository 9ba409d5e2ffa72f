"""Sort reports and select the top rows per group without shuffling a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.schema import SENTIMENTS


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort a report by ``key`` ascending, with nulls first and strings in code point order."""
    return df.orderBy(F.asc_nulls_first(key))


def sort_summary(df: DataFrame, key: str) -> DataFrame:
    """Sort a bounded-size report by ``key`` in one partition, which avoids sampling for range bounds."""
    return sort_by_key(df.repartition(1), key)


def sort_by_sentiment(df: DataFrame, *tie_breakers: Column | str) -> DataFrame:
    """Sort a report by sentiment (Positive, Neutral, Negative, any other label), then by ``tie_breakers``."""
    sentiment_rank = F.nullifzero(
        F.array_position(F.lit(list(SENTIMENTS)), F.col("sentiment_label"))
    )
    return df.orderBy(sentiment_rank.asc_nulls_last(), *tie_breakers)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit in every map task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default), so a group's window
    receives at most ``k`` rows per map task regardless of the group's size.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, breaking ties on the other columns; nulls sort lowest.

    Partial aggregation means each task shuffles only one row per key, however often the key repeats.
    """
    value_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*value_columns)).alias("row"))
    return max_rows.select(*keys, "row.*").select(*df.columns)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    chunk_by: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add each group's ``running_total`` and ``group_total`` of ``amount``, ordered by ``chunk_by``, then ``order_by``.

    A plain window would sort a whole group in one task. Instead, each chunk is summed independently
    and offset by the totals of the preceding chunks, so this scales to groups of any size.
    """
    chunk_keys = [*keys, *chunk_by]
    group_window = Window.partitionBy(*keys)
    offsets = (
        df.groupBy(*chunk_keys)
        .agg(F.sum(amount).alias("size"))
        .select(
            *chunk_keys,
            (F.sum("size").over(group_window.orderBy(*chunk_by)) - F.col("size")).alias(
                "running_total"
            ),
            F.sum("size").over(group_window).alias("group_total"),
        )
    )
    window = (
        Window.partitionBy(*chunk_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.join(offsets, chunk_keys).withColumn(
        "running_total", F.col("running_total") + F.sum(amount).over(window)
    )
