"""Deterministic sampling, independent of row order and input partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import review_year
from starsift.operators.ranking import with_running_total
from starsift.operators.skew import get_shuffle_partitions
from starsift.schema import SAMPLE_BUCKETS

STRATUM_COLUMNS = ("review_year", "star_rating")
_COPIES_PER_CHUNK = 10_000


def hash_bucket(key: str = "review_id", buckets: int = SAMPLE_BUCKETS) -> Column:
    """Return a row's bucket: the Murmur3 hash of ``key`` as a string, modulo ``buckets`` (non-negative)."""
    if buckets < 1:
        raise ValueError(f"buckets must be positive, not {buckets}")
    return F.pmod(F.hash(F.col(key).cast("string")), buckets)


def hash_sample(
    df: DataFrame,
    key: str = "review_id",
    buckets: int = SAMPLE_BUCKETS,
    bucket: int = 0,
) -> DataFrame:
    """Return the rows in one hash bucket. Rows with the same key are kept or dropped together."""
    if not 0 <= bucket < buckets:
        raise ValueError(f"bucket must be at least 0 and below {buckets}, not {bucket}")
    return df if buckets == 1 else df.filter(hash_bucket(key, buckets) == bucket)


def every_nth(
    series: DataFrame, order_by: str = "year_month", step: int = 12
) -> DataFrame:
    """Add a 0-based ``position`` column and keep every ``step``-th row.

    The window runs in a single task, so this is intended for a series with one row per period.
    """
    if step < 1:
        raise ValueError(f"step must be positive, not {step}")
    position = F.row_number().over(Window.orderBy(order_by)) - 1
    return series.select(position.alias("position"), "*").filter(
        F.col("position") % step == 0
    )


def stratified_sample(reviews: DataFrame, one_in: int = SAMPLE_BUCKETS) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of the ``n`` reviews for each year and rating, adding a ``weight``.

    Each stratum is ordered by row hash and every ``one_in``-th row is selected, so exact duplicates
    are sampled proportionally. Row numbers are computed separately for each hash range.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be positive, not {one_in}")
    columns = reviews.columns
    range_bits = (16 * get_shuffle_partitions(reviews.sparkSession)).bit_length()
    distinct_rows = (
        reviews.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .select("*", review_year(), F.xxhash64(*columns).alias("hash"))
        .withColumn("hash_range", F.shiftright("hash", 64 - range_bits))
    )

    def sample_size(row_count: Column) -> Column:
        return F.ceil(row_count / one_in)

    copies = F.col("copies")
    running_total = F.col("running_total")
    stratum_size = F.col("group_total")
    sampled = with_running_total(
        distinct_rows, STRATUM_COLUMNS, ["hash_range"], ["hash", *columns], copies
    ).select(
        *columns,
        (stratum_size / sample_size(stratum_size)).alias("weight"),
        (sample_size(running_total) - sample_size(running_total - copies)).alias(
            "times"
        ),
    )
    return _replicate_rows(sampled.filter(F.col("times") > 0), "times")


def _replicate_rows(df: DataFrame, times: str) -> DataFrame:
    """Repeat each row by the count in its ``times`` column, splitting large counts across tasks."""
    remaining = F.explode(F.sequence(F.col(times), F.lit(1), F.lit(-_COPIES_PER_CHUNK)))
    chunks = df.withColumn(times, remaining).repartition(*df.columns)
    copies = F.sequence(F.lit(1), F.least(F.col(times), F.lit(_COPIES_PER_CHUNK)))
    return chunks.withColumn(times, F.explode(copies)).drop(times)
