"""Change point detection for product ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.measures import safe_divide, rating_totals
from starsift.operators.ranking import top_per_group

MIN_SEGMENT_REVIEWS = 20

_LONG_DIVISION_BASE = 10**12
# This many fractional limbs distinguish any two unequal fractions with denominators below the base squared.
_FRACTION_LIMBS = 4


def product_rating_shifts(
    df: DataFrame, min_segment_reviews: int = MIN_SEGMENT_REVIEWS
) -> DataFrame:
    """Find the split date that explains the most rating variance per product, breaking ties by earliest date.

    Both segments need at least ``min_segment_reviews`` reviews. Reviews are pre-aggregated by day, so
    even a heavily reviewed product's window partition is bounded by the number of days.
    """
    product_window = Window.partitionBy("product_id")
    preceding_window = product_window.orderBy("review_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    total_count, total_sum, before_count, before_sum = map(
        F.col, ("count", "total", "before_count", "before_sum")
    )
    splits = (
        df.groupBy("product_id", "review_date")
        .agg(
            *rating_totals(),
            F.sum(F.col("star_rating") * F.col("star_rating")).alias("square_sum"),
        )
        .select(
            "product_id",
            F.col("review_date").alias("shift_date"),
            F.sum("review_count").over(preceding_window).alias("before_count"),
            F.sum("rating_sum").over(preceding_window).alias("before_sum"),
            F.sum("review_count").over(product_window).alias("count"),
            F.sum("rating_sum").over(product_window).alias("total"),
            F.sum("square_sum").over(product_window).alias("squares"),
        )
        .filter(
            F.least(before_count, total_count - before_count) >= min_segment_reviews
        )
        .withColumn(
            "contrast",
            F.abs(
                _multiply_decimal(before_sum, total_count)
                - _multiply_decimal(total_sum, before_count)
            ),
        )
        .withColumn(
            "pairs", _multiply_decimal(before_count, total_count - before_count)
        )
        # The split score is the explained sum of squares multiplied by the product's review count.
        .withColumn("strength", F.pow("contrast", 2) / F.col("pairs"))
        .withColumn(
            "is_contender",
            F.col("strength") >= F.max("strength").over(product_window) * (1 - 1e-12),
        )
    )
    candidates, exact_order = _with_exact_split_score(splits.filter("is_contender"))
    return top_per_group(
        candidates, ["product_id"], [*exact_order, "shift_date"], 1
    ).select(
        "product_id",
        "shift_date",
        before_count,
        (total_count - before_count).alias("after_count"),
        (before_sum / before_count).alias("before_rating"),
        ((total_sum - before_sum) / (total_count - before_count)).alias("after_rating"),
        safe_divide(
            "strength",
            _multiply_decimal(F.col("squares"), total_count)
            - _multiply_decimal(total_sum, total_sum),
        ).alias("explained_share"),
    )


def _multiply_decimal(left: Column, right: Column) -> Column:
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")


def _with_exact_split_score(splits: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Compute ``contrast ** 2 / pairs`` by long division, since doubles cannot distinguish ties from near ties."""
    contrast = F.col("contrast")
    pairs = F.col("pairs")
    high = _integer_divide(contrast, F.lit(_LONG_DIVISION_BASE))
    low = contrast % _LONG_DIVISION_BASE
    dividend_terms = [contrast * high, contrast * low, *[0] * _FRACTION_LIMBS]
    splits = splits.withColumn("rest", F.lit(0))
    for index, term in enumerate(dividend_terms):
        dividend = F.col("rest") * _LONG_DIVISION_BASE + term
        splits = splits.withColumns(
            {
                f"digit_{index}": _integer_divide(dividend, pairs),
                "rest": dividend % pairs,
            }
        )
    integer_part = F.col("digit_0") * _LONG_DIVISION_BASE + F.col("digit_1")
    return splits, [
        integer_part.desc(),
        *(F.desc(f"digit_{index}") for index in range(2, len(dividend_terms))),
    ]


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return ((dividend - dividend % divisor) / divisor).cast("decimal(38, 0)")
