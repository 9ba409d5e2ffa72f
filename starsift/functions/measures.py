"""Metric expressions shared by the reports, defined over the columns of the clean table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.schema import NEUTRAL_RATING, POSITIVE_RATING, SENTIMENTS


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null when the denominator is zero."""
    return F.try_divide(numerator, denominator)


def divide_and_round(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide integers and round to ``decimals`` places, with ties rounded away from zero.

    Scaling before the division keeps ties exactly representable, and the arithmetic avoids the
    per-row ``BigDecimal`` that ``round`` allocates.
    """
    scale_factor = 10.0**decimals
    scaled = safe_divide(numerator * scale_factor, denominator)
    return (scaled + F.signum(scaled) * 0.5).cast("long") / scale_factor


def fast_round(value: Column, decimals: int) -> Column:
    """Match ``round`` for values of moderate magnitude, allocating a ``BigDecimal`` only near ties."""
    scale_factor = 10.0**decimals
    nearest = F.rint(value * scale_factor) + 0.0
    return F.when(
        F.abs(value * scale_factor - nearest) < 0.499, nearest / scale_factor
    ).otherwise(F.round(value, decimals))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def percentage(part: Column, total: Column) -> Column:
    """Return a percentage rounded to two decimals. Division happens before scaling, so 23 of 160 is 14.37."""
    return F.round(safe_divide(part, total) * 100, 2)


def rating_to_sentiment(rating: Column) -> Column:
    """Map a valid rating to Positive (4 and 5), Neutral (3) or Negative."""
    positive, neutral, negative = SENTIMENTS
    return (
        F.when(rating >= POSITIVE_RATING, positive)
        .when(rating == NEUTRAL_RATING, neutral)
        .otherwise(negative)
    )


def is_positive() -> Column:
    """Check whether a review is rated 4 or 5."""
    return F.col("star_rating") >= POSITIVE_RATING


def is_verified() -> Column:
    """Check whether the verified flag is exactly ``Y``. Never returns null."""
    return F.col("verified_purchase").eqNullSafe("Y")


def has_verified_flag() -> Column:
    """Check whether the verified flag is exactly ``Y`` or ``N``. Never returns null."""
    flag = F.col("verified_purchase")
    return flag.isNotNull() & flag.isin("Y", "N")


def helpfulness_thousandths() -> Column:
    """Return the helpfulness ratio in whole thousandths, so that sums do not depend on row order."""
    return F.rint(F.col("helpfulness_ratio") * 1000)


def review_count(name: str = "review_count") -> Column:
    """Aggregate: the number of reviews."""
    return F.count("*").alias(name)


def rating_totals() -> tuple[Column, Column]:
    """Aggregate: ``review_count`` and ``rating_sum``, which are additive and can be rolled up later."""
    return review_count(), F.sum("star_rating").alias("rating_sum")


def sum_columns(*columns: str) -> list[Column]:
    """Aggregate: the sum of each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in columns]


def mean_rating_from_totals(count_col: str = "review_count") -> Column:
    """Compute the mean rating from ``rating_sum`` and ``count_col``, or null if there are no reviews."""
    return safe_divide("rating_sum", count_col)


def date_range(
    earliest_col: str = "review_date", latest_col: str = "review_date"
) -> tuple[Column, Column]:
    """Aggregate: the minimum and maximum dates, as ``earliest_review`` and ``latest_review``."""
    return F.min(earliest_col).alias("earliest_review"), F.max(latest_col).alias(
        "latest_review"
    )


def fraction_where(condition: Column) -> Column:
    """Aggregate: the fraction of rows that match ``condition``."""
    return safe_divide(F.count_if(condition), F.count("*"))


def rounded_mean_rating(name: str = "average_rating") -> Column:
    """Aggregate: the mean rating, rounded to two decimals."""
    return F.round(F.avg("star_rating"), 2).alias(name)


def mean_helpfulness() -> Column:
    """Aggregate: the unrounded mean helpfulness ratio, as ``average_helpfulness``."""
    return (F.avg(helpfulness_thousandths()) / 1000).alias("average_helpfulness")


def rounded_mean_helpfulness() -> Column:
    """Aggregate: the mean helpfulness ratio rounded to three decimals, as ``average_helpfulness``.

    This is a mean of ratios, not a ratio of sums. Reviews without votes are excluded.
    """
    return (F.round(F.avg(helpfulness_thousandths())) / 1000).alias(
        "average_helpfulness"
    )


def mode_from_counts(value_col: str, count_col: str) -> Column:
    """Aggregate: the most frequent non-null value in pre-counted rows, breaking ties by smallest value."""
    return F.min(
        F.when(
            F.col(value_col).isNotNull(),
            F.struct((-F.col(count_col)).alias("rarity"), value_col),
        )
    )[value_col]
