"""Review volume and ratings over time.

Reviews are aggregated to one row per month or year before any window function runs, so unpartitioned
windows are bounded by the number of periods rather than the number of reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starsift.functions.dates import format_month, month_index, review_year
from starsift.functions.measures import (
    mean_rating_from_totals,
    safe_divide,
    rating_totals,
    sum_columns,
)
from starsift.operators.ranking import sort_summary


def monthly_totals(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``review_count``, ``rating_sum`` and any extra aggregates per ``year_month``.

    Supports both batch and streaming DataFrames.
    """
    totals = df.groupBy(month_index().alias("year_month")).agg(
        *rating_totals(), *extra_aggs
    )
    return totals.withColumn("year_month", format_month(F.col("year_month")))


def trend_from_totals(totals: DataFrame) -> DataFrame:
    """Build the sorted report from :func:`monthly_totals`, replacing the rating sum with the mean."""
    report = totals.withColumn("rating_sum", F.round(mean_rating_from_totals(), 2))
    return sort_summary(
        report.withColumnRenamed("rating_sum", "average_rating"), "year_month"
    )


def monthly_trend(df: DataFrame) -> DataFrame:
    """Return the review count and mean rating for each month with reviews."""
    return trend_from_totals(monthly_totals(df))


def monthly_trend_rolling(df: DataFrame) -> DataFrame:
    """Return the gap-filled monthly trend with rolling twelve-month metrics and year-over-year growth."""
    month = F.col("month")
    month_window = Window.orderBy("month")
    monthly_df = df.groupBy(month_index().alias("month")).agg(*rating_totals())

    # Fill gaps by exploding each month with reviews into itself and the empty months that follow it.
    is_observed_month = F.col("step") == 0
    gap_filled_df = (
        monthly_df.withColumn(
            "last_month", F.coalesce(F.lead(month).over(month_window) - 1, month)
        )
        .select(
            "review_count",
            "rating_sum",
            F.posexplode(F.sequence(month, "last_month")).alias("step", "month"),
        )
        .withColumns(
            {
                name: F.when(is_observed_month, F.col(name)).otherwise(0)
                for name in ("review_count", "rating_sum")
            }
        )
    )

    rolling_window = month_window.rowsBetween(-11, Window.currentRow)
    rolling_count = F.sum("review_count").over(rolling_window)
    return gap_filled_df.select(
        format_month(month).alias("year_month"),
        "review_count",
        mean_rating_from_totals().alias("average_rating"),
        rolling_count.alias("rolling_count"),
        safe_divide(F.sum("rating_sum").over(rolling_window), rolling_count).alias(
            "rolling_rating"
        ),
        safe_divide("review_count", F.lag("review_count", 12).over(month_window)).alias(
            "volume_growth"
        ),
    ).orderBy("year_month")


def yearly_rating_change(df: DataFrame) -> DataFrame:
    """Compare each year's change in mean rating with the change among products reviewed in both years.

    A difference between the two indicates a change in the product mix.
    """
    product_year_totals = (
        df.groupBy("product_id", review_year())
        .agg(*rating_totals())
        .withColumn(
            "change", _year_over_year_rating_change(Window.partitionBy("product_id"))
        )
    )
    continuing_review_count = F.sum(
        F.when(F.col("change").isNotNull(), F.col("review_count")).otherwise(0)
    )
    yearly_totals = product_year_totals.groupBy("review_year").agg(
        *sum_columns("review_count", "rating_sum"),
        F.count("change").alias("continuing_products"),
        safe_divide(continuing_review_count, F.sum("review_count")).alias(
            "continuing_share"
        ),
        safe_divide(
            F.sum(F.col("change") * F.col("review_count")), continuing_review_count
        ).alias("like_for_like_change"),
    )
    return yearly_totals.select(
        "review_year",
        _year_over_year_rating_change(Window.partitionBy()).alias("rating_change"),
        "continuing_products",
        "continuing_share",
        "like_for_like_change",
    ).filter(F.col("rating_change").isNotNull())


def monthly_trend_test(df: DataFrame) -> DataFrame:
    """Test volume and mean rating for a trend, comparing the same calendar month across years.

    This is the seasonal Mann-Kendall test, corrected for ties and continuity, with Sen's median
    slope per year. ``calendar_month`` 0 pools all months. Months without reviews are skipped.
    """
    monthly_df = df.groupBy(F.month("review_date").alias("month"), review_year()).agg(
        *rating_totals()
    )
    # Keep each value as a numerator and denominator so that ties are detected exactly.
    metric_fractions = F.expr(
        "stack(2, 'volume', review_count, 1L, 'rating', rating_sum, review_count)"
    )
    series_df = monthly_df.select(
        "month", "review_year", metric_fractions.alias("metric", "amount", "per")
    )
    earlier_df = series_df.toDF(
        "month", "earlier_year", "metric", "earlier_amount", "earlier_per"
    )
    numerator, denominator, earlier_numerator, earlier_denominator = (
        F.col(name).cast("decimal(18, 0)")
        for name in ("amount", "per", "earlier_amount", "earlier_per")
    )
    year_diff = F.col("review_year") - F.col("earlier_year")
    slope = (
        (numerator * earlier_denominator - earlier_numerator * denominator).cast(
            "double"
        )
        / (denominator * earlier_denominator).cast("double")
        / year_diff
    )

    # A year with p earlier years, e of them tied with it, adds (p(p + 2) - e(e + 2)) / 3 to the variance.
    year_window = Window.partitionBy("metric", "month", "review_year")
    is_tie = F.col("slope") == 0
    variance_term = (
        F.count("*").over(year_window)
        + 2
        - F.when(is_tie, F.count_if(is_tie).over(year_window) + 2).otherwise(0)
    )
    kendall_s = F.sum(F.signum("slope")).cast("long")
    return (
        series_df.join(earlier_df, ["metric", "month"])
        .filter(year_diff > 0)
        .withColumn("slope", slope)
        .withColumn("thirds", variance_term)
        .withColumn("calendar_month", F.explode(F.array("month", F.lit(0))))
        .groupBy("metric", "calendar_month")
        .agg(
            F.count("*").alias("pair_count"),
            kendall_s.alias("kendall_s"),
            F.median("slope").alias("median_slope"),
            safe_divide(
                kendall_s - F.signum(kendall_s), F.sqrt(F.sum("thirds") / 3)
            ).alias("z_score"),
        )
    )


def _year_over_year_rating_change(window: WindowSpec) -> Column:
    """Return the change in mean rating from the previous calendar year, or null if that year is missing."""
    year_window = window.orderBy("review_year")
    has_previous_year = (
        F.lag("review_year").over(year_window) == F.col("review_year") - 1
    )
    return F.when(
        has_previous_year,
        mean_rating_from_totals() - F.lag(mean_rating_from_totals()).over(year_window),
    )
