"""Product reports: rankings by review count, the catalog, and ratings over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import review_year
from starsift.functions.measures import (
    mode_from_counts,
    date_range,
    is_verified,
    mean_rating_from_totals,
    safe_divide,
    rating_totals,
    review_count,
    rounded_mean_helpfulness,
    rounded_mean_rating,
    sum_columns,
)
from starsift.operators.ranking import top_per_group
from starsift.operators.sampling import hash_sample
from starsift.schema import MIN_PRODUCT_REVIEWS, SAMPLE_BUCKETS, TOP_PRODUCTS

SAMPLE_COUNT_COLUMN = "sample_review_count"


def review_count_order(count: str) -> list[Column]:
    """Return the sort order for product lists: count descending, then id and title ascending, nulls first."""
    return [F.desc(count), F.asc("product_id"), F.asc_nulls_first("product_title")]


def product_stats(df: DataFrame, count: str = SAMPLE_COUNT_COLUMN) -> DataFrame:
    """Aggregate review count, rating and helpfulness by product id and title.

    Title variants produce separate rows; :func:`product_catalog` resolves them to one title.
    ``count`` is the name of the review count column.
    """
    return df.groupBy("product_id", "product_title").agg(
        review_count(count),
        rounded_mean_rating(),
        F.sum("helpful_votes").alias("total_helpful_votes"),
        rounded_mean_helpfulness(),
    )


def filter_min_reviews(
    stats: DataFrame,
    min_reviews: int = MIN_PRODUCT_REVIEWS,
    count: str = SAMPLE_COUNT_COLUMN,
) -> DataFrame:
    """Filter the output of :func:`product_stats` to rows with at least ``min_reviews`` reviews."""
    return stats.filter(F.col(count) >= min_reviews)


def top_products(
    df: DataFrame,
    k: int = TOP_PRODUCTS,
    min_reviews: int = MIN_PRODUCT_REVIEWS,
    buckets: int = SAMPLE_BUCKETS,
    count: str = SAMPLE_COUNT_COLUMN,
) -> DataFrame:
    """Return the ``k`` most-reviewed products in a one-in-``buckets`` hash sample. Counts are not scaled up."""
    stats = product_stats(hash_sample(df, buckets=buckets), count)
    return (
        filter_min_reviews(stats, min_reviews, count)
        .orderBy(*review_count_order(count))
        .limit(k)
    )


def top_products_full(
    df: DataFrame, k: int = TOP_PRODUCTS, min_reviews: int = MIN_PRODUCT_REVIEWS
) -> DataFrame:
    """Rank the ``k`` most-reviewed products across the full dataset."""
    top_k = top_products(df, k, min_reviews, buckets=1, count="review_count")
    position = F.row_number().over(Window.orderBy(*review_count_order("review_count")))
    return top_k.select(position.alias("position"), "*")


def top_products_by_category_year(df: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the ``k`` most-reviewed products per ``product_category`` and year, with their share of reviews."""
    group_keys = ["product_category", "review_year"]
    products = df.groupBy("product_category", review_year(), "product_id").agg(
        *rating_totals()
    )
    top_k = top_per_group(
        products, group_keys, [F.desc("review_count"), "product_id"], k
    )

    # Union each group's total with its top k as an extra row, so a window partition holds at most k + 1 rows.
    totals = products.groupBy(*group_keys).agg(
        *sum_columns("review_count", "rating_sum")
    )
    return (
        top_k.unionByName(totals, allowMissingColumns=True)
        .select(
            *group_keys,
            "position",
            "product_id",
            "review_count",
            mean_rating_from_totals().alias("average_rating"),
            safe_divide(
                "review_count",
                F.max("review_count").over(Window.partitionBy(*group_keys)),
            ).alias("review_share"),
        )
        .filter(F.col("position").isNotNull())
    )


def product_catalog(df: DataFrame) -> DataFrame:
    """Return one record per product, with its most frequent title and ``product_category``."""
    variants = df.groupingSets(
        [["product_id", "product_title"], ["product_id", "product_category"]],
        "product_id",
        "product_title",
        "product_category",
    ).agg(
        review_count(),
        *date_range(),
        (F.grouping("product_title") == 0).alias("by_title"),
    )
    return variants.groupBy("product_id").agg(
        mode_from_counts("product_title", "review_count").alias("product_title"),
        mode_from_counts("product_category", "review_count").alias("product_category"),
        F.count("product_title").alias("title_variants"),
        F.sum(F.when(F.col("by_title"), F.col("review_count"))).alias("review_count"),
        *date_range("earliest_review", "latest_review"),
    )


def product_rating_history(df: DataFrame, recent_days: int = 90) -> DataFrame:
    """Compute each product's cumulative and rolling ``recent_days`` average rating for every day with reviews."""
    cumulative_count = _cumulative_sum_until("review_count", 0)
    cumulative_sum = _cumulative_sum_until("rating_sum", 0)
    recent_count = cumulative_count - _cumulative_sum_until("review_count", recent_days)
    recent_sum = cumulative_sum - _cumulative_sum_until("rating_sum", recent_days)
    return _aggregate_product_daily(df).select(
        "product_id",
        "review_date",
        F.col("review_count").alias("day_count"),
        cumulative_count.alias("cumulative_count"),
        safe_divide(cumulative_sum, cumulative_count).alias("cumulative_rating"),
        recent_count.alias("recent_count"),
        safe_divide(recent_sum, recent_count).alias("recent_rating"),
    )


def review_bursts(
    df: DataFrame, min_reviews: int = 10, factor: int = 5, prior_days: int = 30
) -> DataFrame:
    """Find days when a product's review count is at least ``min_reviews`` and ``factor`` times its prior daily mean."""

    def sum_prior_days(column: str) -> Column:
        return _cumulative_sum_until(column, 1) - _cumulative_sum_until(
            column, prior_days + 1
        )

    daily_stats = _aggregate_product_daily(
        df, F.count_if(is_verified()).alias("verified_count")
    ).select(
        "product_id",
        "review_date",
        "review_count",
        sum_prior_days("review_count").alias("prior_count"),
        mean_rating_from_totals().alias("average_rating"),
        safe_divide(sum_prior_days("rating_sum"), sum_prior_days("review_count")).alias(
            "prior_rating"
        ),
        safe_divide("verified_count", "review_count").alias("verified_share"),
    )
    count = F.col("review_count")
    return daily_stats.filter(
        (count >= min_reviews) & (count * prior_days >= F.col("prior_count") * factor)
    )


def _aggregate_product_daily(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate reviews by product and day, which limits even a best seller's window to one row per day."""
    totals = df.groupBy("product_id", "review_date").agg(*rating_totals(), *extra_aggs)
    return totals.withColumn("day", F.unix_date("review_date"))


def _cumulative_sum_until(column: str, days_before: int) -> Column:
    """Return the per-product running total of ``column`` through ``days_before`` days before the current row.

    Subtracting two running totals is cheaper than a sliding window frame, which Spark recomputes
    for every row.
    """
    window = (
        Window.partitionBy("product_id")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -days_before)
    )
    return F.coalesce(F.sum(column).over(window), F.lit(0))
