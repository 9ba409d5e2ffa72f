"""Dataset-level reports: summary statistics, rating and sentiment distributions, and a cube of subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import review_year
from starsift.functions.measures import (
    date_range,
    helpfulness_thousandths,
    is_positive,
    mean_rating_from_totals,
    percentage,
    safe_divide,
    rating_totals,
    review_count,
    rounded_mean_rating,
    sum_columns,
)
from starsift.operators.cleaning import filter_known_customer
from starsift.operators.ranking import sort_by_key, sort_by_sentiment
from starsift.operators.skew import get_shuffle_partitions

# The bit set in the ``rolled_up`` grouping id when each cube dimension is rolled up.
CUBE_DIMENSIONS = {"product_category": 4, "review_year": 2, "verified_purchase": 1}

_ALL_ROLLED_UP = sum(CUBE_DIMENSIONS.values())


def dataset_overview(df: DataFrame) -> DataFrame:
    """Summarize the cleaned reviews in one row, with exact distinct customer and product counts."""
    return df.agg(
        review_count("total_reviews"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
        *date_range(),
        rounded_mean_rating("overall_average_rating"),
    )


def rating_distribution(df: DataFrame) -> DataFrame:
    """Return the count and percentage of reviews for each rating present in the data."""
    return sort_by_key(_count_with_percentages(df, "star_rating"), "star_rating")


def sentiment_summary(df: DataFrame) -> DataFrame:
    """Return the count and percentage of Positive, Neutral and Negative reviews."""
    return sort_by_sentiment(_count_with_percentages(df, "sentiment_label"))


def review_cube(df: DataFrame) -> DataFrame:
    """Compute the report measures for every grouping set of category, year and verified flag.

    ``rolled_up`` distinguishes a rolled-up dimension from a null value; see ``CUBE_DIMENSIONS``.

    A plain ``cube`` with a distinct count would expand every review's customer into eight groups.
    Instead, all measures, including distinct customers, are pre-aggregated into additive counts per
    cell of the three dimensions. Only those few cells are expanded to the eight grouping sets.
    """
    additive_columns = (
        "review_count",
        "rating_sum",
        "positive_count",
        "voted_count",
        "helpfulness_sum",
    )
    reviews_with_year = df.withColumn("review_year", review_year())
    cells = reviews_with_year.groupBy(*CUBE_DIMENSIONS).agg(
        *rating_totals(),
        F.count_if(is_positive()).alias("positive_count"),
        F.count("helpfulness_ratio").alias("voted_count"),
        F.sum(helpfulness_thousandths()).alias("helpfulness_sum"),
    )
    grouping_columns = [
        F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for name, bit in CUBE_DIMENSIONS.items()
    ]
    return (
        cells.unionByName(
            _count_first_seen_customers(reviews_with_year), allowMissingColumns=True
        )
        .withColumn("rolled_up", F.explode(F.sequence(F.lit(0), F.lit(_ALL_ROLLED_UP))))
        .groupBy("rolled_up", *grouping_columns)
        .agg(
            *sum_columns(*additive_columns),
            F.zeroifnull(F.sum(F.get("new_customers", "rolled_up"))).alias(
                "unique_customers"
            ),
        )
        .select(
            "rolled_up",
            *CUBE_DIMENSIONS,
            "review_count",
            "unique_customers",
            mean_rating_from_totals().alias("average_rating"),
            (safe_divide("helpfulness_sum", "voted_count") / 1000).alias(
                "average_helpfulness"
            ),
            safe_divide("positive_count", "review_count").alias("positive_share"),
        )
    )


def _count_first_seen_customers(reviews_with_year: DataFrame) -> DataFrame:
    """Count each customer in exactly one cell per group, as a ``new_customers`` array indexed by ``rolled_up``.

    In a customer's sorted cells, a new group starts wherever its dimensions change. Sorting by two
    dimensions covers both that pair and its first dimension, so three sort orders cover all grouping sets.
    Each customer contributes at most one row per cell, regardless of their review count.
    """
    dimensions = list(CUBE_DIMENSIONS)
    group_starts = {0: F.lit(True)}
    for primary, secondary in zip(dimensions, dimensions[1:] + dimensions[:1]):
        customer_window = Window.partitionBy("customer_id").orderBy(primary, secondary)
        rolled_up, is_group_start = (
            _ALL_ROLLED_UP,
            F.row_number().over(customer_window) == 1,
        )
        group_starts[rolled_up] = is_group_start
        for name in (primary, secondary):
            rolled_up -= CUBE_DIMENSIONS[name]
            is_group_start |= ~F.lag(name).over(customer_window).eqNullSafe(F.col(name))
            group_starts[rolled_up] = is_group_start
    flags = {
        f"begins_{rolled_up}": group_starts[rolled_up]
        for rolled_up in sorted(group_starts)
    }
    customer_cells = (
        filter_known_customer(reviews_with_year)
        .select("customer_id", *dimensions)
        .distinct()
    )
    # Repartition explicitly: these rows compress so well that AQE would coalesce them into partitions too large to sort in memory.
    return (
        customer_cells.repartition(
            get_shuffle_partitions(reviews_with_year.sparkSession), "customer_id"
        )
        .withColumns(flags)
        .groupBy(*dimensions)
        .agg(F.array(*map(F.count_if, flags)).alias("new_customers"))
    )


def _count_with_percentages(df: DataFrame, key: str) -> DataFrame:
    """Compute counts and percentages in a single pass for a key with at most five distinct values."""
    total = F.sum("count").over(Window.partitionBy())
    return (
        df.groupBy(key)
        .agg(review_count("count"))
        .withColumn("percentage", percentage(F.col("count"), total))
    )
