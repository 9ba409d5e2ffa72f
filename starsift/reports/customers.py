"""Customer reports: activity profiles, cohort retention and review concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import review_year
from starsift.functions.measures import (
    date_range,
    helpfulness_thousandths,
    is_verified,
    mean_rating_from_totals,
    safe_divide,
    rating_totals,
    review_count,
    sum_columns,
)
from starsift.operators.cleaning import filter_known_customer
from starsift.operators.quantiles import with_cumulative_counts


def customer_profiles(df: DataFrame) -> DataFrame:
    """Summarize each customer's activity, ratings and helpfulness.

    Gaps are computed on daily aggregates, so even the most active customer's window has at most one row per day.
    """
    customer_reviews = filter_known_customer(df)
    previous_date = F.lag("review_date").over(
        Window.partitionBy("customer_id").orderBy("review_date")
    )
    activity = (
        customer_reviews.groupBy("customer_id", "review_date")
        .agg(
            *rating_totals(),
            F.count_if(is_verified()).alias("verified_count"),
            F.count("helpfulness_ratio").alias("voted_count"),
            F.sum(helpfulness_thousandths()).alias("helpfulness_sum"),
        )
        .withColumn("gap_days", F.datediff("review_date", previous_date))
        .groupBy("customer_id")
        .agg(
            *sum_columns(
                "review_count",
                "rating_sum",
                "verified_count",
                "voted_count",
                "helpfulness_sum",
            ),
            *date_range(),
            F.max("gap_days").alias("longest_gap_days"),
        )
    )
    product_counts = customer_reviews.groupBy("customer_id").agg(
        F.count_distinct("product_id").alias("product_count")
    )
    return activity.join(product_counts, "customer_id").select(
        "customer_id",
        "review_count",
        "product_count",
        mean_rating_from_totals().alias("average_rating"),
        (safe_divide("helpfulness_sum", "voted_count") / 1000).alias(
            "average_helpfulness"
        ),
        safe_divide("verified_count", "review_count").alias("verified_share"),
        "earliest_review",
        "latest_review",
        "longest_gap_days",
    )


def customer_cohorts(df: DataFrame) -> DataFrame:
    """Compute yearly activity and retention for customer cohorts, defined by year of first review."""
    cohort_years = (
        filter_known_customer(df)
        .groupBy("customer_id", review_year())
        .agg(*rating_totals())
        .withColumn(
            "cohort_year", F.min("review_year").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_year", "review_year")
        .agg(
            F.count("*").alias("active_customers"),
            *sum_columns("review_count", "rating_sum"),
        )
    )
    # Every customer is active in their first year, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_year"))
    return cohort_years.select(
        "cohort_year",
        "review_year",
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        "review_count",
        mean_rating_from_totals().alias("average_rating"),
    )


def review_concentration(df: DataFrame) -> DataFrame:
    """Compute the exact Gini coefficient and top 1% share of reviews for products and for customers.

    Uses a histogram of review counts instead of ranking each product or customer. N reviews yield
    fewer than sqrt(2N) distinct counts, which bounds the size of the window.
    """
    histogram = (
        df.select(
            F.col("product_id").alias("product"), F.col("customer_id").alias("customer")
        )
        .unpivot([], ["product", "customer"], "entity", "member")
        .filter(F.col("member").isNotNull())
        .groupBy("entity", "member")
        .agg(review_count("size"))
        .groupBy("entity", "size")
        .agg(F.count("*").alias("members"))
    )
    size = F.col("size")
    members = F.col("members")
    total_members = F.col("value_count")
    members_below = F.col("last_place") - members
    members_above = total_members - F.col("last_place")
    top_percent_members = F.least(
        members, F.greatest(F.ceil(total_members / 100) - members_above, F.lit(0))
    )
    # In the sum of pairwise differences, a size is added once per smaller member and subtracted once per larger one.
    pairwise_differences = (size * members).cast("decimal(19, 0)") * (
        members_below - members_above
    ).cast("decimal(18, 0)")
    total_reviews = F.sum(size * members)
    return (
        with_cumulative_counts(histogram, ["entity"], "size", members)
        .groupBy("entity")
        .agg(
            F.sum(members).alias("member_count"),
            total_reviews.alias("review_count"),
            F.sum(F.when(size == 1, members).otherwise(0)).alias(
                "single_review_members"
            ),
            (F.sum(size * top_percent_members) / total_reviews).alias(
                "top_percent_share"
            ),
            (
                F.sum(pairwise_differences).cast("double")
                / F.sum(members)
                / total_reviews
            ).alias("gini"),
        )
    )
