"""Low-cost estimates for very large datasets, using mergeable sketches to avoid shuffling ids.

Each scan task produces one sketch. With hundreds of thousands of tasks, a single final merge would
be the bottleneck, so sketches are first pre-aggregated into ``MERGE_GROUPS`` groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import format_month, month_index
from starsift.functions.measures import date_range, review_count, sum_columns
from starsift.operators.quantiles import value_at_percentile, with_cumulative_counts

# A HyperLogLog sketch of 2**14 registers takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_PRECISION = 14
MERGE_GROUPS = 512
PERCENTILES = (25, 50, 75, 90, 99)


def approx_dataset_overview(df: DataFrame) -> DataFrame:
    """Summarize the cleaned reviews in one row, with approximate distinct review, customer and product counts."""
    id_columns = {
        "unique_reviews": "review_id",
        "unique_customers": "customer_id",
        "unique_products": "product_id",
    }
    return (
        _with_merge_group(df.select(*id_columns.values(), "review_date"))
        .groupBy("merge_group")
        .agg(
            review_count("total_reviews"),
            *(_hll_sketch(key).alias(name) for name, key in id_columns.items()),
            *date_range(),
        )
        .agg(
            F.zeroifnull(F.sum("total_reviews")).alias("total_reviews"),
            *(_estimate_distinct_count(name).alias(name) for name in id_columns),
            *date_range("earliest_review", "latest_review"),
        )
    )


def monthly_customer_sketches(df: DataFrame) -> DataFrame:
    """Compute the review count and a HyperLogLog sketch of customer ids for each month."""
    return (
        _with_merge_group(df.select(month_index().alias("year_month"), "customer_id"))
        .groupBy("year_month", "merge_group")
        .agg(review_count(), _hll_sketch("customer_id").alias("customers"))
        .groupBy("year_month")
        .agg(
            *sum_columns("review_count"),
            F.hll_union_agg("customers").alias("customers"),
        )
        .withColumn("year_month", format_month(F.col("year_month")))
    )


def customers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, per year and overall (``all``) by merging the monthly sketches."""
    month = F.col("year_month")
    return (
        sketches.withColumn(
            "period", F.explode(F.array(month, month.substr(1, 4), F.lit("all")))
        )
        .groupBy("period")
        .agg(
            *sum_columns("review_count"),
            _estimate_distinct_count("customers").alias("unique_customers"),
        )
    )


def review_quantiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute percentiles of votes, helpfulness and ``review_body`` length per rating.

    These measures have low cardinality, so a histogram is about as small as a quantile sketch,
    merges in parallel, and gives exact results.
    """
    measures = {
        "total_votes": F.col("total_votes"),
        "helpfulness_ratio": F.col("helpfulness_ratio"),
        "body_length": F.length("review_body"),
    }
    histogram = (
        df.select(
            "star_rating",
            *(value.cast("double").alias(name) for name, value in measures.items()),
        )
        .unpivot("star_rating", list(measures), "measure", "value")
        .groupBy("star_rating", "measure", "value")
        .count()
        .filter(F.col("value").isNotNull())
    )
    return (
        with_cumulative_counts(
            histogram, ["star_rating", "measure"], "value", F.col("count")
        )
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .groupBy("star_rating", "measure", "percentile", "value_count")
        .agg(value_at_percentile("value", F.col("percentile")).alias("estimate"))
    )


def frequent_products(
    df: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find every product with at least ``min_share`` of all reviews, using a frequent-items sketch.

    The count error is at most ``max_error`` of all reviews, regardless of row order. Products with
    a share below ``min_share - max_error`` are never returned.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    # A sketch with m counters has an error below 3.5 / m of the row count. Size it for half of max_error,
    # so that a threshold midway between the two shares satisfies both guarantees.
    max_items_tracked = F.lit(math.ceil(3.5 / (max_error / 2)))
    max_results = F.lit(math.ceil(1 / (min_share - max_error)))
    merged = (
        _with_merge_group(df.select("product_id"))
        .groupBy("merge_group")
        .agg(
            review_count("total_reviews"),
            F.call_function(
                "approx_top_k_accumulate", F.col("product_id"), max_items_tracked
            ).alias("sketch"),
        )
        # Group by a constant so that empty input yields no rows; a global aggregate would have no sketch to return.
        .groupBy(F.lit("all"))
        .agg(
            *sum_columns("total_reviews"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
    )
    return (
        merged.select(
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
            ),
            "total_reviews",
        )
        .toDF("product_id", "estimated_count", "total_reviews")
        .filter(
            F.col("estimated_count")
            >= F.col("total_reviews") * (min_share - max_error / 2)
        )
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)


def _hll_sketch(key: str) -> Column:
    """Aggregate non-null keys into an HLL sketch, hashing them first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(key).isNotNull(), F.xxhash64(key)), SKETCH_PRECISION
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
