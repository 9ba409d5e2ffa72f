"""Reports on samples and on how representative each sampling method is of the full dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.measures import (
    date_range,
    is_verified,
    review_count,
    fraction_where,
)
from starsift.operators.cleaning import clean_reviews, is_valid
from starsift.operators.ranking import sort_summary, top_per_group
from starsift.operators.sampling import hash_bucket
from starsift.reports.products import (
    SAMPLE_COUNT_COLUMN,
    filter_min_reviews,
    review_count_order,
)
from starsift.schema import (
    HEAD_RECORDS,
    MAX_RATING,
    MIN_PRODUCT_REVIEWS,
    MIN_RATING,
    SAMPLE_BUCKETS,
    TOP_PRODUCTS,
)
from starsift.sources.tables import create_local_df

HEAD_SIZES = (1_000, 10_000, HEAD_RECORDS)


def head_quality_summary(raw_head: DataFrame) -> DataFrame:
    """Count the total and valid records in a head sample."""
    return raw_head.agg(
        review_count("sample_size"), F.count_if(is_valid("double")).alias("valid_count")
    )


def head_rating_distribution(head: DataFrame) -> DataFrame:
    """Count the reviews in a cleaned head sample by rating, including fractional ratings."""
    return sort_summary(head.groupBy("star_rating").agg(review_count()), "star_rating")


def head_verified_analysis(head: DataFrame) -> DataFrame:
    """Return unrounded means per verified flag for a cleaned head sample, excluding null flags."""
    mean_columns = {
        "average_rating": "star_rating",
        "average_helpfulness": "helpfulness_ratio",
    }
    report = (
        head.filter(F.col("verified_purchase").isNotNull())
        .groupBy("verified_purchase")
        .agg(
            review_count(),
            *(F.avg(column).alias(name) for name, column in mean_columns.items()),
        )
    )
    return sort_summary(report, "verified_purchase")


def hash_sample_accuracy(
    df: DataFrame,
    k: int = TOP_PRODUCTS,
    min_reviews: int = MIN_PRODUCT_REVIEWS,
    num_buckets: int = SAMPLE_BUCKETS,
) -> DataFrame:
    """Compare the top products of every hash sample with those of the full dataset.

    ``top_overlap`` counts the products in both rankings. ``max_count_error`` is the maximum relative
    error of the extrapolated sample count among the full dataset's top products.
    """
    bucketed_df = df.withColumn("bucket", hash_bucket(buckets=num_buckets))
    product_counts = bucketed_df.groupBy("product_id", "product_title").agg(
        review_count(),
        F.array(
            *(F.count_if(F.col("bucket") == bucket) for bucket in range(num_buckets))
        ).alias("bucket_counts"),
    )
    sample_counts = F.posexplode("bucket_counts").alias("bucket", SAMPLE_COUNT_COLUMN)
    per_bucket_columns = ("product_id", "product_title", "review_count", sample_counts)
    eligible_df = filter_min_reviews(product_counts, min_reviews, "review_count")

    full_top_k = (
        eligible_df.orderBy(*review_count_order("review_count"))
        .limit(k)
        .select(*per_bucket_columns)
    )
    sample_top_k = top_per_group(
        filter_min_reviews(eligible_df.select(*per_bucket_columns), min_reviews),
        ["bucket"],
        review_count_order(SAMPLE_COUNT_COLUMN),
        k,
    )
    relative_error = F.abs(
        F.col(SAMPLE_COUNT_COLUMN) * num_buckets - F.col("review_count")
    ) / F.col("review_count")
    comparison_df = (
        full_top_k.withColumn("error", relative_error)
        .unionByName(sample_top_k, allowMissingColumns=True)
        .groupBy(*full_top_k.columns)
        .agg(F.count("*").alias("lists"), F.max("error").alias("error"))
        .groupBy("bucket")
        .agg(
            F.count_if(F.col("lists") == 2).alias("top_overlap"),
            F.max("error").alias("max_count_error"),
        )
    )
    bucket_stats = bucketed_df.groupBy("bucket").agg(
        review_count(), F.avg("star_rating").alias("average_rating")
    )
    all_buckets_df = create_local_df(
        df.sparkSession, [[bucket] for bucket in range(num_buckets)], "bucket int"
    )
    return (
        all_buckets_df.join(bucket_stats, "bucket", "left")
        .join(comparison_df, "bucket", "left")
        .select(
            "bucket",
            F.zeroifnull("review_count").alias("review_count"),
            "average_rating",
            F.zeroifnull("top_overlap").cast("int").alias("top_overlap"),
            "max_count_error",
        )
    )


def head_sample_bias(
    raw_df: DataFrame, head: DataFrame, sizes: Sequence[int] = HEAD_SIZES
) -> DataFrame:
    """Compare head samples and the hash sample with the full raw export in ``raw_df``.

    ``head`` holds the first ``max(sizes)`` records with their ``position``. ``rating_distance`` is
    the total variation distance between a sample's rating distribution and that of all reviews.
    """
    export_filters = {"all": F.lit(True), "hash": hash_bucket() == 0}
    head_filters = {f"head_{size}": F.col("position") <= size for size in sizes}

    def assign_samples(source_df: DataFrame, sample_filters: dict) -> DataFrame:
        sample_names = F.array(
            *(F.when(condition, name) for name, condition in sample_filters.items())
        )
        valid_df = clean_reviews(
            source_df.withColumn("sample_name", sample_names), keep=["sample_name"]
        )
        return valid_df.withColumn("sample_name", F.explode("sample_name"))

    ratings = range(MIN_RATING, MAX_RATING + 1)
    sample_stats = (
        assign_samples(raw_df, export_filters)
        .unionByName(assign_samples(head, head_filters))
        .groupBy("sample_name")
        .agg(
            review_count("valid_count"),
            F.avg("star_rating").alias("average_rating"),
            fraction_where(is_verified()).alias("verified_share"),
            *date_range(),
            *(
                fraction_where(F.col("star_rating") == rating).alias(f"share_{rating}")
                for rating in ratings
            ),
        )
    )
    all_samples_df = create_local_df(
        raw_df.sparkSession,
        [[name] for name in export_filters | head_filters],
        "sample_name string",
    )
    is_full_dataset = F.col("sample_name") == "all"
    shares = [F.col(f"share_{rating}") for rating in ratings]
    distance = (
        sum(
            F.abs(
                share - F.max(F.when(is_full_dataset, share)).over(Window.partitionBy())
            )
            for share in shares
        )
        / 2
    )
    return all_samples_df.join(sample_stats, "sample_name", "left").select(
        "sample_name",
        F.zeroifnull("valid_count").alias("valid_count"),
        "average_rating",
        "verified_share",
        "earliest_review",
        "latest_review",
        distance.alias("rating_distance"),
    )
