"""Reports on review helpfulness and vote distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.measures import (
    helpfulness_thousandths,
    safe_divide,
    review_count,
    rounded_mean_helpfulness,
    sum_columns,
)
from starsift.functions.text import body_length
from starsift.operators.cleaning import (
    filter_min_votes,
    with_helpfulness,
    with_sentiment,
)
from starsift.operators.duplicates import deduplicate_reviews
from starsift.operators.quantiles import value_at_percentile, with_cumulative_counts
from starsift.operators.ranking import sort_summary
from starsift.schema import MIN_VOTES


def helpfulness_by_rating(df: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Compute mean helpfulness per rating for reviews with at least ``min_votes`` votes."""
    report = (
        filter_min_votes(df, min_votes)
        .groupBy("star_rating")
        .agg(review_count(), rounded_mean_helpfulness())
    )
    return sort_summary(report, "star_rating")


def vote_distribution_by_rating(df: DataFrame) -> DataFrame:
    """Compute the number of reviews with votes, their exact vote quantiles and pooled helpfulness per rating."""
    votes = F.when(F.col("total_votes") > 0, F.col("total_votes"))
    histogram = df.groupBy("star_rating", votes.alias("votes")).agg(
        review_count(),
        F.count(votes).alias("voted_count"),
        F.sum(F.when(votes.isNotNull(), F.col("helpful_votes"))).alias("helpful_votes"),
    )
    votes_cast = F.sum(F.col("votes") * F.col("voted_count"))
    return (
        with_cumulative_counts(
            histogram, ["star_rating"], "votes", F.col("voted_count")
        )
        .groupBy("star_rating")
        .agg(
            *sum_columns("review_count", "voted_count"),
            votes_cast.alias("votes_cast"),
            safe_divide(F.sum("helpful_votes"), votes_cast).alias("pooled_helpfulness"),
            value_at_percentile("votes", 50).alias("median_votes"),
            value_at_percentile("votes", 90).alias("p90_votes"),
            value_at_percentile("votes", 99).alias("p99_votes"),
            F.max("votes").alias("max_votes"),
        )
    )


def helpfulness_by_factor(df: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Break down helpfulness by exposure (total votes), product popularity, review length and review age.

    Each factor is binned at powers of two. Requires the ``review_body`` column.
    """
    latest_date = df.agg(F.max("review_date")).scalar()
    factor_columns = {
        "exposure": F.col("total_votes"),
        "length": body_length(),
        "age": F.datediff(latest_date, "review_date"),
    }
    review_factors = (
        filter_min_votes(df, min_votes)
        .select(
            "sentiment_label",
            F.lit(1).alias("review_count"),
            helpfulness_thousandths().alias("helpfulness_sum"),
            *(value.alias(name) for name, value in factor_columns.items()),
        )
        .unpivot(
            ["sentiment_label", "review_count", "helpfulness_sum"],
            list(factor_columns),
            "factor",
            "value",
        )
    )

    # Popularity is a product-level factor, so attach it to each product's three sentiment totals, not to every review.
    has_min_votes = F.col("total_votes") >= min_votes
    popularity = (
        df.groupBy("product_id", "sentiment_label")
        .agg(
            review_count("all_reviews"),
            F.count_if(has_min_votes).alias("review_count"),
            F.sum(F.when(has_min_votes, helpfulness_thousandths())).alias(
                "helpfulness_sum"
            ),
        )
        .withColumn(
            "value", F.sum("all_reviews").over(Window.partitionBy("product_id"))
        )
        .withColumn("factor", F.lit("popularity"))
        .filter(F.col("review_count") > 0)
    )
    return (
        review_factors.unionByName(popularity.select(*review_factors.columns))
        .groupBy(
            "factor",
            _floor_power_of_two(F.col("value")).alias("band_start"),
            "sentiment_label",
        )
        .agg(
            *sum_columns("review_count"),
            (F.sum("helpfulness_sum") / F.sum("review_count") / 1000).alias(
                "average_helpfulness"
            ),
        )
    )


def rating_helpfulness_correlation(
    df: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Compute the Pearson and Spearman correlations of rating and helpfulness per ``product_category``.

    Reviews are pre-aggregated by rating and helpfulness ratio (three decimal places), so only that
    small histogram needs ranking. Ties receive their average rank.
    """
    histogram = (
        filter_min_votes(df, min_votes)
        .groupBy(
            "product_category",
            F.col("star_rating").alias("rating"),
            helpfulness_thousandths().alias("ratio"),
        )
        .count()
    )
    count = F.col("count")
    category_window = Window.partitionBy("product_category")
    category_total = F.sum(count).over(category_window)

    deviations = {}
    for name in ("rating", "ratio"):
        cumulative_asc = F.sum(count).over(category_window.orderBy(name))
        cumulative_desc = F.sum(count).over(category_window.orderBy(F.desc(name)))
        deviations[f"{name}_value"] = (
            F.col(name)
            - F.sum(F.col(name) * count).over(category_window) / category_total
        )
        deviations[f"{name}_rank"] = (cumulative_asc - cumulative_desc) / 2

    has_variance = (F.min("rating") < F.max("rating")) & (
        F.min("ratio") < F.max("ratio")
    )

    def correlation(suffix: str) -> Column:
        x = F.col(f"rating_{suffix}")
        y = F.col(f"ratio_{suffix}")
        return F.when(
            has_variance,
            safe_divide(
                F.sum(x * y * count),
                F.sqrt(F.sum(x * x * count) * F.sum(y * y * count)),
            ),
        )

    return (
        histogram.withColumns(deviations)
        .groupBy("product_category")
        .agg(
            F.sum(count).alias("review_count"),
            correlation("value").alias("pearson"),
            correlation("rank").alias("spearman"),
        )
    )


def most_helpful_reviews(df: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return each product's most helpful Positive, Neutral and Negative review.

    Only the current version of a review is eligible, and it must have at least ``min_votes`` votes
    and consistent vote counts. Ties are broken by most votes, then by lowest review id.
    """
    current_reviews = deduplicate_reviews(
        df.select(
            "review_id",
            "review_date",
            "total_votes",
            "helpful_votes",
            "star_rating",
            "product_id",
        )
    )
    candidates = (
        filter_min_votes(current_reviews, min_votes)
        .filter(F.col("helpful_votes").between(0, F.col("total_votes")))
        .transform(with_helpfulness)
        .transform(with_sentiment)
    )
    output_fields = F.struct(
        "review_id", "star_rating", "total_votes", "helpfulness_ratio", "review_date"
    )
    sort_key = F.struct(-F.col("helpfulness_ratio"), -F.col("total_votes"), "review_id")
    return (
        candidates.groupBy("product_id", "sentiment_label")
        .agg(
            review_count("candidate_count"),
            F.min_by(output_fields, sort_key).alias("winner"),
        )
        .select("product_id", "sentiment_label", "candidate_count", "winner.*")
    )


def _floor_power_of_two(value: Column) -> Column:
    """Round a count down to the nearest power of two, returning 0 for 0."""
    return (
        F.when(value > 0, F.pow(2, F.length(F.bin(value)) - 1))
        .otherwise(0)
        .cast("long")
    )
