"""Entry points that run each report on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.sampling import every_nth
from starsift.reports import (
    co_reviews,
    customers,
    estimates,
    families,
    helpfulness,
    overview,
    products,
    quality,
    samples,
    shifts,
    terms,
    trends,
)
from starsift.sources.tables import (
    CLEAN_VIEW,
    read_raw_reviews,
    register_reviews,
    read_valid_reviews,
)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw, valid and removed records."""
    return quality.quality_summary(read_raw_reviews(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: null, distinct and unparseable counts, maximum length and mode."""
    return quality.column_profile(read_raw_reviews(spark, data_dir))


def suspect_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the suspect values that pass validation."""
    return quality.suspect_value_audit(read_raw_reviews(spark, data_dir))


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates distort the rating distribution."""
    return quality.duplicate_impact(read_valid_reviews(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review, customer and product counts, date range and mean rating in one row."""
    return overview.dataset_overview(read_valid_reviews(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of reviews per rating."""
    return overview.rating_distribution(read_valid_reviews(spark, data_dir))


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of Positive, Neutral and Negative reviews."""
    return overview.sentiment_summary(read_valid_reviews(spark, data_dir))


def review_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report measures by category, year and verified flag, with all subtotals."""
    return overview.review_cube(read_valid_reviews(spark, data_dir, "product_category"))


def helpfulness_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean helpfulness per rating for reviews with at least ten votes."""
    return helpfulness.helpfulness_by_rating(read_valid_reviews(spark, data_dir))


def vote_distribution_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote distribution per rating, with exact quantiles."""
    return helpfulness.vote_distribution_by_rating(read_valid_reviews(spark, data_dir))


def helpfulness_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down helpfulness by exposure, popularity, length and age."""
    return helpfulness.helpfulness_by_factor(
        read_valid_reviews(spark, data_dir, "review_body")
    )


def rating_helpfulness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between rating and helpfulness per category."""
    return helpfulness.rating_helpfulness_correlation(
        read_valid_reviews(spark, data_dir, "product_category")
    )


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most helpful Positive, Neutral and Negative review."""
    return helpfulness.most_helpful_reviews(read_valid_reviews(spark, data_dir))


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review volume and mean rating per month."""
    return trends.monthly_trend(read_valid_reviews(spark, data_dir))


def monthly_trend_every_twelfth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every twelfth row of the monthly trend, for use as time axis labels."""
    return every_nth(trends.monthly_trend(read_valid_reviews(spark, data_dir)))


def monthly_trend_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled monthly trend with rolling metrics and year-over-year growth."""
    return trends.monthly_trend_rolling(read_valid_reviews(spark, data_dir))


def yearly_rating_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year rating change, both overall and like-for-like."""
    return trends.yearly_rating_change(read_valid_reviews(spark, data_dir))


def monthly_trend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seasonal Mann-Kendall trend test on review volume and mean rating."""
    return trends.monthly_trend_test(read_valid_reviews(spark, data_dir))


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-product statistics over all reviews."""
    return products.product_stats(
        read_valid_reviews(spark, data_dir), count="review_count"
    )


def filter_min_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for the products with at least twenty reviews."""
    return products.filter_min_reviews(
        product_stats(spark, data_dir), count="review_count"
    )


def top_products_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most-reviewed products in the one-seventh sample."""
    return products.top_products(read_valid_reviews(spark, data_dir))


def top_products_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most-reviewed products in the full dataset."""
    return products.top_products_full(read_valid_reviews(spark, data_dir))


def top_products_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most-reviewed products per category and year."""
    return products.top_products_by_category_year(
        read_valid_reviews(spark, data_dir, "product_category")
    )


def product_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's overall and recent rating for every day with reviews."""
    return products.product_rating_history(read_valid_reviews(spark, data_dir))


def product_rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in each product's ratings."""
    return shifts.product_rating_shifts(read_valid_reviews(spark, data_dir))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a product's review volume spiked above its baseline."""
    return products.review_bursts(read_valid_reviews(spark, data_dir))


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-reviewed products, based on shared customers."""
    return co_reviews.co_reviewed_products(read_valid_reviews(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product to its family of related editions."""
    return families.product_families(
        read_valid_reviews(spark, data_dir, "product_parent")
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity, rating and helpfulness metrics per customer."""
    return customers.customer_profiles(read_valid_reviews(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track review activity and ratings over time for each yearly cohort of new customers."""
    return customers.customer_cohorts(read_valid_reviews(spark, data_dir))


def review_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated reviews are among products and customers."""
    return customers.review_concentration(read_valid_reviews(spark, data_dir))


def sentiment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words most strongly associated with each sentiment label."""
    return terms.sentiment_terms(read_valid_reviews(spark, data_dir, "review_body"))


def hash_sample_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top products of each of the seven hash samples with those of the full dataset."""
    return samples.hash_sample_accuracy(read_valid_reviews(spark, data_dir))


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-pass overview with approximate distinct counts."""
    return estimates.approx_dataset_overview(read_valid_reviews(spark, data_dir))


def approx_review_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of votes, helpfulness and length per rating."""
    return estimates.review_quantiles(
        read_valid_reviews(spark, data_dir, "review_body")
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with at least 0.5% of all reviews, with a bounded count error."""
    return estimates.frequent_products(read_valid_reviews(spark, data_dir))
