"""Entry points that run the models on the tables in a data directory.

Model artifacts are written to ``out_dir``, or by default to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.models import (
    forecast,
    helpfulness,
    ratings,
    recommendations,
    segments,
    sentiment,
    topics,
)
from starsift.sources.tables import read_valid_reviews
from starsift.sources.workspace import new_output_path


def adjusted_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product ratings adjusted for each customer's rating bias."""
    return ratings.adjusted_product_ratings(read_valid_reviews(spark, data_dir))


def rating_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the ratings of holdout reviews from customer and product alone."""
    return ratings.rating_prediction(
        read_valid_reviews(spark, data_dir),
        out_dir or new_output_path(spark, "rating-model"),
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each customer ten products they have not reviewed."""
    return recommendations.product_recommendations(
        read_valid_reviews(spark, data_dir, "product_category")
    )


def helpfulness_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how rating and verification relate to helpfulness, controlling for other factors."""
    return helpfulness.helpfulness_regression(
        read_valid_reviews(spark, data_dir, "review_body")
    )


def helpfulness_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the helpfulness of holdout reviews without using their votes."""
    reviews_df = read_valid_reviews(spark, data_dir, "vine", "review_body")
    return helpfulness.helpfulness_prediction(
        reviews_df, out_dir or new_output_path(spark, "helpfulness-model")
    )


def text_sentiment_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the sentiment of holdout reviews from their text."""
    reviews_df = read_valid_reviews(spark, data_dir, "review_headline", "review_body")
    return sentiment.text_sentiment_model(
        reviews_df, out_dir or new_output_path(spark, "sentiment-model")
    )


def rating_text_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews whose text contradicts their rating."""
    return sentiment.rating_text_mismatches(
        read_valid_reviews(spark, data_dir, "review_headline", "review_body")
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review topics with their volume, rating and helpfulness."""
    return topics.review_topics(
        read_valid_reviews(
            spark, data_dir, "review_headline", "review_body", "product_category"
        )
    )


def customer_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each customer's behavioral features and segment."""
    return segments.customer_segments(
        read_valid_reviews(spark, data_dir),
        out_dir or new_output_path(spark, "segment-centres"),
    )


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's forecast and actual review volume for the latest six months."""
    return forecast.monthly_volume_forecast(
        read_valid_reviews(spark, data_dir, "product_category")
    )
