"""The cleaning and sampling operators, applied to the tables in a data directory.

Each cleaning query includes only its upstream steps, so its effect can be inspected in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import cleaning, sampling
from starsift.schema import PRODUCT_COLUMNS
from starsift.sources.tables import read_raw_reviews, read_valid_reviews


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine raw columns used by the standard reports."""
    return cleaning.select_columns(read_raw_reviews(spark, data_dir))


def cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the rating, vote and date columns, setting unparseable values to null."""
    return cleaning.cast_lenient(select_columns(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records that have both IDs and a date."""
    return cleaning.drop_incomplete(cast_lenient(spark, data_dir))


def filter_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete records with a rating from 1 to 5."""
    return cleaning.filter_rating(drop_incomplete(spark, data_dir))


def fill_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records with null vote counts filled with 0."""
    return cleaning.fill_votes(filter_rating(spark, data_dir))


def with_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records with their helpfulness ratio."""
    return cleaning.with_helpfulness(fill_votes(spark, data_dir))


def with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records with their sentiment label."""
    return cleaning.with_sentiment(fill_votes(spark, data_dir))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, valid reviews used by every report."""
    return cleaning.clean_reviews(read_raw_reviews(spark, data_dir))


def clean_reviews_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews as cleaned for the head analysis, with fractional ratings and unrounded ratios."""
    return cleaning.clean_reviews_fractional(read_raw_reviews(spark, data_dir))


def filter_min_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean reviews with at least ten votes."""
    return cleaning.filter_min_votes(read_valid_reviews(spark, data_dir))


def hash_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic one-seventh sample with the columns needed for product statistics."""
    return sampling.hash_sample(read_valid_reviews(spark, data_dir)).select(
        "review_id", *PRODUCT_COLUMNS
    )


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted one-seventh sample, stratified so that every year and rating is represented."""
    columns = (
        "review_id",
        "product_id",
        "star_rating",
        "verified_purchase",
        "review_date",
    )
    return sampling.stratified_sample(
        read_valid_reviews(spark, data_dir).select(*columns)
    )
