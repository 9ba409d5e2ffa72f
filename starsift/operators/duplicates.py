"""Deduplicate reviews by review id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.operators.ranking import max_row_per_key

# Among rows with the same review id, the one that sorts highest by these columns is the current version.
VERSION_ORDER = (
    "review_date",
    "total_votes",
    "helpful_votes",
    "star_rating",
    "product_id",
    "customer_id",
    "product_title",
    "verified_purchase",
)


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest clean row for each review id, breaking ties by the most votes.

    Callers that do not need the trailing columns of ``VERSION_ORDER`` may drop them first. This
    keeps titles out of the shuffle and does not affect the values of the remaining columns.
    """
    order_columns = [name for name in VERSION_ORDER if name in reviews.columns]
    return max_row_per_key(reviews, ["review_id"], order_columns)
