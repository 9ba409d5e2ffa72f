"""Review table schemas and default report thresholds."""

from __future__ import annotations

from collections.abc import Iterable

EXPORT_COLUMNS = (
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
)

# Columns used by the standard reports.
REVIEW_COLUMNS = (
    "customer_id",
    "review_id",
    "product_id",
    "product_title",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "verified_purchase",
    "review_date",
)
DETAIL_COLUMNS = tuple(name for name in EXPORT_COLUMNS if name not in REVIEW_COLUMNS)
HEAD_COLUMNS = tuple(
    name for name in REVIEW_COLUMNS if name not in ("customer_id", "product_title")
)
CLEAN_COLUMNS = (*REVIEW_COLUMNS, "helpfulness_ratio", "sentiment_label")
PRODUCT_COLUMNS = (
    "product_id",
    "product_title",
    "star_rating",
    "helpful_votes",
    "helpfulness_ratio",
)

REQUIRED_COLUMNS = ("review_id", "product_id", "review_date")
VOTE_COLUMNS = ("helpful_votes", "total_votes")
NUMBER_COLUMNS = ("star_rating", *VOTE_COLUMNS)

MIN_RATING = 1
NEUTRAL_RATING = 3
POSITIVE_RATING = 4
MAX_RATING = 5

# Sentiment labels in report order.
SENTIMENTS = ("Positive", "Neutral", "Negative")

# Default thresholds for the standard reports.
MIN_VOTES = 10
MIN_PRODUCT_REVIEWS = 20
TOP_PRODUCTS = 20
SAMPLE_BUCKETS = 7
HEAD_RECORDS = 100_000


def text_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema that declares every given column as a string."""
    return ", ".join(f"{name} string" for name in columns)


EXPORT_SCHEMA = text_schema(EXPORT_COLUMNS)
RAW_SCHEMA = text_schema(REVIEW_COLUMNS)
REJECTED_SCHEMA = f"{RAW_SCHEMA}, reasons string"
CLEAN_SCHEMA = (
    "customer_id string, review_id string, product_id string, product_title string, "
    "star_rating int, helpful_votes int, total_votes int, verified_purchase string, "
    "review_date date, helpfulness_ratio double, sentiment_label string"
)
FEED_SCHEMA = f"change_id bigint, change_type string, changed_at timestamp, received_at timestamp, {RAW_SCHEMA}"
