"""Validate change feed events and parse them into review upserts and deletes.

These operators work on both streaming and batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.cleaning import (
    cast_lenient,
    clean_reviews,
    fill_votes,
    is_valid,
    rejection_reasons,
    with_helpfulness,
    with_sentiment,
)
from starsift.schema import CLEAN_COLUMNS

UPSERT = "upsert"
DELETE = "delete"


def get_valid_upserts(feed: DataFrame) -> DataFrame:
    """Return the cleaned upserts that pass validation, with their change id and timestamps."""
    return clean_reviews(
        feed.filter(_is_change_type(UPSERT)),
        keep=["change_id", "changed_at", "received_at"],
    )


def get_valid_changes(feed: DataFrame) -> DataFrame:
    """Return cleaned valid upserts, plus deletes that have a review id, flagged as ``deleted``.

    For deletes, every review column except the id is null. Redelivered events are not deduplicated.
    """
    typed = with_sentiment(
        with_helpfulness(fill_votes(cast_lenient(feed.filter(_is_valid_change()))))
    )
    review_columns = [
        (
            name
            if name == "review_id"
            else F.when(_is_change_type(UPSERT), F.col(name)).alias(name)
        )
        for name in CLEAN_COLUMNS
    ]
    return typed.select(
        *review_columns,
        "change_id",
        "changed_at",
        _is_change_type(DELETE).alias("deleted"),
    )


def get_rejected_changes(feed: DataFrame) -> DataFrame:
    """Return invalid change events as received, with their rejection ``reasons``."""
    reasons = F.when(_is_change_type(UPSERT), rejection_reasons()).when(
        _is_change_type(DELETE), "missing_review_id"
    )
    return feed.filter(~_is_valid_change()).withColumn(
        "reasons", reasons.otherwise("unknown_change_type")
    )


def _is_change_type(change_type: str) -> Column:
    return F.col("change_type").eqNullSafe(change_type)


def _is_valid_change() -> Column:
    return (_is_change_type(UPSERT) & is_valid()) | (
        _is_change_type(DELETE) & F.col("review_id").isNotNull()
    )
