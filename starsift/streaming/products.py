"""Streaming product statistics, with retractions for edited and deleted reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.measures import mean_rating_from_totals, sum_columns
from starsift.operators.skew import KeySet
from starsift.plans.feed import merge_changes
from starsift.sources.store import Batch, KeyedTable, Store
from starsift.streaming.runner import start_job

PRODUCT_TOTALS = KeyedTable(
    "products",
    "product_id string, review_count bigint, rating_sum bigint, total_helpful_votes bigint",
    key=("product_id",),
)


def start_product_ratings(
    feed: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains :func:`product_ratings` and the current state of every review."""
    return start_job(feed, store_dir, _update_product_totals, interval, stateful=False)


def product_ratings(store: Store) -> DataFrame:
    """Return the review count, mean rating and helpful votes for each product with active reviews."""
    active_df = PRODUCT_TOTALS.read(store).filter(F.col("review_count") > 0)
    average_rating = F.round(mean_rating_from_totals(), 2).alias("average_rating")
    return active_df.select(
        "product_id", "review_count", average_rating, "total_helpful_votes"
    )


def _update_product_totals(store: Store, batch: Batch) -> None:
    sign = F.col("sign").cast("long")
    deltas_df = merge_changes(store, batch).select(
        "product_id",
        sign.alias("review_count"),
        (sign * F.col("star_rating")).alias("rating_sum"),
        (sign * F.col("helpful_votes")).alias("total_helpful_votes"),
    )
    # Each change affects at most two products: the review's previous product and its new one.
    previous_df = PRODUCT_TOTALS.lookup(
        store, KeySet(deltas_df.select("product_id"), 2 * batch.size)
    )
    agg_exprs = sum_columns("review_count", "rating_sum", "total_helpful_votes")
    PRODUCT_TOTALS.write(
        store,
        previous_df.unionByName(deltas_df).groupBy("product_id").agg(*agg_exprs),
        batch.size,
    )
