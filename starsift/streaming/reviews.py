"""Streaming jobs that consume raw reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.cleaning import clean_reviews, rejected_reviews
from starsift.reports.trends import monthly_totals, trend_from_totals
from starsift.schema import CLEAN_SCHEMA, REJECTED_SCHEMA, SENTIMENTS
from starsift.session import run_concurrently
from starsift.sources.store import Batch, LogTable, ReportTable, Store
from starsift.streaming.runner import start_job

CLEAN_REVIEWS = LogTable("reviews", CLEAN_SCHEMA)
QUARANTINE = LogTable("quarantine", REJECTED_SCHEMA)
MONTHLY_TREND = ReportTable(
    "monthly_trend",
    "year_month string, review_count bigint, average_rating double, "
    "positive_count bigint, neutral_count bigint, negative_count bigint",
)


def start_cleaning(
    raw: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid reviews to ``CLEAN_REVIEWS`` and invalid ones, with their raw values, to ``QUARANTINE``."""

    def write_valid_and_rejected(store: Store, batch: Batch) -> None:
        run_concurrently(
            store.spark,
            lambda: CLEAN_REVIEWS.write(store, clean_reviews(batch.rows)),
            lambda: QUARANTINE.write(store, rejected_reviews(batch.rows)),
        )

    return start_job(raw, store_dir, write_valid_and_rejected, interval, stateful=False)


def start_monthly_trend(
    raw: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Keep ``MONTHLY_TREND`` up to date. The state holds one row per month, so late data can update any month."""

    def write_trend(store: Store, batch: Batch) -> None:
        MONTHLY_TREND.write(store, trend_from_totals(batch.rows))

    label_counts = [
        F.count_if(F.col("sentiment_label") == label).alias(f"{label.lower()}_count")
        for label in SENTIMENTS
    ]
    return start_job(
        monthly_totals(clean_reviews(raw), *label_counts),
        store_dir,
        write_trend,
        interval,
        "complete",
    )
