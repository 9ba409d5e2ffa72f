"""Entry points for jobs that read the tables in a data directory and persist a result.

Each job writes to ``out_dir``, or to a new directory under ``spark.checkpoint.dir`` by default,
and returns the persisted result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.plans import exports, feed, history
from starsift.reports.estimates import customers_by_period
from starsift.sources.tables import (
    read_raw_reviews,
    read_review_feed,
    read_valid_reviews,
)
from starsift.sources.workspace import new_output_path

# Batch size, in days, for processing a backlog in the change feed.
CATCH_UP_DAYS = 21


def product_report_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export per-product statistics as a sorted CSV report."""
    reviews = read_valid_reviews(spark, data_dir)
    return exports.export_product_report(
        reviews, out_dir or new_output_path(spark, "product-report")
    )


def category_report_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export monthly trends as CSV, with one directory per category."""
    reviews = read_valid_reviews(spark, data_dir, "product_category")
    return exports.export_category_reports(
        reviews, out_dir or new_output_path(spark, "category-reports")
    )


def rejected_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the records that fail validation, with their rejection reasons."""
    return exports.export_quarantine(
        read_raw_reviews(spark, data_dir),
        out_dir or new_output_path(spark, "quarantine"),
    )


def deduplicate_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated table with one version of each review."""
    return exports.export_deduplicated(
        read_valid_reviews(spark, data_dir),
        out_dir or new_output_path(spark, "deduplicated"),
    )


def product_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the product catalog, with one record per product."""
    reviews = read_valid_reviews(spark, data_dir, "product_category")
    return exports.export_catalog(reviews, out_dir or new_output_path(spark, "catalog"))


def approx_customers_by_period(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Persist monthly sketches and use them to estimate distinct customers per month, per year and overall."""
    reviews = read_valid_reviews(spark, data_dir)
    return customers_by_period(
        exports.export_customer_sketches(
            reviews, out_dir or new_output_path(spark, "sketches")
        )
    )


def merge_review_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the reviews and return their current state."""
    reviews = read_valid_reviews(spark, data_dir)
    changes = read_review_feed(spark, data_dir)
    store = feed.merge_review_feed(
        reviews,
        changes,
        out_dir or new_output_path(spark, "current-reviews"),
        CATCH_UP_DAYS,
    )
    return feed.read_current_reviews(store)


def review_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record every review version in the change feed with its validity period."""
    changes = read_review_feed(spark, data_dir)
    store = history.update_version_history(
        changes, out_dir or new_output_path(spark, "version-history"), CATCH_UP_DAYS
    )
    return history.read_version_history(store)


def refresh_monthly_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored monthly trend and return the log of months restated by each week of the feed."""
    reviews = read_valid_reviews(spark, data_dir)
    changes = read_review_feed(spark, data_dir)
    store = feed.refresh_monthly_trend(
        reviews, changes, out_dir or new_output_path(spark, "monthly-trend")
    )
    return feed.RESTATEMENTS.read(store)
