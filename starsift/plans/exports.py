"""Jobs that export one derived table or report. Each overwrites its previous output and returns the written data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import format_month, month_index
from starsift.functions.measures import review_count, rounded_mean_rating
from starsift.operators.cleaning import rejected_reviews
from starsift.operators.duplicates import deduplicate_reviews
from starsift.reports.estimates import monthly_customer_sketches
from starsift.reports.products import review_count_order, product_catalog, product_stats
from starsift.sources.csv_reports import (
    read_report,
    write_report,
    write_report_per_group,
)
from starsift.sources.tables import write_table


def export_product_report(df: DataFrame, path: str) -> DataFrame:
    """Write per-product statistics as CSV, sorted by descending review count. The output may span multiple files."""
    report = product_stats(_empty_as_null(df, "product_title"), count="review_count")
    write_report(
        report.orderBy(*review_count_order("review_count")), path, single_file=False
    )
    return read_report(df.sparkSession, path, report.schema)


def export_category_reports(df: DataFrame, path: str) -> DataFrame:
    """Write the monthly trend as CSV in a single pass, with one directory per ``product_category``."""
    report = (
        _empty_as_null(df, "product_category")
        .groupBy("product_category", month_index().alias("year_month"))
        .agg(review_count(), rounded_mean_rating())
        .withColumn("year_month", format_month(F.col("year_month")))
    )
    write_report_per_group(report, path, "product_category", ["year_month"])
    return read_report(df.sparkSession, path, report.schema)


def export_quarantine(raw: DataFrame, path: str) -> DataFrame:
    """Write the raw records that fail validation, with their rejection reasons."""
    return write_table(rejected_reviews(raw), path)


def export_deduplicated(df: DataFrame, path: str) -> DataFrame:
    """Deduplicate the clean reviews and write one row per review."""
    return write_table(deduplicate_reviews(df), path)


def export_catalog(df: DataFrame, path: str) -> DataFrame:
    """Write the product catalog, with one row per product."""
    return write_table(product_catalog(df), path)


def export_customer_sketches(df: DataFrame, path: str) -> DataFrame:
    """Write monthly sketches that can be merged to estimate distinct customers over any longer period."""
    return write_table(monthly_customer_sketches(df), path)


def _empty_as_null(df: DataFrame, column: str) -> DataFrame:
    """Replace empty strings with null so they group together, as most CSV readers cannot distinguish them."""
    return df.withColumn(column, F.nullif(column, F.lit("")))
