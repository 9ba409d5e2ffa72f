"""Analysis jobs for TSV exports: a full analysis, and a head analysis that previews the first records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starsift.operators.cleaning import (
    clean_reviews,
    clean_reviews_fractional,
    first_malformed_value,
)
from starsift.reports.overview import dataset_overview
from starsift.reports.products import SAMPLE_COUNT_COLUMN
from starsift.reports.samples import (
    head_quality_summary,
    head_rating_distribution,
    head_verified_analysis,
)
from starsift.reports.standard import standard_reports
from starsift.reports.verified import verified_summary_sql
from starsift.schema import HEAD_RECORDS
from starsift.session import run_concurrently
from starsift.sources.csv_reports import read_report, write_report
from starsift.sources.filesystem import join_path
from starsift.sources.head import read_head
from starsift.sources.review_files import read_reviews
from starsift.sources.tables import CLEAN_VIEW, create_local_df, register_reviews
from starsift.sources.workspace import materialize_counted

FULL_REPORTS = (
    "rating_distribution",
    "sentiment_summary",
    "verified_purchase_analysis",
    "helpfulness_by_rating",
    "monthly_review_trend",
    "top_products_sample",
)
HEAD_REPORTS = {
    "rating_distribution": head_rating_distribution,
    "verified_analysis": head_verified_analysis,
}
QUALITY_SUMMARY = "summary/quality"
OVERVIEW_SUMMARY = "summary/overview"
SQL_SUMMARY = "summary/verified_by_sql"


class MalformedValueError(ValueError):
    """Raised in strict mode when a number or date cannot be parsed."""


def run_full_analysis(
    spark: SparkSession, path: str, out_dir: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Clean the exports at ``path`` and write the six standard reports and three summaries as CSV.

    The input is parsed once and materialized as a columnar table that is scanned three times: for the
    overview, the reports and the SQL view, which stays registered. Returns the written outputs, keyed by
    directory name under ``out_dir``. A rerun overwrites any previous outputs, complete or partial.

    With ``strict``, a malformed number or date in any record, even one that would be dropped,
    raises :class:`MalformedValueError` before any output is modified.
    """
    raw_metrics = Observation()
    malformed_expr = F.min(first_malformed_value()) if strict else F.lit(None)
    raw = read_reviews(spark, path).observe(
        raw_metrics, F.count("*").alias("count"), malformed_expr.alias("fault")
    )
    reviews, valid_count = materialize_counted(clean_reviews(raw), "clean-reviews")
    if malformed := raw_metrics.get["fault"]:
        raise MalformedValueError(
            f"malformed {malformed['column']}: {malformed['value']!r}"
        )

    raw_count = raw_metrics.get["count"]
    counts = (raw_count, valid_count, raw_count - valid_count)
    register_reviews(reviews, CLEAN_VIEW)
    summaries = {
        QUALITY_SUMMARY: create_local_df(
            spark,
            [counts],
            "raw_count bigint, valid_count bigint, removed_count bigint",
        ),
        OVERVIEW_SUMMARY: dataset_overview(reviews),
        SQL_SUMMARY: verified_summary_sql(spark, CLEAN_VIEW),
    }
    summaries, reports = run_concurrently(
        spark,
        partial(_write_outputs, spark, summaries, out_dir),
        lambda: _write_outputs(spark, standard_reports(reviews), out_dir),
    )
    return summaries | reports


def run_head_analysis(
    spark: SparkSession, path: str, out_dir: str, n: int = HEAD_RECORDS
) -> dict[str, DataFrame]:
    """Write the rating, verified-purchase and sample size reports for the first ``n`` records at ``path``.

    Fractional ratings are accepted and nothing is rounded. Returns the outputs as :func:`run_full_analysis` does.
    """
    raw_head = read_head(spark, path, n)
    clean_head = clean_reviews_fractional(raw_head)
    outputs = {
        name: build_report(clean_head) for name, build_report in HEAD_REPORTS.items()
    }
    return _write_outputs(
        spark, {QUALITY_SUMMARY: head_quality_summary(raw_head), **outputs}, out_dir
    )


def combine_full_reports(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the six written reports into one long-format table, for dashboards or comparing runs.

    ``label`` is each report's first column cast to string. Count columns are renamed to ``review_count``.
    """
    reports = {}
    for name in FULL_REPORTS:
        report = outputs[name].withColumnsRenamed(
            {"count": "review_count", SAMPLE_COUNT_COLUMN: "review_count"}
        )
        reports[name] = report.withColumn(
            "label", F.col(report.columns[0]).cast("string")
        )
    return _union_reports(reports.items()).select(
        "report",
        "position",
        "label",
        "product_title",
        "review_count",
        "percentage",
        "average_rating",
        "average_helpfulness",
        "positive_review_percent",
        "total_helpful_votes",
    )


def combine_head_reports(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the head analysis reports and its two record counts into one long-format table."""
    quality = outputs[QUALITY_SUMMARY]
    counts = [
        (name, quality.select(F.col(name).alias("review_count")))
        for name in quality.columns
    ]
    return _union_reports(
        [*((name, outputs[name]) for name in HEAD_REPORTS), *counts]
    ).select(
        "report",
        "position",
        "star_rating",
        "verified_purchase",
        "review_count",
        "average_rating",
        "average_helpfulness",
    )


def _write_outputs(
    spark: SparkSession, outputs: Mapping[str, DataFrame], out_dir: str
) -> dict[str, DataFrame]:
    def write_output(name: str) -> DataFrame:
        report_dir = join_path(out_dir, name)
        write_report(outputs[name], report_dir)
        return read_report(spark, report_dir, outputs[name].schema)

    return dict(
        zip(
            outputs,
            run_concurrently(spark, *(partial(write_output, name) for name in outputs)),
        )
    )


def _union_reports(reports: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Union single-file reports, tagging each row with its report name and its position in the file."""
    tagged_reports = [
        report.withColumns(
            {"report": F.lit(name), "line": F.monotonically_increasing_id()}
        )
        for name, report in reports
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_reports
    )
    return combined.withColumn(
        "position", F.row_number().over(Window.partitionBy("report").orderBy("line"))
    )
