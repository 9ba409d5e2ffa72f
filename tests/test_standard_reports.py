"""Tests for the six standard reports derived from shared aggregates. All reviews are synthetic."""

from __future__ import annotations

import pytest

from starsift.definitions import render_definition
from starsift.reports.standard import standard_reports
from starsift.sources.tables import read_valid_reviews
from tests.support import (
    assert_matches_sql,
    create_clean_df,
    make_review,
    track_rows_shuffled_or_written,
    track_rows_read,
)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_reports_match_sql_definitions_on_nulls_duplicates_and_empty_input(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    for name, report in standard_reports(read_valid_reviews(spark, data_dir)).items():
        assert_matches_sql(report, render_definition(name), data_dir, ordered=True)


@pytest.fixture(scope="module")
def reports(spark):
    reviews = [
        make_review(
            review_id=f"r{n}", product_id=f"p{n}", star_rating=n % 5 + 1, total_votes=n
        )
        for n in range(3500)
    ]
    return standard_reports(create_clean_df(spark, reviews))


def test_only_product_report_reads_product_aggregates(spark, reports):
    for name, report in reports.items():
        with track_rows_read(spark) as row_counts:
            report.write.format("noop").mode("overwrite").save()
        assert (sum(row_counts) > 100) == (name == "top_products_sample"), name


def test_rating_and_monthly_reports_shuffle_only_output_rows(spark, reports):
    for name in (
        "rating_distribution",
        "sentiment_summary",
        "helpfulness_by_rating",
        "monthly_review_trend",
    ):
        with track_rows_shuffled_or_written(spark) as row_counts:
            rows = reports[name].collect()
        assert sum(row_counts) == len(rows) > 0, name
