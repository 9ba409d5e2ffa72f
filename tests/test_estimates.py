"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.plans.queries import approx_customers_by_period
from starsift.reports import queries
from starsift.reports.estimates import frequent_products
from starsift.sources.tables import read_valid_reviews
from tests.support import collect_rows


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_overview_is_within_tolerance(spark, data_dir):
    reviews_pdf = read_valid_reviews(spark, data_dir).toArrow().to_pandas()
    distinct_counts = [
        approx_count(reviews_pdf[key].nunique())
        for key in ("review_id", "customer_id", "product_id")
    ]
    expected = (
        len(reviews_pdf),
        *distinct_counts,
        reviews_pdf.review_date.min(),
        reviews_pdf.review_date.max(),
    )
    assert collect_rows(queries.approx_dataset_overview(spark, data_dir)) == [expected]


def test_estimates_distinct_customers_per_period(spark, data_dir):
    reviews_pdf = read_valid_reviews(spark, data_dir).toArrow().to_pandas()
    date_strings = reviews_pdf.review_date.astype(str)
    period_groups = [
        ("all", reviews_pdf),
        *reviews_pdf.groupby(date_strings.str[:4]),
        *reviews_pdf.groupby(date_strings.str[:7]),
    ]
    actual = {
        period: tuple(counts)
        for period, *counts in collect_rows(approx_customers_by_period(spark, data_dir))
    }
    assert actual == {
        period: (len(group), approx_count(group.customer_id.nunique()))
        for period, group in period_groups
    }


def test_frequent_products_returns_products_above_share_threshold(spark, data_dir):
    shares = (
        read_valid_reviews(spark, data_dir)
        .toArrow()
        .to_pandas()
        .product_id.value_counts(normalize=True)
    )
    actual = collect_rows(queries.approx_frequent_products(spark, data_dir))
    assert (
        set(shares[shares >= 0.005].index)
        <= {row[0] for row in actual}
        <= set(shares[shares >= 0.004].index)
    )
    assert all(
        count / total == pytest.approx(shares[product], abs=0.001)
        for product, count, total in actual
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_frequent_products_error_bounds_hold_when_sketch_overflows(spark, partitions):
    total, row_id = 400_000, F.col("id")
    repeated_ids = (
        F.when(row_id < 2000, "just enough")
        .when(row_id < 3599, "too rare")
        .when(row_id % 3 == 0, "hot")
    )
    product_col = repeated_ids.otherwise(row_id.cast("string")).alias("product_id")
    reviews_df = spark.range(total, numPartitions=partitions).select(product_col)
    expected = {"just enough": 2000, "hot": len(range(3600, total, 3))}
    actual = collect_rows(frequent_products(reviews_df))
    assert {product: count for product, count, _ in actual} == pytest.approx(
        expected, abs=0.001 * total
    )
    assert {row[2] for row in actual} == {total}
