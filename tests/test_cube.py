"""Tests comparing the review cube with Spark's built-in cube aggregation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starsift.functions.dates import review_year
from starsift.reports.overview import CUBE_DIMENSIONS, review_cube
from tests.support import assert_rows, create_clean_df, make_review, collect_rows


def test_counts_distinct_customers_per_group_including_null_dimensions(spark):
    rng = random.Random(0)
    rows = [
        make_review(
            customer_id=rng.choice([None, "busy", rng.randrange(150)]),
            product_category=rng.choice([None, "Books", "books"]),
            review_date=rng.choice(["0001", "2013", "2014"]),
            verified_purchase=rng.choice([None, "Y", "N"]),
            star_rating=rng.randint(1, 5),
            helpful_votes=1,
            total_votes=rng.randrange(4),
        )
        for _ in range(900)
    ]
    reviews_df = create_clean_df(
        spark,
        [
            *rows,
            *rows[::3],
            make_review(customer_id=None, product_category="Anonymous"),
        ],
    )
    expected_df = (
        reviews_df.withColumn("review_year", review_year())
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.count("*").alias("review_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.avg("star_rating").alias("average_rating"),
            F.avg("helpfulness_ratio").alias("average_helpfulness"),
            F.avg((F.col("star_rating") >= 4).cast("int")).alias("positive_share"),
        )
    )
    assert_rows(
        review_cube(reviews_df).select(*expected_df.columns), collect_rows(expected_df)
    )
