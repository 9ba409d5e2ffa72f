"""Tests for report queries on small datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from math import sqrt

import pytest

from starsift.cli import QUERIES
from tests.support import assert_rows, make_review, write_data_dir

FIELDS = "review_id customer_id product_id star_rating helpful_votes total_votes verified_purchase review_date".split()
RECORDS = [
    ("a", "c1", "p1", 5, 9, 10, "Y", "2013-12-01"),
    ("a", "c1", "p1", 5, 9, 10, "Y", "2013-12-01"),
    ("b", "c1", "p1", 4, 18, 20, "Y", "2014-02-01"),
    ("c", "c2", "p1", 1, 4, 40, "N", "2014-02-03"),
    ("d", None, "p2", 3, 3, 2, "Y", "2014-02-03"),
    ("e", "c2", "p2", 3, -1, "many", "y", "2014-02-03"),
    ("f", "c2", "p2", "five", 0, 0, "N", "2014-02-03"),
]
DECEMBER = date(2013, 12, 1)
FIRST = date(2014, 2, 1)
THIRD = date(2014, 2, 3)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, rows: QUERIES[query_name](
        spark, write_data_dir(tmp_path, rows)
    )


def test_sentiment_terms(run):
    rows = [make_review(review_body="Good, GOOD<br />book")] * 20 + [
        make_review(review_body="bad book", star_rating=1)
    ] * 5
    expected = [
        ("Positive", 1, "good", 20, 20, 1.0),
        ("Positive", 2, "book", 20, 25, 0.8),
    ]
    assert_rows(
        run("sentiment_terms", rows), [*expected, ("Negative", 1, "book", 5, 25, 0.2)]
    )


def test_hash_sample_accuracy(run):
    # Review ID "R1" hashes to bucket 0.
    expected = [
        (0, 21, 5.0, 1, 6.0),
        *((bucket, 0, None, 0, 1.0) for bucket in range(1, 7)),
    ]
    assert_rows(
        run("hash_sample_accuracy", [make_review(review_id="R1")] * 21), expected
    )


def test_monthly_trend_test(run):
    monthly_counts = {"2010-03": 1, "2011-03": 3, "2014-03": 3, "2014-04": 9}
    actual = run(
        "monthly_trend_test",
        [
            make_review(review_date=month)
            for month in monthly_counts
            for _ in range(monthly_counts[month])
        ],
    )
    volume_stats = (3, 2, 0.5, 1 / sqrt(66 / 18 - 1))
    rating_stats = (3, 0, 0.0, None)
    assert_rows(
        actual,
        [
            row
            for month in (0, 3)
            for row in (
                ("volume", month, *volume_stats),
                ("rating", month, *rating_stats),
            )
        ],
    )


def test_product_rating_shifts(run):
    daily_ratings = {
        "falls": [5, 5, 2],
        "tied": [5, 2, 5],
        "flat": [4, 4, 4],
        "short": [1],
    }
    rows = [
        make_review(
            product_id=product_id, star_rating=rating, review_date=f"2014-02-0{day}"
        )
        for product_id in daily_ratings
        for day, rating in enumerate(daily_ratings[product_id], 1)
    ]
    feb_2 = date(2014, 2, 2)
    expected = [
        ("falls", THIRD, 40, 20, 5.0, 2.0, 1.0),
        ("tied", feb_2, 20, 40, 5.0, 3.5, 0.25),
    ]
    assert_rows(
        run("product_rating_shifts", rows * 20),
        [*expected, ("flat", feb_2, 20, 40, 4.0, 4.0, None)],
    )
