"""Test report boundary conditions, tie-breaking and invariants against hand-computed results."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starsift.operators.ranking import sort_by_key, sort_by_sentiment
from starsift.reports import customers, products, queries, samples
from tests.support import (
    assert_rows,
    create_clean_df,
    create_raw_df,
    make_review,
    write_data_dir,
)


def test_product_queries_count_all_valid_reviews(spark, tmp_path):
    review_counts = {"p1": 20, "p2": 19, "p3": 1}
    reviews = [
        make_review(
            review_id=f"{product}-{n}",
            product_id=product,
            helpful_votes=2,
            total_votes=4,
        )
        for product, count in review_counts.items()
        for n in range(count)
    ]
    data_dir = write_data_dir(tmp_path, reviews)
    expected = [
        (product, "Alpha", count, 5.0, 2 * count, 0.5)
        for product, count in review_counts.items()
    ]
    assert_rows(queries.product_stats(spark, data_dir), expected)
    assert_rows(queries.filter_min_reviews(spark, data_dir), expected[:1])


def test_sort_orders(spark):
    labels = create_raw_df(
        spark,
        [{"vine": label} for label in ("Negative", "mixed", "Positive", "Neutral")],
    )
    sorted_df = sort_by_sentiment(labels.select(F.col("vine").alias("sentiment_label")))
    assert_rows(
        sorted_df,
        [("Positive",), ("Neutral",), ("Negative",), ("mixed",)],
        ordered=True,
    )
    keys = [None, "", "Y", "y", "～", "\U0001f600"]
    flags = create_raw_df(spark, [{"vine": key} for key in reversed(keys)]).select(
        "vine"
    )
    assert_rows(sort_by_key(flags, "vine"), [(key,) for key in keys], ordered=True)


def test_top_products_break_ties_by_id_then_title_and_respect_min_reviews(spark):
    review_counts = {
        ("b", "T"): 2,
        ("a", "T"): 2,
        ("a", None): 2,
        ("c", "T"): 3,
        ("d", "T"): 1,
    }
    rows = [
        make_review(product_id=product, product_title=title)
        for product, title in Counter(review_counts).elements()
    ]
    ranking = [("c", "T"), ("a", None), ("a", "T"), ("b", "T")]
    for k in (3, 9):
        top_df = products.top_products(
            create_clean_df(spark, rows), k=k, min_reviews=2, buckets=1
        )
        assert_rows(
            top_df.select("product_id", "product_title"), ranking[:k], ordered=True
        )


def test_rolling_rating_uses_90_day_window(spark):
    today = date(2014, 6, 1)
    ratings = {90: 1, 89: 2, 0: 4}
    rows = [
        make_review(review_date=today - timedelta(days_ago), star_rating=stars)
        for days_ago, stars in ratings.items()
    ]
    history = products.product_rating_history(create_clean_df(spark, rows))
    assert_rows(
        history.filter(F.col("review_date") == "2014-06-01"),
        [("p1", today, 1, 3, 7 / 3, 2, 3.0)],
    )


def test_burst_detection_uses_30_day_baseline(spark):
    today = date(2014, 6, 1)
    volumes = {
        "at the limit": {0: 10, 30: 60, 31: 9},
        "usual": {0: 10, 1: 61},
        "small": {0: 9},
    }
    rows = [
        make_review(
            product_id=product,
            review_date=today - timedelta(days_ago),
            star_rating=1 if days_ago else 5,
        )
        for product, daily_counts in volumes.items()
        for days_ago, count in daily_counts.items()
        for _ in range(count)
    ]
    bursts = products.review_bursts(create_clean_df(spark, rows)).filter(
        F.col("review_date") == "2014-06-01"
    )
    assert_rows(bursts, [("at the limit", today, 10, 60, 5.0, 1.0, 1.0)])


def test_concentration_matches_pairwise_gini_definition(spark):
    counts = [1] * 150 + [2] * 40 + [5] * 15 + [9, 9, 9, 30]
    rows = [
        make_review(product_id=product, customer_id=None)
        for product, count in enumerate(counts)
        for _ in range(count)
    ]
    gini = sum(abs(a - b) for a in counts for b in counts) / (
        2 * len(counts) * sum(counts)
    )
    expected = [("product", 209, sum(counts), 150, (30 + 9 + 9) / sum(counts), gini)]
    assert_rows(customers.review_concentration(create_clean_df(spark, rows)), expected)


def test_sample_bias_compares_each_sample_with_full_dataset(spark):
    ratings = {"broken": "x", "R1": 1, "R12": 5, "R123": 5, "R1234": 5}
    rows = [
        make_review(review_id=key, star_rating=ratings[key], vine=position)
        for position, key in enumerate(ratings, 1)
    ]
    raw_df = create_raw_df(spark, rows)
    day = date(2014, 3, 7)
    assert_rows(
        samples.head_sample_bias(
            raw_df,
            raw_df.withColumn("position", F.col("vine").cast("int")),
            sizes=(1, 3),
        ),
        [
            ("all", 4, 4.0, 1.0, day, day, 0.0),
            ("hash", 1, 1.0, 1.0, day, day, 0.75),
            ("head_1", 0, None, None, None, None, None),
            ("head_3", 2, 3.0, 1.0, day, day, 0.25),
        ],
    )
