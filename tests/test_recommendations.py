"""Check that recommendations are exact at any depth in the product ranking and shuffle or write few rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starsift.functions.measures import fast_round
from starsift.models import ratings, recommendations
from tests.support import (
    create_clean_df,
    make_review,
    track_rows_shuffled_or_written,
    collect_rows,
)


def test_candidates_are_not_shuffled_or_materialized(spark):
    rng = random.Random(0)
    rows = [
        make_review(
            customer_id=customer,
            product_id=f"{category}-{rng.randrange(30)}",
            product_category=category,
        )
        for customer in range(200)
        for category in range(5)
    ]
    with track_rows_shuffled_or_written(spark) as row_counts:
        assert (
            len(
                collect_rows(
                    recommendations.product_recommendations(
                        create_clean_df(spark, rows)
                    )
                )
            )
            == 200 * 10
        )
    assert max(row_counts) <= 2 * len(rows)


@pytest.mark.parametrize(("k", "broadcast"), [(10, True), (10, False), (70, True)])
def test_recommendations_are_exact_when_top_products_are_already_reviewed(
    spark, monkeypatch, eager_salting, k, broadcast
):
    if not broadcast:
        monkeypatch.setattr(recommendations, "BROADCAST_PRODUCTS", 0)
    rng = random.Random(0)
    categories = {str(item): (0, 0, 1, 1, None)[item % 5] for item in range(250)}
    review_counts = [250, 247, 235, 220, 210, 200, 120, 30, 3, 1]
    ratings_by_customer = {
        str(n): {item: rng.randint(2, 5) for item in rng.sample(list(categories), n)}
        for n in review_counts
    }
    rows = [
        make_review(
            customer_id=customer,
            product_id=item,
            product_category=categories[item],
            star_rating=n,
        )
        for customer, rated in ratings_by_customer.items()
        for item, n in rated.items()
    ]
    reviews = create_clean_df(spark, rows)
    base_scores = recommendations.score_products(
        reviews, ratings.fit_rating_model(reviews)
    )
    base_scores = dict(collect_rows(base_scores.select("product_id", "merit")))
    results = sorted(collect_rows(recommendations.product_recommendations(reviews, k)))

    for customer, rated in ratings_by_customer.items():
        scaled_ratings = {
            category: [
                (n - 3) / 2 for item, n in rated.items() if categories[item] == category
            ]
            for category in (0, 1)
        }
        affinities = {
            category: max(sum(values), 0) / (len(values) + 1)
            for category, values in scaled_ratings.items()
        }
        bonus = {
            item: recommendations.CATEGORY_BONUS * affinities.get(category, 0)
            for item, category in categories.items()
        }
        scores = {
            item: base_scores[item] + bonus[item]
            for item in categories
            if item not in rated
        }
        actual = {
            item: (rank, score, reason)
            for customer_id, rank, item, _, score, reason in results
            if customer_id == customer
        }
        expected_scores = pytest.approx(
            dict(enumerate(sorted(scores.values(), reverse=True)[:k], 1)), abs=1e-3
        )
        assert {rank: score for rank, score, _ in actual.values()} == expected_scores
        assert {
            rank: scores[item] for item, (rank, *_) in actual.items()
        } == expected_scores
        assert all(
            (reason == "favourite_category") == (bonus[item] > 0)
            for item, (*_, reason) in actual.items()
        )
    assert len(results) == sum(
        min(k, len(categories) - review_count) for review_count in review_counts
    )


def test_fast_round_matches_builtin_round(spark):
    values = spark.range(-100_000, 600_000).select(
        (F.col("id") / 100_000).alias("value")
    )
    assert values.filter(fast_round(F.col("value"), 4) != F.round("value", 4)).isEmpty()
