"""Tests for the models: agreement with closed-form solutions, holdout accuracy and invariants."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starsift.models import (
    forecast,
    helpfulness,
    queries,
    ratings,
    recommendations,
    segments,
    sentiment,
    topics,
)
from starsift.models.holdout import split_by_date
from starsift.schema import DETAIL_COLUMNS
from starsift.sources.tables import read_valid_reviews
from tests.support import (
    assert_rows,
    create_clean_df,
    make_review,
    collect_rows,
    write_data_dir,
)

PREDICTION_QUERIES = [
    queries.rating_prediction,
    queries.helpfulness_prediction,
    queries.text_sentiment_model,
]
MODEL_QUERIES = [
    *PREDICTION_QUERIES,
    queries.adjusted_product_ratings,
    queries.product_recommendations,
    queries.helpfulness_regression,
    queries.rating_text_mismatches,
    queries.review_topics,
    queries.customer_segments,
    queries.monthly_volume_forecast,
]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> pd.DataFrame:
    reviews_pdf = to_pandas(read_valid_reviews(spark, sample_dir, *DETAIL_COLUMNS))
    return reviews_pdf.assign(earlier=reviews_pdf.review_date < date(2015, 1, 1))


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert_rows(query(spark, empty_dir), [])


@pytest.mark.parametrize("query", PREDICTION_QUERIES)
def test_scoring_requires_at_least_one_training_example(spark, tmp_path, query):
    holdout_review = make_review(
        review_date="2015-01-01", customer_id=None, product_id="new", total_votes=10
    )
    assert_rows(
        query(spark, write_data_dir(tmp_path / "untrained", [holdout_review])), []
    )
    predictions = collect_rows(
        query(
            spark,
            write_data_dir(
                tmp_path / "trained",
                [holdout_review, holdout_review, make_review(total_votes=10)],
            ),
        )
    )
    assert (
        len(predictions) == 2
        and predictions[0] == predictions[1]
        and predictions[0][-1] is not None
    )


def test_adjusted_ratings_match_closed_form_ridge_solution(spark, eager_salting):
    rng = random.Random(0)
    interactions = [
        (rng.choice([None, 0, 0, *range(12)]), rng.choice([0, 0, *range(9)]))
        for _ in range(300)
    ]
    interactions += [(1, 8)] * 600
    star_ratings = np.array(
        [rng.randint(1, 3) + product % 3 for _, product in interactions]
    )
    design_matrix = np.zeros((len(interactions), 9 + 12))
    for row_index, (customer, product) in enumerate(interactions):
        design_matrix[
            row_index, [product] if customer is None else [product, 9 + customer]
        ] = 1
    biases = np.linalg.solve(
        design_matrix.T @ design_matrix + 10 * np.eye(21),
        design_matrix.T @ (star_ratings - star_ratings.mean()),
    )

    rows = [
        make_review(customer_id=customer, product_id=product, star_rating=rating)
        for (customer, product), rating in zip(interactions, star_ratings)
    ]
    result_pdf = to_pandas(
        ratings.adjusted_product_ratings(create_clean_df(spark, rows))
    ).sort_values("product_id")
    counts = design_matrix[:, :9].sum(axis=0)
    assert list(result_pdf.review_count) == list(counts)
    assert list(result_pdf.average_rating) == pytest.approx(
        star_ratings @ design_matrix[:, :9] / counts
    )
    assert list(result_pdf.adjusted_rating) == pytest.approx(
        star_ratings.mean() + biases[:9], abs=1e-6
    )


def test_rating_prediction_beats_mean_baseline(spark, sample_dir, sample):
    predictions_pdf = to_pandas(queries.rating_prediction(spark, sample_dir))
    assert Counter(predictions_pdf.review_id) == Counter(
        sample.review_id[~sample.earlier]
    )
    assert predictions_pdf.predicted_rating.between(1, 5).all()
    assert (
        predictions_pdf.groupby(["customer_id", "product_id"], dropna=False)
        .predicted_rating.nunique()
        .max()
        == 1
    )
    baseline_rmse = rmse(
        sample.star_rating[sample.earlier].mean(), predictions_pdf.star_rating
    )
    assert (
        rmse(predictions_pdf.predicted_rating, predictions_pdf.star_rating)
        <= 0.92 * baseline_rmse
    )


@pytest.mark.parametrize(
    ("predict", "outcomes"),
    [
        (ratings.rating_prediction, {"star_rating": 1}),
        (
            helpfulness.helpfulness_prediction,
            {"helpful_votes": 0, "total_votes": 500, "helpfulness_ratio": 0.0},
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, predict, outcomes
):
    train_df, test_df = split_by_date(
        read_valid_reviews(spark, sample_dir, *DETAIL_COLUMNS)
    )
    altered_test_df = test_df.withColumns(
        {name: F.lit(value) for name, value in outcomes.items()}
    )
    expected_df, actual_df = (
        predict(train_df.union(df), str(tmp_path / str(n)))
        for n, df in enumerate((test_df, altered_test_df))
    )
    assert_rows(
        expected_df.select("review_id", expected_df.columns[-1]),
        collect_rows(actual_df.select("review_id", expected_df.columns[-1])),
    )


def test_regression_matches_ordinary_least_squares(spark, sample_dir, sample):
    review_dates = pd.to_datetime(sample.review_date)
    features = [
        np.ones(len(sample)),
        sample.star_rating,
        sample.verified_purchase == "Y",
        np.log(sample.total_votes.clip(lower=1)),
        np.log(sample.groupby("product_id").product_id.transform("size")),
        np.log1p(sample.review_body.fillna("").str.len()),
        (review_dates.max() - review_dates).dt.days / 365.25,
    ]
    has_min_votes = sample.total_votes >= 10
    design_matrix = np.column_stack(features).astype(float)[has_min_votes]
    coefficients, (rss,), *_ = np.linalg.lstsq(
        design_matrix, sample.helpfulness_ratio[has_min_votes]
    )
    standard_errors = np.sqrt(
        rss
        / (len(design_matrix) - 7)
        * np.diag(np.linalg.inv(design_matrix.T @ design_matrix))
    )
    expected = zip(
        helpfulness.REGRESSION_TERMS,
        coefficients,
        standard_errors,
        [len(design_matrix)] * 7,
    )
    assert_rows(queries.helpfulness_regression(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "constant",
    [{"verified_purchase": "Y"}, {"verified_purchase": "N"}, {"total_votes": 13}],
)
def test_regression_returns_no_rows_for_collinear_features(spark, sample_dir, constant):
    constant_columns = {name: F.lit(value) for name, value in constant.items()}
    reviews_df = read_valid_reviews(spark, sample_dir, "review_body").withColumns(
        constant_columns
    )
    assert_rows(helpfulness.helpfulness_regression(reviews_df), [])


def test_helpfulness_prediction_beats_mean_baseline(spark, sample_dir, sample):
    predictions_pdf = to_pandas(queries.helpfulness_prediction(spark, sample_dir))
    assert (
        len(predictions_pdf) == (~sample.earlier).sum()
        and predictions_pdf.predicted_helpfulness.between(0, 1).all()
    )
    eval_pdf = predictions_pdf[
        (predictions_pdf.total_votes >= 10)
        & predictions_pdf.helpfulness_ratio.between(0, 1)
    ]
    training_mean = sample.helpfulness_ratio[
        sample.earlier & (sample.total_votes >= 10)
    ].mean()
    baseline_rmse = rmse(training_mean, eval_pdf.helpfulness_ratio)
    assert (
        rmse(eval_pdf.predicted_helpfulness, eval_pdf.helpfulness_ratio)
        <= 0.85 * baseline_rmse
    )


def test_sentiment_model_meets_balanced_accuracy_threshold(spark, sample_dir, sample):
    predictions_pdf = to_pandas(queries.text_sentiment_model(spark, sample_dir))
    assert Counter(predictions_pdf.review_id) == Counter(
        sample.review_id[~sample.earlier]
    )
    assert (predictions_pdf.predicted_label == predictions_pdf.sentiment_label).groupby(
        predictions_pdf.sentiment_label
    ).mean().mean() >= 0.75


def test_sentiment_prediction_uses_full_text_and_ignores_rating(spark, tmp_path):
    # Synthetic texts; the kana strings cover scripts written without spaces between words.
    train_examples = {
        "good": 5,
        "not bad": 5,
        "bad": 1,
        "not good": 1,
        "so so": 3,
        "あいう": 5,
        "かきく": 1,
    }
    test_examples = {
        "NOT GOOD": "Negative",
        "Not Bad": "Positive",
        "きく": "Negative",
        "1 " * 20_000 + "so so": "Neutral",
    }
    rows = [
        make_review(review_body=text, star_rating=rating)
        for text, rating in train_examples.items()
    ] * 30
    for text, label in test_examples.items():
        rows += [
            make_review(
                review_id=label,
                review_body=text,
                review_date="2015",
                star_rating=rating,
            )
            for rating in (1, 5)
        ]
    predictions_df = sentiment.text_sentiment_model(
        create_clean_df(spark, rows), str(tmp_path)
    )
    assert_rows(
        predictions_df.select("review_id", "predicted_label"),
        [(label, label) for label in test_examples.values()] * 2,
    )


def test_mismatch_detection_finds_flipped_labels(spark, sample_dir):
    reviews_df = read_valid_reviews(spark, sample_dir, "review_headline", "review_body")
    should_flip = (F.crc32("review_id") % 25 == 0) & F.col("star_rating").isin(1, 5)
    flipped_label = F.when(F.col("star_rating") == 5, "Negative").otherwise("Positive")
    flipped_ids = {
        row[0]
        for row in collect_rows(reviews_df.where(should_flip).select("review_id"))
    }
    altered_df = reviews_df.withColumn(
        "sentiment_label",
        F.when(should_flip, flipped_label).otherwise(F.col("sentiment_label")),
    )
    flagged_pdf = to_pandas(sentiment.rating_text_mismatches(altered_df))
    assert (flagged_pdf.text_label != flagged_pdf.sentiment_label).all()
    assert flagged_pdf.review_id.isin(flipped_ids).mean() >= 0.5
    assert len(flipped_ids & set(flagged_pdf.review_id)) >= 0.5 * len(flipped_ids)


def test_topics_separate_two_vocabularies_and_count_every_review(spark):
    rng = random.Random(0)
    words_by_rating = {
        5: ["lens", "zoom", "flash", "tripod"],
        1: ["plot", "prose", "ending", "chapter"],
    }
    rows = [
        make_review(
            star_rating=rating, review_body="the " + " ".join(rng.sample(words, 3))
        )
        for rating, words in words_by_rating.items()
        for _ in range(50)
    ]
    topics_pdf = to_pandas(
        topics.review_topics(
            create_clean_df(spark, [*rows, make_review(star_rating=3)]),
            topics=2,
            top_words=4,
        )
    )
    topics_by_rating = {
        row.average_rating: (row.review_count, set((row.top_words or "").split(", ")))
        for row in topics_pdf.itertuples()
    }
    assert topics_by_rating == {
        5: (50, set(words_by_rating[5])),
        1: (50, set(words_by_rating[1])),
        3: (1, {""}),
    }


def test_rare_topic_is_found_in_large_vocabulary_regardless_of_partitioning(spark):
    rng = random.Random(0)
    vocabulary = [
        "x" + "".join(letters)
        for letters in itertools.product("abcdefghijklm", repeat=4)
    ]
    topic_sizes = {
        "lens zoom flash tripod": 4000,
        "plot prose ending chapter": 4000,
        "rosin fiddle bow luthier": 30,
    }
    rows = [
        make_review(
            review_body=" ".join(
                rng.sample(topic.split(), 3) + rng.sample(vocabulary, 15)
            )
        )
        for topic, size in topic_sizes.items()
        for _ in range(size)
    ]
    assert len({word for row in rows for word in row["review_body"].split()}) > 25_000
    single_partition_rows, multi_partition_rows = (
        collect_rows(
            topics.review_topics(create_clean_df(spark, rows).repartition(n), 3, 4)
        )
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    actual = {
        frozenset(words.split(", ")): size
        for _, words, size, *_ in single_partition_rows
    }
    assert actual == {
        frozenset(topic.split()): size for topic, size in topic_sizes.items()
    }


def test_segments_are_compact_and_centroids_are_written(
    spark, sample_dir, sample, tmp_path
):
    segments_pdf = to_pandas(
        queries.customer_segments(spark, sample_dir, str(tmp_path))
    )
    assert (
        dict(zip(segments_pdf.customer_id, segments_pdf.review_count))
        == sample.customer_id.value_counts().to_dict()
    )
    features = np.c_[
        np.log(segments_pdf.review_count),
        segments_pdf.average_rating,
        segments_pdf.verified_share,
        segments_pdf.voted_share,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        <= 0.55 * (features**2).sum()
    )
    centroids_pdf = pd.read_csv(next(tmp_path.glob("*.csv")))
    assert list(centroids_pdf.customer_count) == list(np.bincount(segments_pdf.segment))


@pytest.mark.parametrize("kinds", [1, 2])
def test_customers_with_identical_features_share_a_segment(spark, kinds):
    rows = [
        make_review(customer_id=customer, star_rating=1 + customer % kinds)
        for customer in range(6)
    ]
    assert (
        segments.segment_customers(create_clean_df(spark, rows))
        .select("segment")
        .distinct()
        .count()
        == kinds
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, sample):
    counts = Counter(
        zip(sample.product_category, sample.review_date.astype(str).str[:7])
    )
    forecast_rows = collect_rows(queries.monthly_volume_forecast(spark, sample_dir))
    assert len(forecast_rows) == 6 * len(
        {category for category, month in counts if month < "2015-03"}
    )
    assert all(
        actual == counts[category, month] and predicted >= 0
        for category, month, actual, predicted in forecast_rows
    )
    naive_error = sum(
        abs(counts[category, f"2014{month[4:]}"] - actual)
        for category, month, actual, _ in forecast_rows
    )
    assert (
        sum(abs(predicted - actual) for *_, actual, predicted in forecast_rows)
        <= 0.9 * naive_error
    )


def test_forecast_with_short_history_ignores_holdout_months(spark):
    train_rows = [make_review(review_date="2014-01")] * 3 + [
        make_review(review_date="2014-02")
    ]
    test_rows = [make_review(review_date="2014-04")] * 9 + [
        make_review(review_date="2014-04", product_category="New")
    ]
    forecast_df = forecast.monthly_volume_forecast(
        create_clean_df(spark, train_rows + test_rows), horizon=2
    )
    assert_rows(forecast_df, [(None, "2014-03", 0, 2.0), (None, "2014-04", 9, 2.0)])


def test_recommends_up_to_k_unreviewed_products_per_customer(spark):
    reviewed_products = {
        "all": range(40),
        "nearly all": range(2, 40),
        "the best": range(15, 40),
        "every other": range(0, 40, 2),
        "one": [39],
        None: [0],
    }
    rows = [
        make_review(customer_id=customer, product_id=n, star_rating=1 + n // 8)
        for customer in reviewed_products
        for n in reviewed_products[customer]
    ]
    recs_pdf = to_pandas(
        recommendations.product_recommendations(create_clean_df(spark, rows), k=4)
    )
    assert recs_pdf.groupby("customer_id").position.apply(sorted).to_dict() == {
        "nearly all": [1, 2],
        **dict.fromkeys(["the best", "every other", "one"], [1, 2, 3, 4]),
    }
    assert not any(
        int(row.product_id) in reviewed_products[row.customer_id]
        for row in recs_pdf.itertuples()
    )
    assert not recs_pdf.duplicated(["customer_id", "product_id"]).any()


def test_recommendations_match_brute_force_top_k(spark):
    rng = random.Random(0)
    interactions = [
        (f"c{n}", item) for n in range(60) for item in rng.sample(range(120), 20)
    ]
    star_ratings = {
        (customer, item): rng.randint(1, 3) + item // 40
        for customer, item in interactions
    }
    star_ratings |= {("three likings", item): 5 for item in range(3)}
    star_ratings |= {("has the best", item): 5 for item in range(20, 120, 5)}
    star_ratings |= {("dislikes", item): 1 + item % 2 for item in range(0, 50, 5)}
    rows = [
        make_review(
            customer_id=customer,
            product_id=item,
            product_category=item % 5,
            star_rating=rating,
        )
        for (customer, item), rating in star_ratings.items()
    ]
    reviews_df = create_clean_df(spark, rows)
    base_scores_pdf = to_pandas(
        recommendations.score_products(reviews_df, ratings.fit_rating_model(reviews_df))
    )
    recs_pdf = to_pandas(
        recommendations.product_recommendations(reviews_df)
    ).sort_values("position")

    assert recs_pdf.customer_id.nunique() == 63
    for customer, customer_recs_pdf in recs_pdf.groupby("customer_id"):
        customer_ratings = {
            item: rating
            for (reviewer, item), rating in star_ratings.items()
            if reviewer == customer
        }
        normalized_ratings = [
            [
                (rating - 3) / 2
                for item, rating in customer_ratings.items()
                if item % 5 == category
            ]
            for category in range(5)
        ]
        category_bonuses = [
            recommendations.CATEGORY_BONUS * max(sum(values), 0) / (len(values) + 1)
            for values in normalized_ratings
        ]
        candidates = [
            row
            for row in base_scores_pdf.itertuples()
            if (customer, int(row.product_id)) not in star_ratings
        ]
        scores = {
            row.product_id: row.merit + category_bonuses[int(row.product_category)]
            for row in candidates
        }
        assert list(customer_recs_pdf.score) == pytest.approx(
            sorted(scores.values(), reverse=True)[:10], abs=1e-3
        )
        assert list(customer_recs_pdf.score) == pytest.approx(
            [scores[item] for item in customer_recs_pdf.product_id], abs=1e-3
        )
    assert set(recs_pdf.reason[recs_pdf.customer_id == "dislikes"]) == {"top_rated"}


def test_recommended_products_are_rated_above_average_in_holdout(
    spark, sample_dir, sample, monkeypatch
):
    train_df, _ = split_by_date(
        read_valid_reviews(spark, sample_dir, "product_category"), "2014-01-01"
    )
    recs_pdf = to_pandas(recommendations.product_recommendations(train_df))
    test_pdf = sample[sample.review_date >= date(2014, 1, 1)]
    hits_pdf = test_pdf.merge(recs_pdf, on=["customer_id", "product_id"])
    assert (
        set(recs_pdf.groupby("customer_id").size()) == {10}
        and recs_pdf.product_id.nunique() > 50
    )
    assert (
        len(hits_pdf) >= 100
        and hits_pdf.star_rating.mean() >= test_pdf.star_rating.mean() + 0.3
    )

    monkeypatch.setattr(recommendations, "CATEGORY_BONUS", 0)
    monkeypatch.setattr(recommendations, "POPULARITY_BONUS", 0)
    baseline_recs_pdf = to_pandas(recommendations.product_recommendations(train_df))
    baseline_hits_pdf = test_pdf.merge(
        baseline_recs_pdf, on=["customer_id", "product_id"]
    )
    assert (hits_pdf.star_rating >= 4).sum() > (
        baseline_hits_pdf.star_rating >= 4
    ).sum()
