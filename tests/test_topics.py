"""Tests for topic training: correctness against a NumPy reference and query plans free of redundant work."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starsift.models import topics
from tests.support import create_clean_df, make_review


def test_training_plans_avoid_explode_and_array_except(spark, monkeypatch, capsys):
    # Synthetic review text.
    reviews_df = create_clean_df(
        spark,
        [
            make_review(review_body=text)
            for text in ("the zoom lens", "a dull plot") * 5
        ],
    )

    def with_explain(action):
        return lambda df, *args: df.explain() or action(df, *args)

    monkeypatch.setattr(
        type(reviews_df), "toArrow", with_explain(type(reviews_df).toArrow)
    )
    monkeypatch.setattr(
        topics, "materialize_counted", with_explain(topics.materialize_counted)
    )
    actual = topics.review_topics(reviews_df, topics=2).collect()
    plans = capsys.readouterr().out
    assert {(row.top_words, row.review_count) for row in actual} == {
        ("lens, zoom", 5),
        ("dull, plot", 5),
    }
    assert plans.count("Physical Plan") > 2 * topics.TRAINING_ITERATIONS
    assert "explode" not in plans and "array_except" not in plans


def test_centroids_match_numpy_reference_for_variable_length_reviews(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 1100)
    rng, vocab_size = np.random.RandomState(0), 600
    weights = np.zeros(topics.NUM_TERM_BUCKETS, np.float32)
    centroids = np.zeros((5, topics.NUM_TERM_BUCKETS), np.float32)
    weights[100:vocab_size], centroids[:, :vocab_size] = rng.rand(
        vocab_size - 100
    ), rng.rand(5, vocab_size)
    documents = [
        [],
        [7],
        list(range(vocab_size)),
        *(rng.randint(vocab_size, size=n % 20).tolist() for n in range(3000)),
    ]
    term_counts = np.zeros(centroids.shape)
    normalized_centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    for term_indices in documents:
        scores = (normalized_centroids[:, term_indices] * weights[term_indices]).sum(
            axis=1, dtype=float
        )
        if scores.any():
            np.add.at(term_counts[scores.argmax()], term_indices, 1)

    documents_df = spark.createDataFrame(
        pa.table({"slots": pa.array(documents, pa.list_(pa.int32()))})
    ).repartition(2)
    actual = topics._compute_centroids(
        documents_df,
        topics._make_nearest_centroid_assigner(centroids, weights),
        len(centroids),
        weights,
    )
    assert np.array_equal(actual, (term_counts * weights).astype(np.float32))
