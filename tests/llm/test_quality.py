from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import queries
from starsift.llm.boosting import fit_boosted_trees
from starsift.llm.quality import (
    filter_quality_documents,
    score_quality,
    train_quality_model,
)
from starsift.llm.text_statistics import FEATURE_NAMES, compute_text_statistics
from starsift.sources.tables import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
    with_extra_columns,
)

# Documents with odd-numbered IDs contain synthetic low-quality text.
LABELLED_DOCUMENTS = [
    (n, generate_text(n, 50).replace(" ", "### ") if n % 2 else generate_text(n, 50))
    for n in range(100, 300)
]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_text_statistics_match_hand_computed_values():
    features = compute_text_statistics(
        pa.array(["ab", "Go go go 12\nGo go go 12\nstop.", "", None, "cd"])
    )
    actual = dict(zip(FEATURE_NAMES, features[1]))
    expected = {
        "bytes": 29,
        "upper_case": 2 / 29,
        "digits": 4 / 29,
        "mean_word_length": 21 / 9,
        "short_words": 8 / 9,
        "words_per_line": 3,
        "finished_lines": 1 / 3,
        "repeated_words": 5 / 9,
        "most_repeated_words": 3 / 9,
        "repeated_trigrams": 2 / 7,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not features[2:4].any()


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(0).random((6000, 4))
    targets = (samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)
    model = fit_boosted_trees(samples[:4000], targets[:4000].astype(float))
    assert ((model.probabilities(samples[4000:]) > 0.5) == targets[4000:]).mean() > 0.98

    def traverse_tree(sample, features, thresholds, leaves):
        node = 1
        while node < len(leaves):
            node = 2 * node + int(sample[features[node]] > thresholds[node])
        return leaves[node - len(leaves)]

    trees = list(zip(model.features, model.thresholds, model.leaves))
    margins = np.array(
        [
            model.prior + sum(traverse_tree(sample, *tree) for tree in trees)
            for sample in samples[:20]
        ]
    )
    assert model.probabilities(samples[:20]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_model_is_independent_of_partitioning_with_edge_case_rows_and_labels(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 7), (4, 0), (4, 1), (77, 1)]
    labels_df = labels(
        spark, [(n, 1 - n % 2) for n, _ in LABELLED_DOCUMENTS] + edge_case_labels
    )
    rows = LABELLED_DOCUMENTS + make_edge_case_documents()
    model, repartitioned_model = (
        train_quality_model(
            with_extra_columns(make_documents_df(spark, rows, n)),
            labels_df,
            max_examples=150,
        )
        for n in (2, 7)
    )
    assert np.array_equal(model.leaves, repartitioned_model.leaves)

    scored_rows = score_quality(
        with_extra_columns(make_documents_df(spark, rows)), model
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    filtered_rows = filter_quality_documents(
        with_extra_columns(make_documents_df(spark, LABELLED_DOCUMENTS)), model
    ).collect()
    assert {row.doc_id for row in filtered_rows} == set(range(100, 300, 2))
    assert_extra_columns_preserved(filtered_rows)


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_quality_model(make_documents_df(spark, []), labels(spark, []))
    assert {
        row.score
        for row in score_quality(
            make_documents_df(spark, LABELLED_DOCUMENTS), model
        ).collect()
    } == {0.5}
    assert filter_quality_documents(make_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_df = queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id")
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.94
    )
