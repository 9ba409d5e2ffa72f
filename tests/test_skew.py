"""Check that skew-handling operators match brute-force results when they distribute hot keys."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starsift.operators import skew
from starsift.operators.components import connected_components
from starsift.operators.ranking import with_running_total
from starsift.operators.skew import HotKeys, KeySet, salted_join
from starsift.reports import co_reviews
from starsift.reports.co_reviews import co_reviewed_products
from starsift.reports.families import product_families
from tests.support import (
    assert_rows,
    create_clean_df,
    make_review,
    track_rows_shuffled_or_written,
    collect_rows,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 0 and another third have a null key."""
    remainder = F.col("id") % 3
    return spark.range(3000, numPartitions=16).select(
        F.when(remainder == 0, 0).when(remainder == 1, F.col("id")).alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, eager_salting, skewed, how):
    right_df = spark.range(100).select(F.floor(F.col("id") / 2).alias("key"), "id")
    assert_rows(
        salted_join(skewed, right_df, ["key"], how),
        collect_rows(skewed.join(right_df, "key", how)),
    )


def test_hot_keys_are_distributed_across_partitions(eager_salting, skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert sum(map(len, hot_keys.hashes_by_slices.values())) == 2
    partition_sizes = (
        hot_keys.arrange(skewed, 3000).groupBy(F.spark_partition_id()).count()
    )
    assert max(size for _, size in collect_rows(partition_sizes)) < 3000 / 4


def test_salted_join_rejects_join_type_that_would_duplicate_right_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["key"], "full")


def test_salted_join_rejects_mismatched_key_types(skewed):
    with pytest.raises(TypeError, match="same types"):
        salted_join(skewed, skewed.select(F.col("key").cast("int")), ["key"])


@pytest.mark.parametrize("has_hot_keys", [False, True])
@pytest.mark.parametrize("is_small", [False, True])
def test_keys_are_broadcast_only_within_the_limit(
    setting, capsys, eager_salting, skewed, is_small, has_hot_keys
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    keys = KeySet(skewed.filter("key < 2"), skew.BROADCAST_KEY_LIMIT + (not is_small))
    filtered_df = keys.filter(skewed, has_hot_keys)
    filtered_df.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_small
    assert_rows(filtered_df, [(0,)] * 1000 + [(1,)])


def test_running_totals_continue_across_chunks(spark):
    df = spark.range(50).select(
        "id", (F.col("id") % 2).alias("parity"), F.floor(F.col("id") / 7).alias("chunk")
    )
    totals = with_running_total(df, ["parity"], ["chunk"], ["id"], F.col("id"))
    expected = [
        (n, sum(range(n % 2, n + 1, 2)), sum(range(n % 2, 50, 2))) for n in range(50)
    ]
    assert_rows(totals.select("id", "running_total", "group_total"), expected)


@pytest.mark.parametrize("task_edges", [0, 200])
def test_connected_components_of_long_chain_star_and_self_loop(spark, task_edges):
    node = F.col("id")
    neighbour = (
        F.when(node < 299, node + 1).when(node.between(301, 399), 300).otherwise(node)
    )
    edges = spark.range(401).select(node, neighbour)
    labels = connected_components(edges, task_edges)
    component_stats = labels.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_rows(component_stats.drop("component"), [(0, 299, 300), (300, 399, 100)])


def test_product_families_are_transitive_and_do_not_merge_similar_ids(
    spark, eager_salting
):
    parents = {
        "d": ["1", "2"],
        "c": ["2", "3"],
        "b": ["3", None],
        "1": [None],
        "2": [None],
        "e": ["3 "],
    }
    rows = [
        make_review(
            product_id=product, product_parent=parent, star_rating=2 if parent else 5
        )
        for product in parents
        for parent in parents[product]
    ]
    invalid_review = make_review(product_id="e", product_parent="1", star_rating=0)
    connected = [(product, "b", 3, 6, 2.5) for product in "bcd"]
    singletons = [("1", "1", 1, 1, 5.0), ("2", "2", 1, 1, 5.0), ("e", "e", 1, 1, 2.0)]
    assert_rows(
        product_families(create_clean_df(spark, [*rows, invalid_review])),
        connected + singletons,
    )


def brute_force_top_co_reviewed(edges, k):
    reviewers_by_product = defaultdict(set)
    for customer, product in edges:
        reviewers_by_product[product].add(customer)
    for product, reviewers in reviewers_by_product.items():
        overlaps = sorted(
            (-len(reviewers & others), other)
            for other, others in reviewers_by_product.items()
            if other != product
        )
        for rank, (neg_count, other) in enumerate(overlaps[:k], 1):
            if -neg_count >= 2:
                yield product, rank, other, -neg_count, -neg_count / len(
                    reviewers | reviewers_by_product[other]
                )


@pytest.mark.parametrize(
    ("reaches", "max_paired"),
    [
        pytest.param([60, *[3] * 60], 5, id="one customer with everything"),
        pytest.param([60, 55, 30, *[2] * 40], 5, id="three overlapping giants"),
        pytest.param([*range(1, 16)] * 2, 6, id="a smooth tail"),
        pytest.param([8] * 15, 1, id="everybody prolific"),
    ],
)
def test_co_review_counts_are_exact_for_high_degree_customers(
    spark, eager_salting, monkeypatch, reaches, max_paired
):
    monkeypatch.setattr(co_reviews, "BLOCK_CIRCLES", 4)
    rng = random.Random(len(reaches))
    edges = [
        (f"c{n}", f"p{product}")
        for n, degree in enumerate(reaches)
        for product in rng.sample(range(60), degree)
    ]
    rows = [
        make_review(customer_id=customer, product_id=product)
        for customer, product in edges
    ]
    anonymous_rows = [
        make_review(customer_id=None, product_id=f"p{product}") for product in range(60)
    ]
    result_df = co_reviewed_products(
        create_clean_df(spark, [*rows, *rows[::3], *anonymous_rows]),
        k=3,
        max_paired=max_paired,
    )
    assert_rows(result_df, brute_force_top_co_reviewed(edges, 3))


def test_product_pairs_of_high_degree_customers_are_not_shuffled_or_materialized(spark):
    rng, num_products = random.Random(0), 2000
    edges = [
        (f"c{n}", f"p{product}")
        for n in range(20)
        for product in rng.sample(range(num_products), num_products // 2)
    ]
    reviews = create_clean_df(
        spark,
        [
            make_review(customer_id=customer, product_id=product)
            for customer, product in edges
        ],
    )
    with track_rows_shuffled_or_written(spark) as row_counts:
        assert_rows(
            co_reviewed_products(reviews), brute_force_top_co_reviewed(edges, 5)
        )
    assert max(row_counts) < 0.06 * num_products**2 / 2
