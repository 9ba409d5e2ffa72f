"""Check the physical plans for the optimizations that keep reports fast on large inputs."""

from __future__ import annotations

import re

import pytest

from starsift.cli import QUERIES
from starsift.operators import queries as operator_queries
from starsift.reports import queries as report_queries

ITERATIVE_QUERIES = {"co_reviewed_products", "product_families"}
LAZY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in (operator_queries.__name__, report_queries.__name__)
    and name not in ITERATIVE_QUERIES
]
QUERIES_READING_TEXT = {
    "approx_review_quantiles",
    "column_profile",
    "helpfulness_by_factor",
    "sentiment_terms",
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_reports_avoid_python_udfs_and_forced_broadcasts_and_prune_unused_text(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop|Broadcast|collect_list|collect_set",
        plan,
    )
    assert ("review_body" in plan) == (name in QUERIES_READING_TEXT)


@pytest.mark.parametrize(
    "name", ["clean_reviews", "clean_reviews_fractional", "hash_sample"]
)
def test_cleaning_and_sampling_do_not_shuffle(plan_of, name):
    plan = plan_of(name)
    assert "Exchange" not in plan
    assert "IsNotNull(review_id), IsNotNull(product_id)" in plan


def test_report_uses_single_scan_with_column_pruning(plan_of):
    schemas = re.findall("ReadSchema: (.*)", plan_of("rating_distribution"))
    assert schemas == [
        "struct<review_id:string,product_id:string,star_rating:string,review_date:string>"
    ]


def test_duplicate_impact_uses_single_rating_aggregation_without_joins(plan_of):
    plan = plan_of("duplicate_impact")
    assert "Join" not in plan and plan.count("hashpartitioning(star_rating") == 1


def test_cube_expands_aggregated_cells_instead_of_customer_rows(plan_of):
    expand_nodes = re.findall(
        r"\) (?:Generate|Expand).*\nInput.*", plan_of("review_cube")
    )
    assert expand_nodes and not any("customer_id" in node for node in expand_nodes)


@pytest.mark.parametrize("name", ["top_products_sample", "top_products_full"])
def test_top_products_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["top_products_by_category_year", "sentiment_terms", "hash_sample_accuracy"]
)
def test_top_k_per_group_applies_partial_limit_before_shuffle(plan_of, name):
    assert "row_number(), 20, Partial" in plan_of(name)
