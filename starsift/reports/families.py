"""Product families: editions of the same work, linked by shared parent ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.measures import rating_totals, sum_columns
from starsift.operators.components import connected_components
from starsift.operators.skew import salted_join
from starsift.sources.workspace import materialize_counted


def product_families(df: DataFrame) -> DataFrame:
    """Assign each product to a family of products connected transitively by shared ``product_parent`` ids.

    A family is identified by its lowest product id, and its statistics cover all its products' reviews.

    Each product is mapped to its lowest parent id (``anchor``). Only the few products with multiple
    parents create edges between parents, so connected components runs on a graph far smaller than the catalog.
    """
    listings, listing_count = materialize_counted(
        df.groupBy("product_id", "product_parent").agg(*rating_totals()), "listings"
    )
    products = listings.groupBy("product_id").agg(
        F.min("product_parent").alias("anchor"),
        *sum_columns("review_count", "rating_sum"),
    )
    edges = salted_join(
        listings.select("product_id", "product_parent"),
        products.select("product_id", "anchor"),
        ["product_id"],
        row_count=listing_count,
    )
    components = connected_components(edges.select("product_parent", "anchor")).toDF(
        "anchor", "work"
    )

    # Products without a parent fall back to their own id. Prefix the keys so that it cannot collide with a parent id.
    family_key = F.coalesce(
        F.concat(F.lit("parent "), F.coalesce("work", "anchor")),
        F.concat(F.lit("product "), "product_id"),
    )
    members, member_count = materialize_counted(
        salted_join(
            products, components, ["anchor"], "left", row_count=listing_count
        ).select(
            "product_id", family_key.alias("family"), "review_count", "rating_sum"
        ),
        "members",
    )
    family_stats = members.groupBy("family").agg(
        F.min("product_id").alias("family_id"),
        F.count("*").alias("family_size"),
        F.sum("review_count").alias("family_review_count"),
        (F.sum("rating_sum") / F.sum("review_count")).alias("family_rating"),
    )
    enriched = salted_join(
        members.select("product_id", "family"),
        family_stats,
        ["family"],
        row_count=member_count,
    )
    return enriched.drop("family")
