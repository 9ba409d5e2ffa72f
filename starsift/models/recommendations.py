"""Recommend products that a customer has not reviewed and is likely to rate highly.

A product's base score (``merit``) is a conservative estimate of its rating offset plus a small
popularity bonus. Its score for a customer adds a bonus for their affinity to its category.

The result is the exact top k by that score, without scoring every customer-product pair. Products
are ranked by base score within groups (``shelf``): one per category, plus a global group. Because
bonuses are non-negative, a top-k product must be among the customer's highest-ranked unreviewed
products in either a preferred category or the global group.

To avoid shuffling one row per candidate, each is packed into an integer sort key (``ticket``) that
orders by score and then by global rank. A customer's top k is then a prefix of a short sorted array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.measures import mode_from_counts, mean_rating_from_totals
from starsift.models.ratings import RatingModel, fit_rating_model
from starsift.operators.ranking import top_per_group, with_running_total
from starsift.operators.skew import KeySet, choose_partition_count, salted_join
from starsift.schema import MAX_RATING, NEUTRAL_RATING
from starsift.sources.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

# Maximum bonus, in stars, that category affinity can add to a product's score.
CATEGORY_BONUS = 0.75
# Bonus in stars per unit of log review count. Among well-rated products, popular ones are more likely to be chosen.
POPULARITY_BONUS = 0.05
# Maximum number of products for a broadcast join.
BROADCAST_PRODUCTS = 500_000

_GLOBAL_GROUP = "all"
# Base scores are heavily tied, so each tie is split into this many buckets by a hash of the product id.
_NUM_BUCKETS = 1024
# Number of top-ranked products per group (``front``) tracked in a customer's 64-bit mask of reviewed products.
_TOP_RANKS = 64
# Low bits of a sort key that hold the global rank. The higher bits hold the negated score in thousandths.
_RANK_BITS = 40
_CUSTOMER_GROUP_KEY = ["customer_id", "shelf"]


def product_recommendations(df: DataFrame, k: int = 10) -> DataFrame:
    """Recommend ``k`` unreviewed products to each customer, or all remaining ones if there are fewer.

    Returns each recommendation's ``position``, ``predicted_rating``, ranking ``score`` and main
    ``reason``. A category gets a bonus only if the customer's mean rating in it is above 3, and the
    bonus grows with the number of supporting products. Requires ``product_category``.
    """
    model = fit_rating_model(df)
    is_top_ranked = F.col("rank") <= _TOP_RANKS
    needs_fallback = F.bit_count("taken") + k > _TOP_RANKS
    base_scores = materialize(score_products(df, model), "merits")
    rankings, ranking_metrics = materialize_with_metrics(
        _rank_products_by_group(base_scores),
        "shelves",
        in_front=F.count_if(is_top_ranked),
    )
    affinities, affinity_metrics = materialize_with_metrics(
        _compute_customer_affinities(_join_reviewed_ranks(model.opinions, rankings)),
        "tastes",
        rows=F.count("*"),
        deeper=F.count_if(needs_fallback),
    )

    candidates = rankings.filter(is_top_ranked)
    candidate_count = ranking_metrics["in_front"]
    top_keys_by_group = candidates.groupBy("shelf").agg(
        F.sort_array(F.collect_list("ticket")).alias("front")
    )
    customer_groups = affinities.filter(~needs_fallback).withColumn(
        "tickets", F.lit(None).cast("array<long>")
    )
    # Fall back to the full group ranking for customers with fewer than k unreviewed products in the top ranks.
    if affinity_metrics["deeper"]:
        fallback_affinities = affinities.filter(needs_fallback)
        ratings = KeySet(
            fallback_affinities.select("customer_id"), affinity_metrics["deeper"]
        ).filter(model.opinions, has_hot_keys=True)
        fallback_ranks = _find_top_unreviewed_ranks(
            *materialize_counted(_join_reviewed_ranks(ratings, rankings), "reviewed"),
            fallback_affinities,
            k,
        )
        fallback_ranks, fallback_count = materialize_counted(fallback_ranks, "places")
        fallback_products = materialize(
            salted_join(
                fallback_ranks, rankings, ["shelf", "rank"], row_count=fallback_count
            ),
            "deep-products",
        )
        fallback_keys = fallback_products.groupBy(*_CUSTOMER_GROUP_KEY, "bonus").agg(
            F.collect_list("ticket").alias("tickets")
        )
        customer_groups = customer_groups.unionByName(
            fallback_keys, allowMissingColumns=True
        )
        candidates = candidates.unionByName(
            fallback_products.select(*candidates.columns)
        )
        candidate_count = candidate_count + fallback_count

    # Repartition by customer while the rows are still narrow, before joining the sort key arrays.
    customer_groups = customer_groups.repartition(
        choose_partition_count(df.sparkSession, affinity_metrics["rows"]), "customer_id"
    )
    top_k = _select_top_k(
        _join_product_lookup(
            customer_groups.sortWithinPartitions("customer_id"),
            top_keys_by_group,
            "shelf",
            candidate_count,
        ),
        k,
    )
    # A non-outer explode adds a filter that would recompute every array. The final join drops the empty ones.
    recommendations = (
        top_k.join(model.customers, "customer_id", "left")
        .select(
            "customer_id",
            "customer_offset",
            F.posexplode_outer("picks").alias("place", "pick"),
        )
        .withColumn("overall_rank", F.pmod("pick", 1 << _RANK_BITS))
    )
    return _join_product_lookup(
        recommendations,
        candidates.drop("shelf", "rank").distinct(),
        "overall_rank",
        candidate_count,
    ).select(
        "customer_id",
        (F.col("place") + 1).alias("position"),
        "product_id",
        model.expected_rating().alias("predicted_rating"),
        (-F.shiftright("pick", _RANK_BITS) / 1000).alias("score"),
        F.when(F.col("pick") < F.col("ticket"), "favourite_category")
        .otherwise("top_rated")
        .alias("reason"),
    )


def score_products(df: DataFrame, model: RatingModel) -> DataFrame:
    """Return each product's most frequent category, rating offset and base score (``merit``)."""
    categories = (
        df.groupBy("product_id", "product_category")
        .count()
        .groupBy("product_id")
        .agg(mode_from_counts("product_category", "count").alias("product_category"))
    )
    # Subtract about one standard error so that a few high ratings cannot put a product at the top.
    lower_bound = F.col("product_offset") - 1 / F.sqrt(F.col("review_count") + 1)
    base_score = F.round(
        lower_bound + POPULARITY_BONUS * F.log("review_count"), 2
    ).alias("merit")
    products = model.products.join(categories, "product_id")
    return products.select(
        "product_id", "product_category", "product_offset", base_score
    )


def _rank_products_by_group(products: DataFrame) -> DataFrame:
    """Return one row per product and group, with its 1-based ``rank`` by base score and its pre-bonus sort key."""
    group = F.explode(
        F.array_compact(
            F.array(
                F.lit(_GLOBAL_GROUP), F.concat(F.lit("category "), "product_category")
            )
        )
    )
    bucket_columns = {
        "demerit": -F.col("merit"),
        "lot": F.pmod(F.xxhash64("product_id"), _NUM_BUCKETS),
    }
    bucketed = products.withColumn("shelf", group).withColumns(bucket_columns)
    ranked = with_running_total(
        bucketed, ["shelf"], list(bucket_columns), ["product_id"], F.lit(1)
    )
    rank = F.col("running_total")
    overall_rank = F.max(F.when(F.col("shelf") == _GLOBAL_GROUP, rank)).over(
        Window.partitionBy("product_id")
    )
    sort_key = F.shiftleft(
        F.rint(1000 * F.col("demerit")).cast("long"), _RANK_BITS
    ) + F.col("overall_rank")
    return ranked.withColumn("overall_rank", overall_rank).select(
        "shelf",
        rank.alias("rank"),
        "product_id",
        "product_offset",
        "overall_rank",
        sort_key.alias("ticket"),
    )


def _join_reviewed_ranks(ratings: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each customer-product rating to the product's ``rank`` in each of its groups."""
    return salted_join(
        ratings, rankings.select("product_id", "shelf", "rank"), ["product_id"]
    )


def _compute_customer_affinities(reviewed: DataFrame) -> DataFrame:
    """Return each customer's global and preferred category groups, with a ``bonus`` in thousandths of a star.

    ``reach`` counts the products reviewed in the group, and ``taken`` is a bitmask of those in the top ranks.
    """
    # Sum ratings as whole thousandths so that the result does not depend on row order.
    scaled_rating = F.rint(
        1000
        * (mean_rating_from_totals() - NEUTRAL_RATING)
        / (MAX_RATING - NEUTRAL_RATING)
    )
    affinity = F.rint(CATEGORY_BONUS * F.sum(scaled_rating) / (F.count("*") + 1)).cast(
        "long"
    )
    rank_bit = F.expr(f"IF(rank <= {_TOP_RANKS}, shiftleft(1L, int(rank) - 1), 0L)")
    return (
        reviewed.groupBy(*_CUSTOMER_GROUP_KEY)
        .agg(
            F.count("*").alias("reach"),
            F.when(F.col("shelf") == _GLOBAL_GROUP, 0)
            .otherwise(affinity)
            .alias("bonus"),
            F.bit_or(rank_bit).alias("taken"),
        )
        .filter((F.col("shelf") == _GLOBAL_GROUP) | (F.col("bonus") > 0))
    )


def _find_top_unreviewed_ranks(
    reviewed: DataFrame, row_count: int, affinities: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` unreviewed ranks and the ``bonus`` for each customer and group in ``affinities``.

    Each such rank is at most ``k`` positions after the start of the ranking or after a reviewed
    product, and cannot exceed ``k`` plus the number of products the customer reviewed in the group.
    """
    reviewed_ranks = salted_join(
        reviewed.select(*_CUSTOMER_GROUP_KEY, "rank"),
        affinities,
        _CUSTOMER_GROUP_KEY,
        row_count=row_count,
    )
    max_rank = F.col("reach") + k
    following_ranks = F.posexplode(
        F.sequence("rank", F.least(F.col("rank") + k, max_rank))
    ).alias("distance", "rank")
    candidate_ranks = (
        reviewed_ranks.filter(F.col("rank") <= max_rank)
        .unionByName(affinities.withColumn("rank", F.lit(0)))
        .select(*_CUSTOMER_GROUP_KEY, "bonus", following_ranks)
        .groupBy(*_CUSTOMER_GROUP_KEY, "bonus", "rank")
        .agg(F.min("distance").alias("distance"))
    )
    return top_per_group(
        candidate_ranks.filter(F.col("distance") > 0), _CUSTOMER_GROUP_KEY, ["rank"], k
    ).drop("distance", "position")


def _select_top_k(customer_groups: DataFrame, k: int) -> DataFrame:
    """Return each customer's top ``k`` bonus-adjusted sort keys across all groups as a sorted ``picks`` array.

    Where ``tickets`` is null, use the first ``k`` keys in ``front`` that are not set in the ``taken`` bitmask.
    """
    unreviewed_keys = F.filter(
        F.slice("front", 1, F.bit_count("taken") + k),
        lambda _, index: F.bit_get("taken", index) == 0,
    )
    boosted_keys = F.transform(
        "tickets", lambda sort_key: sort_key - F.shiftleft("bonus", _RANK_BITS)
    )
    # A window scans the sorted rows once, whereas a groupBy would sort them again along with their key arrays.
    customer_window = Window.partitionBy("customer_id").orderBy("customer_id")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    collected = customer_groups.withColumn(
        "tickets", F.coalesce("tickets", F.slice(unreviewed_keys, 1, k))
    ).select(
        "customer_id",
        F.row_number().over(customer_window).alias("row"),
        F.collect_list(boosted_keys).over(unbounded_window).alias("raised"),
        F.collect_list(F.when(F.col("bonus") > 0, F.col("tickets")))
        .over(unbounded_window)
        .alias("outdone"),
    )
    # Deduplicate: a product in a preferred category may also appear in the global group without its bonus.
    top_keys = F.slice(
        F.sort_array(F.array_except(F.flatten("raised"), F.flatten("outdone"))), 1, k
    )
    return collected.filter(F.col("row") == 1).select(
        "customer_id", top_keys.alias("picks")
    )


def _join_product_lookup(
    rows: DataFrame, table: DataFrame, key: str, product_count: int
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` of at most ``product_count`` products, broadcasting it if small enough."""
    if product_count <= BROADCAST_PRODUCTS:
        return rows.join(F.broadcast(table), key)
    return salted_join(rows, table, [key])
