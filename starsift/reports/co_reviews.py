"""Products that are reviewed by the same customers, counted exactly.

Pairing the products of each customer costs the square of their number, which is out of the
question for somebody who has reviewed a good part of the catalog. So only *ordinary* customers,
those with a bounded number of products, are paired. The *prolific* ones are counted just as
exactly, in three steps:

* Products reviewed by the same set of prolific customers form a *circle*. How many prolific
  customers two products share depends only on their circles.
* The circles of each prolific customer are compared block by block inside tasks, which keep only
  the closest few of each. Their pairs never reach a shuffle or a file.
* The products of a circle tie as partners of a product with which they share no ordinary
  customer, and ties go to the least id. Only a circle's first few products can win that way.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.cleaning import filter_known_customer
from starsift.operators.ranking import top_per_group
from starsift.operators.skew import (
    choose_partition_count,
    salted_join,
    get_shuffle_partitions,
)
from starsift.sources.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

# An ordinary customer has no more products than the square root of all links, kept within this range.
PAIRED_PRODUCTS = (100, 2_000)
MIN_SHARED_CUSTOMERS = 2
# A task compares two blocks of about this many circles.
BLOCK_CIRCLES = 2_500

_CUSTOMER_BATCH_SIZE = 1_024
_PRODUCT_PAIR_COLUMNS = ("product_id", "other_product_id")
_CUSTOMER_SET_PAIR_COLUMNS = ("circle", "other_circle")


def co_reviewed_products(
    df: DataFrame, k: int = 5, max_paired: int | None = None
) -> DataFrame:
    """List for each product the ``k`` others with which it shares the most customers, at least two.

    ``jaccard`` is the shared part of the two audiences together. ``max_paired`` only divides the
    work between two exact methods and has no effect on the result.
    """
    links, link_count = materialize_counted(
        filter_known_customer(df).select("customer_id", "product_id").distinct(),
        "links",
    )
    if max_paired is None:
        max_paired = min(
            max(math.isqrt(link_count), PAIRED_PRODUCTS[0]), PAIRED_PRODUCTS[1]
        )
    reach = (
        links.groupBy("customer_id")
        .agg(F.count("*").alias("reach"))
        .filter(F.col("reach") > 1)
    )
    is_prolific = F.col("reach") > max_paired
    baskets, found = materialize_with_metrics(
        salted_join(links, reach, ["customer_id"], row_count=link_count),
        "baskets",
        prolific=F.count_if(is_prolific),
    )
    # Pairing multiplies rows, so its task count is fixed here and not cut down to the size of its input.
    tasks = choose_partition_count(df.sparkSession, link_count)
    if found["prolific"]:
        shared = _count_all_shared_customers(
            baskets.filter(~is_prolific), baskets.filter(is_prolific), k, tasks
        )
    else:
        shared = _symmetrize_pairs(
            _count_shared_regular_customers(baskets, tasks), _PRODUCT_PAIR_COLUMNS
        )

    strong = shared.filter(F.col("shared_customers") >= MIN_SHARED_CUSTOMERS)
    partners, partner_count = materialize_counted(
        top_per_group(
            strong, ["product_id"], [F.desc("shared_customers"), "other_product_id"], k
        ),
        "partners",
    )
    audiences = links.groupBy("product_id").agg(F.count("*").alias("audience"))
    other_audiences = audiences.toDF("other_product_id", "other_audience")
    either = F.col("audience") + F.col("other_audience") - F.col("shared_customers")
    return (
        salted_join(
            partners, other_audiences, ["other_product_id"], row_count=partner_count
        )
        .join(audiences, "product_id")
        .select(
            "product_id",
            "position",
            "other_product_id",
            "shared_customers",
            (F.col("shared_customers") / either).alias("jaccard"),
        )
    )


def _count_shared_regular_customers(
    baskets: DataFrame, tasks: int, *carried: str
) -> DataFrame:
    """Count the ordinary customers of each pair of products, lesser id first, with both sides' ``carried``."""
    own = ("product_id", *carried)
    other = tuple(f"other_{name}" for name in own)
    left = baskets.select("customer_id", *own).repartition(tasks, "customer_id")
    return (
        left.join(left.toDF("customer_id", *other), "customer_id")
        .filter(F.col("product_id") < F.col("other_product_id"))
        .groupBy(*own, *other)
        .agg(F.count("*").alias("shared_customers"))
    )


def _count_all_shared_customers(
    ordinary: DataFrame, prolific: DataFrame, k: int, tasks: int
) -> DataFrame:
    """Count all shared customers for every pair that can be among a product's first ``k``."""
    circles, (members, member_count) = _build_customer_sets(prolific)
    pairs, pair_count = materialize_counted(
        _count_regular_pairs_with_sets(ordinary, members, tasks), "pairs"
    )
    overlaps = _count_customer_set_overlaps(
        circles,
        pairs.select(*_CUSTOMER_SET_PAIR_COLUMNS)
        .filter(F.col("circle").isNotNull())
        .distinct(),
    )

    paired = salted_join(
        pairs, overlaps, _CUSTOMER_SET_PAIR_COLUMNS, "left", row_count=pair_count
    ).select(
        *_PRODUCT_PAIR_COLUMNS,
        (F.col("shared_customers") + F.zeroifnull("overlap")).alias("shared_customers"),
    )
    # One more than k, because a product may find itself among them.
    best = _top_products_per_customer_set(
        _find_nearest_customer_sets(circles, k + 1), members, k + 1
    )
    unpaired = salted_join(members, best, ["circle"], row_count=member_count)
    # A pair that is found both ways has its full count only among the paired ones.
    return (
        _symmetrize_pairs(paired, _PRODUCT_PAIR_COLUMNS)
        .unionByName(
            unpaired.select(
                *_PRODUCT_PAIR_COLUMNS, F.col("overlap").alias("shared_customers")
            )
        )
        .filter(
            (F.col("product_id") != F.col("other_product_id"))
            & (F.col("shared_customers") >= MIN_SHARED_CUSTOMERS)
        )
        .groupBy(*_PRODUCT_PAIR_COLUMNS)
        .agg(F.max("shared_customers").alias("shared_customers"))
    )


def _build_customer_sets(
    prolific: DataFrame,
) -> tuple[DataFrame, tuple[DataFrame, int]]:
    """Store each ``circle`` with its ``customers``, busiest last; and store and count each product's circle.

    A circle is named by its number of customers and its first product.
    """
    customers = F.sort_array(F.collect_list(F.struct("reach", "customer_id")))[
        "customer_id"
    ].alias("customers")
    audiences = (
        prolific.groupBy("product_id")
        .agg(customers)
        .withColumn("digest", F.sha2(F.to_json("customers"), 256))
    )
    audiences, count = materialize_counted(audiences, "prolific-audiences")
    name = F.struct(
        F.size(F.first("customers")).alias("size"), F.min("product_id").alias("first")
    )
    named = audiences.groupBy("digest").agg(
        name.alias("circle"), F.first("customers").alias("customers")
    )
    circles = materialize(named, "circles")
    members = salted_join(
        audiences.drop("customers"),
        circles.drop("customers"),
        ["digest"],
        row_count=count,
    )
    return circles.drop("digest"), materialize_counted(
        members.drop("digest"), "members"
    )


def _count_regular_pairs_with_sets(
    ordinary: DataFrame, members: DataFrame, tasks: int
) -> DataFrame:
    """Count the ordinary customers of pairs, and add the two circles, lesser first, where both have one."""
    pairs = _count_shared_regular_customers(
        salted_join(ordinary, members, ["product_id"], "left"), tasks, "circle"
    )
    in_circles = F.col("circle").isNotNull() & F.col("other_circle").isNotNull()
    # A pair with one ordinary customer matters only if prolific ones can add to it.
    return pairs.filter(
        in_circles | (F.col("shared_customers") >= MIN_SHARED_CUSTOMERS)
    ).withColumns(
        {
            "circle": F.when(in_circles, F.least(*_CUSTOMER_SET_PAIR_COLUMNS)),
            "other_circle": F.when(in_circles, F.greatest(*_CUSTOMER_SET_PAIR_COLUMNS)),
        }
    )


def _top_products_per_customer_set(
    closest: DataFrame, members: DataFrame, count: int
) -> DataFrame:
    """Give each circle the ``count`` products with which it shares the most prolific customers."""
    firsts = top_per_group(members, ["circle"], ["product_id"], count)
    offered = firsts.select("circle", "product_id").toDF(
        "other_circle", "other_product_id"
    )
    closest, row_count = materialize_counted(closest, "closest-circles")
    offers = salted_join(closest, offered, ["other_circle"], row_count=row_count)
    return top_per_group(
        offers, ["circle"], [F.desc("overlap"), "other_product_id"], count
    )


def _count_customer_set_overlaps(circles: DataFrame, wanted: DataFrame) -> DataFrame:
    """Count the shared customers of the ``wanted`` pairs, by looking those of the smaller circle up in the other."""
    memberships = circles.select("circle", F.explode("customers").alias("customer"))
    asked, count = materialize_counted(
        salted_join(wanted, memberships, ["circle"]), "lookups"
    )
    on = ["other_circle", "customer"]
    found = salted_join(asked, memberships.toDF(*on), on, row_count=count)
    return found.groupBy(*_CUSTOMER_SET_PAIR_COLUMNS).agg(F.count("*").alias("overlap"))


def _find_nearest_customer_sets(circles: DataFrame, count: int) -> DataFrame:
    """Give each circle the ``count`` circles, itself included, with which it shares the most customers, at least two.

    Under each customer, circles are compared by the busier customers only. A pair thus has its full
    count under the least busy one that it shares, and the busiest of a circle needs no comparison.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("first")
        own, others = (
            np.flatnonzero(table[side].to_numpy()) for side in ("is_own", "is_other")
        )
        lists = table["busier"].combine_chunks()
        rows = lists.value_parent_indices().to_numpy()
        columns = lists.flatten().dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(columns)[columns] > 1
        rows = rows[is_shared]
        columns = np.unique(columns[is_shared], return_inverse=True)[1]

        overlaps = np.ones((len(own), len(others)), np.int64)
        for start in range(0, columns.max(initial=-1) + 1, _CUSTOMER_BATCH_SIZE):
            here = (columns >= start) & (columns < start + _CUSTOMER_BATCH_SIZE)
            holds = np.zeros((len(table), columns[here].max() + 1 - start), np.float32)
            holds[rows[here], columns[here] - start] = 1
            overlaps += (holds[own] @ holds[others].T).astype(np.int64)
        itself, *diagonal = np.intersect1d(own, others, return_indices=True)
        overlaps[tuple(diagonal)] = 1 + lists.value_lengths().to_numpy()[itself]

        order = np.sort(np.arange(len(others)) - overlaps * len(others), axis=1)[
            :, :count
        ]
        near, place = np.nonzero(order < -len(others))
        far = order[near, place] % max(len(others), 1)
        ends = (table["circle"].take(own[near]), table["circle"].take(others[far]))
        return pa.table(
            [*ends, overlaps[near, far]], [*_CUSTOMER_SET_PAIR_COLUMNS, "overlap"]
        )

    size = F.col("circle.size")
    entries = circles.select(
        "*", F.posexplode(F.slice("customers", 1, size - 1)).alias("place", "customer")
    ).select(
        "customer",
        "circle",
        "circle.first",
        F.slice("customers", F.col("place") + 2, size).alias("busier"),
    )
    blocks = entries.groupBy("customer").agg(
        F.ceil(F.count("*") / BLOCK_CIRCLES).alias("blocks")
    )
    home = F.pmod(F.xxhash64("first"), "blocks")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda block: F.array(F.array(home, block), F.array(block, home)),
    )
    placed = (
        salted_join(entries, blocks, ["customer"])
        .withColumn("meeting", F.explode(F.array_distinct(F.flatten(meetings))))
        .withColumns(
            {
                "is_own": F.col("meeting")[0] == home,
                "is_other": F.col("meeting")[1] == home,
            }
        )
        .repartition(
            get_shuffle_partitions(circles.sparkSession), "customer", "meeting"
        )
    )
    schema = (
        circles.select("circle", "circle", F.lit(None).cast("long"))
        .toDF(*_CUSTOMER_SET_PAIR_COLUMNS, "overlap")
        .schema
    )
    compared = placed.groupBy("customer", "meeting").applyInArrow(compare, schema)
    overlaps = compared.groupBy(*_CUSTOMER_SET_PAIR_COLUMNS).agg(
        F.max("overlap").alias("overlap")
    )
    return top_per_group(
        overlaps, ["circle"], [F.desc("overlap"), "other_circle.first"], count
    ).drop("position")


def _symmetrize_pairs(pairs: DataFrame, sides: tuple[str, str]) -> DataFrame:
    """Add the mirror image of each pair whose two sides differ."""
    first, second = sides

    def pair(left: str, right: str) -> Column:
        return F.struct(F.col(left).alias(first), F.col(right).alias(second))

    forth = pair(first, second)
    back = pair(second, first)
    ways = F.when(F.col(first) == F.col(second), F.array(forth)).otherwise(
        F.array(forth, back)
    )
    return pairs.select(
        F.inline(ways), *(name for name in pairs.columns if name not in sides)
    )
