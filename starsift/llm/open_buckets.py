"""Run an exact similarity join on the texts left unresolved after comparison with their buckets' pivots.

Most of these are dissimilar texts that share boilerplate, or outliers of a large component.

1. With shingles ordered by ascending frequency, two matching sets must share one in their prefixes (the
   prefix and positional filters of Xiao et al., WWW 2008). Texts with enough unique content are pruned here.
2. The texts that contain each such shingle are compared with a pivot, the most typical text among them.
3. The remaining texts are compared block by block within tasks, which emit only edges that merge components.

No step loses a match, and only the last takes more than linear time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.arrays import lengths_to_offsets
from starsift.llm.minhash import SimilarityConfig
from starsift.operators.components import connected_components
from starsift.operators.skew import HotKeys, salted_join, get_shuffle_partitions
from starsift.sources.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

# A task compares two blocks of about this many shingles; short texts count as MIN_TEXT_WEIGHT.
BLOCK_SHINGLES = 100_000
MIN_TEXT_WEIGHT = 100
# Maximum number of edges that one task contracts in memory.
EDGES_PER_TASK = 2_000_000


@dataclass(frozen=True)
class ConnectedComponents:
    """The ``component`` label of each ``node`` that has at least one edge so far."""

    labels: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> ConnectedComponents:
        """Compute connected components from an edge list with two node columns."""
        return cls(
            materialize(connected_components(edges, EDGES_PER_TASK), "components")
        )

    def joined_by(self, edges: DataFrame) -> ConnectedComponents:
        """Merge the components connected by additional edges."""
        return ConnectedComponents.of(self.labels.union(edges))

    def label(self, rows: DataFrame, name: str = "component") -> DataFrame:
        """Add the component of each row's ``node`` as column ``name``. An isolated node is its own component."""
        labeled = rows.join(self.labels.toDF("node", name), "node", "left")
        return labeled.withColumn(name, F.coalesce(name, "node"))


def verify_candidate_pairs(
    candidates: DataFrame, bodies: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct (``node``, ``pivot``) pairs whose exact shingle sets meet the Jaccard threshold."""

    @F.arrow_udf("boolean")
    def is_match(texts: pa.Array, pivots: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=2)(similarity.shingles)
        pairs = (
            (get_shingles(pivot.as_py()), get_shingles(text.as_py()))
            for text, pivot in zip(texts, pivots)
        )
        return pa.array([similarity.links(*pair) for pair in pairs], pa.bool_())

    pairs, count = materialize_counted(
        candidates.select("node", "pivot").distinct(), "pairs"
    )
    texts = bodies.select("node", "body")
    text_pairs = HotKeys.find(pairs, ["pivot"], count).join(
        pairs.join(texts, "node"), texts.toDF("pivot", "pivot_body")
    )
    return text_pairs.filter(is_match("body", "pivot_body")).select("node", "pivot")


def filter_unresolved_members(members: DataFrame, hot_buckets: HotKeys) -> DataFrame:
    """Keep the members of each ``bucket`` that spans more than one ``component``."""
    members = materialize(members, "members")
    bucket_status = members.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("is_open")
    )
    return hot_buckets.join(
        members,
        materialize(bucket_status.filter("is_open").select("bucket"), "open-buckets"),
    )


def resolve_components(
    texts: DataFrame, components: ConnectedComponents, similarity: SimilarityConfig
) -> ConnectedComponents:
    """Merge all components connected by a match in ``texts``, which has ``node``, ``component``, ``size`` (shingle count) and ``body``."""
    texts, count = materialize_counted(texts, "unsettled")
    if not count:
        return components
    postings, count = materialize_counted(
        _select_prefix_shingles(texts, similarity), "front-shingles"
    )
    if not count:
        return components

    hot_buckets = HotKeys.find(postings, ["bucket"], count)
    postings = materialize(
        _prune_candidates(postings, hot_buckets, similarity), "holders"
    )
    cross_component_pairs = postings.filter(
        F.col("component") != F.col("pivot_component")
    )
    components = components.joined_by(
        verify_candidate_pairs(cross_component_pairs, texts, similarity)
    )

    non_pivots = components.label(
        postings.filter(F.col("node") != F.col("pivot")).select(
            "bucket", "node", "pivot"
        )
    )
    remaining = (
        filter_unresolved_members(non_pivots, hot_buckets)
        .select("node", "pivot")
        .distinct()
    )
    remaining, count = materialize_counted(remaining, "remaining")
    if not count:
        return components
    texts = components.label(
        texts.drop("component").join(remaining, "node", "left_semi")
    )
    texts = materialize(ConnectedComponents.of(remaining).label(texts, "area"), "areas")
    return components.joined_by(
        _compare_blocks(_assign_block_pairs(texts, count), similarity)
    )


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's prefix shingles as ``bucket``: those that could be the rarest shared with a match in another component.

    ``rest`` counts that shingle and the text's more frequent ones, which is an upper bound on the overlap with such a match.
    """

    @F.arrow_udf("array<long>")
    def hash_shingles(bodies: pa.Array) -> pa.Array:
        shingle_sets = list(similarity.hashed_shingles(bodies))
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(hashes) for hashes in shingle_sets]),
            np.concatenate(shingle_sets).view(np.int64),
        )

    shingles = texts.select(
        "node", "component", F.explode(hash_shingles("body")).alias("bucket")
    )
    shingle_stats = shingles.groupBy("bucket").agg(
        F.count("*").alias("holders"),
        (F.min("component") != F.max("component")).alias("is_open"),
    )
    shared_shingles, metrics = materialize_with_metrics(
        shingle_stats.filter(F.col("holders") > 1),
        "shared-shingles",
        holders=F.coalesce(F.sum("holders"), F.lit(0)),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    return (
        HotKeys.among(shared_shingles, ["bucket"], "holders", metrics["holders"])
        .join(shingles.drop("component"), shared_shingles)
        .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
        .join(texts.select("node", "component", "size"), "node")
        .filter(
            F.col("is_open")
            & similarity.is_reached(F.col("rest"), F.col("size"), F.col("rest"))
        )
        .select("bucket", "node", "component", "size", "rest")
    )


def _prune_candidates(
    holders: DataFrame, hot_buckets: HotKeys, similarity: SimilarityConfig
) -> DataFrame:
    """Drop candidates whose best-case similarity in their bucket is below the threshold, and add its most typical text as ``pivot``."""
    bucket_stats = holders.groupBy("bucket").agg(
        F.min("size").alias("least_size"),
        F.max("rest").alias("most_rest"),
        F.max(F.struct(F.col("rest") / F.col("size"), "node", "component")).alias(
            "typical"
        ),
    )
    return (
        hot_buckets.join(holders, materialize(bucket_stats, "best-partners"))
        .filter(
            similarity.is_reached(
                F.least("rest", "most_rest"), F.col("size"), F.col("least_size")
            )
        )
        .withColumns(
            {
                "pivot": F.col("typical.node"),
                "pivot_component": F.col("typical.component"),
            }
        )
        .select("bucket", "node", "component", "pivot", "pivot_component")
    )


def _assign_block_pairs(texts: DataFrame, row_count: int) -> DataFrame:
    """Hash-partition the texts of each ``area`` into blocks, and replicate them to each (``low``, ``high``) block pair.

    The last blocks are reserved for the area's largest component, so they need not be compared with each other.
    """
    weight = F.greatest("size", F.lit(MIN_TEXT_WEIGHT)) / BLOCK_SHINGLES
    component_weights = texts.groupBy("area", "component").agg(
        F.sum(F.least(weight, F.lit(1))).alias("weight")
    )
    block_counts = component_weights.groupBy("area").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil(F.max("weight")).alias("inner"),
        F.greatest(F.ceil(F.sum("weight") - F.max("weight")), F.lit(1)).alias("outer"),
    )
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(
        in_largest, num_outer + F.pmod(F.xxhash64("node"), num_inner)
    ).otherwise(F.pmod(F.xxhash64("node"), num_outer))
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return (
        salted_join(
            texts,
            materialize(block_counts, "area-blocks"),
            ["area"],
            row_count=row_count,
        )
        .withColumn("partner", F.explode(partner_blocks))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select(
            "area",
            "low",
            "high",
            (block == F.col("low")).alias("is_low"),
            "node",
            "component",
            "body",
        )
    )


def _compare_blocks(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare every text in the low block with every text in the high block, and return one edge per component merge."""

    def compare_block_pair(key: tuple, table: pa.Table) -> pa.Table:
        bodies = table["body"].combine_chunks()
        components = table["component"].to_numpy().copy()
        is_low = table["is_low"].to_numpy()
        low_rows = np.flatnonzero(is_low)
        high_rows = np.flatnonzero(is_low if key[1] == key[2] else ~is_low)
        shingle_sets = list(similarity.hashed_shingles(bodies))
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        ids_by_row = np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1])
        high_ids = np.concatenate(
            [shingle_ids[:0], *(ids_by_row[row] for row in high_rows)]
        )
        high_offsets = lengths_to_offsets(sizes[high_rows])[:-1]

        edges = []
        shingle_mask = np.zeros(len(unique_shingles), np.int32)
        for left in low_rows:
            if (components[high_rows] == components[left]).all():
                continue
            shingle_mask[ids_by_row[left]] = 1
            overlaps = np.add.reduceat(
                shingle_mask[high_ids], high_offsets, dtype=np.int32
            ).astype(np.int64)
            shingle_mask[ids_by_row[left]] = 0
            for right in high_rows[
                similarity.is_reached(overlaps, sizes[left], sizes[high_rows])
                & (components[high_rows] != components[left])
            ]:
                pair = (
                    similarity.shingles(bodies[row].as_py()) for row in (left, right)
                )
                if components[right] != components[left] and similarity.links(*pair):
                    components[components == components[right]] = components[left]
                    edges.append((left, right))
        endpoints = table["node"].to_numpy()[np.array(edges, np.intp).reshape(-1, 2)]
        return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})

    # An explicit partition count stops AQE from coalescing these small but CPU-intensive groups.
    repartitioned = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "area", "low", "high"
    )
    return repartitioned.groupBy("area", "low", "high").applyInArrow(
        compare_block_pair, "node long, other long"
    )
