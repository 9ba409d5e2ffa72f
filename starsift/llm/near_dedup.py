"""Cluster near-duplicates using MinHash LSH, exact Jaccard verification and connected components.

A single LSH bucket may hold a third of the corpus, so its pairs are never enumerated:

1. Exact duplicates are collapsed into one node.
2. Each bucket member is compared with one pivot, which resolves nearly every bucket.
3. Members of buckets that still span several components are passed to
   :mod:`starsift.llm.open_buckets`, which runs an exact similarity join on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.columns import (
    nest_row,
    row_hash,
    text,
    text_bytes,
    text_digest,
    unnest_row,
)
from starsift.llm.minhash import CirculantMinHash, SimilarityConfig
from starsift.llm.open_buckets import (
    ConnectedComponents,
    verify_candidate_pairs,
    filter_unresolved_members,
    resolve_components,
)
from starsift.operators.ranking import top_per_group
from starsift.operators.skew import HotKeys, KeySet, salted_join
from starsift.sources.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that
    is the row's own id. It is null only if the component has no non-null id. Null, empty and blank
    texts have no shingles and match nothing. Duplicate rows get the same result.
    """
    corpus = _Corpus.sign(docs, similarity)
    labeled = corpus.hot_texts.join(
        corpus.rows, _select_representatives(corpus), "left"
    )
    component_id = F.when(F.col("size") > 0, F.col("keeper.first_id")).otherwise(
        F.col("doc_id")
    )
    return labeled.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one full row per component, one with the smallest id, plus all rows that have no words."""
    duplicates = _select_representatives(_Corpus.sign(docs, similarity)).filter(
        F.col("digest") != F.col("keeper.digest")
    )
    has_words = text().rlike(r"\S")
    order_by = [F.asc_nulls_last("row.doc_id"), row_hash(docs.schema)]
    exact_deduped = top_per_group(
        nest_row(docs.filter(has_words), digest=text_digest()), ["digest"], order_by, 1
    )
    return unnest_row(
        exact_deduped.join(duplicates.select("digest"), "digest", "left_anti")
    ).union(docs.filter(~has_words))


@dataclass(frozen=True)
class _Corpus:
    """Documents, their ``rows`` (id, digest, shingle count), and a node with an id and band keys per distinct non-blank text."""

    docs: DataFrame
    similarity: SimilarityConfig
    rows: DataFrame
    nodes: DataFrame
    row_count: int
    hot_texts: HotKeys

    @classmethod
    def sign(cls, docs: DataFrame, similarity: SimilarityConfig) -> _Corpus:
        @F.arrow_udf("size long, bands array<long>")
        def compute_band_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            minhash = CirculantMinHash(similarity)
            for texts in batches:
                sizes, signatures = zip(
                    *(
                        (len(s), minhash.signature(s))
                        for s in similarity.hashed_shingles(texts)
                    )
                )
                keys = minhash.band_keys(np.stack(signatures))
                bands = pa.ListArray.from_arrays(
                    similarity.bands * np.arange(len(texts) + 1), keys.ravel()
                )
                yield pa.StructArray.from_arrays(
                    [pa.array(sizes, pa.int64()), bands], ["size", "bands"]
                )

        hashed_docs = docs.select(
            "doc_id",
            text_digest().alias("digest"),
            compute_band_keys(text_bytes()).alias("signed"),
        )
        rows, row_count = materialize_counted(
            hashed_docs.select("doc_id", "digest", "signed.*"), "signatures"
        )
        distinct_texts = (
            rows.filter(F.col("size") > 0)
            .groupBy("digest", "size", "bands")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        )
        # Materialize the generated node ids so that they stay stable if an executor is lost.
        nodes = materialize(
            distinct_texts.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )
        hot_texts = HotKeys.among(nodes, ["digest"], "copies", row_count)
        return cls(docs, similarity, rows.drop("bands"), nodes, row_count, hot_texts)

    def bodies(self, node_ids: DataFrame) -> DataFrame:
        """Materialize ``node``, ``size`` and the text (as ``body``) for the nodes in ``node_ids``."""
        candidates = self.nodes.join(node_ids.select("node").distinct(), "node").select(
            "digest", "node", "size"
        )
        candidates, count = materialize_counted(candidates, "candidates")
        texts = self.docs.select(
            text_digest().alias("digest"), text_bytes().alias("body")
        )
        short_digest = F.xxhash64("digest").alias("short_digest")
        texts = KeySet(candidates.select(short_digest), count).filter(
            texts.select("*", short_digest), has_hot_keys=True
        )
        node_texts = texts.dropDuplicates(["digest"]).join(candidates, "digest")
        return materialize(node_texts.select("node", "size", "body"), "texts")


def _select_representatives(corpus: _Corpus) -> DataFrame:
    """Map each text's ``digest`` to its component's representative, a ``keeper`` struct with ``first_id`` and ``digest``."""
    labeled = _cluster_texts(corpus).label(
        corpus.nodes.select("node", "digest", "first_id")
    )
    labeled = materialize(labeled, "classes")
    representatives = labeled.groupBy("component").agg(
        F.min(F.struct(F.isnull("first_id"), "first_id", "digest")).alias("keeper")
    )
    return salted_join(
        labeled, representatives, ["component"], row_count=corpus.row_count
    ).select("digest", "keeper")


def _cluster_texts(corpus: _Corpus) -> ConnectedComponents:
    node_buckets = corpus.nodes.select("node", F.explode("bands").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    buckets, metrics = materialize_with_metrics(
        bucket_stats.filter(F.col("members") > 1),
        "buckets",
        members=F.coalesce(F.sum("members"), F.lit(0)),
    )
    hot_buckets = HotKeys.among(buckets, ["bucket"], "members", metrics["members"])
    members = materialize(
        hot_buckets.join(node_buckets, buckets.drop("members")), "bucket-members"
    )

    bodies = corpus.bodies(members)
    non_pivots = members.filter(F.col("node") != F.col("pivot"))
    components = ConnectedComponents.of(
        verify_candidate_pairs(non_pivots, bodies, corpus.similarity)
    )
    unresolved = (
        filter_unresolved_members(components.label(non_pivots), hot_buckets)
        .select("node", "component")
        .distinct()
    )
    return resolve_components(
        bodies.join(unresolved, "node"), components, corpus.similarity
    )
