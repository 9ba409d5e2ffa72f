"""Topic modelling with spherical k-means over the words in review headlines and bodies.

Every iteration uses all reviews. Words are hashed into buckets (``slot``), so the model size does
not depend on the vocabulary. Initialization is hash-based and each iteration only sums integers, so
the topics do not depend on how the reviews are partitioned.

Training starts with several clusters per topic and then merges the most similar ones. This
recombines large topics that were split, while small, distinct topics stay separate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.measures import (
    is_positive,
    mean_helpfulness,
    review_count,
    fraction_where,
)
from starsift.functions.text import review_text, tokenize_text
from starsift.operators.ranking import top_per_group
from starsift.sources.workspace import materialize, materialize_counted

NUM_TOPICS = 16
NUM_TERM_BUCKETS = 1 << 17
CLUSTERS_PER_TOPIC = 4
# Passes over all reviews before the clusters are merged, and again after.
TRAINING_ITERATIONS = 3

_NUM_CATEGORY_BUCKETS = 256
# Weight of a term that carries no category information. With a single category, this is the only contribution.
_BASE_WEIGHT = 0.01
# A term must appear in about this many additional reviews to reach half its full weight.
_WEIGHT_SHRINKAGE = 5
# Minimum score relative to a topic's best word. Weaker words would only add noise to its label.
_MIN_TOP_WORD_WEIGHT = 0.05
_METRIC_COLUMNS = ("star_rating", "helpfulness_ratio")
# Number of reviews scored at once, small enough for their scores to fit in the CPU cache.
_SCORING_BATCH_SIZE = 1024

# Maps each review's term buckets in a batch to a cluster id, or null.
_ClusterAssigner = Callable[[pa.Array], pa.Array]


def review_topics(
    df: DataFrame, topics: int = NUM_TOPICS, top_words: int = 8, seed: int = 0
) -> DataFrame:
    """Return each topic's most distinctive words, and the volume, rating and helpfulness of its reviews.

    Each review is counted once, under its main topic. Reviews containing only stop words or words
    found in no other review are grouped under a null ``topic``. Requires ``review_headline``,
    ``review_body`` and ``product_category``.
    """
    category_bucket = F.pmod(F.hash("product_category"), _NUM_CATEGORY_BUCKETS).alias(
        "category"
    )
    tokenized = df.select(
        _tokenize_without_stop_words(review_text()).alias("words"),
        category_bucket,
        *_METRIC_COLUMNS,
    )
    documents, document_count = materialize_counted(
        tokenized.withColumn("slots", F.transform("words", _term_bucket)),
        "review-words",
    )
    term_weights = materialize(_compute_term_weights(documents), "word-weights")
    weights = np.zeros(NUM_TERM_BUCKETS, np.float32)
    weights_table = term_weights.toArrow()
    weights[weights_table["slot"].to_numpy()] = weights_table["weight"].to_numpy()

    num_clusters = topics * CLUSTERS_PER_TOPIC
    assign = _make_initial_assigner(weights, num_clusters, seed)
    for iteration in range(2 * TRAINING_ITERATIONS):
        centroids = _compute_centroids(documents, assign, num_clusters, weights)
        assign = _make_nearest_centroid_assigner(
            (
                _merge_similar_centroids(centroids, topics)
                if iteration == TRAINING_ITERATIONS
                else centroids
            ),
            weights,
        )

    assigned = documents.withColumn("topic", F.arrow_udf(assign, "int")("slots"))
    report = assigned.groupBy("topic").agg(
        review_count(),
        (F.count("*") / document_count).alias("review_share"),
        F.avg("star_rating").alias("average_rating"),
        fraction_where(is_positive()).alias("positive_share"),
        mean_helpfulness(),
    )
    labelled = _label_topics(assigned, term_weights, top_words).join(
        report, "topic", "right"
    )
    return materialize(labelled, "topics").orderBy(F.desc("review_count"), "topic")


def _tokenize_without_stop_words(text: Column) -> Column:
    """Return distinct words, excluding stop words. Avoids ``array_except``, which would rehash them for every row."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return F.array_distinct(
        F.filter(tokenize_text(text), lambda word: ~word.isin(stop_words))
    )


def _term_bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), NUM_TERM_BUCKETS)


def _compute_term_weights(documents: DataFrame) -> DataFrame:
    """Weight each term bucket by the KL divergence, in nats, of its category distribution from the overall one.

    Frequency alone cannot distinguish filler words from those of the largest topic, but filler is
    spread evenly across categories. Categories are hashed into a fixed number of buckets for this.
    """
    category_sizes = dict(
        documents.groupBy("category").agg(F.sum(F.size("slots"))).collect()
    )
    category_shares = F.lit(
        [
            category_sizes.get(category, 0) / max(sum(category_sizes.values()), 1)
            for category in range(_NUM_CATEGORY_BUCKETS)
        ]
    )
    count, total = F.col("count"), F.sum("count")
    # Cast to decimal so that the sum does not depend on row order.
    contribution = (count * F.log(count / category_shares[F.col("category")])).cast(
        "decimal(28, 6)"
    )
    # Bias correction: each additional category that a term occurs in adds about half a nat by chance alone.
    divergence = F.greatest(
        (F.sum(contribution).cast("double") - (F.count("*") - 1) / 2) / total
        - F.log(total),
        F.lit(0),
    )
    weight = (divergence + _BASE_WEIGHT) * (total - 1) / (total - 1 + _WEIGHT_SHRINKAGE)
    counts = (
        documents.select("category", F.explode("slots").alias("slot"))
        .groupBy("slot", "category")
        .count()
    )
    return counts.groupBy("slot").agg(weight.alias("weight"))


def _make_initial_assigner(
    weights: np.ndarray, num_clusters: int, seed: int
) -> _ClusterAssigner:
    """Build the initial assigner, which clusters reviews by weighted MinHash of their terms."""
    rng = np.random.RandomState(seed)
    priorities = (weights**2 / rng.exponential(size=len(weights))).astype(np.float32)
    term_clusters = rng.randint(num_clusters, size=len(weights), dtype=np.int32)

    def assign_initial_cluster(buckets: pa.Array) -> pa.Array:
        flat_buckets = buckets.flatten().to_numpy()
        row_indices = buckets.value_parent_indices().to_numpy()
        max_priorities = np.zeros(len(buckets), np.float32)
        assignments = np.zeros(len(buckets), np.int32)
        np.maximum.at(max_priorities, row_indices, priorities[flat_buckets])
        np.maximum.at(
            assignments,
            row_indices,
            term_clusters[flat_buckets]
            * (priorities[flat_buckets] == max_priorities[row_indices]),
        )
        return pa.array(assignments, mask=max_priorities == 0)

    return assign_initial_cluster


def _make_nearest_centroid_assigner(
    centroids: np.ndarray, weights: np.ndarray
) -> _ClusterAssigner:
    """Build an assigner that picks the centroid with the highest cosine similarity, or null if no terms overlap.

    Scores are accumulated for all clusters at once, one term position at a time. Reviews are sorted
    by descending length, so those with a term at the current position always form a prefix.
    """
    active_buckets = np.flatnonzero(weights)
    # One row per active bucket, plus a final zero row for all others. With no centroids, every score is zero.
    term_scores = np.zeros(
        (len(active_buckets) + 1, max(len(centroids), 1)), np.float32
    )
    term_scores[:-1, : len(centroids)] = (
        _l2_normalize(centroids)[:, active_buckets] * weights[active_buckets]
    ).T
    bucket_to_row = np.full(NUM_TERM_BUCKETS, len(active_buckets), np.int32)
    bucket_to_row[active_buckets] = np.arange(len(active_buckets))

    def assign_nearest_cluster(buckets: pa.Array) -> pa.Array:
        term_rows = bucket_to_row[buckets.flatten().to_numpy()]
        lengths = buckets.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        longest_first = np.argsort(-lengths)
        max_scores = np.zeros(len(buckets))
        assignments = np.zeros(len(buckets), np.int32)
        for batch_start in range(0, len(buckets), _SCORING_BATCH_SIZE):
            row_indices = longest_first[batch_start : batch_start + _SCORING_BATCH_SIZE]
            scores = np.zeros((len(row_indices), term_scores.shape[1]))
            batch_offsets = offsets[row_indices]
            for position, active_count in enumerate(
                np.searchsorted(
                    -lengths[row_indices], -np.arange(lengths[row_indices[0]])
                )
            ):
                scores[:active_count] += term_scores.take(
                    term_rows[batch_offsets[:active_count] + position], axis=0
                )
            assignments[row_indices] = scores.argmax(axis=1)
            max_scores[row_indices] = scores[
                np.arange(len(row_indices)), assignments[row_indices]
            ]
        return pa.array(assignments, mask=max_scores == 0)

    return assign_nearest_cluster


def _compute_centroids(
    documents: DataFrame,
    assign: _ClusterAssigner,
    num_clusters: int,
    weights: np.ndarray,
) -> np.ndarray:
    """Sum the weighted term counts of each non-empty cluster, collecting at most one count per cluster and bucket.

    Each task counts terms as it assigns its reviews, which avoids exploding to one row per word.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_clusters * NUM_TERM_BUCKETS, np.int64)
        for batch in batches:
            assignments = assign(batch["slots"])
            buckets = batch["slots"].filter(assignments.is_valid())
            cluster_ids = assignments.drop_null().to_numpy().astype(np.int64)
            flat_indices = (
                np.repeat(
                    cluster_ids * NUM_TERM_BUCKETS, buckets.value_lengths().to_numpy()
                )
                + buckets.flatten().to_numpy()
            )
            np.add.at(counts, flat_indices, 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [*np.divmod(nonzero_indices, NUM_TERM_BUCKETS), counts[nonzero_indices]],
            ["cluster", "slot", "count"],
        )

    partial_counts = documents.select("slots").mapInArrow(
        count_terms, "cluster long, slot long, count long"
    )
    totals = partial_counts.groupBy("cluster", "slot").sum("count").toArrow()
    cluster, bucket, count = (column.to_numpy() for column in totals.columns)
    nonempty_clusters, row_indices = np.unique(cluster, return_inverse=True)
    centroids = np.zeros((len(nonempty_clusters), NUM_TERM_BUCKETS), np.float32)
    centroids[row_indices, bucket] = count * weights[bucket]
    return centroids


def _merge_similar_centroids(centroids: np.ndarray, topics: int) -> np.ndarray:
    """Repeatedly sum the two centroids with the highest cosine similarity until at most ``topics`` remain."""
    gram_matrix = (centroids @ centroids.T).astype(float)
    membership = np.eye(len(centroids))
    while len(membership) > topics:
        merged_gram = membership @ gram_matrix @ membership.T
        similarities = merged_gram / np.sqrt(
            np.outer(merged_gram.diagonal(), merged_gram.diagonal())
        )
        np.fill_diagonal(similarities, -math.inf)
        target, source = np.unravel_index(similarities.argmax(), similarities.shape)
        membership[target] += membership[source]
        membership = np.delete(membership, source, axis=0)
    return membership.astype(np.float32) @ centroids


def _l2_normalize(centroids: np.ndarray) -> np.ndarray:
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)


def _label_topics(
    assigned: DataFrame, term_weights: DataFrame, count: int
) -> DataFrame:
    """Label each topic with up to ``count`` high-weight words that are frequent in it and rare in other topics."""
    word_counts = (
        assigned.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    topic_share = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    scored = word_counts.withColumn("slot", _term_bucket(F.col("word"))).join(
        term_weights, "slot"
    )
    scored = scored.withColumn(
        "telling", F.col("weight") * F.col("count") * topic_share
    ).filter(F.isnotnull("topic"))
    return (
        top_per_group(scored, ["topic"], [F.desc("telling"), "word"], count)
        .withColumn("best", F.max("telling").over(Window.partitionBy("topic")))
        .filter(F.col("telling") >= _MIN_TOP_WORD_WEIGHT * F.col("best"))
        .groupBy("topic")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("position", "word")))["word"], ", "
            ).alias("top_words")
        )
    )
