"""Exact deduplication that avoids skew by keeping heavily duplicated texts out of the shuffle.

A Misra-Gries sketch finds candidate hot digests. A second pass counts them exactly and picks the
record to keep for each. These records are broadcast, so their duplicates are resolved map-side.
All other digests are too rare to overload a task and go through a regular shuffle. The sketch only
affects the execution path: the result is the same whichever candidates it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.columns import nest_row, row_hash, text_digest, unnest_row
from starsift.operators.ranking import top_per_group
from starsift.sources.workspace import materialize, materialize_counted

# Number of slots in the Misra-Gries sketch, a power of two. Also bounds the number of broadcast rows.
SKETCH_SLOTS = 1 << 14

# A sketch undercounts a digest by at most this factor times rows / slots.
_SKETCH_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 256


def mark_duplicates(docs: DataFrame, slots: int = SKETCH_SLOTS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` for each row.

    Texts are compared without normalization, and null is treated as empty. Exactly one row is kept per
    distinct text, even if that row is itself duplicated: one with the largest id, with null ranked
    lowest. The text column is never shuffled.
    """
    digests, hot_groups = _compute_digests_and_hot_groups(docs, slots)
    joined = digests.join(F.broadcast(hot_groups), "digest", "left")
    digest_window = Window.partitionBy("digest")
    cold_rows = joined.filter(F.isnull("group_size")).withColumns(
        {
            "group_size": F.count("*").over(digest_window),
            "winner": F.max(F.struct("doc_id", "row_id")).over(digest_window),
        }
    )
    return (
        joined.filter(F.isnotnull("group_size"))
        .unionByName(cold_rows)
        .select(
            "doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("winner.row_id") == F.col("row_id")).alias("kept"),
            "digest",
        )
    )


def drop_duplicates(docs: DataFrame, slots: int = SKETCH_SLOTS) -> DataFrame:
    """Keep one full row per distinct text, chosen as in :func:`mark_duplicates`, breaking ties by row hash."""
    _, hot_groups = _compute_digests_and_hot_groups(docs, slots)
    joined = nest_row(docs, digest=text_digest()).join(
        F.broadcast(hot_groups), "digest", "left"
    )
    candidates = joined.filter(
        F.isnull("group_size") | F.col("row.doc_id").eqNullSafe(F.col("winner.doc_id"))
    )
    order_by = [F.desc_nulls_last("row.doc_id"), row_hash(docs.schema)]
    return unnest_row(
        top_per_group(candidates.select("row", "digest"), ["digest"], order_by, 1)
    )


def find_frequent_digests(digests: DataFrame, slots: int = SKETCH_SLOTS) -> DataFrame:
    """Return fewer than ``slots`` candidates as ``short_digest``, including every digest in over 9 / slots of the rows.

    Spark's ``approx_top_k`` aggregate is the Misra-Gries sketch of Anderson et al. (IMC 2017): when
    no counter is free, all are decremented and those that reach zero are evicted. Each task builds one
    sketch, and these are combined in groups. The groups are merged as in Agarwal et al. (PODS 2012):
    sum the counters, then subtract the largest count that does not fit in the sketch from all of them.
    """
    num_counters = slots * 3 // 4
    sketch = F.call_function(
        "approx_top_k", F.xxhash64("digest"), F.lit(num_counters), F.lit(num_counters)
    )
    sketches = digests.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    ).agg(sketch.alias("summary"))
    merged_counts = (
        sketches.select(F.inline("summary"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
    top_counts = merged_counts.orderBy(F.desc("count"), "item").limit(num_counters + 1)
    global_window = Window.partitionBy()
    decrement = F.when(
        F.count("*").over(global_window) > num_counters,
        F.min("count").over(global_window),
    ).otherwise(0)
    candidates = top_counts.withColumn("count", F.col("count") - decrement).filter(
        F.col("count") > 0
    )
    return candidates.select(F.col("item").alias("short_digest"))


def _compute_digests_and_hot_groups(
    docs: DataFrame, slots: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize each row's digest, and the exact ``group_size`` and ``winner`` (row to keep) of each hot digest."""
    # Row ids only distinguish identical rows. Materializing them keeps them stable if an executor is lost.
    hashed = docs.select(
        "doc_id",
        text_digest().alias("digest"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    digests, row_count = materialize_counted(hashed, "digests")
    is_candidate = F.xxhash64("digest") == F.col("short_digest")
    candidates = digests.join(
        F.broadcast(find_frequent_digests(digests, slots)), is_candidate, "left_semi"
    )
    exact_counts = candidates.groupBy("digest").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("doc_id", "row_id")).alias("winner"),
    )
    hot_groups = exact_counts.filter(
        F.col("group_size") > max(1, _SKETCH_ERROR_FACTOR * row_count / slots)
    )
    return digests, materialize(hot_groups, "frequent-digests")
