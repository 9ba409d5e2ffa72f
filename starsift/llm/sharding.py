"""Shuffle a corpus too large for a single machine's memory, and write it as balanced shards.

The first pass assigns records to buckets by a seeded hash. The second applies a Fisher-Yates shuffle
within each bucket. Concatenating the buckets gives a uniformly random permutation of the corpus
(Rao 1961, Sandelius 1962).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.columns import nest_row, row_hash, text, unnest_row
from starsift.operators.ranking import with_running_total
from starsift.operators.skew import KeySet, get_shuffle_partitions
from starsift.sources.filesystem import literal_path
from starsift.sources.workspace import materialize_counted, materialize_with_metrics

BUCKET_BYTES = 32 << 20
# Estimated bytes per record in addition to its text.
RECORD_OVERHEAD = 16

_COPIES_PER_RUN = 10_000
_BUCKETS_PER_CHUNK = 10_000


def record_size() -> Column:
    """Return the estimated size of a document in a shard, in bytes."""
    return F.octet_length(text()).cast("long") + RECORD_OVERHEAD


@dataclass(frozen=True)
class BucketedRecords:
    """Bucketed rows (``row``, a random ``key`` and ``bucket``) and the row count (``records``) of each bucket."""

    rows: DataFrame
    buckets: DataFrame
    row_count: int
    bucket_count: int


def assign_random_buckets(
    docs: DataFrame, row_size: Column, bucket_size: int, seed: int, min_buckets: int = 1
) -> BucketedRecords:
    """Distribute rows uniformly across enough buckets to hold about ``bucket_size`` each.

    A row's bucket depends on its content and the seed, never on the input partitioning. Duplicate rows
    share a bucket unless they exceed 1/16 of its size, in which case each is salted with its copy number.
    """
    keyed = nest_row(docs, size=row_size).withColumn("key", row_hash(docs.schema, seed))
    is_hot_key = (F.col("records") > 1) & (F.col("size") > bucket_size / 16)
    key_stats, metrics = materialize_with_metrics(
        keyed.groupBy("key").agg(
            F.count("*").alias("records"), F.sum("size").alias("size")
        ),
        "record-keys",
        records=F.coalesce(F.sum("records"), F.lit(0)),
        size=F.coalesce(F.sum("size"), F.lit(0)),
        floods=F.count_if(is_hot_key),
    )
    rows = keyed.select("row", "key")
    key_counts = key_stats.select("key", "records")
    if metrics["floods"]:
        hot_keys = KeySet(key_stats.filter(is_hot_key).select("key"), metrics["floods"])
        salted_rows = _assign_duplicate_keys(
            hot_keys.filter(rows, has_hot_keys=True), row_hash(docs.schema, seed + 1)
        )
        rows = hot_keys.exclude(rows, has_hot_keys=True).unionByName(salted_rows)
        key_counts = (
            key_stats.filter(~is_hot_key)
            .select("key", "records")
            .union(salted_rows.select("key", F.lit(1)))
        )

    bucket_count = max(min_buckets, -(-metrics["size"] // bucket_size))
    bucket = F.pmod("key", F.lit(bucket_count)).cast("int").alias("bucket")
    buckets = key_counts.groupBy(bucket).agg(F.sum("records").alias("records"))
    return BucketedRecords(
        rows.select("*", bucket), buckets, metrics["records"], bucket_count
    )


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a random position, added as ``shard`` and ``slot`` columns that are contiguous from 0.

    Shard row counts differ by at most one. Duplicate rows and rows with nulls are treated like any
    other. The order depends only on the rows and the arguments, so a retried task produces the
    same positions.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    bucketed = assign_random_buckets(
        docs, record_size(), bucket_bytes, seed, min_buckets=num_shards
    )
    chunked = bucketed.buckets.withColumn(
        "chunk", F.floor(F.col("bucket") / _BUCKETS_PER_CHUNK)
    )
    buckets = with_running_total(chunked, [], ["chunk"], ["bucket"], F.col("records"))

    # With fewer partitions than the session's shuffle partitions, Spark would reshuffle the records for the join.
    num_partitions = max(
        bucketed.bucket_count, get_shuffle_partitions(docs.sparkSession)
    )
    joined = bucketed.rows.repartition(num_partitions, "bucket").join(buckets, "bucket")
    ranked = joined.withColumn(
        "rank", F.row_number().over(Window.partitionBy("bucket").orderBy("key")) - 1
    )
    position = (
        F.col("running_total")
        - F.col("records")
        + _make_fisher_yates_udf(seed)("bucket", "records", "rank")
    )

    total_rows = max(bucketed.row_count, 1)
    shard = F.call_function("div", F.col("position") * num_shards, F.lit(total_rows))
    shard_start = F.call_function(
        "div", shard * total_rows + num_shards - 1, F.lit(num_shards)
    )
    positioned = ranked.select("row", position.alias("position"))
    return unnest_row(
        positioned, shard=shard.cast("int"), slot=F.col("position") - shard_start
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle the rows, write them to a new Parquet table, and return the table read back from storage.

    The table is partitioned by ``shard``, and each file is sorted by ``slot``. ``path`` must not already exist.
    """
    sharded = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(literal_path(path))


def _assign_duplicate_keys(rows: DataFrame, secondary_hash: Column) -> DataFrame:
    """Collapse duplicate rows into one with a count, then explode it across tasks with a salted key per copy."""
    deduplicated = rows.groupBy("key", secondary_hash).agg(
        F.first("row").alias("row"), F.count("*").alias("copies")
    )
    run_start = F.explode(F.sequence(F.lit(1), F.col("copies"), F.lit(_COPIES_PER_RUN)))
    runs, run_count = materialize_counted(
        deduplicated.select("row", "key", "copies", run_start.alias("first")), "copies"
    )
    run_end = F.least(F.col("first") + _COPIES_PER_RUN - 1, F.col("copies"))
    copies = runs.repartition(run_count, "key", "first").withColumn(
        "copy", F.explode(F.sequence("first", run_end))
    )
    return copies.select("row", F.xxhash64("key", "copy").alias("key"))


def _make_fisher_yates_udf(seed: int):
    """Build a UDF that maps a record's bucket, bucket row count and rank to its shuffled position in the bucket.

    Only these three columns are sent to Python; the records stay in the JVM.
    """

    @F.arrow_udf("long")
    def shuffled_position(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_bucket, permutation = None, None
        for batch in batches:
            buckets, row_counts, ranks = (column.to_numpy() for column in batch)
            positions = np.empty(len(ranks), np.int64)
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(buckets)) + 1, len(ranks)]
            ):
                if buckets[start] != current_bucket:
                    current_bucket = buckets[start]
                    permutation = np.arange(row_counts[start])
                    # RandomState's Fisher-Yates shuffle is guaranteed to be stable across NumPy versions.
                    np.random.RandomState([seed % 2**32, current_bucket]).shuffle(
                        permutation
                    )
                positions[start:end] = permutation[ranks[start:end]]
            yield pa.array(positions)

    return shuffled_position
