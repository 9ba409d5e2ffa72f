"""Parquet tables hash-bucketed by one column, so that a lookup reads only the buckets containing its keys.

    table/buckets=<count>/bucket=<id>/       bucketed by xxhash64
    table/partitions=<count>/bucket=<id>/    bucketed by Spark's shuffle partitioning hash

A table that fits in one bucket is stored unpartitioned.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import skew
from starsift.operators.skew import KeySet
from starsift.session import overriding
from starsift.sources.filesystem import join_path, list_names, literal_path
from starsift.sources.tables import create_empty_df, write_table
from starsift.sources.workspace import (
    materialize,
    materialize_counted,
    new_scratch_path,
)

BUCKET_ROWS = 500_000
# Target bucket size when the rows are not counted.
BUCKET_BYTES = 16 << 20
# Beyond this limit, buckets grow in size instead. This bounds directory listings and the counts collected to the driver.
MAX_BUCKETS = 1 << 16

_HASH_FUNCTIONS = {"buckets": F.xxhash64, "partitions": F.hash}
# A task with several coalesced partitions writes to this many buckets concurrently before falling back to a sort.
_MAX_OPEN_FILES = 16


def write_bucketed(
    rows: DataFrame,
    path: str,
    key_column: str,
    row_count: int | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Write rows bucketed by ``key_column`` and sorted within each bucket, and return the written table.

    ``row_count`` only sizes the buckets and may be an estimate. If omitted, the rows are materialized and counted first.
    Set ``grouped`` if the rows were just grouped by ``key_column`` to skip both the count and the extra shuffle.
    """
    if grouped:
        return _write_prepartitioned(rows, path, key_column)
    if row_count is None:
        rows, row_count = materialize_counted(rows, "unbucketed")
    buckets = min(-(-row_count // BUCKET_ROWS), MAX_BUCKETS)
    if buckets <= 1:
        return write_table(rows, path)
    # The rebalance hint splits a hot key's bucket across tasks.
    bucketed_df = rows.withColumn(
        "bucket", _bucket_id(key_column, "buckets", buckets)
    ).hint("rebalance", "bucket")
    sorted_df = bucketed_df.withColumn("buckets", F.lit(buckets)).sortWithinPartitions(
        "buckets", "bucket", key_column
    )
    return write_table(sorted_df, path, ["buckets", "bucket"]).select(*rows.columns)


def read_bucketed(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read all rows from the given table or bucket paths."""
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(
        *map(literal_path, paths), recursiveFileLookup=True
    )


def lookup_bucketed(
    paths: Sequence[str],
    schema: str,
    key_set: KeySet,
    has_hot_keys: bool = False,
    keys_per_run: float = math.inf,
) -> DataFrame:
    """Return the rows of the given tables whose bucketing key is in ``key_set``.

    A multi-bucket table is never shuffled: if the key count exceeds the broadcast limit or
    ``keys_per_run``, the keys are broadcast for one batch of buckets at a time.
    """
    spark = key_set.keys.sparkSession
    layouts = {
        path: [
            name
            for name in list_names(spark, path)
            if name.partition("=")[0] in _HASH_FUNCTIONS
        ]
        for path in paths
    }
    unbucketed_matches = key_set.filter(
        read_bucketed(spark, [path for path in paths if not layouts[path]], schema),
        has_hot_keys,
    )
    bucketed_matches = (
        _lookup_in_table(join_path(path, name), schema, key_set, keys_per_run)
        for path in paths
        for name in layouts[path]
    )
    return reduce(DataFrame.unionByName, bucketed_matches, unbucketed_matches)


def _bucket_id(key_column: str, layout: str, buckets: int) -> Column:
    return F.pmod(_HASH_FUNCTIONS[layout](key_column), buckets).cast("int")


def _write_prepartitioned(rows: DataFrame, path: str, key_column: str) -> DataFrame:
    """Write rows without repartitioning, deriving the bucket count from Spark's size estimate.

    The bucket count divides the shuffle partition count, so each partition of the grouped data maps
    to one bucket. Rows with a different partitioning are still bucketed correctly but produce more files.
    """
    num_partitions = skew.get_shuffle_partitions(rows.sparkSession)
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    min_buckets = min(estimated_bytes // BUCKET_BYTES + 1, num_partitions, MAX_BUCKETS)
    buckets = next(
        count
        for count in range(min_buckets, num_partitions + 1)
        if num_partitions % count == 0
    )
    if buckets == 1:
        return write_table(rows, path)
    partition_columns = {
        "partitions": F.lit(buckets),
        "bucket": _bucket_id(key_column, "partitions", buckets),
    }
    bucketed_df = rows.sortWithinPartitions(key_column).withColumns(partition_columns)
    with overriding(
        rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES}
    ):
        return write_table(bucketed_df, path, list(partition_columns)).select(
            *rows.columns
        )


def _lookup_in_table(
    layout_dir: str, schema: str, key_set: KeySet, keys_per_run: float
) -> DataFrame:
    spark, (key_column,) = key_set.keys.sparkSession, key_set.keys.columns
    layout, buckets = posixpath.basename(layout_dir).split("=")
    keys_df = key_set.keys.distinct().withColumn(
        "bucket", _bucket_id(key_column, layout, int(buckets))
    )
    existing_dirs = set(list_names(spark, layout_dir))
    key_counts = {
        bucket: count
        for bucket, count in keys_df.groupBy("bucket").count().collect()
        if f"bucket={bucket}" in existing_dirs
    }

    def lookup_batch(batch: list[int]) -> DataFrame:
        rows = read_bucketed(
            spark,
            [join_path(layout_dir, f"bucket={bucket}") for bucket in batch],
            schema,
        )
        batch_keys_df = keys_df.filter(F.col("bucket").isin(batch)).drop("bucket")
        return KeySet(batch_keys_df, sum(map(key_counts.get, batch))).filter(
            rows, has_hot_keys=True
        )

    batches = list(_runs(key_counts, min(keys_per_run, skew.BROADCAST_KEY_LIMIT)))
    if len(batches) == 1:
        return lookup_batch(batches[0])
    keys_df, matches_path = materialize(
        keys_df.orderBy("bucket"), "keys"
    ), new_scratch_path(spark, "found")
    for batch in batches:
        lookup_batch(batch).write.parquet(join_path(matches_path, str(batch[0])))
    return read_bucketed(spark, [matches_path], schema)


def _runs(sizes: dict[int, int], max_keys: float) -> Iterator[list[int]]:
    """Group buckets into batches whose keys can be broadcast together."""
    batch, key_count = [], 0
    for bucket, size in sorted(sizes.items()):
        if batch and key_count + size > max_keys:
            yield batch
            batch, key_count = [], 0
        batch.append(bucket)
        key_count += size
    yield batch
