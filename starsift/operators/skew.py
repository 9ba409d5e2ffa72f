"""Mitigate data skew caused by hot keys, such as a best seller with a large share of the rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

# Up to this many rows are not worth splitting across tasks.
MIN_TASK_ROWS = 10_000
# Maximum number of keys to broadcast to the executors.
BROADCAST_KEY_LIMIT = 2_000_000

_SALT_COLUMN = "_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, reduced for small inputs to avoid near-empty tasks."""
    return min(get_shuffle_partitions(spark), row_count // MIN_TASK_ROWS + 1)


@dataclass(frozen=True)
class HotKeys:
    """The keys that would fill more than half a shuffle partition, with the salt bucket count for each.

    Keys, including null, are identified by hash. A collision only causes a key to be salted unnecessarily.
    """

    columns: tuple[str, ...]
    hashes_by_slices: dict[int, list[int]]

    @classmethod
    def find(
        cls, rows: DataFrame, columns: Sequence[str], row_count: int | None = None
    ) -> HotKeys:
        """Detect hot keys by counting ``rows`` per key.

        Each hot key holds more than 1 / (2 x shuffle partitions) of the rows, so fewer than
        2 x shuffle partitions keys are collected to the driver at any data size. If an upper bound
        on the number of rows is known, pass it as ``row_count`` to skip the scan for small tables.
        """
        if row_count is not None and row_count <= MIN_TASK_ROWS:
            return cls(tuple(columns), {})
        sizes = rows.groupBy(F.xxhash64(*columns).alias("hash")).agg(
            F.count("*").alias("size")
        )
        return cls._from_sizes(sizes, columns, row_count)

    @classmethod
    def among(
        cls, key_counts: DataFrame, columns: Sequence[str], size: str, row_count: int
    ) -> HotKeys:
        """Detect hot keys from precomputed counts: column ``size`` is each key's count out of ``row_count`` rows."""
        if row_count <= MIN_TASK_ROWS:
            return cls(tuple(columns), {})
        return cls._from_sizes(
            key_counts.select(F.xxhash64(*columns), size).toDF("hash", "size"),
            columns,
            row_count,
        )

    @classmethod
    def _from_sizes(
        cls, sizes: DataFrame, columns: Sequence[str], row_count: int | None
    ) -> HotKeys:
        total = (
            sizes.agg(F.sum("size")).scalar() if row_count is None else F.lit(row_count)
        )
        threshold = F.greatest(
            total / (2 * get_shuffle_partitions(sizes.sparkSession)),
            F.lit(MIN_TASK_ROWS),
        )
        skew_factors = sizes.select(
            "hash", F.ceil(F.col("size") / threshold).alias("load")
        )
        hashes_by_slices = defaultdict(list)
        for key_hash, skew_factor in skew_factors.filter(F.col("load") > 1).collect():
            hashes_by_slices[4 << skew_factor.bit_length()].append(key_hash)
        return cls(tuple(columns), dict(hashes_by_slices))

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join skewed ``rows`` to a ``table`` that has only a few rows per key.

        A hot key's rows are spread across salt buckets, and its ``table`` rows are replicated to each.
        ``how`` may be any join type that never emits an unmatched ``table`` row.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted join cannot be of type {how!r}")
        if rows.select(*self.columns).dtypes != table.select(*self.columns).dtypes:
            raise TypeError(
                f"{self.columns} must have the same types on both sides, or they would hash differently"
            )
        if not self.hashes_by_slices:
            return rows.join(table, list(self.columns), how)
        replicated = table.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._slices() - 1))
        )
        return (
            self._salted(rows)
            .join(replicated, [*self.columns, _SALT_COLUMN], how)
            .drop(_SALT_COLUMN)
        )

    def arrange(self, rows: DataFrame, row_count: int) -> DataFrame:
        """Repartition and sort ``rows`` by the join keys that :meth:`join` uses.

        Once cached, the result needs no further shuffle. Spark also does not coalesce these
        partitions when they are small, which matters before a join with high fan-out.
        """
        rows, keys = (
            (self._salted(rows), [*self.columns, _SALT_COLUMN])
            if self.hashes_by_slices
            else (rows, self.columns)
        )
        return rows.repartition(
            choose_partition_count(rows.sparkSession, row_count), *keys
        ).sortWithinPartitions(*keys)

    def _salted(self, rows: DataFrame) -> DataFrame:
        if _SALT_COLUMN in rows.columns:
            return rows
        # Hashing the partition ID spreads out exact duplicates and stays deterministic across task retries.
        atomic_columns = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        return rows.withColumn(
            _SALT_COLUMN,
            F.pmod(F.hash(F.spark_partition_id(), *atomic_columns), self._slices()),
        )

    def _slices(self) -> Column:
        key_hash = F.xxhash64(*self.columns)
        cases = [
            F.when(key_hash.isin(hashes), salt_count)
            for salt_count, hashes in self.hashes_by_slices.items()
        ]
        return F.coalesce(*cases, F.lit(1))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, salting hot keys. Detecting them costs an extra scan of the join keys in ``rows``."""
    return HotKeys.find(rows, on, row_count=row_count).join(rows, table, how)


@dataclass(frozen=True)
class KeySet:
    """The key columns of a batch of at most ``row_count`` rows, used for lookups in much larger tables."""

    keys: DataFrame
    row_count: int

    def filter(self, table: DataFrame, has_hot_keys: bool = False) -> DataFrame:
        """Return the rows of ``table`` that match one of the keys (semi join).

        A small key set is broadcast to avoid shuffling the table. A larger one uses a shuffle
        join, which is salted if ``has_hot_keys`` indicates that the table may be skewed.
        """
        return self._join(table, "left_semi", has_hot_keys)

    def exclude(self, table: DataFrame, has_hot_keys: bool = False) -> DataFrame:
        """Return the rows of ``table`` that :meth:`filter` drops (anti join)."""
        return self._join(table, "left_anti", has_hot_keys)

    def _join(self, table: DataFrame, how: str, has_hot_keys: bool) -> DataFrame:
        join_keys = self.keys.columns
        if self.row_count <= BROADCAST_KEY_LIMIT:
            joined = table.join(F.broadcast(self.keys), join_keys, how)
        elif has_hot_keys:
            joined = salted_join(table, self.keys.distinct(), join_keys, how)
        else:
            joined = table.join(self.keys.distinct(), join_keys, how)
        return joined.select(*table.columns)


def repartition_small_scan(df: DataFrame, splits_per_core: float = 0.5) -> DataFrame:
    """Repartition a scan across all cores if it has at most ``splits_per_core`` partitions per core.

    Use before expensive per-row work. A larger input has enough parallelism and is returned without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if df.rdd.getNumPartitions() <= cores * splits_per_core
        else df
    )
