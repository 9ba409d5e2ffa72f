"""Parquet tables that an incremental job updates atomically, one batch at a time.

Each batch writes a new folder per table, followed by a single commit marker::

    root/<table>/batch=<number>/
    root/_commits/<number>-<label>

Readers only see batches with a commit marker, so partial writes are never visible. A batch that
fails before committing is simply rewritten, and the label identifies input that a job has already
applied. Committed data is immutable. A store supports only one writer at a time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.operators.skew import KeySet
from starsift.sources.buckets import lookup_bucketed, read_bucketed, write_bucketed
from starsift.sources.filesystem import (
    create_marker,
    folder_size,
    join_path,
    list_names,
    literal_path,
)
from starsift.sources.tables import create_empty_df, write_table
from starsift.sources.workspace import new_scratch_path

# Tiered compaction fan-in: this many batches are merged into one, then this many merged results, and so on.
MERGE_FAN_IN = 16
# Log batches whose combined size exceeds this are not worth compacting.
MERGED_LOG_BYTES = 256 << 20

_FOLDER_PATTERN = re.compile(r"(?:batch|merged)=(\d+)")
_LOG_FOLDER_PATTERN = re.compile(r"batch=(\d+)(?:-(\d+))?")
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9._-]+")


@dataclass(frozen=True)
class Batch:
    """Rows applied in a single commit. A batch for a feed period also carries its row count and start date.

    When several periods are processed, each may also carry a :meth:`KeyedTable.excerpt` covering its keys.
    """

    rows: DataFrame
    known_size: int | None = None
    first_day: date | None = None
    excerpt: str | None = None

    @cached_property
    def size(self) -> int:
        """The row count, computed lazily unless ``known_size`` is set."""
        return self.rows.count() if self.known_size is None else self.known_size

    def keys(self, *columns: str) -> KeySet:
        """Return the batch's values in ``columns`` as a key set."""
        return KeySet(self.rows.select(*columns), self.size)


class Store:
    """A folder of tables, as of the latest batch committed when the store was opened."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        markers = list_names(spark, join_path(root, "_commits"))
        self._labels = {
            marker.partition("-")[2] for marker in markers if marker[0].isdigit()
        }

    @property
    def batch_count(self) -> int:
        """The number of committed batches, which is also the ID of the batch being written."""
        return len(self._labels)

    def has(self, label: str) -> bool:
        """Return whether a batch has been committed under ``label``."""
        return label in self._labels

    def commit(self, label: str) -> None:
        """Commit all pending writes. The label must be unique and valid in a file name."""
        if self.has(label) or not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"{label!r} is taken, or holds more than letters, digits, '.', '_' and '-'"
            )
        create_marker(
            self.spark,
            join_path(self.root, "_commits", f"{self.batch_count:010d}-{label}"),
        )
        self._labels.add(label)


@dataclass(frozen=True)
class _Table:
    name: str
    schema: str

    def _folder(self, store: Store, batch_id: int, kind: str = "batch") -> str:
        return join_path(store.root, self.name, f"{kind}={batch_id}")

    def _committed_folders(self, store: Store) -> list[str]:
        table_path = join_path(store.root, self.name)
        matches = (
            _FOLDER_PATTERN.fullmatch(name)
            for name in list_names(store.spark, table_path)
        )
        return [
            join_path(table_path, match[0])
            for match in matches
            if match and int(match[1]) < store.batch_count
        ]


@dataclass(frozen=True)
class LogTable(_Table):
    """An append-only table.

    Consecutive small batches are compacted to keep the file count low for long-running streams.
    ``batch=16-32`` contains the rows of batches 16 to 31 and is committed with batch 32.
    """

    partition_by: tuple[str, ...] = ()

    def write(self, store: Store, rows: DataFrame) -> DataFrame:
        """Append rows as part of the next commit and return them as read back from storage."""
        self._merge_recent(store)
        return write_table(
            rows, self._folder(store, store.batch_count), self.partition_by
        )

    def read(self, store: Store) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._scan(store, list(self._layers(store).values()))

    def superseded(self, store: Store) -> list[str]:
        """List the folders that new readers no longer need, for a retention job to delete."""
        active_folders = set(self._layers(store).values())
        return [
            folder
            for folder in self._runs(store).values()
            if folder not in active_folders
        ]

    def _merge_recent(self, store: Store) -> None:
        """Compact the longest range of committed batches that is due and within the size limit."""
        end = store.batch_count
        span = _compaction_span(end)
        while span > 1:
            recent_folders = [
                folder
                for run, folder in self._layers(store).items()
                if run.start >= end - span
            ]
            cumulative_sizes = accumulate(
                folder_size(store.spark, folder) for folder in recent_folders
            )
            if len(recent_folders) > 1 and all(
                size <= MERGED_LOG_BYTES for size in cumulative_sizes
            ):
                compacted_path = f"{self._folder(store, end - span)}-{end}"
                write_table(
                    self._scan(store, recent_folders).coalesce(1),
                    compacted_path,
                    self.partition_by,
                )
                return
            span //= MERGE_FAN_IN

    def _runs(self, store: Store) -> dict[range, str]:
        """Return the committed folders, keyed by the range of batch IDs (run) that each contains."""
        table_path = join_path(store.root, self.name)
        runs = {}
        for match in filter(
            None,
            map(_LOG_FOLDER_PATTERN.fullmatch, list_names(store.spark, table_path)),
        ):
            first_batch = int(match[1])
            commit_batch = int(match[2] or match[1])
            if commit_batch < store.batch_count:
                runs[range(first_batch, max(commit_batch, first_batch + 1))] = (
                    join_path(table_path, match[0])
                )
        return runs

    def _layers(self, store: Store) -> dict[range, str]:
        """Select the minimal set of runs that covers every batch exactly once."""
        runs = self._runs(store)
        layers = {}
        next_batch = 0
        for run in sorted(runs, key=lambda run: (run.start, -run.stop)):
            if run.start >= next_batch:
                layers[run], next_batch = runs[run], run.stop
        return layers

    def _scan(self, store: Store, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(store.spark, self.schema)
        reader = store.spark.read.schema(self.schema).option(
            "basePath", join_path(store.root, self.name)
        )
        return reader.parquet(*map(literal_path, folders)).drop("batch")


@dataclass(frozen=True)
class ReportTable(_Table):
    """A small table that is fully replaced by each batch."""

    def write(self, store: Store, rows: DataFrame) -> DataFrame:
        """Replace the table as part of the next commit and return the new rows as read back from storage."""
        return write_table(rows, self._folder(store, store.batch_count))

    def read(self, store: Store) -> DataFrame:
        """Return the rows of the latest committed batch."""
        if not store.batch_count:
            return create_empty_df(store.spark, self.schema)
        return store.spark.read.schema(self.schema).parquet(
            literal_path(self._folder(store, store.batch_count - 1))
        )

    def superseded(self, store: Store) -> list[str]:
        """List the folders that new readers no longer need, for a retention job to delete."""
        active_folder = self._folder(store, store.batch_count - 1)
        return [
            folder
            for folder in self._committed_folders(store)
            if folder != active_folder
        ]


@dataclass(frozen=True)
class KeyedTable(_Table):
    """A large merge-on-read table in which each batch upserts only the keys it changes.

    A key's current rows come from the latest batch that wrote it, so write cost scales with the batch
    size and the initial, usually very large, batch is never rewritten. Keys must not be null. Rows are
    bucketed and looked up by the first key column.
    """

    key: tuple[str, ...]

    def write(
        self,
        store: Store,
        rows: DataFrame,
        row_count: int | None = None,
        grouped: bool = False,
    ) -> DataFrame:
        """Upsert rows as part of the next commit and return them as stored, including any extra columns.

        Pass an approximate ``row_count`` to avoid a count. Set ``grouped`` if the rows are the result of
        grouping by the first key column, which avoids both the count and another shuffle.
        """
        batch_id = store.batch_count
        versioned_df = rows.withColumn("written_in", F.lit(store.batch_count))
        stored_df = write_bucketed(
            versioned_df, self._folder(store, batch_id), self.key[0], row_count, grouped
        )
        if _compaction_span(batch_id) > 1:
            folders = [
                self._folder(store, batch_id),
                *self._layers(
                    store, batch_id - 1, after=batch_id - _compaction_span(batch_id)
                ),
            ]
            write_bucketed(
                self._newest(self._scan(store, folders)),
                self._folder(store, batch_id, "merged"),
                self.key[0],
            )
        return stored_df.drop("written_in")

    def read(self, store: Store) -> DataFrame:
        """Return the current rows for every key."""
        if not store.batch_count:
            return create_empty_df(store.spark, self.schema)
        *delta_layers, base_layer = self._layers(store, store.batch_count - 1)
        current_df = self._scan(store, [base_layer])
        if delta_layers:
            # The base layer is by far the largest, so filter it with an anti join instead of ranking it.
            changes_df = self._scan(store, delta_layers)
            unchanged_df = current_df.join(
                changes_df.select(*self.key), list(self.key), "left_anti"
            )
            current_df = self._newest(changes_df).unionByName(unchanged_df)
        return current_df.drop("written_in")

    def lookup(self, store: Store, lookup_keys: KeySet) -> DataFrame:
        """Return the current rows whose first key column is in ``lookup_keys``."""
        return self._newest(self.versions(store, lookup_keys)).drop("written_in")

    def versions(
        self, store: Store, lookup_keys: KeySet, excerpt_path: str | None = None
    ) -> DataFrame:
        """Return current and superseded rows matching ``lookup_keys``, with their batch ID in ``written_in``.

        If given, ``excerpt_path`` is searched instead of the first batch. It must be an :meth:`excerpt`
        that covers ``lookup_keys``.
        """
        layers = self._layers(store, store.batch_count - 1)
        if excerpt_path:
            layers[-1] = excerpt_path
        return lookup_bucketed(
            layers,
            f"{self.schema}, written_in int",
            lookup_keys,
            has_hot_keys=len(self.key) > 1,
        )

    def excerpt(self, store: Store, lookup_keys: KeySet, keys_per_run: int) -> str:
        """Copy the first committed batch's rows matching ``lookup_keys`` to a scratch folder and return its path.

        The first batch is immutable, so the copy stays valid for all later lookups of these keys.
        """
        base_layer = self._folder(store, 0)
        excerpt_path = new_scratch_path(store.spark, "excerpt")
        matched_df = lookup_bucketed(
            [base_layer],
            f"{self.schema}, written_in int",
            lookup_keys,
            len(self.key) > 1,
            keys_per_run,
        )
        write_bucketed(matched_df, excerpt_path, self.key[0])
        return excerpt_path

    def superseded(self, store: Store) -> list[str]:
        """List the folders that new readers no longer need, for a retention job to delete."""
        active_folders = self._layers(store, store.batch_count - 1)
        return [
            folder
            for folder in self._committed_folders(store)
            if folder not in active_folders
        ]

    def _layers(self, store: Store, last: int, after: int = -1) -> list[str]:
        """List the minimal set of folders covering the batch IDs in ``(after, last]``, newest first."""
        folders = []
        while last > after:
            folders.append(
                self._folder(
                    store, last, "merged" if _compaction_span(last) > 1 else "batch"
                )
            )
            last -= _compaction_span(last)
        return folders

    def _scan(self, store: Store, folders: list[str]) -> DataFrame:
        return read_bucketed(store.spark, folders, f"{self.schema}, written_in int")

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("written_in"))
        )
        return (
            versions_df.withColumn("newness", version_rank)
            .filter(F.col("newness") == 1)
            .drop("newness")
        )


def _compaction_span(batch_id: int) -> int:
    """Return the number of batches to compact at ``batch_id``: the largest power of the fan-in that divides it."""
    span = 1
    while batch_id and batch_id % (span * MERGE_FAN_IN) == 0:
        span *= MERGE_FAN_IN
    return span
