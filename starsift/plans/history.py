"""Maintain an SCD Type 2 history: every delivered version of each review, with its validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.changes import DELETE, UPSERT, get_valid_changes
from starsift.plans.feed import apply_by_period
from starsift.schema import NUMBER_COLUMNS
from starsift.sources.store import Batch, KeyedTable, Store
from starsift.sources.workspace import materialize_counted

# Deletes are stored too, so they can close the validity period of an earlier version that arrives late.
CHANGE_PERIODS = KeyedTable(
    "history",
    "change_id bigint, review_id string, changed_at timestamp, deleted boolean, star_rating int, "
    "helpful_votes int, total_votes int, version_no int, valid_to timestamp, ended_by_delete boolean",
    key=("review_id", "change_id"),
)

_CHANGE_COLUMNS = ("change_id", "review_id", "changed_at", "deleted", *NUMBER_COLUMNS)
_VALIDITY_COLUMNS = ("version_no", "valid_to", "ended_by_delete")


def update_version_history(feed: DataFrame, store_dir: str, days: int = 7) -> Store:
    """Update the stored history from the feed. Read the result with :func:`read_version_history`."""
    store = Store(feed.sparkSession, store_dir)
    apply_by_period(store, feed, record_versions, days)
    return store


def read_version_history(store: Store) -> DataFrame:
    """Return one row per upsert, with its version number, validity period and the operation that ended it."""
    ended_by_delete = F.col("ended_by_delete")
    return (
        CHANGE_PERIODS.read(store)
        .filter(~F.col("deleted"))
        .select(
            "review_id",
            "version_no",
            "change_id",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            F.when(ended_by_delete, DELETE)
            .when(~ended_by_delete, UPSERT)
            .alias("ended_by"),
            *NUMBER_COLUMNS,
        )
    )


def record_versions(store: Store, batch: Batch) -> None:
    """Upsert a batch's changes into the history, updating any affected validity periods and version numbers."""
    existing = CHANGE_PERIODS.lookup(store, batch.keys("review_id"))
    changes = (
        existing.unionByName(
            get_valid_changes(batch.rows).select(*_CHANGE_COLUMNS),
            allowMissingColumns=True,
        )
        .groupBy(*_CHANGE_COLUMNS)
        .agg(
            F.struct(*(F.max(name).alias(name) for name in _VALIDITY_COLUMNS)).alias(
                "stored_period"
            )
        )
    )
    # Range partitioning balances the chunks even when one review is skewed. Materializing keeps chunk IDs stable.
    partitioned = changes.repartitionByRange("review_id", "changed_at", "change_id")
    chunked, row_count = materialize_counted(
        partitioned.withColumn("chunk", F.spark_partition_id()), "changes"
    )
    updates = _with_validity_periods(chunked).filter(
        ~F.struct(*_VALIDITY_COLUMNS).eqNullSafe(F.col("stored_period"))
    )
    CHANGE_PERIODS.write(
        store, updates.select(*_CHANGE_COLUMNS, *_VALIDITY_COLUMNS), row_count
    )


def _with_validity_periods(changes: DataFrame) -> DataFrame:
    """Assign version numbers to each review's upserts and derive each change's ``valid_to`` from the next change.

    A review can have an unbounded number of changes, so they are sorted per ``chunk``. One summary row
    per review and chunk supplies the number of earlier versions and the first change of the next chunk.
    """
    change = F.struct("changed_at", "change_id", "deleted")
    is_upsert = ~F.col("deleted")

    review_window = Window.partitionBy("review_id").orderBy("chunk")
    chunk_summaries = (
        changes.groupBy("review_id", "chunk")
        .agg(F.count_if(is_upsert).alias("versions"), F.min(change).alias("opening"))
        .select(
            "review_id",
            "chunk",
            (F.sum("versions").over(review_window) - F.col("versions")).alias(
                "earlier_versions"
            ),
            F.lead("opening").over(review_window).alias("next_opening"),
        )
    )

    chunk_window = Window.partitionBy("review_id", "chunk").orderBy(
        "changed_at", "change_id"
    )
    return (
        changes.join(chunk_summaries, ["review_id", "chunk"])
        .withColumns(
            {
                "version_no": (
                    F.col("earlier_versions") + F.count_if(is_upsert).over(chunk_window)
                ).cast("int"),
                "successor": F.coalesce(
                    F.lead(change).over(chunk_window), "next_opening"
                ),
            }
        )
        .withColumns(
            {
                "valid_to": F.col("successor.changed_at"),
                "ended_by_delete": F.col("successor.deleted"),
            }
        )
    )
