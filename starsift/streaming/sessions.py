"""Incrementally sessionize customers' review activity from the change feed.

Spark's ``session_window`` can emit a session only after the watermark closes it, and then drops
late data. Here a change is counted no matter how late it arrives, and may merge two stored sessions.
Each batch therefore reopens the sessions of every affected customer back to that customer's earliest
change in the batch, and rebuilds them from stored totals per slot and product.

A slot is a time bucket as long as the session gap, so a session boundary never falls inside a slot.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.dates import time_gap_exceeds, time_bucket
from starsift.functions.measures import sum_columns
from starsift.operators.cleaning import filter_known_customer
from starsift.operators.ranking import max_row_per_key
from starsift.operators.skew import salted_join
from starsift.session import run_concurrently
from starsift.sources.store import Batch, KeyedTable, Store
from starsift.sources.workspace import materialize, materialize_counted
from starsift.streaming.runner import deduplicate_upserts, start_job

SESSION_GAP_SECONDS = 30 * 60

ACTIVITY = KeyedTable(
    "activity",
    "customer_id string, slot bigint, product_id string, "
    "first_change timestamp, last_change timestamp, change_count bigint, rating_sum bigint",
    key=("customer_id", "slot", "product_id"),
)
# A session whose start moves earlier gets a new key; its old row is soft-deleted by setting ``standing`` to false.
SESSION_STATES = KeyedTable(
    "sessions",
    "customer_id string, session_start timestamp, session_end timestamp, change_count bigint, "
    "product_count bigint, average_rating double, first_slot bigint, last_slot bigint, standing boolean",
    key=("customer_id", "session_start"),
)


def start_customer_sessions(
    feed: DataFrame,
    store_dir: str,
    interval: str | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Keep :func:`customer_sessions` up to date. ``gap_seconds`` must not change for an existing store."""
    changes = deduplicate_upserts(
        filter_known_customer(feed),
        "customer_id",
        "changed_at",
        "product_id",
        "star_rating",
    )
    activity = changes.drop("change_id").withColumn(
        "slot", time_bucket("changed_at", gap_seconds)
    )
    return start_job(
        activity,
        store_dir,
        partial(_update_sessions, gap_seconds=gap_seconds),
        interval,
    )


def customer_sessions(store: Store) -> DataFrame:
    """Return all sessions, including open ones, with their change count, product count and average rating."""
    return (
        SESSION_STATES.read(store)
        .filter("standing")
        .drop("first_slot", "last_slot", "standing")
    )


def _update_sessions(store: Store, batch: Batch, gap_seconds: int) -> None:
    customer_keys = batch.keys("customer_id")
    lookback_bounds = batch.rows.groupBy("customer_id").agg(
        (F.min("slot") - 1).alias("horizon")
    )
    sessions = salted_join(
        SESSION_STATES.lookup(store, customer_keys).filter("standing"),
        lookback_bounds,
        ["customer_id"],
    )
    reopened = materialize(
        sessions.filter(F.col("last_slot") >= F.col("horizon")).drop("horizon"),
        "reopened",
    )

    start_slots = lookback_bounds.union(reopened.select("customer_id", "first_slot"))
    start_slots = start_slots.groupBy("customer_id").agg(
        F.min("horizon").alias("horizon")
    )
    stored_versions = salted_join(
        ACTIVITY.versions(store, customer_keys), start_slots, ["customer_id"]
    )
    stored_totals = max_row_per_key(
        stored_versions.filter(F.col("slot") >= F.col("horizon")),
        ACTIVITY.key,
        ["written_in"],
    )
    activity, row_count = materialize_counted(
        _merge_activity_totals(stored_totals, batch.rows), "activity"
    )

    rebuilt = _sessionize(activity, row_count, gap_seconds)
    states = rebuilt.withColumn("standing", F.lit(True)).unionByName(
        reopened.withColumn("standing", F.lit(False))
    )
    run_concurrently(
        store.spark,
        lambda: ACTIVITY.write(
            store, activity.filter("is_changed").drop("is_changed"), batch.size
        ),
        lambda: SESSION_STATES.write(
            store, max_row_per_key(states, SESSION_STATES.key, ["standing"]), row_count
        ),
    )


def _merge_activity_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the totals per customer, slot and product, flagging affected rows with ``is_changed``."""
    deltas = changes.withColumns(
        dict.fromkeys(("first_change", "last_change"), F.col("changed_at"))
        | {
            "change_count": F.lit(1),
            "rating_sum": F.col("star_rating"),
            "is_changed": F.lit(True),
        }
    )
    return (
        totals.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*ACTIVITY.key)
        .agg(
            F.min("first_change").alias("first_change"),
            F.max("last_change").alias("last_change"),
            *sum_columns("change_count", "rating_sum"),
            F.bool_or("is_changed").alias("is_changed"),
        )
    )


def _sessionize(activity: DataFrame, row_count: int, gap_seconds: int) -> DataFrame:
    """Group activity into sessions. The window sorts one row per slot, so the time range bounds its partition size."""
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    gap_exceeded = time_gap_exceeds(
        F.lag("last_change").over(customer_window), "first_change", gap_seconds
    )
    slots = (
        activity.groupBy("customer_id", "slot")
        .agg(
            F.min("first_change").alias("first_change"),
            F.max("last_change").alias("last_change"),
        )
        .withColumn(
            "opened",
            F.when(F.coalesce(gap_exceeded, F.lit(True)), F.col("first_change")),
        )
        .select(
            "customer_id",
            "slot",
            F.max("opened").over(customer_window).alias("session_start"),
        )
    )
    return (
        salted_join(activity, slots, ["customer_id", "slot"], row_count=row_count)
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("last_change").alias("session_end"),
            F.sum("change_count").alias("change_count"),
            F.count_distinct("product_id").alias("product_count"),
            (F.sum("rating_sum") / F.sum("change_count")).alias("average_rating"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
    )
