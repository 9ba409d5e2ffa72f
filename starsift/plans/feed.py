"""Incrementally update the current reviews table and its monthly trend from the change feed.

The latest change to a review wins, ordered by ``changed_at`` and then ``change_id``, regardless of
arrival order. The result is therefore independent of batch boundaries and duplicate deliveries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import (
    SECONDS_PER_DAY,
    format_month,
    month_index,
    time_bucket,
)
from starsift.functions.measures import mean_rating_from_totals, sum_columns
from starsift.operators.changes import get_rejected_changes, get_valid_changes
from starsift.operators.duplicates import deduplicate_reviews
from starsift.reports.trends import monthly_totals, trend_from_totals
from starsift.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, FEED_SCHEMA
from starsift.session import run_concurrently
from starsift.sources.store import Batch, KeyedTable, ReportTable, Store

# Deleted reviews are kept as tombstones so that an older, late-arriving upsert cannot restore them.
REVIEW_STATES = KeyedTable(
    "reviews",
    f"{CLEAN_SCHEMA}, change_id bigint, changed_at timestamp, deleted boolean",
    key=("review_id",),
)
FEED_QUARANTINE = KeyedTable(
    "quarantine", f"{FEED_SCHEMA}, reasons string", key=("change_id",)
)
# The previous_* columns hold the totals from before the latest week, which may be reprocessed as more data arrives.
MONTHLY_TOTALS = ReportTable(
    "monthly_trend",
    "year_month string, review_count bigint, rating_sum bigint, "
    "week_start date, previous_count bigint, previous_sum bigint",
)
RESTATEMENTS = ReportTable(
    "restatements",
    "week_start date, year_month string, previous_count bigint, review_count bigint, average_rating double",
)

# Input columns for aggregates over the current reviews.
CONTRIBUTION_COLUMNS = ("product_id", "review_date", "star_rating", "helpful_votes")

# Only the columns needed to decide whether a change supersedes a stored review, and to retract its contribution.
_PRIOR_STATES = replace(
    REVIEW_STATES,
    schema="review_id string, change_id bigint, changed_at timestamp, deleted boolean, "
    "product_id string, review_date date, star_rating int, helpful_votes int",
)

_INITIAL_LOAD_LABEL = "start"
_EPOCH = date(1970, 1, 1)
_DAYS_TO_FIRST_MONDAY = 4


def apply_by_period(
    store: Store,
    feed: DataFrame,
    apply_batch: Callable[[Store, Batch], object],
    days: int = 7,
    searched: KeyedTable | None = None,
) -> None:
    """Apply a stored feed in arrival order, with one commit per period of ``days`` UTC days.

    Weeks start on Monday. A committed period is skipped unless its rows have changed, in which case
    it is reprocessed, so the same call handles an initial run, a restart and a catch-up run.

    ``searched`` is a table in which ``apply_batch`` looks up each batch's keys. If several periods are
    pending, the matching rows of its large initial batch are prefetched once and shared between them.
    """
    day = time_bucket("received_at", SECONDS_PER_DAY)
    period = day - F.pmod(day - _DAYS_TO_FIRST_MONDAY, days)
    period_stats = (
        feed.groupBy(period).agg(F.count("*"), F.sum(F.hash("change_id"))).collect()
    )
    pending = []
    for start, size, checksum in sorted(period_stats):
        label = f"{_EPOCH + timedelta(start)}_{days}-days_{size}-rows_{checksum:x}"
        if not store.has(label):
            pending.append((start, size, label))

    prefetched = None
    if searched and len(pending) > 1:
        starts, sizes, _ = zip(*pending)
        backlog = Batch(
            _filter_received_between(feed, starts[0], starts[-1] + days).filter(
                period.isin(*starts)
            ),
            sum(sizes),
        )
        # Look up keys in chunks the size of the largest period, regardless of how large the backlog is.
        prefetched = searched.excerpt(
            store, backlog.keys(searched.key[0]), keys_per_run=max(sizes)
        )

    for start, size, label in pending:
        apply_batch(
            store,
            Batch(
                _filter_received_between(feed, start, start + days),
                size,
                _EPOCH + timedelta(start),
                prefetched,
            ),
        )
        store.commit(label)


def merge_changes(store: Store, batch: Batch) -> DataFrame:
    """Merge a batch's inserts, updates and deletes into the stored reviews.

    Returns the deltas for updating aggregates: the ``CONTRIBUTION_COLUMNS`` of each replaced or
    deleted version with ``sign`` -1, and of each new version with ``sign`` 1.
    """
    order_columns = ("changed_at", "change_id")
    changes = get_valid_changes(batch.rows)
    value_columns = [
        name for name in changes.columns if name not in ("review_id", *order_columns)
    ]
    incoming = changes.select(
        "review_id",
        F.struct(F.struct(*order_columns).alias("order"), *value_columns).alias("new"),
    )
    existing = _PRIOR_STATES.versions(
        store, batch.keys("review_id"), batch.excerpt
    ).select(
        "review_id",
        F.struct(
            F.struct(*order_columns).alias("order"),
            _signed_contribution(-1).alias("replaced"),
        ).alias("old"),
    )
    latest_changes = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("review_id")
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
        .filter(
            F.coalesce(
                F.col("new.order") > F.col("old.order"), F.col("new").isNotNull()
            )
        )
        .select(
            "review_id",
            "new.order.*",
            *(f"new.{name}" for name in value_columns),
            "old.replaced",
        )
    )
    applied = REVIEW_STATES.write(store, latest_changes, batch.size)
    return applied.select(
        F.inline(F.array("replaced", _signed_contribution(1)))
    ).filter(F.col("sign").isNotNull())


def read_current_reviews(store: Store) -> DataFrame:
    """Return the non-deleted reviews with ``last_change_id``, which is null if the feed never changed the review."""
    active = REVIEW_STATES.read(store).filter(~F.col("deleted"))
    return active.select(*CLEAN_COLUMNS, F.col("change_id").alias("last_change_id"))


def merge_review_feed(
    reviews: DataFrame, feed: DataFrame, store_dir: str, days: int = 7
) -> Store:
    """Merge the feed into the store of current reviews, initializing a new store from the clean ``reviews``.

    Invalid changes are quarantined. Read the result with :func:`read_current_reviews`.
    """
    store = Store(reviews.sparkSession, store_dir)
    if not store.has(_INITIAL_LOAD_LABEL):
        _write_initial_reviews(store, reviews)
        FEED_QUARANTINE.write(store, FEED_QUARANTINE.read(store), 0)
        store.commit(_INITIAL_LOAD_LABEL)
    apply_by_period(store, feed, _merge_and_quarantine, days, searched=_PRIOR_STATES)
    return store


def read_quarantined_changes(store: Store) -> DataFrame:
    """Return the invalid changes with their rejection reasons, deduplicated across deliveries."""
    return FEED_QUARANTINE.read(store)


def refresh_monthly_trend(reviews: DataFrame, feed: DataFrame, store_dir: str) -> Store:
    """Incrementally refresh the stored monthly trend in weekly batches, and log each restated month.

    The reviews are aggregated once; after that, each week applies only the deltas from its own changes.
    A week with new rows since the last run replaces its entries in the log. Late-arriving changes
    for an earlier week are logged under the latest week, in which they took effect.
    Read the results with :func:`read_monthly_trend` and ``RESTATEMENTS``.
    """
    store = Store(reviews.sparkSession, store_dir)
    latest_week = None
    if store.has(_INITIAL_LOAD_LABEL):
        latest_week = (
            MONTHLY_TOTALS.read(store)
            .agg(F.max("week_start").cast("string"))
            .first()[0]
        )
    else:
        MONTHLY_TOTALS.write(
            store, monthly_totals(_write_initial_reviews(store, reviews))
        )
        RESTATEMENTS.write(store, RESTATEMENTS.read(store))
        store.commit(_INITIAL_LOAD_LABEL)
    apply_by_period(
        store,
        feed,
        partial(_restate_months, latest_week=latest_week),
        searched=_PRIOR_STATES,
    )
    return store


def read_monthly_trend(store: Store) -> DataFrame:
    """Return the stored monthly trend, excluding months with no remaining reviews."""
    totals = MONTHLY_TOTALS.read(store).select(
        "year_month", "review_count", "rating_sum"
    )
    return trend_from_totals(totals.filter(F.col("review_count") > 0))


def _filter_received_between(
    feed: DataFrame, start_day: int, end_day: int
) -> DataFrame:
    start, end = (
        F.timestamp_seconds(F.lit(day * SECONDS_PER_DAY))
        for day in (start_day, end_day)
    )
    return feed.filter((F.col("received_at") >= start) & (F.col("received_at") < end))


def _signed_contribution(sign: int) -> Column:
    return F.when(
        ~F.col("deleted"), F.struct(*CONTRIBUTION_COLUMNS, F.lit(sign).alias("sign"))
    )


def _write_initial_reviews(store: Store, reviews: DataFrame) -> DataFrame:
    change_defaults = {
        "change_id": F.lit(None).cast("long"),
        "changed_at": F.lit(None).cast("timestamp"),
        "deleted": F.lit(False),
    }
    deduplicated = deduplicate_reviews(reviews.select(*CLEAN_COLUMNS))
    return REVIEW_STATES.write(
        store, deduplicated.withColumns(change_defaults), grouped=True
    )


def _merge_and_quarantine(store: Store, batch: Batch) -> None:
    run_concurrently(
        store.spark,
        lambda: merge_changes(store, batch),
        lambda: FEED_QUARANTINE.write(
            store, get_rejected_changes(batch.rows).distinct(), batch.size
        ),
    )


def _restate_months(store: Store, batch: Batch, latest_week: str | None) -> None:
    """Apply a weekly batch and log restatements under its week, or the store's pre-run ``latest_week`` if later."""
    deltas = merge_changes(store, batch).select(
        month_index().alias("month"),
        F.col("sign").alias("review_count"),
        (F.col("sign") * F.col("star_rating")).alias("rating_sum"),
    )
    totals = MONTHLY_TOTALS.read(store)
    week = F.lit(max(batch.first_day.isoformat(), latest_week or "")).cast("date")
    is_same_week = F.col("week_start") == week
    prior_totals = totals.select(
        month_index(F.to_date("year_month")).alias("month"),
        "review_count",
        "rating_sum",
        F.when(is_same_week, F.col("previous_count"))
        .otherwise(F.col("review_count"))
        .alias("previous_count"),
        F.when(is_same_week, F.col("previous_sum"))
        .otherwise(F.col("rating_sum"))
        .alias("previous_sum"),
    )
    updated_totals = (
        prior_totals.unionByName(deltas, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            *sum_columns("review_count", "rating_sum", "previous_count", "previous_sum")
        )
        .fillna(0)
        .withColumns({"year_month": format_month(F.col("month")), "week_start": week})
    )
    has_changed = (F.col("review_count") != F.col("previous_count")) | (
        F.col("rating_sum") != F.col("previous_sum")
    )
    restated = MONTHLY_TOTALS.write(store, updated_totals).filter(has_changed)
    log_entries = restated.select(
        "week_start",
        "year_month",
        "previous_count",
        "review_count",
        F.round(mean_rating_from_totals(), 2).alias("average_rating"),
    )
    RESTATEMENTS.write(
        store,
        RESTATEMENTS.read(store)
        .filter(~is_same_week)
        .unionByName(log_entries)
        .coalesce(1),
    )
