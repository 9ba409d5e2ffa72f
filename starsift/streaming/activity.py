"""Streaming rating metrics from the change feed: daily ratings, trending products and rating drop alerts.

Each valid upsert is counted once, on the UTC date of its event time; an edit counts as a new review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.dates import SECONDS_PER_DAY, time_gap_exceeds, to_utc_date
from starsift.functions.measures import (
    is_positive,
    mean_rating_from_totals,
    safe_divide,
    rating_totals,
    sum_columns,
)
from starsift.operators.ranking import top_per_group
from starsift.operators.skew import KeySet
from starsift.schema import TOP_PRODUCTS
from starsift.session import run_concurrently
from starsift.sources.buckets import lookup_bucketed, write_bucketed
from starsift.sources.store import Batch, KeyedTable, LogTable, ReportTable, Store
from starsift.sources.workspace import new_scratch_path
from starsift.streaming.runner import deduplicate_upserts, start_job

DAILY_TOTALS = ReportTable(
    "daily_ratings",
    "change_day date, on_time_count bigint, late_count bigint, rating_sum bigint, positive_count bigint",
)
LATE_CHANGES = LogTable(
    "late_changes",
    "change_id bigint, changed_at timestamp, received_at timestamp, "
    "review_id string, product_id string, star_rating int",
)
RANKING = ReportTable(
    "trending_products",
    "window_start date, position int, product_id string, change_count bigint, rating_sum bigint",
)
ALERT_STATES = KeyedTable(
    "alerts",
    "product_id string, change_day date, change_count bigint, "
    "average_rating double, baseline_rating double, raised boolean",
    key=("product_id", "change_day"),
)

_BASELINE_SCHEMA = "product_id string, baseline_count bigint, baseline_sum bigint"


def start_daily_ratings(
    feed: DataFrame,
    store_dir: str,
    interval: str | None = None,
    late_seconds: int = SECONDS_PER_DAY,
) -> StreamingQuery:
    """Start the query that maintains :func:`daily_ratings` and logs late-arriving changes to ``LATE_CHANGES``."""
    is_late = time_gap_exceeds("changed_at", "received_at", late_seconds)
    increments = {
        "on_time_count": ~is_late,
        "late_count": is_late,
        "rating_sum": F.when(~is_late, F.col("star_rating")),
        "positive_count": ~is_late & is_positive(),
    }

    def update_daily_totals(store: Store, batch: Batch) -> None:
        increments_df = batch.rows.select(
            to_utc_date("changed_at").alias("change_day"),
            *(value.cast("long").alias(name) for name, value in increments.items()),
        )
        totals_df = (
            DAILY_TOTALS.read(store)
            .unionByName(increments_df)
            .groupBy("change_day")
            .agg(*sum_columns(*increments))
        )
        run_concurrently(
            store.spark,
            lambda: DAILY_TOTALS.write(store, totals_df),
            lambda: LATE_CHANGES.write(store, batch.rows.filter(is_late)),
        )

    changes_df = deduplicate_upserts(
        feed, "changed_at", "received_at", "review_id", "product_id", "star_rating"
    )
    return start_job(changes_df, store_dir, update_daily_totals, interval)


def daily_ratings(store: Store) -> DataFrame:
    """Return daily counts of on-time and late changes, with rating metrics for the on-time changes."""
    return DAILY_TOTALS.read(store).select(
        "change_day",
        "on_time_count",
        "late_count",
        mean_rating_from_totals("on_time_count").alias("average_rating"),
        safe_divide("positive_count", "on_time_count").alias("positive_share"),
    )


def start_trending_products(
    feed: DataFrame,
    store_dir: str,
    interval: str | None = None,
    days: int = 7,
    k: int = TOP_PRODUCTS,
) -> StreamingQuery:
    """Start the query that maintains :func:`trending_products`.

    Uses sliding windows of ``days`` days, one starting at each UTC midnight.
    """

    def update_ranking(store: Store, batch: Batch) -> None:
        # Counts only increase, so a window's new top k comes from its previous top k and the updated products.
        candidates_df = (
            RANKING.read(store)
            .drop("position")
            .unionByName(batch.rows)
            .groupBy("window_start", "product_id")
            .agg(
                F.max("change_count").alias("change_count"),
                F.max("rating_sum").alias("rating_sum"),
            )
        )
        RANKING.write(
            store,
            top_per_group(
                candidates_df,
                ["window_start"],
                [F.desc("change_count"), "product_id"],
                k,
            ),
        )

    window_start = F.explode(
        F.array(
            *(F.date_sub(to_utc_date("changed_at"), offset) for offset in range(days))
        )
    )
    changes_df = deduplicate_upserts(
        feed, "changed_at", "product_id", "star_rating"
    ).withColumn("window_start", window_start)
    return start_job(
        _aggregate_changes(changes_df, "window_start"),
        store_dir,
        update_ranking,
        interval,
        "update",
    )


def trending_products(store: Store) -> DataFrame:
    """Return the top products by change count in each window, with their mean rating in that window."""
    return (
        RANKING.read(store)
        .withColumn("average_rating", mean_rating_from_totals("change_count"))
        .drop("rating_sum")
    )


def start_rating_drop_alerts(
    feed: DataFrame,
    history: DataFrame,
    store_dir: str,
    interval: str | None = None,
    min_changes: int = 10,
) -> StreamingQuery:
    """Start the query that maintains :func:`rating_drop_alerts`.

    Each product's baseline is its mean rating in ``history``, a DataFrame of clean reviews.
    """
    baselines_df = (
        history.groupBy("product_id")
        .agg(*rating_totals())
        .toDF("product_id", "baseline_count", "baseline_sum")
    )
    baselines_path = new_scratch_path(history.sparkSession, "baselines")
    write_bucketed(baselines_df, baselines_path, "product_id")

    # Compare the means by cross-multiplying, so that rounding cannot hide a drop of exactly one star.
    change_count, rating_sum, baseline_count, baseline_sum = (
        F.col(name).cast("decimal(17, 0)")
        for name in ("change_count", "rating_sum", "baseline_count", "baseline_sum")
    )
    is_rating_drop = (
        rating_sum + change_count
    ) * baseline_count <= baseline_sum * change_count

    def update_alerts(store: Store, batch: Batch) -> None:
        eligible_df = batch.rows.filter(F.col("change_count") >= min_changes)
        matched_baselines_df = lookup_bucketed(
            [baselines_path],
            _BASELINE_SCHEMA,
            KeySet(eligible_df.select("product_id"), batch.size),
        )
        alert_states_df = matched_baselines_df.join(eligible_df, "product_id").select(
            "product_id",
            "change_day",
            "change_count",
            mean_rating_from_totals("change_count").alias("average_rating"),
            safe_divide("baseline_sum", "baseline_count").alias("baseline_rating"),
            is_rating_drop.alias("raised"),
        )
        ALERT_STATES.write(store, alert_states_df, batch.size)

    changes_df = deduplicate_upserts(feed, "changed_at", "product_id", "star_rating")
    daily_totals_df = _aggregate_changes(
        changes_df.withColumn("change_day", to_utc_date("changed_at")), "change_day"
    )
    return start_job(daily_totals_df, store_dir, update_alerts, interval, "update")


def rating_drop_alerts(store: Store) -> DataFrame:
    """Return the days on which a product's mean rating was at least one star below its baseline.

    Only days with at least ``min_changes`` changes qualify. Alerts cleared by later changes are excluded.
    """
    return ALERT_STATES.read(store).filter("raised").drop("raised")


def _aggregate_changes(changes_df: DataFrame, period_col: str) -> DataFrame:
    totals_df = changes_df.groupBy(period_col, "product_id").agg(*rating_totals())
    return totals_df.withColumnRenamed("review_count", "change_count")
