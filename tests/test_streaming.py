"""Tests for streaming jobs. Each is killed just before its second commit, then just after it, and restarted."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from starsift.cli import main
from starsift.sources.store import Store
from starsift.streaming import activity, products, reviews, sessions
from starsift.streaming.runner import STATE_SETTINGS, feed_stream, review_stream
from tests.support import (
    FEED_START,
    FEED_SCHEMA,
    REVIEW_SCHEMA,
    assert_rows,
    make_change,
    create_clean_df,
    make_review,
    stop_at_commit,
    write_parquet,
)

MINUTES_PER_DAY = 24 * 60
MONDAY = date(2015, 9, 7)


@pytest.fixture
def run(spark, tmp_path, setting):
    """Return a function that streams batches through a job, one file per micro-batch, and returns its store."""
    setting("spark.sql.shuffle.partitions", 2)

    def run_job(start_query, *batches):
        read_stream, schema = (
            (feed_stream, FEED_SCHEMA)
            if "change_id" in batches[0][0]
            else (review_stream, REVIEW_SCHEMA)
        )
        input_dir = tmp_path / "inbox"
        store_dir = str(tmp_path / "store")
        for batch_id, rows in enumerate(batches):
            write_parquet(input_dir / f"{batch_id}.parquet", rows, schema)
            os.utime(input_dir / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
        for injected_failure in (
            stop_at_commit(2),
            stop_at_commit(1, after_marker=True),
        ):
            with injected_failure, pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                start_query(
                    read_stream(spark, str(input_dir), max_files=1), store_dir
                ).awaitTermination()
        start_query(
            read_stream(spark, str(input_dir), max_files=1), store_dir
        ).awaitTermination()
        return Store(spark, store_dir)

    return run_job


def test_cleaning_stores_every_row_exactly_once(run):
    store = run(
        reviews.start_cleaning,
        [make_review(), make_review(star_rating=0)],
        [make_review(), make_review(review_id=None)],
        [make_review(review_id="r2")],
    )
    assert_rows(
        reviews.CLEAN_REVIEWS.read(store).select("review_id"),
        [("r1",), ("r1",), ("r2",)],
    )
    assert_rows(
        reviews.QUARANTINE.read(store).select("reasons"),
        [("rating_out_of_range",), ("missing_review_id",)],
    )


def test_monthly_trend_counts_late_reviews_in_their_event_month(run):
    old_review = make_review(review_date="1999-01-01", star_rating=3)
    store = run(
        reviews.start_monthly_trend,
        [old_review, make_review()],
        [make_review(star_rating=2), make_review(star_rating=9)],
        [old_review],
    )
    expected = [("1999-01", 2, 3.0, 0, 2, 0), ("2014-03", 2, 3.5, 1, 0, 1)]
    assert_rows(reviews.MONTHLY_TREND.read(store), expected, ordered=True)


def test_daily_ratings_deduplicate_and_store_late_changes_separately(run):
    on_time = make_change(1, 0, delay=MINUTES_PER_DAY, star_rating=4)
    late = make_change(2, 0, delay=MINUTES_PER_DAY + 0.001, star_rating=1)
    store = run(
        activity.start_daily_ratings,
        [on_time] * 25_000 + [make_change(3, 5, "delete")],
        [late, on_time, make_change(4, MINUTES_PER_DAY - 0.01, star_rating=3)],
        [late, make_change(5, -0.01, delay=9 * MINUTES_PER_DAY)],
    )
    assert_rows(
        activity.daily_ratings(store),
        [(MONDAY, 2, 1, 3.5, 0.5), (MONDAY - timedelta(1), 0, 1, None, None)],
    )
    assert_rows(activity.LATE_CHANGES.read(store).select("change_id"), [(2,), (5,)])


def test_product_ratings_retract_updated_and_deleted_reviews(run):
    unchanged = make_change(3, 0, review_id="c", product_id="p2")
    reassigned = make_change(
        4, 20, review_id="a", product_id="p2", star_rating=2, helpful_votes=3
    )
    store = run(
        products.start_product_ratings,
        [
            make_change(1, 0, review_id="a", helpful_votes=7),
            make_change(2, 0, review_id="b"),
            unchanged,
        ],
        [reassigned, make_change(5, 20, "delete", review_id="b")],
        [reassigned, make_change(6, 10, review_id="b")],
    )
    assert_rows(products.product_ratings(store), [("p2", 2, 3.5, 3)])


def test_product_can_reenter_trending_ranking(run):
    first_batch = [
        make_change(1, 0, product_id="b"),
        make_change(2, 0, product_id="b"),
        make_change(3, 0, product_id="a", star_rating=1),
    ]
    store = run(
        lambda feed, store_dir: activity.start_trending_products(
            feed, store_dir, days=2, k=1
        ),
        first_batch,
        [make_change(4, MINUTES_PER_DAY, product_id="c")],
        [
            *first_batch,
            make_change(
                5, -1, delay=9 * MINUTES_PER_DAY, product_id="a", star_rating=2
            ),
        ],
    )
    top_by_day = {
        -2: ("a", 1, 2.0),
        -1: ("a", 2, 1.5),
        0: ("b", 2, 5.0),
        1: ("c", 1, 5.0),
    }
    assert_rows(
        activity.trending_products(store),
        [(MONDAY + timedelta(day), 1, *row) for day, row in top_by_day.items()],
    )


def test_late_change_merges_two_sessions(run):
    store = run(
        sessions.start_customer_sessions,
        [
            make_change(1, 10),
            make_change(2, 70, product_id="p2", star_rating=2),
            make_change(3, 10, customer_id=None),
        ],
        [make_change(4, 100.01), make_change(5, 10, customer_id="c2")],
        [make_change(6, 40, delay=9 * MINUTES_PER_DAY), make_change(1, 10)],
    )
    timestamps = {
        minute: FEED_START + timedelta(minutes=minute) for minute in (10, 70, 100.01)
    }
    assert_rows(
        sessions.customer_sessions(store),
        [
            ("c1", timestamps[10], timestamps[70], 3, 2, 4.0),
            ("c1", timestamps[100.01], timestamps[100.01], 1, 1, 5.0),
            ("c2", timestamps[10], timestamps[10], 1, 1, 5.0),
        ],
    )


def test_reopening_long_session_preserves_closed_sessions(run):
    long_session = [make_change(minute, minute) for minute in range(100, 400, 25)]
    closed_session = [
        make_change(minute, minute, customer_id="c2") for minute in (61, 86, 111)
    ]
    store = run(
        sessions.start_customer_sessions,
        long_session + closed_session,
        [make_change(1, 400), make_change(2, 400, customer_id="c2")],
    )
    session_sizes = sessions.customer_sessions(store).select(
        "customer_id", "change_count"
    )
    assert_rows(session_sizes, [("c1", 13), ("c2", 3), ("c2", 1)])


def test_alerts_trigger_on_drop_of_exactly_one_star_and_can_be_retracted(spark, run):
    baselines = {"exact": (4, 4, 5), "recovers": (5,), "quiet": (5,)}
    history = create_clean_df(
        spark,
        [
            make_review(product_id=key, star_rating=n)
            for key in baselines
            for n in baselines[key]
        ],
    )
    new_ratings = [
        ("exact", 3),
        ("exact", 3),
        ("quiet", 1),
        *[("recovers", 4), ("unknown", 1)] * 3,
    ]
    store = run(
        lambda feed, store_dir: activity.start_rating_drop_alerts(
            feed, history, store_dir, min_changes=3
        ),
        [
            make_change(change_id, 0, product_id=key, star_rating=stars)
            for change_id, (key, stars) in enumerate(new_ratings)
        ],
        [make_change(20, 5, product_id="exact", star_rating=4)],
        [make_change(21, 5, delay=9 * MINUTES_PER_DAY, product_id="recovers")],
    )
    assert_rows(
        activity.rating_drop_alerts(store), [("exact", MONDAY, 3, 10 / 3, 13 / 3)]
    )


def test_cli_runs_stream_and_restores_session_config(spark, tmp_path, capsys):
    write_parquet(tmp_path / "inbox" / "0.parquet", [make_change(1, 0)], FEED_SCHEMA)
    main(["stream", "daily_ratings", str(tmp_path / "inbox"), str(tmp_path / "store")])
    assert "2015-09-07" in capsys.readouterr().out
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
