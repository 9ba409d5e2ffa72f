"""Tests for the change feed batch jobs: late-arriving changes, crash recovery and reruns."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from starsift.definitions import render_definition
from starsift.operators import skew
from starsift.plans import feed, history
from starsift.reports.trends import monthly_trend
from starsift.sources import buckets
from starsift.sources import store as store_module
from starsift.sources.store import Store
from starsift.sources.tables import read_review_feed, read_valid_reviews
from tests.support import (
    FEED_START,
    Stopped,
    assert_matches_sql,
    assert_rows,
    make_change,
    create_clean_df,
    create_feed_df,
    make_review,
    track_rows_shuffled_or_written,
    collect_rows,
    track_rows_read,
    stop_at_commit,
    write_data_dir,
)

MINUTES_PER_WEEK = 7 * 24 * 60
STORED_ROW_COUNT = 8000


@pytest.fixture
def backlog_dir(tmp_path, monkeypatch):
    """Write synthetic reviews spanning several buckets, plus four weeks of changes with nulls, duplicates and late arrivals."""
    monkeypatch.setattr(buckets, "BUCKET_ROWS", STORED_ROW_COUNT // 8)
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 1000)
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    reviews = [
        make_review(review_id=f"r{n}", review_date=f"2014-{n % 12 + 1}")
        for n in range(STORED_ROW_COUNT)
    ]
    reviews += [
        make_review(review_id=None),
        make_review(review_id="r0", review_date="2015", product_title=None),
    ] * 2
    upserts = [
        make_change(
            n,
            n // 50 * MINUTES_PER_WEEK,
            review_id=f"r{n % 170}",
            star_rating=n % 4 + 1,
        )
        for n in range(200)
    ]
    edge_cases = [
        make_change(200, 1, "delete", review_id="r900"),
        make_change(201, 0, delay=3 * MINUTES_PER_WEEK, review_id="r900"),
        make_change(202, MINUTES_PER_WEEK, review_id="r901", star_rating="x"),
        make_change(203, 2 * MINUTES_PER_WEEK, "delete", review_id="r901"),
        make_change(204, MINUTES_PER_WEEK, "delete", review_id=None),
        make_change(205, 2 * MINUTES_PER_WEEK, review_id=None),
        make_change(206, 3 * MINUTES_PER_WEEK, review_id="", product_title=None),
    ]
    return write_data_dir(tmp_path / "data", reviews, upserts + edge_cases * 2)


def test_merge_applies_latest_change_regardless_of_arrival_order(spark, tmp_path):
    initial_df = create_clean_df(
        spark,
        [make_review(review_id=key) for key in ("untouched", "edited", "deleted")],
    )
    changes = [
        make_change(1, 10, review_id="edited", star_rating=2, product_title=None),
        make_change(2, 5, delay=MINUTES_PER_WEEK, review_id="edited", star_rating=3),
        make_change(3, 20, review_id="edited", star_rating="x"),
        make_change(4, 10, "delete", review_id="deleted"),
        make_change(5, 5, delay=MINUTES_PER_WEEK, review_id="deleted"),
        make_change(6, 10, "delete", review_id="revived"),
        make_change(7, 10, delay=MINUTES_PER_WEEK, review_id="revived", star_rating=1),
        make_change(8, 10, "delete", review_id=None),
        make_change(9, 10, "rename", review_id="untouched"),
    ]
    changes_df = create_feed_df(spark, changes * 2)

    def read_state(store):
        return feed.read_current_reviews(store).select(
            "review_id", "star_rating", "product_title", "last_change_id"
        )

    with stop_at_commit(3), pytest.raises(Stopped):
        feed.merge_review_feed(initial_df, changes_df, str(tmp_path))
    expected_first_week = [("untouched", 5, "Alpha", None), ("edited", 2, None, 1)]
    assert_rows(read_state(Store(spark, str(tmp_path))), expected_first_week)

    store = feed.merge_review_feed(initial_df, changes_df, str(tmp_path))
    assert_rows(read_state(store), [*expected_first_week, ("revived", 1, "Alpha", 7)])
    assert_rows(
        feed.read_quarantined_changes(store).select("change_id", "reasons"),
        [
            (3, "unreadable_rating"),
            (8, "missing_review_id"),
            (9, "unknown_change_type"),
        ],
    )


def test_merge_is_idempotent_across_batch_sizes(
    spark, tmp_path, awkward_dir, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "BROADCAST_KEY_LIMIT", 0)
    reviews_df = read_valid_reviews(spark, awkward_dir)
    changes_df = read_review_feed(spark, awkward_dir)
    for batch_days in (10, 1000):
        store = feed.merge_review_feed(
            reviews_df, changes_df, str(tmp_path), batch_days
        )
        assert_matches_sql(
            feed.read_current_reviews(store),
            render_definition("merge_review_feed"),
            awkward_dir,
        )


def test_weekly_batch_is_reprocessed_only_when_its_rows_change(spark, tmp_path):
    first_change = make_change(1, 0, review_id="a")
    second_change = make_change(2, 60, review_id="b")
    for changes, review_count, commit_count in (
        ([first_change], 1, 2),
        ([second_change], 2, 3),
        ([second_change], 2, 3),
    ):
        store = feed.merge_review_feed(
            create_clean_df(spark, []), create_feed_df(spark, changes), str(tmp_path)
        )
        assert (feed.read_current_reviews(store).count(), store.batch_count) == (
            review_count,
            commit_count,
        )


def test_incremental_trend_matches_full_recompute_after_each_week(spark, tmp_path):
    initial_df = create_clean_df(
        spark,
        [
            make_review(review_date="2014-01"),
            make_review(review_id="r2", review_date="2014-02"),
        ],
    )
    changes_df = create_feed_df(
        spark,
        [
            make_change(
                1, MINUTES_PER_WEEK - 0.01, review_date="2014-02", star_rating=2
            ),
            make_change(
                2,
                MINUTES_PER_WEEK,
                review_id="r2",
                review_date="2014-02",
                total_votes=9,
            ),
            make_change(
                3,
                2 * MINUTES_PER_WEEK,
                review_id="r2",
                review_date="2014-02",
                star_rating=4,
            ),
        ],
    )
    for after_marker in (True, False):
        with stop_at_commit(2, after_marker), pytest.raises(Stopped):
            feed.refresh_monthly_trend(initial_df, changes_df, str(tmp_path))
        store = Store(spark, str(tmp_path))
        assert_rows(
            feed.read_monthly_trend(store),
            collect_rows(monthly_trend(feed.read_current_reviews(store))),
            ordered=True,
        )
    for _ in range(2):
        store = feed.refresh_monthly_trend(initial_df, changes_df, str(tmp_path))
    assert_rows(feed.read_monthly_trend(store), [("2014-02", 2, 3.0)])
    assert_rows(
        feed.RESTATEMENTS.read(store),
        [
            (date(2015, 9, 7), "2014-01", 1, 0, None),
            (date(2015, 9, 7), "2014-02", 1, 2, 3.5),
            (date(2015, 9, 21), "2014-02", 2, 2, 3.0),
        ],
    )


def test_partial_week_then_full_week_matches_single_run(spark, tmp_path):
    initial_df = create_clean_df(spark, [make_review()])
    monday_changes = [
        make_change(1, 0, review_id="a"),
        make_change(2, 1, review_id="b", review_date="2013"),
        make_change(3, 2, star_rating=0),
    ]
    thursday_changes = [
        make_change(4, 5000, review_id="c"),
        make_change(5, 5001, "delete", review_id="b"),
    ]
    for changes in (monday_changes, monday_changes * 2 + thursday_changes):
        trend_store = feed.refresh_monthly_trend(
            initial_df, create_feed_df(spark, changes), str(tmp_path / "trend")
        )
        merge_store = feed.merge_review_feed(
            initial_df, create_feed_df(spark, changes), str(tmp_path / "merged")
        )
    assert_rows(
        feed.RESTATEMENTS.read(trend_store), [(date(2015, 9, 7), "2014-03", 1, 3, 5.0)]
    )
    assert_rows(feed.FEED_QUARANTINE.read(merge_store).select("change_id"), [(3,)])


@pytest.mark.parametrize("job", [feed.refresh_monthly_trend, feed.merge_review_feed])
def test_multi_week_backlog_scans_initial_reviews_once(
    spark, tmp_path, backlog_dir, job
):
    reviews_df = read_valid_reviews(spark, backlog_dir)
    changes_df = read_review_feed(spark, backlog_dir)
    job(reviews_df, changes_df.limit(0), str(tmp_path / "store"))
    with track_rows_read(spark) as rows_read:
        store = job(reviews_df, changes_df, str(tmp_path / "store"))
    if job is feed.refresh_monthly_trend:
        assert_matches_sql(
            feed.RESTATEMENTS.read(store),
            render_definition("refresh_monthly_trend"),
            backlog_dir,
        )
    assert_matches_sql(
        feed.read_current_reviews(store),
        render_definition("merge_review_feed"),
        backlog_dir,
    )
    assert STORED_ROW_COUNT <= sum(rows_read) < 2 * STORED_ROW_COUNT


def test_initial_load_reads_shuffles_and_writes_reviews_once(
    spark, tmp_path, backlog_dir
):
    reviews_df = read_valid_reviews(spark, backlog_dir)
    empty_feed_df = create_feed_df(spark, [])
    with track_rows_read(spark) as rows_read:
        feed.merge_review_feed(reviews_df, empty_feed_df, str(tmp_path / "first"))
    with track_rows_shuffled_or_written(spark) as rows_shuffled_or_written:
        store = feed.merge_review_feed(
            reviews_df, empty_feed_df, str(tmp_path / "second")
        )
    stored_df = feed.read_current_reviews(store).drop("last_change_id")
    assert_matches_sql(stored_df, render_definition("deduplicate_reviews"), backlog_dir)
    assert (
        sum(rows_read) < 1.1 * STORED_ROW_COUNT
        and sum(rows_shuffled_or_written) == 2 * STORED_ROW_COUNT
    )
    assert sorted(file.split("/")[-2] for file in stored_df.inputFiles()) == [
        f"bucket={n}" for n in range(8)
    ]


def test_backfilled_changes_are_logged_under_latest_processed_week(spark, tmp_path):
    initial_df = create_clean_df(spark, [make_review(review_id=key) for key in "abcd"])
    deletes = [
        make_change(week, week * MINUTES_PER_WEEK, "delete", review_id=key)
        for week, key in enumerate("abcd")
    ]
    for changes in (deletes[2:3], deletes):
        store = feed.refresh_monthly_trend(
            initial_df, create_feed_df(spark, changes), str(tmp_path)
        )
    expected = [
        (date(2015, 9, 21), "2014-03", 4, 1, 5.0),
        (date(2015, 9, 28), "2014-03", 1, 0, None),
    ]
    assert_rows(feed.RESTATEMENTS.read(store), expected)


def test_changes_with_same_timestamp_get_sequential_versions_across_partitions(
    spark, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    store = history.update_version_history(
        create_feed_df(spark, [make_change(n, 0) for n in range(1, 401)]), str(tmp_path)
    )
    versions_df = history.read_version_history(store).select(
        "change_id", "version_no", "ended_by"
    )
    assert_rows(
        versions_df, [(n, n, "upsert" if n < 400 else None) for n in range(1, 401)]
    )


def test_late_changes_update_validity_intervals_and_version_numbers(spark, tmp_path):
    changes = [
        make_change(1, 0, star_rating=1),
        make_change(5, 300, "delete"),
        make_change(6, 300, star_rating=4),
        make_change(7, 100, delay=MINUTES_PER_WEEK, star_rating=2),
        make_change(4, 300, delay=MINUTES_PER_WEEK, star_rating=3),
    ]
    with stop_at_commit(2), pytest.raises(Stopped):
        history.update_version_history(
            create_feed_df(spark, changes * 2), str(tmp_path)
        )
    store = history.update_version_history(
        create_feed_df(spark, changes * 2), str(tmp_path)
    )
    timestamps = {
        minute: FEED_START + timedelta(minutes=minute) for minute in (0, 100, 300)
    }
    assert_rows(
        history.read_version_history(store).select(
            "version_no", "star_rating", "valid_from", "valid_to", "ended_by"
        ),
        [
            (1, 1, timestamps[0], timestamps[100], "upsert"),
            (2, 2, timestamps[100], timestamps[300], "upsert"),
            (3, 3, timestamps[300], timestamps[300], "delete"),
            (4, 4, timestamps[300], None, None),
        ],
    )
