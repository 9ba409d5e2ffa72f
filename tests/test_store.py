from __future__ import annotations

import random

import pyarrow as pa
import pytest

from starsift.operators import skew
from starsift.sources import buckets
from starsift.sources import store as store_module
from starsift.sources.store import Batch, KeyedTable, LogTable, ReportTable, Store
from tests.support import assert_rows, track_rows_shuffled_or_written

SCHEMA = "key bigint, value bigint"
LOG = LogTable("log", SCHEMA)
REPORT = ReportTable("report", SCHEMA)
KEYED = KeyedTable("keyed", SCHEMA, key=("key",))


def create_df(spark, rows):
    columns = {
        name: pa.array([row[index] for row in rows], pa.int64())
        for index, name in enumerate(("key", "value"))
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


@pytest.mark.parametrize(
    ("table", "finally_holds"),
    [(LOG, [(1, 1), (2, 1), (2, 3)]), (REPORT, [(2, 3)]), (KEYED, [(1, 1), (2, 3)])],
)
def test_uncommitted_batch_is_invisible_and_can_be_rewritten(
    spark, tmp_path, table, finally_holds
):
    store = Store(spark, str(tmp_path))
    assert table.read(store).isEmpty()
    table.write(store, create_df(spark, [(1, 1), (2, 1)]))
    store.commit("first")
    table.write(store, create_df(spark, [(1, 2), (9, 2)]))

    restarted_store = Store(spark, str(tmp_path))
    assert restarted_store.has("first") and not restarted_store.has("second")
    snapshot_df = table.read(restarted_store)
    table.write(restarted_store, create_df(spark, [(2, 3)]))
    restarted_store.commit("second")
    assert_rows(snapshot_df, [(1, 1), (2, 1)])
    assert_rows(table.read(Store(spark, str(tmp_path))), finally_holds)


def test_only_replaced_reports_are_superseded(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for label in ("replaced", "current", None):
        REPORT.write(store, create_df(spark, []))
        if label:
            store.commit(label)
    assert REPORT.superseded(store) == [str(tmp_path / "report" / "batch=0")]


@pytest.mark.parametrize("label", ["taken", "a/b", ""])
def test_commit_rejects_duplicate_or_invalid_labels(spark, tmp_path, label):
    store = Store(spark, str(tmp_path))
    store.commit("taken")
    with pytest.raises(ValueError):
        store.commit(label)


def test_keyed_table_compaction_preserves_upserts_and_limits_directories_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    store = Store(spark, str(tmp_path))
    rng = random.Random(0)
    expected = {}
    for batch_id in range(10):
        upserts = {
            key: [(key, batch_id)] * rng.randint(1, 2)
            for key in rng.sample(range(8), rng.randrange(4))
        }
        KEYED.write(store, create_df(spark, sum(upserts.values(), [])))
        store.commit(f"batch-{batch_id}")
        expected |= upserts
        assert_rows(KEYED.read(store), sum(expected.values(), []))
    assert {file.split("/")[-2] for file in KEYED.read(store).inputFiles()} == {
        "batch=0",
        "merged=8",
        "batch=9",
    }
    superseded = {f"batch={index}" for index in range(1, 9)} | {
        "merged=2",
        "merged=4",
        "merged=6",
    }
    assert {path.split("/")[-1] for path in KEYED.superseded(store)} == superseded
    lookup_key = min(expected)
    assert_rows(
        KEYED.lookup(store, Batch(create_df(spark, [(lookup_key, 0)] * 2)).keys("key")),
        expected[lookup_key],
    )


@pytest.mark.parametrize("partition_by", [(), ("value",)])
def test_small_log_batches_are_compacted_even_after_restart(
    spark, tmp_path, monkeypatch, partition_by
):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    log, store, expected = (
        LogTable("log", SCHEMA, partition_by),
        Store(spark, str(tmp_path)),
        [],
    )
    for batch_id, rows in enumerate(
        [[(0, 0), (0, 0)], [], [(2, 1)], [(3, None)], [(4, 1)]]
    ):
        if batch_id == 4:
            log.write(store, create_df(spark, [(9, 9)]))
            store = Store(spark, str(tmp_path))
            assert_rows(log.read(store), expected)
        log.write(store, create_df(spark, rows))
        store.commit(f"batch-{batch_id}")
        expected += rows
        assert_rows(log.read(store), expected)
    assert {
        file.split("/log/")[1].split("/")[0] for file in log.read(store).inputFiles()
    } == {"batch=0-4", "batch=4"}
    superseded = {f"batch={batch_range}" for batch_range in (0, 1, "0-2", 2, 3)}
    assert {path.split("/")[-1] for path in log.superseded(store)} == superseded


def test_large_log_batches_are_not_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    monkeypatch.setattr(store_module, "MERGED_LOG_BYTES", 100)
    store = Store(spark, str(tmp_path))
    for batch_id in range(3):
        LOG.write(store, create_df(spark, [(batch_id, 0)]))
        store.commit(f"batch-{batch_id}")
    assert LOG.superseded(store) == [] and LOG.read(store).count() == 3


@pytest.fixture
def large_store(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 1000)
    store = Store(spark, str(tmp_path))
    KEYED.write(store, spark.range(100_000).selectExpr("id AS key", "-id AS value"))
    store.commit("base")
    KEYED.write(store, create_df(spark, [(0, 7)]))
    store.commit("change")
    return store


def test_small_batch_lookup_prunes_most_files(spark, large_store):
    matched_df = KEYED.lookup(
        large_store, Batch(spark.range(10).toDF("key")).keys("key")
    )
    assert_rows(matched_df, [(0, 7), *((key, -key) for key in range(1, 10))])
    assert len(matched_df.inputFiles()) <= 0.11 * len(
        KEYED.read(large_store).inputFiles()
    )


def test_lookup_above_broadcast_limit_does_not_shuffle_base_table(
    spark, large_store, monkeypatch, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "BROADCAST_KEY_LIMIT", 400)
    with track_rows_shuffled_or_written(spark) as row_counts:
        matched_df = KEYED.lookup(
            large_store, Batch(spark.range(1, 1001).toDF("key")).keys("key")
        )
        assert_rows(matched_df, [(key, -key) for key in range(1, 1001)])
    assert 0 < sum(row_counts) < 10_000


@pytest.mark.parametrize("scattered", [False, True])
def test_bucket_lookup_finds_grouped_rows_after_shuffle_partition_count_changes(
    spark, tmp_path, monkeypatch, setting, scattered
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 4000)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    grouped_df = (
        spark.range(1000)
        .selectExpr("id % 500 AS key")
        .groupBy("key")
        .count()
        .toDF("key", "value")
    )
    store = Store(spark, str(tmp_path))
    stored_df = KEYED.write(
        store, grouped_df.repartition(3) if scattered else grouped_df, grouped=True
    )
    store.commit("base")
    assert len(stored_df.inputFiles()) == (3 * 4 if scattered else 8)

    setting("spark.sql.shuffle.partitions", 5)
    all_keys_df = KEYED.lookup(store, Batch(spark.range(1000).toDF("key")).keys("key"))
    assert_rows(all_keys_df, [(key, 2) for key in range(500)])
    single_key_df = KEYED.lookup(store, Batch(create_df(spark, [(7, 0)])).keys("key"))
    assert_rows(single_key_df, [(7, 2)])
    assert len(single_key_df.inputFiles()) == len(stored_df.inputFiles()) / 4
