from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starsift.llm.sharding import (
    record_size,
    assign_random_buckets,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_rows,
    make_edge_case_documents,
    make_documents_df,
    with_extra_columns,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1


@pytest.mark.parametrize("shards", [3, 40])
def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path, shards):
    path = tmp_path / "shards"
    rows = write_shards(
        with_extra_columns(make_documents_df(spark, make_edge_case_documents())),
        str(path),
        shards,
    ).collect()
    assert count_rows(rows, "doc_id", "text") == Counter(make_edge_case_documents())
    assert_extra_columns_preserved(rows)
    assert_balanced_and_contiguous(rows, shards)
    for file in path.glob("shard=*/*.parquet"):
        slots = pq.read_table(file, columns=["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(seed, num_partitions):
        docs_df = make_documents_df(
            spark, [(n, "text") for n in range(3001)], num_partitions
        )
        rows = shuffle_into_shards(docs_df, 7, seed, bucket_bytes=2000).collect()
        assert_balanced_and_contiguous(rows, 7)
        return [
            row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
        ]

    baseline_order = get_shuffled_ids(1, 2)
    assert baseline_order == get_shuffled_ids(1, 5)
    for other_order in (
        range(3001),
        get_shuffled_ids(2, 2),
        np.roll(baseline_order, 1),
    ):
        assert abs(np.corrcoef(baseline_order, other_order)[0, 1]) < 0.07


def test_duplicate_rows_do_not_skew_buckets(spark):
    rows = [(None, "same")] * 1000 + [(n, "text") for n in range(2000)]
    bucketed = assign_random_buckets(
        make_documents_df(spark, rows), record_size(), bucket_size=3000, seed=0
    )
    bucket_sizes = count_rows(bucketed.rows.groupBy("bucket").count())
    assert (
        bucket_sizes == count_rows(bucketed.buckets)
        and max(size for _, size in bucket_sizes) < 200
    )
    assert count_rows(bucketed.rows.select("row.*")) == Counter(rows)
    assert bucketed.rows.agg(F.count_distinct("key")).first()[0] == 3000


def test_handles_empty_input_and_refuses_to_overwrite_output(spark, tmp_path):
    assert (
        write_shards(
            make_documents_df(spark, []), str(tmp_path / "shards"), 4
        ).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(make_documents_df(spark, []), str(tmp_path / "shards"), 4)
