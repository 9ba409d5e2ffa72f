from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starsift.definitions import render_definition
from starsift.llm import queries
from starsift.llm.columns import text_digest
from starsift.llm.exact_dedup import (
    drop_duplicates,
    find_frequent_digests,
    mark_duplicates,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_rows,
    make_edge_case_documents,
    has_python_operator,
    make_documents_df,
    with_extra_columns,
)

SKEWED_DOCUMENTS = [
    *make_edge_case_documents(),
    *((100 + n, "hot") for n in range(700)),
    *[(5000, "repeated row")] * 500,
    *((1000 + n, f"Text {n % 600}") for n in range(800)),
    (3000, "Hot"),
    (3001, "hot "),
]


def dedup_with_sql(documents: pa.Table) -> Counter:
    return Counter(
        duckdb.connect()
        .register("documents", documents)
        .sql(render_definition("exact_dedup"))
        .fetchall()
    )


@pytest.mark.parametrize("slots", [8, 64, 4096])
def test_mark_duplicates_matches_sql_for_any_sketch_size(spark, slots):
    docs = make_documents_df(spark, SKEWED_DOCUMENTS)
    marked = mark_duplicates(with_extra_columns(docs), slots).withColumn(
        "digest", F.lower(F.hex("digest"))
    )
    assert count_rows(marked) == dedup_with_sql(
        docs.toArrow()
    ) and not has_python_operator(marked)


def test_small_sketch_finds_heavy_hitters_with_empty_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    digests = make_documents_df(spark, SKEWED_DOCUMENTS).select(
        "text", text_digest().alias("digest")
    )
    candidates = find_frequent_digests(digests, slots=64)
    matched = digests.join(candidates, F.xxhash64("digest") == F.col("short_digest"))
    assert {("hot",), ("repeated row",)} <= set(
        count_rows(matched, "text")
    ) and candidates.count() < 64


def test_drop_duplicates_keeps_one_complete_row_per_text(spark):
    docs = make_documents_df(spark, SKEWED_DOCUMENTS)
    deduplicated = drop_duplicates(with_extra_columns(docs), slots=64)
    rows = deduplicated.collect()
    assert count_rows(rows, "doc_id") == Counter(
        (row[0],) for row in dedup_with_sql(docs.toArrow()) if row[3]
    )
    assert_extra_columns_preserved(rows)
    assert not has_python_operator(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_duplicates(make_documents_df(spark, [])).collect()
        == drop_duplicates(make_documents_df(spark, [])).collect()
        == []
    )


def test_exact_dedup_query_matches_sql(spark, sample_dir):
    assert count_rows(queries.exact_dedup(spark, sample_dir)) == dedup_with_sql(
        queries.read_documents(spark, sample_dir).toArrow()
    )
