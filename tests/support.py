"""Helpers for building small test tables and comparing results with expected rows or DuckDB queries."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from starsift.operators.cleaning import clean_reviews
from starsift.schema import DETAIL_COLUMNS, EXPORT_COLUMNS, REVIEW_COLUMNS
from starsift.sources.store import Store

REVIEW_SCHEMA = pa.schema([(name, pa.string()) for name in EXPORT_COLUMNS])
FEED_SCHEMA = pa.schema(
    [
        ("change_id", pa.int64()),
        ("change_type", pa.string()),
        ("changed_at", pa.timestamp("us", "UTC")),
        ("received_at", pa.timestamp("us", "UTC")),
        *((name, pa.string()) for name in REVIEW_COLUMNS),
    ]
)
# The feed starts on a Monday.
FEED_START = datetime(2015, 9, 7, tzinfo=UTC)


def make_review(**overrides: object) -> dict:
    """Build a valid raw review with the given field overrides, casting non-null values to strings."""
    defaults = {
        "customer_id": "c1",
        "review_id": "r1",
        "product_id": "p1",
        "product_title": "Alpha",
        "star_rating": 5,
        "helpful_votes": 0,
        "total_votes": 0,
        "verified_purchase": "Y",
        "review_date": "2014-03-07",
    }
    return {
        name: None if value is None else str(value)
        for name, value in (defaults | overrides).items()
    }


def make_change(
    change_id: int,
    offset_minutes: float,
    kind: str = "upsert",
    delay: float = 0,
    **overrides: object,
) -> dict:
    """Build a change event that occurs ``offset_minutes`` after ``FEED_START`` and is received ``delay`` minutes later."""
    changed_at = FEED_START + timedelta(minutes=offset_minutes)
    payload = (
        make_review(**overrides)
        if kind != "delete"
        else {"review_id": "r1"} | overrides
    )
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(minutes=delay),
    }
    return {"change_id": change_id, "change_type": kind, **timestamps, **payload}


def create_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), REVIEW_SCHEMA))


def create_clean_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean_reviews(create_raw_df(spark, rows), keep=DETAIL_COLUMNS)


def create_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), FEED_SCHEMA))


def write_parquet(path: Path, rows: Iterable[dict], schema: pa.Schema) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_data_dir(
    data_dir: Path, reviews: Iterable[dict] = (), feed: Iterable[dict] = ()
) -> str:
    write_parquet(data_dir / "reviews.parquet", reviews, REVIEW_SCHEMA)
    write_parquet(data_dir / "review_feed.parquet", feed, FEED_SCHEMA)
    return str(data_dir)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(nth: int, after_marker: bool = False) -> Iterator[None]:
    """Simulate a job failure at the ``nth`` commit.

    The job fails after the batch's tables are written but before the commit, or just after the
    commit if ``after_marker`` is set.
    """
    original_commit = Store.commit
    call_counter = count(1)

    def failing_commit(store: Store, label: str) -> None:
        should_fail = next(call_counter) == nth
        if after_marker or not should_fail:
            original_commit(store, label)
        if should_fail:
            raise Stopped

    with patch.object(Store, "commit", failing_commit):
        yield


def track_rows_shuffled_or_written(
    spark: SparkSession,
) -> AbstractContextManager[list[int]]:
    """Track the number of rows shuffled or written per Spark stage. The yielded list is populated on exit."""
    return per_stage(
        spark, lambda stage: stage.shuffleWriteRecords() + stage.outputRecords()
    )


def track_rows_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track the number of rows read from files per Spark stage. The yielded list is populated on exit."""
    return per_stage(spark, lambda stage: stage.inputRecords())


@contextmanager
def per_stage(
    spark: SparkSession, counter: Callable[[JavaObject], int]
) -> Iterator[list[int]]:
    """Collect the ``counter`` metric for each Spark stage in the block. The yielded list is populated on exit."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo,
        sc.statusTracker().getJobIdsForGroup(job_group_id),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        counts.append(counter(sc._jsc.sc().statusStore().lastStageAttempt(stage_id)))


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB over views of the review tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("review*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result's rows as plain tuples, preserving order. Timestamps are timezone-aware."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that rows match, tolerating only the floating-point error caused by a different summation order."""
    actual_rows = collect_rows(result)
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame, query: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that a result's column names, types and rows match those of a DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"found {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_rows(actual, collect_rows(expected), ordered)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
