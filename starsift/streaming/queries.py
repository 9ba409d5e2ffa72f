"""Run the streaming jobs by replaying the stored tables in a data directory.

A replay produces the result a job would have if it had been running continuously. Each replay
writes its store to a new directory under ``spark.checkpoint.dir`` and returns the final result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.skew import get_shuffle_partitions
from starsift.schema import FEED_SCHEMA, RAW_SCHEMA
from starsift.session import overriding
from starsift.sources.filesystem import join_path, literal_path
from starsift.sources.store import Store
from starsift.sources.tables import FEED_TABLE, REVIEWS_TABLE, read_valid_reviews
from starsift.sources.workspace import new_output_path, new_scratch_path
from starsift.streaming import activity, products, reviews, sessions
from starsift.streaming.runner import read_file_stream

REPLAY_BATCHES = 3

_PARTITIONS_PER_SPLIT = 4
_SCHEMAS = {REVIEWS_TABLE: RAW_SCHEMA, FEED_TABLE: FEED_SCHEMA}


def stream_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean reviews table in micro-batches, stopping and restarting the query partway through."""
    raw_stream, _ = _read_as_stream(spark, data_dir, REVIEWS_TABLE)
    store_dir = new_output_path(spark, "replay")
    # The long trigger interval leaves the query idle after its first batch, so it can be stopped there.
    initial_query = reviews.start_cleaning(raw_stream, store_dir, interval="1 day")
    try:
        while not (initial_query.awaitTermination(0.05) or initial_query.lastProgress):
            continue
    finally:
        initial_query.stop()
    reviews.start_cleaning(raw_stream, store_dir).awaitTermination()
    return reviews.CLEAN_REVIEWS.read(Store(spark, store_dir))


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly review volume, rating and sentiment incrementally from the review stream."""
    return reviews.MONTHLY_TREND.read(
        _replay_table(spark, data_dir, REVIEWS_TABLE, reviews.start_monthly_trend)
    )


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rating activity, deduplicating redeliveries and separating out late changes."""
    return activity.daily_ratings(
        _replay_table(spark, data_dir, FEED_TABLE, activity.start_daily_ratings)
    )


def stream_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running product statistics that reflect updates and deletes."""
    return products.product_ratings(
        _replay_table(spark, data_dir, FEED_TABLE, products.start_product_ratings)
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most active products in each seven-day window."""
    return activity.trending_products(
        _replay_table(spark, data_dir, FEED_TABLE, activity.start_trending_products)
    )


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's activity into sessions."""
    return sessions.customer_sessions(
        _replay_table(spark, data_dir, FEED_TABLE, sessions.start_customer_sessions)
    )


def stream_rating_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a product was rated at least one star below its historical rating."""
    store = _replay_table(
        spark,
        data_dir,
        FEED_TABLE,
        activity.start_rating_drop_alerts,
        read_valid_reviews(spark, data_dir),
    )
    return activity.rating_drop_alerts(store)


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[..., StreamingQuery],
    *inputs: DataFrame,
) -> Store:
    """Run a streaming job over a whole table, limiting the state partition count based on the known input size."""
    stream, num_splits = _read_as_stream(spark, data_dir, table)
    store_dir = new_output_path(spark, "replay")
    num_partitions = min(
        get_shuffle_partitions(spark), _PARTITIONS_PER_SPLIT * max(num_splits, 1)
    )
    with overriding(spark, {"spark.sql.shuffle.partitions": num_partitions}):
        query = start(stream, *inputs, store_dir)
    query.awaitTermination()
    return Store(spark, store_dir)


def _read_as_stream(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, int]:
    """Return a table as a stream of a few batches, plus its split count. Copy it only if it has too few files."""
    path = join_path(data_dir, table)
    schema = _SCHEMAS[table]
    df = spark.read.schema(schema).parquet(path)
    num_files = len(df.inputFiles())
    num_splits = df.rdd.getNumPartitions()
    if num_files < REPLAY_BATCHES:
        staging_path = new_scratch_path(spark, "arrivals")
        num_files = REPLAY_BATCHES * max(num_splits, 1)
        df.repartition(num_files).write.parquet(staging_path)
        path = literal_path(staging_path)
    return (
        read_file_stream(spark, path, schema, math.ceil(num_files / REPLAY_BATCHES)),
        num_splits,
    )
