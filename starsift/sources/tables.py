"""Parquet tables of raw reviews and review changes, and the SQL view of the clean reviews."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.operators.cleaning import clean_reviews
from starsift.schema import EXPORT_SCHEMA, FEED_SCHEMA
from starsift.sources.filesystem import prepare_output_folder, join_path, literal_path

REVIEWS_TABLE = "reviews.parquet"
FEED_TABLE = "review_feed.parquet"
# Name of the temp view through which jobs expose the clean reviews to SQL.
CLEAN_VIEW = "clean_reviews"


def read_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``reviews.parquet`` in ``data_dir``: export records split into text fields."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(join_path(data_dir, REVIEWS_TABLE))


def read_valid_reviews(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read and clean the reviews in ``data_dir``, also retaining ``extra_cols``."""
    return clean_reviews(read_raw_reviews(spark, data_dir), keep=extra_cols)


def read_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``review_feed.parquet`` in ``data_dir``: deliveries of new, edited and deleted reviews."""
    return spark.read.schema(FEED_SCHEMA).parquet(join_path(data_dir, FEED_TABLE))


def register_reviews(df: DataFrame, name: str = "reviews") -> None:
    """Register clean reviews as the temp view ``name``, replacing any existing view of that name."""
    df.createOrReplaceTempView(name)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so that reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return create_local_df(spark, [], schema).limit(0)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any previous one, and return it as read back from storage."""
    spark = df.sparkSession
    prepare_output_folder(spark, path, df)
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(literal_path(path)).select(*df.columns)
