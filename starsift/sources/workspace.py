"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift.sources.filesystem import create_temp_folder, join_path, literal_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temp_folders: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Give the folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory for persistent output."""
    return join_path(
        get_checkpoint_dir(spark), "starsift", f"{purpose}-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory for data that is deleted on application exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _temp_folders:
        _temp_folders[checkpoint_dir] = create_temp_folder(
            spark, join_path(checkpoint_dir, "starsift")
        )
    return join_path(_temp_folders[checkpoint_dir], f"{purpose}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame. Cheaper than :func:`materialize` for modestly sized, narrow results."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates its lineage, enables column pruning downstream, and gives the optimizer accurate
    size statistics for choosing between a broadcast and a shuffle join.
    """
    scratch_path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(scratch_path))


def materialize_with_metrics(
    df: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, purpose), observation.get


def materialize_counted(df: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, purpose, rows=F.count("*"))
    return materialized_df, metrics["rows"]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
