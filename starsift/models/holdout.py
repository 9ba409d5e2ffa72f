"""Time-based train/holdout split, so that models are always evaluated on reviews newer than their training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_START = "2015-01-01"


def split_by_date(
    df: DataFrame, holdout_start: str = HOLDOUT_START
) -> tuple[DataFrame, DataFrame]:
    """Split reviews into a training set dated before ``holdout_start`` and a holdout set dated on or after it."""
    is_train = F.col("review_date") < F.lit(holdout_start).cast("date")
    return df.filter(is_train), df.filter(~is_train)
