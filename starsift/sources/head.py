"""Read the first records of a set of exports in file order, without a full scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.schema import HEAD_COLUMNS, HEAD_RECORDS
from starsift.sources.filesystem import file_size
from starsift.sources.review_files import (
    SOURCE_METADATA_COLUMNS,
    ExportFile,
    list_files,
    read_files,
)
from starsift.sources.tables import create_local_df
from starsift.sources.workspace import checkpoint

# Only used to size the initial read. If that yields too few records, more data is read.
EXPECTED_RECORD_BYTES = 384
# Maximum number of records that a single task reads from the start of a file.
ONE_TASK_RECORDS = 250_000


def read_head(
    spark: SparkSession,
    path: str,
    n: int = HEAD_RECORDS,
    columns: Sequence[str] = HEAD_COLUMNS,
) -> DataFrame:
    """Return the first ``n`` records by file name and line, with a 1-based ``position`` column.

    The limit is applied before validation, so malformed and duplicate records count towards it.
    The result does not depend on how Spark splits the files. Only the leading files are opened,
    and the checkpointed data scales with ``n`` rather than with the input size.
    """
    if n < 0:
        raise ValueError(f"n must not be negative, not {n}")
    files = list_files(spark, path)
    budget = n * EXPECTED_RECORD_BYTES
    while True:
        records_df, files_read = _materialize_leading_records(
            spark, files, columns, n, budget
        )
        split_stats = (
            records_df.groupBy("file_no", "split_start")
            .agg(F.count("*"), F.min("row_id"))
            .collect()
        )
        if (
            files_read == len(files)
            or sum(row_count for _, _, row_count, _ in split_stats) >= n
        ):
            break
        budget *= 4

    # Row IDs are consecutive within a split, so a per-split offset converts them to global positions.
    offsets, preceding_rows = [], 0
    for file_no, split_start, row_count, first_row_id in sorted(split_stats):
        offsets.append((file_no, split_start, preceding_rows + 1 - first_row_id))
        preceding_rows += row_count
    offsets_df = create_local_df(
        spark, offsets, "file_no bigint, split_start bigint, shift bigint"
    )
    return (
        records_df.join(offsets_df, ["file_no", "split_start"])
        .select(
            (F.col("row_id") + F.col("shift")).alias("position"), "file_name", *columns
        )
        .filter(F.col("position") <= n)
    )


def _materialize_leading_records(
    spark: SparkSession,
    files: list[ExportFile],
    columns: Sequence[str],
    n: int,
    budget: int,
) -> tuple[DataFrame, int]:
    """Checkpoint records from the files covering the first ``budget`` bytes.

    Also return the number of files that need no further reading.
    """
    file_count = total_bytes = last_file_bytes = 0
    while file_count < len(files) and total_bytes < budget:
        last_file_bytes = file_size(spark, files[file_count].path)
        file_count = file_count + 1
        total_bytes = total_bytes + last_file_bytes

    def read_with_ids(selected_files: list[ExportFile]) -> DataFrame:
        records_df = read_files(
            spark, selected_files, [*SOURCE_METADATA_COLUMNS, *columns]
        )
        return records_df.withColumn("row_id", F.monotonically_increasing_id())

    if last_file_bytes <= budget:
        return checkpoint(read_with_ids(files[:file_count])), file_count
    if n > ONE_TASK_RECORDS:
        return (
            checkpoint(
                read_with_ids(files[:file_count]).filter(F.col("split_start") < budget)
            ),
            file_count - 1,
        )
    # The last file exceeds the budget and n is small, so read it in one task and stop after n records.
    head_df = (
        read_with_ids([files[file_count - 1]])
        .coalesce(1)
        .limit(n)
        .withColumn("file_no", F.lit(file_count - 1))
    )
    return (
        checkpoint(
            read_with_ids(files[: file_count - 1]).unionByName(head_df)
            if file_count > 1
            else head_df
        ),
        file_count,
    )
