"""Write reports as standard CSV and read them back losslessly.

Quotes are escaped by doubling, as spreadsheets expect, and whitespace is preserved. Null is written
as an empty field, and an empty string as a pair of quotes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.sources.filesystem import prepare_output_folder, literal_path

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_SLUG_LENGTH = 60


def write_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a sorted report as CSV with a header to the folder ``path``, overwriting any previous report.

    Writes a single file by default. Pass ``single_file=False`` for a report that grows with the data:
    it is written in parallel, and the part file names follow the row order.
    """
    prepare_output_folder(df.sparkSession, path, df)
    output_df = df.coalesce(1) if single_file else df
    output_df.write.options(**CSV_DIALECT).csv(path, mode="append")


def write_report_per_group(
    df: DataFrame, path: str, group_col: str, sort_cols: Sequence[str]
) -> None:
    """Write one sorted report per value of ``group_col``, each in its own partition folder.

    All previous output is overwritten, including the folders of groups that no longer exist.
    """
    prepare_output_folder(df.sparkSession, path, df)
    output_df = df.withColumn(
        "report", _safe_folder_name(F.col(group_col))
    ).repartition("report")
    output_df.sortWithinPartitions("report", *sort_cols).write.partitionBy(
        "report"
    ).options(**CSV_DIALECT).csv(path, mode="append")


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report or a folder of per-group reports, failing on rows that do not match ``schema``."""
    # Any string equal to nullValue is read as null, so use a random sentinel that cannot occur in the data.
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, nullValue=uuid.uuid4().hex
    )
    return reader.csv(
        literal_path(path), multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )


def _safe_folder_name(value: Column) -> Column:
    """Build a portable folder name. The hash suffix prevents collisions such as ``TV/Film`` and ``tv film``."""
    slug = F.regexp_replace(F.coalesce(value, F.lit("none")), "[^A-Za-z0-9]+", "-")
    return F.concat_ws("-", slug.substr(1, _MAX_SLUG_LENGTH), F.hex(F.xxhash64(value)))
