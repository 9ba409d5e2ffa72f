"""Read tab-separated review exports.

Each file starts with a header line, and column order may vary between files. ``"`` is both the
quote and the escape character. Records never span lines, so large files are read in parallel
splits and an unbalanced quote corrupts at most one record. Lines end with LF or CRLF; any other
carriage return is treated as data.

An input path is a single file, a glob of files, or a folder. Each entry in a folder is one export:
either a file, or a folder of part files that each repeat the header.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import islice
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.schema import REVIEW_COLUMNS
from starsift.sources.filesystem import (
    absolute_path,
    exists,
    file_size,
    read_first_line,
    literal_path,
)
from starsift.sources.tables import create_empty_df, create_local_df

# CSV options for the export format.
TSV_DIALECT = {"sep": "\t", "quote": '"', "escape": '"'}

# Source of each record: export name, index of the file in the listing, and byte offset of the split.
SOURCE_METADATA_COLUMNS = {
    "file_name": "string",
    "file_no": "bigint",
    "split_start": "bigint",
}

# Each scan broadcasts one small row per file, so longer file lists are divided into multiple scans.
FILES_PER_SCAN = 100_000
# Headers are read on the driver for up to this many files, and on the executors otherwise.
DIRECT_HEADER_LIMIT = 500

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_HEADER_FIELD = re.compile(r'\t(?:"((?:[^"]|"")*)"(?=\t|$)|([^\t]*))')
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)'
# A quoted field extends to the first tab after its closing quote, or else to the end of the line.
_FIELD_PATTERN = rf"\t({_QUOTED_PATTERN}[^\t]*+|[^\t]*+)"
# The quotes are stripped unless text follows the closing quote.
_FULLY_QUOTED_PATTERN = rf'\A{_QUOTED_PATTERN}"?\z'
_UNBOUNDED_FILE_BYTES = 2**50


@dataclass(frozen=True, order=True)
class ExportFile:
    """A physical file, with the name of the export it belongs to and its location."""

    name: str
    path: str
    uri: str


@dataclass(frozen=True)
class _HeaderLayout:
    file: ExportFile
    number: int
    names: tuple[str, ...]

    def place(self, column: str) -> int | None:
        return self.names.index(column) if column in self.names else None


def read_reviews(
    spark: SparkSession, path: str, columns: Sequence[str] = REVIEW_COLUMNS
) -> DataFrame:
    """Read all records under ``path``. ``columns`` may name string columns or ``SOURCE_METADATA_COLUMNS``.

    Blank lines are skipped. Fields are not trimmed; empty and missing fields are null.
    """
    return read_files(spark, list_files(spark, path), columns)


def list_files(spark: SparkSession, path: str) -> list[ExportFile]:
    """List the files under ``path`` sorted by export name, skipping names that start with ``.`` or ``_``."""
    root = PurePosixPath(absolute_path(spark, path))
    pattern = literal_path(path) if exists(spark, path) else path
    files = []
    for uri in spark.read.text(pattern, recursiveFileLookup=True).inputFiles():
        file_path = PurePosixPath(unquote(urlsplit(uri).path))
        export_name = (
            file_path.relative_to(root).parts[0]
            if root in file_path.parents
            else file_path.name
        )
        files.append(
            ExportFile(export_name, unquote(uri), uri.replace(":///", ":/", 1))
        )
    return sorted(files)


def read_files(
    spark: SparkSession,
    files: Sequence[ExportFile],
    columns: Sequence[str] = REVIEW_COLUMNS,
) -> DataFrame:
    """Read an explicit list of files with the same parsing rules as :func:`read_reviews`."""
    if not files:
        return create_empty_df(
            spark,
            ", ".join(
                f"{name} {SOURCE_METADATA_COLUMNS.get(name, 'string')}"
                for name in columns
            ),
        )
    headers = _read_headers(spark, files)
    layouts = [
        _HeaderLayout(file, file_no, _parse_header(headers.get(file.uri, "")))
        for file_no, file in enumerate(files)
    ]
    chunks = (
        layouts[start : start + FILES_PER_SCAN]
        for start in range(0, len(layouts), FILES_PER_SCAN)
    )
    return reduce(
        DataFrame.unionByName, (_scan(spark, chunk, columns) for chunk in chunks)
    )


def _scan(
    spark: SparkSession, layouts: list[_HeaderLayout], columns: Sequence[str]
) -> DataFrame:
    """Parse files by field position in a single scan, then map fields to columns using each file's header."""
    data_cols = [column for column in columns if column not in SOURCE_METADATA_COLUMNS]
    positions = {
        column: {layout.place(column) for layout in layouts} for column in data_cols
    }
    varying_cols = [column for column in data_cols if len(positions[column]) > 1]
    required_positions = sorted(
        {position for column in data_cols for position in positions[column]} - {None}
    )
    records_df = _parse_records(
        spark, [layout.file for layout in layouts], required_positions
    )
    if varying_cols or len(data_cols) < len(columns):
        file_metadata_df = create_local_df(
            spark,
            [
                (
                    layout.file.uri,
                    layout.file.name,
                    layout.number,
                    *map(layout.place, varying_cols),
                )
                for layout in layouts
            ],
            ", ".join(
                [
                    "uri string, file_name string, file_no bigint",
                    *(f"{column} int" for column in varying_cols),
                ]
            ),
        )
        records_df = records_df.join(F.broadcast(file_metadata_df), "uri", "left")
    return records_df.selectExpr(
        *(
            _select_field_sql(name, positions[name]) if name in positions else name
            for name in columns
        )
    )


def _parse_records(
    spark: SparkSession, files: Sequence[ExportFile], places: Sequence[int]
) -> DataFrame:
    """Return ``uri``, ``split_start`` and the fields at positions ``places``, skipping headers and blank lines."""
    fields_sql = f"""
        CASE WHEN startswith(line, '"') OR contains(line, '\\t"') THEN regexp_extract_all('\\t' || line, r'{_FIELD_PATTERN}')
             ELSE split(line, '\\t', {max(places, default=0) + 2}) END
    """
    source_cols = ("uri", "split_start")
    parsed_df = (
        _read_lines(spark, files, _choose_split_size(spark, files))
        .selectExpr(
            *source_cols,
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
        .selectExpr(
            *source_cols,
            r"line >= '!' OR line RLIKE r'\S' AS has_text",
            f"{fields_sql} AS fields",
        )
        .selectExpr(
            *source_cols,
            "has_text",
            # The nondeterministic row ID also blocks predicate pushdown, so each line is split only once.
            "split_start = 0 AND monotonically_increasing_id() % shiftleft(1L, 33) = 0 AS is_header",
            *(
                f"{_unquote_sql(f'get(fields, {position})')} AS field_{position}"
                for position in places
            ),
        )
    )
    return parsed_df.filter("has_text AND NOT is_header")


def _unquote_sql(field: str) -> str:
    return f"""
        CASE WHEN NOT startswith({field}, '"') THEN if({field} = '', NULL, {field})
             WHEN {field} NOT RLIKE r'{_FULLY_QUOTED_PATTERN}' THEN {field}
             WHEN {field} NOT IN ('"', '""') THEN replace(regexp_extract({field}, r'{_FULLY_QUOTED_PATTERN}'), '""', '"') END
    """


def _read_lines(
    spark: SparkSession, files: Sequence[ExportFile], split_bytes: int
) -> DataFrame:
    """Read lines with exactly one split per task, so that each partition starts at its split's first line."""
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("fs."):
            scan_session.conf.set(key, value)
    for key in ("maxPartitionBytes", "openCostInBytes"):
        scan_session.conf.set(f"spark.sql.files.{key}", split_bytes)
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    lines_df = scan_session.read.text(
        [literal_path(file.path) for file in files], lineSep="\n"
    )
    # A union takes the session of its left side, while the scan keeps the config of the session that created it.
    return create_empty_df(spark, "uri string, split_start bigint, value string").union(
        lines_df.select("_metadata.file_path", "_metadata.file_block_start", "value")
    )


def _choose_split_size(spark: SparkSession, files: Sequence[ExportFile]) -> int:
    """Return the session's split size, reduced if there are too few files to use all cores."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    cores = spark.sparkContext.defaultParallelism
    if len(files) >= cores:
        return sql_conf.filesMaxPartitionBytes()
    bytes_per_core = sum(file_size(spark, file.path) for file in files) // cores + 1
    return min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), bytes_per_core),
    )


def _select_field_sql(column: str, places: set[int | None]) -> str:
    """Build the SQL expression that selects a column by field position.

    If the position varies between files, it is read from the metadata column of the same name.
    """
    known_positions = sorted(places - {None})
    if not known_positions:
        return f"string(NULL) AS {column}"
    if len(places) == 1:
        return f"field_{known_positions[0]} AS {column}"
    when_clauses = " ".join(
        f"WHEN {position} THEN field_{position}" for position in known_positions
    )
    return f"CASE {column} {when_clauses} END AS {column}"


@lru_cache(maxsize=1024)
def _parse_header(header: str) -> tuple[str, ...]:
    """Split a header line into column names. A blank line yields an empty tuple."""
    header = header.removeprefix(_BYTE_ORDER_MARK).removesuffix("\r")
    return (
        tuple(
            quoted or unquoted
            for quoted, unquoted in _HEADER_FIELD.findall(f"\t{header}")
        )
        if header.strip()
        else ()
    )


def _read_headers(spark: SparkSession, files: Sequence[ExportFile]) -> dict[str, str]:
    """Map each file's URI to its first line, without reading the rest of the file."""
    if len(files) <= DIRECT_HEADER_LIMIT:
        return {file.uri: read_first_line(spark, file.path) for file in files}

    # Run one task per file and stop after the first line. This needs an RDD, as DataFrames cannot stop early.
    lines_df = _read_lines(spark, files, _UNBOUNDED_FILE_BYTES).drop("split_start")
    return lines_df.rdd.mapPartitions(lambda rows: islice(rows, 1)).collectAsMap()
