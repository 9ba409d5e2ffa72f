"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.sources.tables import create_local_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "bucket",
    "size",
    "digest",
    "spans",
    "body",
    "node",
    "position",
    "place",
    "score",
    "host",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic random text that shares no word sequence with text from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty, blank and very long texts, duplicate rows and IDs, extreme IDs and mixed scripts."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, generate_text(4, 80)),
        (4, generate_text(4, 80)),
        (5, generate_text(5, 60)),
        (5, generate_text(6, 60)),
        (None, generate_text(7, 60)),
        (None, generate_text(5, 60)),
        (None, None),
        (-(2**63), "x"),
        (2**63 - 1, "日本語のテキスト、😀 ▁ \x00   <|endoftext|> İ\r\n"),
        (8, generate_text(8, 40_000)),
        (9, "ab" * 3000),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_extra_columns(docs: DataFrame) -> DataFrame:
    """Add passthrough columns with conflicting names, names that need quoting and edge-case types."""
    edge_case_columns = {
        "a.b": F.create_map(F.lit("k"), F.lit(1)),
        "seen": F.lit(datetime.datetime(2020, 1, 2)),
        "nothing": F.lit(None).cast("string"),
    }
    return docs.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS} | edge_case_columns
    )


def assert_extra_columns_preserved(rows: list, exclude: Iterable[str] = ()) -> None:
    """Assert that every row still has the values added by :func:`with_extra_columns`."""
    assert rows and all(
        row[name] == name
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(exclude)
    )
    assert all(row["a.b"] == {"k": 1} for row in rows)


def count_rows(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Count occurrences of each row, optionally projected to ``columns``, for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(row[name] for name in columns) if columns else tuple(row) for row in rows
    )


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "InArrow", "InPandas"))
