"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StructType


def text() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes."""
    return text().cast("binary")


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the document text."""
    return F.unhex(F.sha2(text_bytes(), 256))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda it would be re-evaluated for each element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so their names cannot collide with intermediate columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_row(nested_df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing any existing columns of the same name."""
    row_columns = {
        name: results.pop(name.lower(), F.col("row")[name])
        for name in nested_df.schema["row"].dataType.names
    }
    # Apply the final names last, or a lambda could resolve an intermediate column name to an input column.
    aliased = (
        column.alias(f"_{index}")
        for index, column in enumerate((row_columns | results).values())
    )
    return nested_df.select(*aliased).toDF(*row_columns, *results)


def row_hash(schema: StructType, seed: int = 0) -> Column:
    """Hash all fields of the ``row`` struct, given its schema. Unlike ``xxhash64``, supports maps and hashes nulls."""
    hash_inputs = []
    for field in schema:
        value = F.col("row")[field.name]
        is_numeric_or_binary = isinstance(field.dataType, (NumericType, BinaryType))
        hash_inputs += [
            value if is_numeric_or_binary else value.cast("string"),
            value.isNull(),
        ]
    return F.xxhash64(F.lit(seed), *hash_inputs)
