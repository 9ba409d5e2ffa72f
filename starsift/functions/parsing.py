"""Parse raw strings into numbers and dates. Malformed values become null, regardless of ANSI mode.

Spark's casts accept values that are invalid in an export: control characters as padding, ``NaN``,
seven-digit years. Each parser therefore validates the string against a pattern first. The most common
formats take a fast path of simple comparisons, so the regex only runs on unusual values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
DATE_PATTERN = r"\A\s*(?!0000)\d{4}(?:(?:-\d\d?){2}[ T]|(?:-\d\d?){0,2}\s*\z)"


def parse_integer(column: str) -> Column:
    """Parse a 32-bit integer from an optional sign and ASCII digits. ``4.0`` is rejected."""
    return F.expr(f"""
        CASE WHEN octet_length({column}) = 1 OR {column} RLIKE r'{INTEGER_PATTERN}'
             THEN try_cast({column} AS INT) END
    """)


def parse_number(column: str) -> Column:
    """Parse a finite decimal number with an optional sign, fraction and exponent."""
    return F.expr(f"""
        CASE WHEN octet_length({column}) = 1
                  OR ({column} RLIKE r'{NUMBER_PATTERN}' AND abs(try_cast({column} AS DOUBLE)) < double('inf'))
             THEN try_cast({column} AS DOUBLE) END
    """)


def parse_date(column: str) -> Column:
    """Parse a date in the years 1 to 9999, formatted as ``yyyy``, ``yyyy-m`` or ``yyyy-m-d``.

    A full date may be followed by a space or ``T`` and any suffix, such as a time of day.
    """
    return F.expr(f"""
        CASE WHEN (octet_length({column}) = 10 AND {column} >= '1000' AND {column} <= '9999'
                   AND substr({column}, 5, 1) = '-' AND substr({column}, 10) >= '0' AND substr({column}, 10) <= '9')
                  OR {column} RLIKE r'{DATE_PATTERN}'
             THEN try_to_date({column}) END
    """)
