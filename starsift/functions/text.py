"""Normalization, tokenization and length expressions for review text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK_TAG = "<br />"
WORD_PATTERN = r"\p{L}+"

# Thai, kana and Han characters. These scripts do not separate words with spaces.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF"
# For models, each of these characters and each symbol (such as an emoji) is a separate token.
_UNICODE_TOKEN_PATTERN = (
    rf"[\p{{L}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[{_UNSPACED_SCRIPT_RANGES}\p{{So}}]"
)
# Fast path: skipping ASCII punctuation and matching ASCII words first gives the same matches 3x faster.
TOKEN_PATTERN = rf"(?=[^ -`])(?:[a-z]++(?![^\x00-\x7F])|{_UNICODE_TOKEN_PATTERN})"


def body_length() -> Column:
    """Return the length of the review body in code points, or 0 if it is null."""
    return F.coalesce(F.length("review_body"), F.lit(0))


def normalize_text(text: Column) -> Column:
    """Lowercase text and replace line-break tags with spaces."""
    return F.replace(F.lower(text), F.lit(LINE_BREAK_TAG), F.lit(" "))


def extract_words(text: Column) -> Column:
    """Extract lowercase words (maximal runs of letters) in order of appearance."""
    return F.regexp_extract_all(normalize_text(text), F.lit(WORD_PATTERN), 0)


def review_text() -> Column:
    """Concatenate the review headline and body, skipping nulls."""
    return F.concat_ws(" ", "review_headline", "review_body")


def tokenize_text(text: Column) -> Column:
    """Tokenize text in any script into lowercase words and symbols."""
    return F.regexp_extract_all(normalize_text(text), F.lit(TOKEN_PATTERN), 0)
