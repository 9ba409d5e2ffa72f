"""Cast and validate raw reviews. Every step is a projection or a filter, so there is no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.measures import divide_and_round, rating_to_sentiment
from starsift.functions.parsing import parse_date, parse_integer, parse_number
from starsift.schema import (
    CLEAN_COLUMNS,
    HEAD_COLUMNS,
    MAX_RATING,
    MIN_RATING,
    MIN_VOTES,
    NUMBER_COLUMNS,
    REQUIRED_COLUMNS,
    REVIEW_COLUMNS,
    VOTE_COLUMNS,
)

_NUMBER_PARSERS = {"int": parse_integer, "double": parse_number}


def parse_typed_columns(numeric: str = "int") -> dict[str, Column]:
    """Return expressions that parse the rating, both vote counts and the date. Malformed values become null."""
    if numeric not in _NUMBER_PARSERS:
        raise ValueError(
            f"numeric must be one of {sorted(_NUMBER_PARSERS)}, not {numeric!r}"
        )
    numeric_columns = {name: _NUMBER_PARSERS[numeric](name) for name in NUMBER_COLUMNS}
    return {**numeric_columns, "review_date": parse_date("review_date")}


def is_valid(numeric: str = "int") -> Column:
    """Return whether a raw row passes validation: it has review and product ids, a date and a rating in range."""
    parsed_columns = parse_typed_columns(numeric)
    not_null_checks = [
        parsed_columns.get(name, F.col(name)).isNotNull() for name in REQUIRED_COLUMNS
    ]
    has_valid_rating = F.coalesce(
        parsed_columns["star_rating"].between(MIN_RATING, MAX_RATING), F.lit(False)
    )
    return reduce(and_, not_null_checks) & has_valid_rating


def first_malformed_value() -> Column:
    """Return a ``(column, value)`` struct for a raw row's first malformed number or date, or null if there is none."""
    parse_errors = [
        F.when(
            F.col(name).isNotNull() & value.isNull(),
            F.struct(F.lit(name).alias("column"), F.col(name).alias("value")),
        )
        for name, value in parse_typed_columns().items()
    ]
    return F.coalesce(*parse_errors)


def rejection_reasons() -> Column:
    """Return a raw row's validation failures as a comma-separated string, empty for a valid row."""
    rating_text = F.col("star_rating")
    date_text = F.col("review_date")
    rating = parse_integer("star_rating")
    failure_conditions = {
        "missing_review_id": F.col("review_id").isNull(),
        "missing_product_id": F.col("product_id").isNull(),
        "missing_rating": rating_text.isNull(),
        "unreadable_rating": rating_text.isNotNull() & rating.isNull(),
        "rating_out_of_range": ~rating.between(MIN_RATING, MAX_RATING),
        "missing_date": date_text.isNull(),
        "unreadable_date": date_text.isNotNull() & parse_date("review_date").isNull(),
    }
    return F.concat_ws(
        ",",
        *(
            F.when(condition, reason)
            for reason, condition in failure_conditions.items()
        ),
    )


def select_columns(df: DataFrame, columns: Sequence[str] = REVIEW_COLUMNS) -> DataFrame:
    """Select the given columns from an export, regardless of its column order or extra columns."""
    return df.select(*columns)


def cast_lenient(df: DataFrame, numeric: str = "int") -> DataFrame:
    """Cast the rating, votes and date. Malformed values become null.

    ``numeric="double"`` accepts fractional values, such as a rating of 4.5.
    """
    return df.withColumns(parse_typed_columns(numeric))


def cast_strict(df: DataFrame) -> DataFrame:
    """Cast the rating, votes and date. A malformed value fails the job and is reported in the error.

    Spark evaluates only the values that a result needs. To validate every value of every record, see
    :func:`starsift.plans.loading.load_strict`.
    """

    def raise_if_malformed(name: str, value: Column) -> Column:
        error = F.raise_error(F.format_string(f"malformed {name}: '%s'", name))
        return F.when(F.col(name).isNotNull(), F.coalesce(value, error))

    return df.withColumns(
        {
            name: raise_if_malformed(name, value)
            for name, value in parse_typed_columns().items()
        }
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop typed rows with a null review id, product id or date."""
    return df.filter(
        reduce(and_, (F.col(name).isNotNull() for name in REQUIRED_COLUMNS))
    )


def filter_rating(
    df: DataFrame, min_rating: float = MIN_RATING, max_rating: float = MAX_RATING
) -> DataFrame:
    """Keep typed rows rated from ``min_rating`` to ``max_rating`` inclusive. Null ratings are dropped."""
    return df.filter(F.col("star_rating").between(min_rating, max_rating))


def fill_votes(df: DataFrame) -> DataFrame:
    """Fill null helpful and total vote counts with 0, independently of each other."""
    return df.fillna(0, subset=VOTE_COLUMNS)


def with_helpfulness(df: DataFrame, scale: int | None = 3) -> DataFrame:
    """Add ``helpfulness_ratio``: helpful votes divided by total votes, or null if there are no votes.

    The ratio is rounded to ``scale`` decimal places unless that is ``None``. It is not clamped, so
    inconsistent vote counts produce ratios outside 0 to 1.
    """
    helpful = F.col("helpful_votes")
    total = F.col("total_votes")
    ratio = (
        helpful / total if scale is None else divide_and_round(helpful, total, scale)
    )
    return df.withColumn("helpfulness_ratio", F.when(total > 0, ratio))


def with_sentiment(df: DataFrame) -> DataFrame:
    """Add ``sentiment_label`` to rows with a valid rating. The review text is not used."""
    return df.withColumn("sentiment_label", rating_to_sentiment(F.col("star_rating")))


def clean_reviews(
    df: DataFrame, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the clean table used by every report: valid, typed rows with helpfulness ratio and sentiment.

    Rows are not deduplicated, and ids, titles and the verified flag are not normalized. Columns
    listed in ``keep`` are passed through unchanged. With ``strict``, malformed values fail the job.
    """
    return (
        select_columns(df, (*REVIEW_COLUMNS, *keep))
        .transform(cast_strict if strict else cast_lenient)
        .transform(_apply_validation_rules)
        .transform(with_helpfulness)
        .transform(with_sentiment)
        .select(*CLEAN_COLUMNS, *keep)
    )


def clean_reviews_fractional(df: DataFrame) -> DataFrame:
    """Clean reviews for exploration, accepting fractional values and leaving the helpfulness ratio unrounded."""
    return (
        select_columns(df, HEAD_COLUMNS)
        .transform(cast_lenient, numeric="double")
        .transform(_apply_validation_rules)
        .transform(with_helpfulness, scale=None)
    )


def rejected_reviews(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the raw rows that :func:`clean_reviews` drops, with their rejection ``reasons``."""
    return df.filter(~is_valid()).select(
        *REVIEW_COLUMNS, rejection_reasons().alias("reasons"), *keep
    )


def filter_min_votes(df: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Keep reviews with enough total votes for a meaningful helpfulness ratio."""
    return df.filter(F.col("total_votes") >= min_votes)


def filter_known_customer(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``customer_id``."""
    return df.filter(F.col("customer_id").isNotNull())


def _apply_validation_rules(typed: DataFrame) -> DataFrame:
    return fill_votes(filter_rating(drop_incomplete(typed)))
