from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starsift.functions.measures import divide_and_round
from starsift.functions.parsing import parse_date, parse_integer, parse_number
from starsift.operators import cleaning
from starsift.operators.duplicates import deduplicate_reviews
from starsift.schema import CLEAN_COLUMNS
from tests.support import assert_rows, create_clean_df, create_raw_df, make_review

# The malformed values in this module are synthetic edge cases for the parsers.
INTEGER_CASES = {
    "5": 5,
    "05": 5,
    "+4": 4,
    "-2": -2,
    " \t7\r\n": 7,
    "000000000000012": 12,
    "2147483647": 2147483647,
    "-2147483648": -2147483648,
    **dict.fromkeys(
        ["2147483648", "4.0", "1e1", "1,204", "5 5", "+", "-", ".", " ", "", "x"]
    ),
    **dict.fromkeys(["\x015", "5\x7f", "٥", " 5", None]),
}
FLOAT_CASES = {
    "4.5": 4.5,
    " 1e1 ": 10.0,
    ".5": 0.5,
    "5.": 5.0,
    "-2E-1": -0.2,
    "99999999999": 99999999999.0,
    **dict.fromkeys(
        ["NaN", "Infinity", "1e999", "4d", "0x10", "1,204", ".", "e1", "", None]
    ),
}
DATE_CASES = {
    "2014-08-31": date(2014, 8, 31),
    "2014-8-3": date(2014, 8, 3),
    "2014-08": date(2014, 8, 1),
    "2014": date(2014, 1, 1),
    "\t2012-02-29 ": date(2012, 2, 29),
    "2014-8-3 1": date(2014, 8, 3),
    "2015-08-31T23:59:59-08:00": date(2015, 8, 31),
    "2015-08-31 any\nthing": date(2015, 8, 31),
    "0001-01-01": date(1, 1, 1),
    "9999-12-31": date(9999, 12, 31),
    **dict.fromkeys(
        [
            "2014-02-30",
            "2014-13-01",
            "2014-08 10",
            "2014T",
            "14-08-03",
            "07/21/2014",
            "0000-01-01",
        ]
    ),
    **dict.fromkeys(
        [
            "20140-1-01",
            "2014-008-3",
            "2014-08-3\x01",
            "2014-08-03x",
            "2014-",
            "unknown",
            "",
            None,
        ]
    ),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (parse_integer, INTEGER_CASES),
        (parse_number, FLOAT_CASES),
        (parse_date, DATE_CASES),
    ],
)
def test_parsers_accept_only_supported_formats(spark, setting, ansi, parse, cases):
    setting("spark.sql.ansi.enabled", ansi)
    input_df = create_raw_df(
        spark, [{"review_body": text} for text in cases]
    ).repartition(1)
    assert_rows(input_df.select("review_body", parse("review_body")), cases.items())


def test_divide_and_round_matches_decimal_rounding(spark):
    pairs_df = spark.range(1001 * 1000).selectExpr(
        "id % 1001 - 300 AS h", "id DIV 1001 + 1 AS t"
    )
    expected = F.round(F.col("h").cast("decimal(20, 10)") / F.col("t"), 3).cast(
        "double"
    )
    assert pairs_df.filter(
        divide_and_round(F.col("h"), F.col("t"), 3).cast("string")
        != expected.cast("string")
    ).isEmpty()


def test_cleaning_derives_ratio_and_label_and_keeps_duplicates(spark):
    rows = [
        make_review(helpful_votes=2, total_votes=3),
        make_review(helpful_votes=2, total_votes=3),
        make_review(star_rating=4),
        make_review(star_rating=3, helpful_votes=None, total_votes=4),
        make_review(star_rating=2, helpful_votes=3, total_votes="many"),
        make_review(star_rating=1, helpful_votes=201, total_votes=400),
        make_review(
            helpful_votes=6,
            total_votes=4,
            customer_id=None,
            product_title=None,
            verified_purchase=None,
        ),
        make_review(helpful_votes=1, total_votes=-2),
    ]
    clean_df = cleaning.clean_reviews(create_raw_df(spark, rows))
    assert tuple(clean_df.columns) == CLEAN_COLUMNS
    assert_rows(
        clean_df.select(
            "helpful_votes", "total_votes", "helpfulness_ratio", "sentiment_label"
        ),
        [
            (2, 3, 0.667, "Positive"),
            (2, 3, 0.667, "Positive"),
            (0, 0, None, "Positive"),
            (0, 4, 0.0, "Neutral"),
            (3, 0, None, "Negative"),
            (201, 400, 0.503, "Negative"),
            (6, 4, 1.5, "Positive"),
            (1, -2, None, "Positive"),
        ],
    )


def test_rejected_reviews_returns_dropped_rows_with_all_reasons(spark):
    raw_df = create_raw_df(
        spark,
        [
            make_review(total_votes="many"),
            make_review(review_id=None, star_rating=6, review_date="2015-02-30"),
            make_review(product_id=None, star_rating="4.0"),
            make_review(star_rating=None, review_date=None),
        ],
    )
    assert cleaning.clean_reviews(raw_df).count() == 1
    assert_rows(
        cleaning.rejected_reviews(raw_df).select("star_rating", "reasons"),
        [
            ("6", "missing_review_id,rating_out_of_range,unreadable_date"),
            ("4.0", "missing_product_id,unreadable_rating"),
            (None, "missing_rating,missing_date"),
        ],
    )


def test_fractional_cleaning_accepts_fractions_and_does_not_round(spark):
    raw_df = create_raw_df(
        spark,
        [
            make_review(star_rating=4.5, helpful_votes=1, total_votes="3.0"),
            make_review(star_rating="NaN"),
        ],
    )
    assert_rows(
        cleaning.clean_reviews_fractional(raw_df).select(
            "star_rating", "helpfulness_ratio"
        ),
        [(4.5, 1 / 3)],
    )


@pytest.mark.parametrize(
    ("column", "value"),
    [("star_rating", "4.5"), ("total_votes", "many"), ("review_date", "2015-02-30")],
)
def test_strict_cleaning_raises_on_malformed_value_with_ansi_disabled(
    spark, setting, column, value
):
    setting("spark.sql.ansi.enabled", False)
    with pytest.raises(PySparkException, match=f"malformed {column}: '{value}'"):
        cleaning.clean_reviews(
            create_raw_df(spark, [make_review(**{column: value})]), strict=True
        ).collect()


def test_strict_cleaning_matches_lenient_cleaning_on_well_formed_rows(spark):
    raw_df = create_raw_df(
        spark,
        [
            make_review(),
            make_review(star_rating=6),
            make_review(total_votes=None),
            make_review(review_date=None),
        ],
    )
    assert (
        cleaning.clean_reviews(raw_df, strict=True).collect()
        == cleaning.clean_reviews(raw_df).collect()
    )


def test_filter_thresholds_are_inclusive_and_configurable(spark):
    clean_df = create_clean_df(
        spark,
        [
            make_review(star_rating=rating, total_votes=rating + 7)
            for rating in range(1, 6)
        ],
    )
    assert_rows(
        cleaning.filter_rating(clean_df, 2, 3).select("star_rating"), [(2,), (3,)]
    )
    assert_rows(
        cleaning.filter_min_votes(clean_df).select("total_votes"), [(10,), (11,), (12,)]
    )


def test_cast_lenient_rejects_unsupported_numeric_type(spark):
    with pytest.raises(ValueError, match="numeric"):
        cleaning.cast_lenient(create_raw_df(spark, []), numeric="decimal")


def test_deduplication_keeps_one_intact_valid_row_per_review_id(spark):
    rows = [
        make_review(review_date="2014-01-01", total_votes=99, star_rating=1),
        make_review(review_date="2014-02-01", total_votes=9, star_rating=2),
        make_review(
            review_date="2014-02-01", total_votes=10, star_rating=3, customer_id=None
        ),
        make_review(
            review_date="2014-02-01", total_votes=10, star_rating=3, customer_id=""
        ),
        make_review(review_date="2015-01-01", star_rating=0),
        make_review(review_id="r1 "),
    ]
    deduplicated_df = deduplicate_reviews(
        create_clean_df(spark, rows * 2).repartition(3)
    )
    expected = [("r1", 10, 3, ""), ("r1 ", 0, 5, "c1")]
    assert_rows(
        deduplicated_df.select(
            "review_id", "total_votes", "star_rating", "customer_id"
        ),
        expected,
    )
