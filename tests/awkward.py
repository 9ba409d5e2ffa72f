"""Synthetic edge-case tables with ties, nulls, near-duplicate keys and deliberately malformed values."""

from __future__ import annotations

import random

from tests.support import make_change, make_review

RATINGS = [
    *"1234555555" * 6,
    " 4",
    "+3",
    "05",
    "2\t",
    "4.0",
    "4.5",
    "0",
    "6",
    "-1",
    "five",
    "NaN",
    "",
    None,
    "\x015",
]
VOTES = [
    0,
    0,
    0,
    1,
    2,
    3,
    9,
    10,
    11,
    16,
    201,
    400,
    -1,
    -201,
    2147483647,
    2147483648,
    "1e1",
    "1,204",
    " 12 ",
    "",
    None,
]
FLAGS = [*"YYYYYNNNN", "y", "Y ", "", None]
TITLES = ["Alpha"] * 12 + [
    "alpha",
    " Alpha ",
    'say "hi", twice',
    "a\\b\\",
    "tab\there",
    "two\nlines",
    "007",
    "",
    None,
]
CATEGORIES = [
    "Books",
    "Books",
    "books",
    "TV/Film",
    "Home, Garden",
    "Café",
    "Café",
    "a=b%20",
    "..",
    "",
    None,
]
PRODUCTS = [
    *["p1"] * 14,
    *["P1"] * 6,
    "p1 ",
    "01",
    "1",
    "",
    "～",
    "\U0001f600",
    None,
    *(f"q{n}" for n in range(22)),
]
NONSTANDARD_DATES = ["2014", "2014-8", "2014-8-3", " 2012-02-29 ", "2013-10-20T00:00"]
INVALID_DATES = ["2014-02-30", "2014-08 x", "07/21/2014", None]
WORDS = [
    "good",
    "Good",
    "BAD",
    "not",
    "plot",
    "<br />",
    "<BR />",
    "café",
    "Жук",
    "あい",
    "x2y",
    "\U0001f600",
]


def make_edge_case_reviews(count: int = 1500) -> list[dict]:
    rng = random.Random(1)
    rows = [
        make_review(**_random_core_fields(rng, ids=count), **_random_detail_fields(rng))
        for _ in range(count)
    ]
    burst = [
        make_review(
            review_id=f"b{n}", product_id="q1", review_date="2014-06-02", star_rating=1
        )
        for n in range(12)
    ]
    return [*rows, *burst, *rng.choices(rows, k=count // 10), {}]


def make_edge_case_feed(count: int = 700) -> list[dict]:
    rng = random.Random(2)
    minutes_per_day = 24 * 60
    rows = []
    for change_id in rng.sample(range(10 * count), count):
        minute = rng.choice([-1, 0, 1, 6, 7]) * minutes_per_day + rng.choice(
            [-30, 0, 30, 60, 90.01, 200, 700]
        )
        delay = rng.choice(
            [0, 0, 0, 5, minutes_per_day, minutes_per_day + 0.001, 6 * minutes_per_day]
        )
        change_type = rng.choice([*["upsert"] * 12, "delete", "delete", "UPSERT"])
        fields = _random_core_fields(rng, ids=60)
        if minute < 0 and fields["product_id"] == "p1":
            fields["star_rating"] = 1
        if change_type == "delete":
            fields = {"review_id": fields["review_id"]}
        rows.append(make_change(change_id, minute, change_type, delay, **fields))
    return [*rows, *rng.choices(rows, k=count // 10)]


def _random_core_fields(rng: random.Random, ids: int) -> dict:
    year = rng.choice([2009, 2012, 2013, 2014, 2014, 2015])
    iso_date = f"{year}-{rng.randint(1, 8):02}-{rng.randint(1, 4):02}"
    return {
        "customer_id": rng.choice(
            [*["c1"] * 5, "C1", "NA", "", None, *[f"c{rng.randrange(150)}"] * 9]
        ),
        "review_id": rng.choice(
            [*[f"r{rng.randrange(ids)}"] * 30, "r1 ", "RÉ", "", None]
        ),
        "product_id": rng.choice(PRODUCTS),
        "product_title": rng.choice(TITLES),
        "star_rating": rng.choice(RATINGS),
        "helpful_votes": rng.choice(VOTES),
        "total_votes": rng.choice(VOTES),
        "verified_purchase": rng.choice(FLAGS),
        "review_date": (
            rng.choice(NONSTANDARD_DATES + INVALID_DATES)
            if rng.random() < 0.1
            else iso_date
        ),
    }


def _random_detail_fields(rng: random.Random) -> dict:
    return {
        "product_parent": f"q{rng.randrange(60)}" if rng.random() < 0.03 else None,
        "product_category": rng.choice(CATEGORIES),
        "vine": rng.choice(FLAGS),
        "review_headline": rng.choice([*WORDS, None]),
        "review_body": rng.choice(
            [None, "", *[" ".join(rng.choices(WORDS, k=rng.randrange(9)))] * 6]
        ),
    }
