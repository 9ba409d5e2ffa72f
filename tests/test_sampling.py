from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.operators import queries, sampling
from starsift.operators.sampling import (
    every_nth,
    hash_bucket,
    hash_sample,
    stratified_sample,
)
from starsift.sources.tables import read_valid_reviews
from tests.support import (
    assert_rows,
    create_clean_df,
    create_raw_df,
    make_review,
    collect_rows,
)

SAMPLE_COLUMNS = (
    "review_id",
    "product_id",
    "star_rating",
    "verified_purchase",
    "review_date",
)


def test_hash_bucket_matches_known_values(spark):
    expected_buckets = {"R1": 0, "R12": 4, "R123": 6, "R1234": 1, "RÉ": 4}
    df = create_raw_df(
        spark, [make_review(review_id=review_id) for review_id in expected_buckets]
    )
    assert_rows(df.select("review_id", hash_bucket()), expected_buckets.items())


def test_buckets_partition_input_and_numeric_ids_hash_like_strings(spark):
    numeric_ids = spark.range(200).toDF("review_id")
    samples = [
        collect_rows(
            hash_sample(numeric_ids.repartition(bucket + 1), buckets=3, bucket=bucket)
        )
        for bucket in range(3)
    ]
    assert sorted(sum(samples, [])) == collect_rows(numeric_ids)
    string_id_sample = hash_sample(
        numeric_ids.select(F.col("review_id").cast("string")), buckets=3
    )
    assert_rows(string_id_sample, [(str(review_id),) for (review_id,) in samples[0]])


def test_hash_sample_rejects_out_of_range_bucket(spark):
    with pytest.raises(ValueError, match="bucket"):
        hash_sample(spark.range(1), "id", buckets=7, bucket=7)


def test_every_nth_selects_by_row_position_not_calendar_interval(spark):
    years_df = spark.range(7).select((2000 - F.col("id") * F.col("id")).alias("year"))
    assert_rows(
        every_nth(years_df, "year", 3), [(0, 1964), (3, 1991), (6, 2000)], ordered=True
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_stratified_sample_has_exact_stratum_sizes_and_is_representative(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    population = collect_rows(
        read_valid_reviews(spark, data_dir).select(*SAMPLE_COLUMNS)
    )
    sample = collect_rows(queries.stratified_review_sample(spark, data_dir))

    def get_stratum(row):
        return row[4].year, row[2]

    sizes = Counter(map(get_stratum, population))
    assert Counter(map(get_stratum, sample)) == {
        key: math.ceil(size / 7) for key, size in sizes.items()
    }
    assert all(
        row[5] == sizes[get_stratum(row)] / math.ceil(sizes[get_stratum(row)] / 7)
        for row in sample
    )
    assert not Counter(row[:5] for row in sample) - Counter(population)
    for predicate in (lambda row: row[3] == "Y", lambda row: row[4].month <= 6):
        estimate = sum(row[5] for row in sample if predicate(row)) / len(population)
        assert estimate == pytest.approx(
            sum(map(predicate, population)) / len(population),
            abs=2.5 / math.sqrt(len(sample)),
        )


def test_stratified_sample_ignores_row_order_and_partition_count(
    spark, setting, awkward_dir
):
    reviews = read_valid_reviews(spark, awkward_dir).select(*SAMPLE_COLUMNS)
    expected = collect_rows(stratified_sample(reviews))
    setting("spark.sql.shuffle.partitions", 3)
    assert_rows(stratified_sample(reviews.orderBy(F.desc("review_id"))), expected)


def test_stratified_sample_selects_exact_duplicates_proportionally(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_COPIES_PER_CHUNK", 30)
    rows = [make_review(review_id="copied")] * 700 + [
        make_review(review_id=index) for index in range(1400)
    ]
    sample = stratified_sample(create_clean_df(spark, rows).select(*SAMPLE_COLUMNS))
    assert_rows(
        sample.groupBy(F.col("review_id") == "copied").count(),
        [(True, 100), (False, 200)],
    )
