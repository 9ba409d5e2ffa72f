"""Tests for CSV reports, Parquet tables and the checkpoint directory."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from starsift.plans import exports
from starsift.sources.csv_reports import read_report, write_report
from starsift.sources.tables import write_table
from starsift.sources.workspace import materialize, get_checkpoint_dir
from tests.support import assert_rows, create_clean_df, make_review

# Synthetic titles that incorrect CSV quoting or escaping would corrupt.
EDGE_CASE_TITLES = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    " padded ",
    " ",
    "\t",
    "back\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
]
EDGE_CASE_TITLES += ["007", "#1", "null", "", "\U0001f600", None]


def read_csv_rows(file: Path) -> list[list[str]]:
    with file.open(newline="", encoding="utf-8") as lines:
        return list(csv.reader(lines))


def test_report_round_trips_as_single_sorted_standard_csv(spark, tmp_path):
    rows = [(f"{index:02}", title) for index, title in enumerate(EDGE_CASE_TITLES)]
    reviews = create_clean_df(
        spark,
        [
            make_review(product_id=product_id, product_title=title)
            for product_id, title in reversed(rows)
        ],
    )
    report = reviews.select("product_id", "product_title").orderBy("product_id")
    write_report(report, str(tmp_path))
    (file,) = tmp_path.glob("*.csv")
    assert read_csv_rows(file) == [
        report.columns,
        *([product_id, title or ""] for product_id, title in rows),
    ]
    assert_rows(read_report(spark, str(tmp_path), report.schema), rows, ordered=True)


def test_product_report_is_sorted_across_files(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    reviews = create_clean_df(
        spark,
        [
            make_review(product_id=f"{n:03}")
            for n in range(60)
            for _ in range(1 + n % 4)
        ],
    )
    exports.export_product_report(reviews, str(tmp_path))
    files = sorted(tmp_path.glob("*.csv"))
    sort_keys = [
        (-int(row[2]), row[0]) for file in files for row in read_csv_rows(file)[1:]
    ]
    assert len(files) > 1 and len(sort_keys) == 60 and sort_keys == sorted(sort_keys)


def test_category_export_writes_sorted_partitions_and_removes_stale_ones(
    spark, tmp_path
):
    categories = [
        "TV/Film",
        "tv film",
        "TV Film",
        "Café",
        "none",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 400,
        None,
    ]
    rows = [
        make_review(product_category=name, review_date=year)
        for name in categories
        for year in ("2015", "2013", "2014")
    ]
    exported_df = exports.export_category_reports(
        create_clean_df(spark, rows), str(tmp_path)
    )
    assert_rows(
        exported_df.groupBy("product_category").count(),
        [(name, 3) for name in categories],
    )
    partition_dirs = list(tmp_path.glob("report=*"))
    assert len({partition_dir.name.lower() for partition_dir in partition_dirs}) == len(
        categories
    )
    for partition_dir in partition_dirs:
        (file,) = partition_dir.glob("*.csv")
        assert [row[1] for row in read_csv_rows(file)] == [
            "year_month",
            "2013-01",
            "2014-01",
            "2015-01",
        ]

    exported_df = exports.export_category_reports(
        create_clean_df(spark, [make_review(product_category="Books")]), str(tmp_path)
    )
    assert_rows(exported_df, [("Books", "2014-03", 1, 5.0)])
    assert len(list(tmp_path.glob("report=*"))) == 1


@pytest.mark.parametrize("write", [write_report, write_table])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "thesis.txt").write_text("precious")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError, match="thesis.txt"):
            write(spark.range(1), str(path))
    assert (tmp_path / "thesis.txt").read_text() == "precious"


def test_write_table_refuses_to_overwrite_unrelated_table_or_own_input(spark, tmp_path):
    spark.range(4).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(
        str(tmp_path / "foreign")
    )
    with pytest.raises(FileExistsError, match="not earlier output"):
        write_table(spark.range(1), str(tmp_path / "foreign"))
    input_df = write_table(spark.range(3), str(tmp_path / "own table"))
    with pytest.raises(FileExistsError, match="is an input"):
        write_table(input_df.limit(1), str(tmp_path / "own table"))
    assert (
        input_df.count() == 3
        and spark.read.parquet(str(tmp_path / "foreign")).count() == 4
    )


def test_failed_write_can_be_retried(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        write_table(
            spark.range(3).selectExpr("if(id = 2, raise_error('stopped'), id) AS id"),
            str(tmp_path),
        )
    assert_rows(write_table(spark.range(1), str(tmp_path)), [(0,)])


def test_table_overwrites_previous_output_and_preserves_ancient_dates(spark, tmp_path):
    path = str(tmp_path / "odd [name]")
    exports.export_deduplicated(
        create_clean_df(spark, [make_review(review_id="earlier")]), path
    )
    exported_df = exports.export_deduplicated(
        create_clean_df(spark, [make_review(review_date="0214-03-07")]), path
    )
    assert_rows(
        exported_df.select("review_id", "review_date"), [("r1", date(214, 3, 7))]
    )
    assert_rows(
        materialize(exported_df, "copy").select("review_date"), [(date(214, 3, 7),)]
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
