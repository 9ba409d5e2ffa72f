"""Tests for the TSV export jobs and their CLI commands. All records are synthetic."""

from __future__ import annotations

import pytest

from starsift.cli import main
from starsift.plans import analysis, loading
from starsift.schema import REVIEW_COLUMNS
from starsift.sources.store import Store
from tests.support import Stopped, assert_rows, make_review, stop_at_commit


def write_export(path, rows, columns=REVIEW_COLUMNS):
    path.parent.mkdir(exist_ok=True)
    lines = [columns, *([row.get(name) or "" for name in columns] for row in rows)]
    path.write_text("".join("\t".join(line) + "\n" for line in lines))


def read_report_lines(report_dir):
    (file,) = report_dir.glob("*.csv")
    return file.read_text().splitlines()


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    sampled_review = make_review(
        review_id="R1", product_title=' A, 12" ', helpful_votes=5, total_votes=10
    )
    write_export(
        input_dir / "a.tsv", [sampled_review] * 20 + [make_review(star_rating=6)]
    )
    other_reviews = [
        make_review(
            review_id="R12",
            star_rating=1,
            verified_purchase=None,
            customer_id="c2",
            review_date="2015-01-01",
        ),
        make_review(review_id="R12", star_rating=4.5),
        make_review(review_id=None, total_votes="many"),
    ]
    write_export(
        input_dir / "b.tsv", other_reviews, ("note", *reversed(REVIEW_COLUMNS))
    )
    write_export(input_dir / "c.tsv", [])
    return input_dir


def test_strict_analysis_fails_on_malformed_value_and_leaves_output_unchanged(
    spark, inbox, tmp_path
):
    output_dir = tmp_path / "out"
    main(["full-analysis", "--strict", str(inbox / "a.tsv"), str(output_dir)])
    original_files = {file: file.read_bytes() for file in output_dir.rglob("*.csv")}
    write_export(inbox / "b.tsv", [make_review(review_id=None, total_votes="many")])
    with pytest.raises(SystemExit, match="total_votes: 'many'"):
        main(["full-analysis", "--strict", str(inbox), str(output_dir)])
    assert len(original_files) == 9 and original_files == {
        file: file.read_bytes() for file in output_dir.rglob("*.csv")
    }


def test_strict_load_tolerates_lone_quote_in_date_column(spark, tmp_path):
    write_export(
        tmp_path / "inbox" / "a.tsv", [make_review(), make_review(review_date='"')]
    )
    status_df = loading.load_strict(
        spark, str(tmp_path / "inbox"), str(tmp_path / "out")
    )
    assert_rows(status_df, [("a.tsv", "loaded", 2, 0, 1)])


def test_cli_refuses_to_overwrite_input(spark, inbox, tmp_path):
    main(["convert", str(inbox), str(tmp_path)])
    with pytest.raises(SystemExit, match="part of the input"):
        main(
            [
                "query",
                "product_families",
                str(tmp_path),
                "--output",
                str(tmp_path / "reviews.parquet"),
            ]
        )


def test_head_analysis_applies_limit_before_validation(spark, inbox, tmp_path):
    output_dir = tmp_path / "out"
    main(["head-analysis", str(inbox), str(output_dir), "--sample-size", "21"])
    assert read_report_lines(output_dir / "summary/quality") == [
        "sample_size,valid_count",
        "21,20",
    ]
    assert_rows(
        analysis.combine_head_reports(
            analysis.run_head_analysis(spark, str(inbox), str(output_dir))
        ),
        [
            ("rating_distribution", 1, 1.0, None, 1, None, None),
            ("rating_distribution", 2, 4.5, None, 1, None, None),
            ("rating_distribution", 3, 5.0, None, 20, None, None),
            ("verified_analysis", 1, None, "Y", 21, 104.5 / 21, 0.5),
            ("sample_size", 1, None, None, 24, None, None),
            ("valid_count", 1, None, None, 22, None, None),
        ],
    )


@pytest.mark.parametrize("header_only", [False, True])
def test_jobs_handle_empty_input(spark, tmp_path, header_only):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    if header_only:
        write_export(inbox / "a.tsv", [])
    full_reports = analysis.run_full_analysis(spark, str(inbox), str(tmp_path / "full"))
    assert_rows(full_reports[analysis.QUALITY_SUMMARY], [(0, 0, 0)])
    assert_rows(analysis.combine_full_reports(full_reports), [])
    head_report_df = analysis.combine_head_reports(
        analysis.run_head_analysis(spark, str(inbox), str(tmp_path / "head"))
    )
    assert_rows(
        head_report_df.select("report", "review_count"),
        [("sample_size", 0), ("valid_count", 0)],
    )
    assert (
        loading.load_strict(spark, str(inbox), str(tmp_path / "strict")).count()
        == header_only
    )
    assert_rows(
        loading.ingest_summary(
            loading.ingest_new_files(spark, str(inbox), str(tmp_path / "store"))
        ),
        [],
    )


def test_rows_missing_required_columns_are_counted_as_removed(spark, tmp_path):
    write_export(tmp_path / "in" / "a.tsv", [make_review()] * 2, ["customer_id"])
    reports = analysis.run_full_analysis(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert_rows(reports[analysis.QUALITY_SUMMARY], [(2, 0, 2)])


def test_strict_load_rejects_entire_file_and_reports_malformed_value(
    spark, inbox, tmp_path
):
    output_dir = str(tmp_path / "out")
    assert_rows(
        loading.load_strict(spark, str(inbox), output_dir),
        [
            ("a.tsv", "loaded", 21, 0, 20),
            ("b.tsv", "failed", 3, 2, 0),
            ("c.tsv", "loaded", 0, 0, 0),
        ],
    )
    assert_rows(
        loading.read_strict_load_errors(spark, output_dir),
        [("b.tsv", "star_rating", "4.5")],
    )
    assert_rows(
        spark.read.parquet(f"{output_dir}/reviews").groupBy("file_name").count(),
        [("a.tsv", 20)],
    )


def test_ingest_loads_each_file_exactly_once_across_crashes_and_reruns(
    spark, inbox, tmp_path
):
    store_dir = str(tmp_path / "store")
    with stop_at_commit(2), pytest.raises(Stopped):
        loading.ingest_new_files(spark, str(inbox), store_dir, files_per_batch=1)
    expected_first_batch = [
        ("a.tsv", 2014, 20, 100, 100),
        ("a.tsv", None, 1, None, None),
    ]
    assert_rows(loading.ingest_summary(Store(spark, store_dir)), expected_first_batch)

    (inbox / "a.tsv").write_text("a loaded file\nis not read again\n")
    write_export(inbox / "d.tsv", [make_review(), make_review()])
    main(["ingest", str(inbox), store_dir])
    main(["ingest", str(inbox), store_dir, "--summary", str(tmp_path / "summary")])
    assert read_report_lines(tmp_path / "summary")[1:3] == [
        "a.tsv,,1,,",
        "a.tsv,2014,20,100,100",
    ]
    store = Store(spark, store_dir)
    expected_second_batch = [
        ("b.tsv", 2015, 1, 1, 0),
        ("b.tsv", None, 2, None, None),
        ("d.tsv", 2014, 2, 10, 0),
    ]
    assert store.batch_count == 2
    assert_rows(
        loading.ingest_summary(store), expected_first_batch + expected_second_batch
    )
    quarantined_df = loading.INGEST_QUARANTINE.read(store).select(
        "star_rating", "total_votes"
    )
    assert_rows(quarantined_df, [("6", "0"), ("4.5", "0"), ("5", "many")])
    assert all(
        "/review_year=201" in file
        for file in loading.INGESTED_REVIEWS.read(store).inputFiles()
    )


def test_sample_bias_compares_five_samples(spark, inbox, tmp_path):
    main(["sample-bias", str(inbox), str(tmp_path / "out")])
    counts = dict(
        line.split(",")[:2] for line in read_report_lines(tmp_path / "out")[1:]
    )
    assert counts == {
        "all": "21",
        "hash": "20",
        "head_1000": "21",
        "head_10000": "21",
        "head_100000": "21",
    }


def test_converted_exports_support_named_queries_and_sql(spark, inbox, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = tmp_path / "out"
    main(["convert", str(inbox), data_dir])
    main(["query", "quality_summary", data_dir, "--output", str(output_dir)])
    assert read_report_lines(output_dir) == [
        "raw_count,valid_count,removed_count",
        "24,21,3",
    ]
    statement = "SELECT max(helpfulness_ratio) AS best, min(sentiment_label) AS label FROM clean_reviews"
    main(["sql", statement, data_dir, "--output", str(output_dir)])
    assert read_report_lines(output_dir) == ["best,label", "0.5,Negative"]
    main(["query", "deduplicate_reviews", data_dir, "--store", str(tmp_path / "table")])
    assert spark.read.parquet(str(tmp_path / "table")).count() == 2


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "no_such_report", "data"],
        ["query", "quality_summary", "data", "--store", "folder"],
        ["head-analysis", "in", "out", "--sample-size", "0"],
    ],
)
def test_invalid_arguments_exit_with_error(spark, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code
