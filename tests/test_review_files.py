"""Tests for reading TSV review exports. All files are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import gzip
import random

import pytest

from starsift.sources import head, review_files
from starsift.sources.head import read_head
from starsift.sources.review_files import read_reviews
from tests.support import assert_rows

COLUMNS = ("review_id", "product_title", "star_rating")
HEADER = "review_id\tproduct_title\tstar_rating"

# Maps raw field text to its expected parsed value.
FIELD_CASES = {
    "plain": "plain",
    " padded ": " padded ",
    "NA": "NA",
    "": None,
    '""': None,
    '"a\tb"': "a\tb",
    '"say ""hi"""': 'say "hi"',
    '"""quoted"" first"': '"quoted" first',
    '""""': '"',
    '" spaced "': " spaced ",
    '"Great" book': '"Great" book',
    '12" disc': '12" disc',
    'a ""b"" c': 'a ""b"" c',
    ' "late"': ' "late"',
    "back\\slash\\": "back\\slash\\",
    '"ends in \\"': "ends in \\",
    "#1": "#1",
    "café \U0001f600": "café \U0001f600",
}


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def read(spark, path):
    return read_reviews(spark, str(path), ("file_name", *COLUMNS))


def test_parses_random_combinations_of_edge_case_fields(spark, tmp_path):
    rng = random.Random(0)
    records = [
        [str(index), *rng.choices(list(FIELD_CASES), k=4)] for index in range(3000)
    ]
    write_lines(
        tmp_path / "a.tsv",
        "review_id\tnote\tproduct_title\tbody\tstar_rating",
        *map("\t".join, records),
    )
    expected = [
        ("a.tsv", review_id, FIELD_CASES[title], FIELD_CASES[rating])
        for review_id, _, title, _, rating in records
    ]
    assert_rows(read(spark, tmp_path), expected)


def test_malformed_lines_do_not_affect_other_records(spark, tmp_path):
    extra_fields_line = "r3\tT\t4" + "\tx" * 30_000
    write_lines(
        tmp_path / "a.tsv",
        HEADER,
        'r1\t"never closed\t5',
        "r2",
        "",
        " \t ",
        extra_fields_line,
        HEADER,
    )
    assert_rows(
        read(spark, tmp_path).drop("file_name"),
        [
            ("r1", "never closed\t5", None),
            ("r2", None, None),
            ("r3", "T", "4"),
            COLUMNS,
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_handles_unmatched_quotes_control_characters_and_carriage_returns(
    spark, tmp_path, line_end
):
    records = {
        'r1\tT\t"': ("r1", "T", None),
        '"': (None, None, None),
        "\x01": ("\x01", None, None),
        "r2\tone\rline\t4": ("r2", "one\rline", "4"),
        'r3\t"a\rb"\t"5"': ("r3", "a\rb", "5"),
        'r4\t"' + 'long ""title"" ' * 20_000: ("r4", 'long "title" ' * 20_000, None),
    }
    (tmp_path / "a.tsv").write_bytes(
        line_end.join([HEADER, *records, "\x0b\x0c", ""]).encode()
    )
    assert_rows(read(spark, tmp_path).drop("file_name"), records.values())


@pytest.mark.parametrize("many_files", [False, True])
def test_each_file_is_parsed_with_its_own_header(
    spark, tmp_path, monkeypatch, many_files
):
    if many_files:
        monkeypatch.setattr(review_files, "DIRECT_HEADER_LIMIT", 0)
        monkeypatch.setattr(review_files, "FILES_PER_SCAN", 3)
    write_lines(tmp_path / "a.tsv", HEADER, "r1\tT1\t1")
    write_lines(
        tmp_path / "b [x] {y}, 100%25 #+é?.tsv",
        'star_rating\tnote\t"review_id"',
        "2\tn\tr2",
    )
    write_lines(tmp_path / "c" / "part-0", HEADER, "r3\tT3\t3")
    write_lines(tmp_path / "c" / "part-1", "product_title\treview_id", "T4\tr4")
    write_lines(tmp_path / "c" / "_SUCCESS", "not", "data")
    (tmp_path / "d.tsv.gz").write_bytes(gzip.compress(f"{HEADER}\nr5\tT5\t5".encode()))
    (tmp_path / "e.tsv").write_bytes(f"{HEADER}\r\nr6\tT6\t1\r\n".encode("utf-8-sig"))
    write_lines(tmp_path / "f.tsv", "", "r7\tT7\t2")
    write_lines(tmp_path / "header only.tsv", HEADER)
    write_lines(tmp_path / "nothing.tsv")
    assert_rows(
        read(spark, tmp_path),
        [
            ("a.tsv", "r1", "T1", "1"),
            ("b [x] {y}, 100%25 #+é?.tsv", "r2", None, "2"),
            ("c", "r3", "T3", "3"),
            ("c", "r4", "T4", None),
            ("d.tsv.gz", "r5", "T5", "5"),
            ("e.tsv", "r6", "T6", "1"),
            ("f.tsv", None, None, None),
        ],
    )


def test_skips_join_when_requested_column_positions_match_across_files(
    spark, tmp_path, capsys
):
    write_lines(tmp_path / "a.tsv", HEADER, "r1\tT1\t1")
    write_lines(tmp_path / "b.tsv", f"{HEADER}\tnote", "r2\tT2\t2\tn")
    df = read_reviews(spark, str(tmp_path), ("review_id", "star_rating", "vine"))
    df.explain()
    assert "Join" not in capsys.readouterr().out
    assert_rows(df, [("r1", "1", None), ("r2", "2", None)])


def test_accepts_file_glob_or_empty_directory_path(spark, tmp_path):
    assert read(spark, tmp_path).isEmpty()
    write_lines(tmp_path / "a.tsv", HEADER, "r1")
    write_lines(tmp_path / "b.txt", HEADER, "r2")
    write_lines(tmp_path / "[copy]" / "a.tsv", HEADER, "r1")
    for path in (tmp_path / "a.tsv", tmp_path / "*.tsv", tmp_path / "[copy]"):
        assert_rows(read(spark, path), [("a.tsv", "r1", None, None)])


@pytest.fixture
def numbered_files(tmp_path):
    """Write files of varying size with sequential review IDs and blank lines, and return the expected rows."""
    file_names, offset = [], 0
    for name, size in (("B.tsv", 40), ("a.tsv", 0), ("a0.tsv", 900), ("b.tsv", 60)):
        write_lines(
            tmp_path / name,
            HEADER,
            *(f"{offset + n + 1}\ttitle\tbad" + "\n" * (n % 3) for n in range(size)),
        )
        file_names, offset = file_names + [name] * size, offset + size
    return [
        (position, name, str(position)) for position, name in enumerate(file_names, 1)
    ]


@pytest.mark.parametrize(
    ("n", "record_bytes"),
    [(0, 1024), (1, 1024), (500, 1024), (500, 10), (950, 1), (5000, 1024)],
)
def test_head_returns_first_n_records_regardless_of_file_splits(
    spark, tmp_path, setting, monkeypatch, numbered_files, n, record_bytes
):
    setting("spark.sql.files.maxPartitionBytes", 1500)
    setting("spark.sql.files.openCostInBytes", 10)
    monkeypatch.setattr(head, "EXPECTED_RECORD_BYTES", record_bytes)
    assert_rows(read_head(spark, str(tmp_path), n, ["review_id"]), numbered_files[:n])


def test_large_head_is_read_from_leading_splits(
    spark, tmp_path, setting, monkeypatch, numbered_files
):
    setting("spark.sql.files.maxPartitionBytes", 1500)
    setting("spark.sql.files.openCostInBytes", 10)
    monkeypatch.setattr(head, "EXPECTED_RECORD_BYTES", 1)
    monkeypatch.setattr(head, "ONE_TASK_RECORDS", 0)
    for n in (len(numbered_files) // 4, len(numbered_files) + 1):
        assert_rows(
            read_head(spark, str(tmp_path), n, ["review_id"]), numbered_files[:n]
        )


def test_head_does_not_read_later_files(spark, tmp_path, numbered_files):
    (tmp_path / "z.tsv.gz").write_bytes(b"this is no gzip data")
    assert_rows(read_head(spark, str(tmp_path), 5, ["review_id"]), numbered_files[:5])
