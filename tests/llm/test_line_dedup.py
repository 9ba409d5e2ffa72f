from __future__ import annotations

import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.line_dedup import remove_shared_blocks
from starsift.llm.patience import find_matching_blocks, find_moved_blocks
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_rows,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
    with_extra_columns,
)


def make_lines(*seeds):
    """Generate one line of about 70 bytes per seed, so a 100-byte block requires two lines."""
    return "\n".join(generate_text(seed, 20)[:62] + "." for seed in seeds)


def find_duplicate_lines(docs, min_block_bytes=20):
    """Return each document's duplicate line numbers, computed by brute force.

    A line is a duplicate if it is part of a block of at least ``min_block_bytes`` that occurs in an
    earlier document, or if its whole document is an exact copy of an earlier one.
    """
    line_index = defaultdict(list)
    seen_texts = set()
    duplicates_by_doc = {}
    for doc_id, text in sorted(docs):
        numbered_lines = [
            (line_number, line.strip(" \t\r"))
            for line_number, line in enumerate(text.split("\n"))
        ]
        line_numbers = [line_number for line_number, line in numbered_lines if line]
        lines = [line for _, line in numbered_lines if line]
        duplicates = set(
            range(line_numbers[0], line_numbers[-1] + 1)
            if lines and text in seen_texts
            else ()
        )
        seen_texts.add(text)
        for start, line in enumerate(lines):
            for earlier_lines, pos in line_index[line]:
                block = commonprefix([lines[start:], earlier_lines[pos:]])
                if len("".join(block).encode()) >= min_block_bytes:
                    duplicates.update(
                        range(
                            line_numbers[start],
                            line_numbers[start + len(block) - 1] + 1,
                        )
                    )
        for pos, line in enumerate(lines):
            line_index[line].append((lines, pos))
        duplicates_by_doc[doc_id] = sorted(duplicates)
    return duplicates_by_doc


def test_patience_diff_anchors_on_unique_lines_and_extends_matches():
    assert find_matching_blocks("xAb}}Cy", "zzAb}}Cw") == [(1, 2, 5)]
    assert find_matching_blocks("1ABCxy2", "3xyABC4") == [(1, 3, 3)]
    assert find_matching_blocks("1}}2", "3}}4") == find_matching_blocks("", "abc") == []


@given(st.text("abcdefg", max_size=30), st.text("abcdefg", max_size=30))
def test_matching_blocks_are_equal_and_ordered(left, right):
    prev_ends = (0, 0)
    for left_start, right_start, length in find_matching_blocks(left, right):
        assert (
            left[left_start : left_start + length]
            == right[right_start : right_start + length]
        )
        assert left_start >= prev_ends[0] and right_start >= prev_ends[1]
        prev_ends = (left_start + length, right_start + length)


def test_finds_moved_and_repeated_blocks_after_alignment():
    left, right = "1ABCxy2xy", "3xyABC4"
    assert list(find_moved_blocks(left, right, find_matching_blocks(left, right))) == [
        (4, 1, 2),
        (7, 1, 2),
    ]
    reversed_lines = range(50_000)[::-1]
    assert len(list(find_moved_blocks(reversed_lines, range(50_000), []))) == 50_000


@pytest.mark.parametrize("min_block_bytes", [20, 100])
@pytest.mark.parametrize("rare_line_texts", [0, 12, 1000])
def test_removes_all_duplicate_blocks_for_any_rare_line_threshold(
    spark, eager_salting, rare_line_texts, min_block_bytes
):
    rng = random.Random(0)
    line_pool = [
        f"{n:02}" + "x" * rng.choice([1, 20, 45, 60, 97, 98]) for n in range(60)
    ]

    def make_random_text():
        runs = (
            line_pool[start : start + rng.randint(1, 4)]
            for start in rng.sample(range(60), 4)
        )
        return "\n".join(dict.fromkeys(line for run in runs for line in run))

    docs = [(n, make_random_text()) for n in range(80)]
    rows = remove_shared_blocks(
        make_documents_df(spark, docs), min_block_bytes, rare_line_texts
    ).collect()
    assert {row.doc_id: row.removed_lines for row in rows} == find_duplicate_lines(
        docs, min_block_bytes
    )


def test_removes_blocks_from_later_document_only(spark):
    cases = [
        (1, make_lines(1, 2, 3, 4, 5, 6), make_lines(1, 2, 3, 4, 5, 6)),
        (2, make_lines(10, 2, 3, 11, 5, 12, 13), make_lines(10, 11, 5, 12, 13)),
        (3, make_lines(12, 13, 20, 4, 5, 6), make_lines(20)),
        (
            4,
            f"{make_lines(30)}\n\n  {make_lines(1)}\r\n\n{make_lines(2)}\t\n\n{make_lines(31)}",
            f"{make_lines(30)}\n\n\n{make_lines(31)}",
        ),
        (5, make_lines(1, 2, 3, 4, 5, 6), ""),
        (6, make_lines(6, 1, 40), make_lines(6, 1, 40)),
    ]
    docs_df = make_documents_df(spark, [case[:2] for case in cases])
    rows = remove_shared_blocks(docs_df, min_block_bytes=100).collect()
    assert {row.doc_id: row.text for row in rows} == {
        doc_id: expected_text for doc_id, _, expected_text in cases
    }
    assert {row.doc_id: row.removed_lines for row in rows}[3] == [0, 1, 3, 4, 5]

    expected_with_defaults = {
        doc_id: expected_text for doc_id, _, expected_text in cases
    } | {2: make_lines(10, 11, 12, 13), 6: make_lines(40)}
    assert {
        row.doc_id: row.text for row in remove_shared_blocks(docs_df).collect()
    } == expected_with_defaults


@pytest.mark.parametrize("holders", [2, 60])
def test_removes_single_shared_sentence_but_keeps_trivial_line(spark, holders):
    sentence = "All rights reserved.\n"
    docs = [
        (
            n,
            f"{make_lines(n)}\n{sentence}{make_lines(100 + n)}\n}}\n{make_lines(200 + n)}",
        )
        for n in range(holders)
    ]
    expected = {n: text.replace(sentence, "") if n else text for n, text in docs}
    assert {
        row.doc_id: row.text
        for row in remove_shared_blocks(make_documents_df(spark, docs)).collect()
    } == expected


def test_empties_exact_duplicates_regardless_of_length(spark):
    result_df = remove_shared_blocks(
        make_documents_df(
            spark, enumerate(["ok", "ok", "a\n\nb", "a\n\nb", " ", " ", None, None])
        )
    )
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == [
        "ok",
        "",
        "a\n\nb",
        "",
        " ",
        " ",
        None,
        None,
    ]


def test_keeps_frequent_passage_in_first_document_only(spark, eager_salting):
    rows = remove_shared_blocks(
        make_documents_df(
            spark, [(n, make_lines(n, 1, 2, 1000 + n)) for n in range(10, 300)]
        )
    ).collect()
    assert all(
        row.text
        == make_lines(row.doc_id, *(1, 2) * (row.doc_id == 10), 1000 + row.doc_id)
        for row in rows
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "\n".join(map(str, range(50_000)))
    docs_df = make_documents_df(
        spark, [*make_edge_case_documents(), (20, long_text), (21, f"new\n{long_text}")]
    )
    rows = remove_shared_blocks(with_extra_columns(docs_df)).collect()
    expected = Counter(
        [*make_edge_case_documents(), (None, ""), (20, long_text), (21, "new")]
    ) - Counter([(None, generate_text(5, 60))])
    assert count_rows(rows, "doc_id", "text") == expected
    assert_extra_columns_preserved(rows)
    assert remove_shared_blocks(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    duplicates_by_doc = find_duplicate_lines(docs)
    expected = {
        doc_id: "\n".join(
            line
            for line_number, line in enumerate(text.split("\n"))
            if line_number not in duplicates_by_doc[doc_id]
        )
        for doc_id, text in docs
    }
    assert {
        row.doc_id: row.text
        for row in queries.aligned_line_dedup(spark, sample_dir).collect()
    } == expected
