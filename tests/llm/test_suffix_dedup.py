from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from starsift.llm import queries
from starsift.llm.interval_tree import iter_maximal_repeats, iter_lcp_intervals
from starsift.llm.suffix_dedup import (
    find_maximal_repeats,
    remove_repeats,
    with_repeated_spans,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_rows,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
    with_extra_columns,
)


def brute_force_suffix_dedup(rows, length):
    """Yield each row's ID, repeated spans and remaining bytes by counting every ``length``-byte window."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(data[pos : pos + length])
        for data in encoded_texts
        for pos in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        repeat_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if window_counts[hash(data[pos : pos + length])] > 1:
                repeat_mask[pos : pos + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", repeat_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


def count_result_rows(rows):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.repeated_spans)), bytes(row.kept_bytes))
        for row in rows
    )


def make_texts_with_overlapping_repeats():
    """Generate texts from a small alphabet and slices of earlier texts to produce overlapping and nested repeats."""
    rng = random.Random(1)
    texts = ["abé" * 30, "a" * 70]
    for _ in range(150):
        parts = [
            "".join(rng.choices("abé", k=rng.randrange(60))),
            rng.choice(texts)[rng.randrange(30) :][:45],
        ]
        texts.append("".join(rng.sample(parts, 2)))
    return list(enumerate(texts))


def test_lcp_intervals_of_small_suffix_array():
    suffixes = sorted(b"banana"[pos:] for pos in range(6))
    assert sorted(iter_lcp_intervals(suffixes, 1)) == [(1, 0, 3), (2, 4, 6), (3, 1, 3)]


def test_repeats_extend_left_until_first_mismatch():
    groups = iter_maximal_repeats([b"cd1", b"cd2", b"cd3"], [b"baX", b"baY", b"bZ"], 3)
    assert sorted((sorted(members), *extents) for members, *extents in groups) == [
        ([0, 1], 2, 2),
        ([0, 1, 2], 1, 2),
    ]


@pytest.mark.parametrize(
    ("length", "max_suffixes"), [(1, 1000), (16, 1000), (40, 1000), (16, 3)]
)
def test_spans_match_brute_force(spark, eager_salting, length, max_suffixes):
    rows = make_texts_with_overlapping_repeats()
    result = with_repeated_spans(
        make_documents_df(spark, rows), length, max_suffixes
    ).collect()
    assert count_result_rows(result) == Counter(brute_force_suffix_dedup(rows, length))


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    passage = generate_text(20, 100).encode("ascii", "replace").decode()
    rows = [
        *make_edge_case_documents(),
        (20, f"1{passage[:200]}2"),
        (21, f"3{passage[:200]}4"),
        (22, f"5{passage[300:499]}6"),
        (23, f"7{passage[300:499]}8"),
        (24, passage[:120]),
        (25, passage[120:200]),
        (26, generate_text(8, 40_000)[60_000:61_000] + generate_text(26, 50)),
    ]
    result = with_repeated_spans(
        with_extra_columns(make_documents_df(spark, rows, 1))
    ).collect()
    assert count_result_rows(result) == Counter(brute_force_suffix_dedup(rows, 200))
    assert {row.doc_id for row in result if row.repeated_spans} == {
        4,
        5,
        None,
        8,
        9,
        20,
        21,
        26,
    }
    assert_extra_columns_preserved(result)


def group_positions_by_repeat(repeats_df):
    positions_by_repeat = defaultdict(list)
    for row in repeats_df.collect():
        positions_by_repeat[row.repeat_id, row.length].append((row.doc_id, row.start))
    return sorted(
        (length, sorted(positions))
        for (_, length), positions in positions_by_repeat.items()
    )


@pytest.mark.parametrize("max_suffixes", [1000, 3])
def test_repeats_are_maximal_and_include_all_occurrences(
    spark, eager_salting, max_suffixes
):
    encoded_texts = {
        doc_id: text.encode() for doc_id, text in make_texts_with_overlapping_repeats()
    }

    def find_occurrences(substring):
        pattern = re.compile(b"(?=%s)" % re.escape(substring))
        return [
            (n, match.start())
            for n, data in encoded_texts.items()
            for match in pattern.finditer(data)
        ]

    def bytes_match_at(positions, offset):
        distinct_bytes = {
            (
                encoded_texts[n][pos + offset]
                if 0 <= pos + offset < len(encoded_texts[n])
                else None
            )
            for n, pos in positions
        }
        return len(distinct_bytes) == 1 and None not in distinct_bytes

    def extend_repeat(length, positions):
        while bytes_match_at(positions, -1):
            length, positions = length + 1, [(n, pos - 1) for n, pos in positions]
        while bytes_match_at(positions, length):
            length += 1
        return length, positions

    repeats = group_positions_by_repeat(
        find_maximal_repeats(
            make_documents_df(spark, make_texts_with_overlapping_repeats()),
            24,
            max_suffixes,
        )
    )
    assert max(len(positions) for _, positions in repeats) > 5 and len(
        set(map(str, repeats))
    ) == len(repeats)
    for length, positions in repeats:
        doc_id, start = positions[0]
        assert len(positions) > 1 and extend_repeat(length, positions) == (
            length,
            positions,
        )
        assert positions == find_occurrences(
            encoded_texts[doc_id][start : start + length]
        )
    windows = {
        data[pos : pos + 24]
        for data in encoded_texts.values()
        for pos in range(len(data) - 23)
    }
    assert all(
        extend_repeat(24, positions) in repeats
        for positions in map(find_occurrences, windows)
        if len(positions) > 1
    )


def test_long_repeat_is_not_split_by_more_frequent_nested_repeat(spark):
    passage, duplicate_text = (
        generate_text(seed, 5000).encode("ascii", "replace").decode() for seed in (1, 2)
    )
    rows = [
        (1, f"1{passage}2"),
        (2, f"33{passage}"),
        (3, f"4{passage[9000:12000]}5"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, None),
    ]
    expected = [
        (len(passage), [(1, 1), (2, 2)]),
        (3000, [(1, 9001), (2, 9002), (3, 1)]),
        (len(duplicate_text), [(4, 0)] * 2),
    ]
    assert group_positions_by_repeat(
        find_maximal_repeats(with_extra_columns(make_documents_df(spark, rows)))
    ) == sorted(expected)
    assert find_maximal_repeats(make_documents_df(spark, [])).collect() == []


def test_removing_repeats_leaves_valid_utf8(spark):
    # In UTF-8, é and ĩ share their last byte, and 😀 and 😁 share their leading bytes.
    rows = [
        (1, "xé0123456789😀y"),
        (2, "zĩ0123456789😁w"),
        (3, None),
        (4, "untouched"),
        (5, "0123456789"),
    ]
    expected = [(1, "xy"), (2, "zw"), (3, None), (4, "untouched"), (5, "")]
    assert count_rows(remove_repeats(make_documents_df(spark, rows), 10)) == Counter(
        expected
    )
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = Counter(
        (
            doc_id,
            len(kept_bytes) + num_removed,
            num_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_suffix_dedup(rows, 200)
        for num_removed in [sum(end - start for start, end in spans)]
    )
    assert count_rows(queries.suffix_array_dedup(spark, sample_dir)) == expected
