from __future__ import annotations

import pytest
import xxhash
from pyspark.sql import functions as F

from starsift.llm.fingerprints import (
    format_fingerprint,
    fingerprint_similarity,
    match_fingerprints,
    winnow,
    with_fingerprints,
)
from starsift.sources.tables import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    generate_text,
    has_python_operator,
    make_documents_df,
    with_extra_columns,
)


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def reference_winnowing(text, k, window):
    """Compute a rolling hash over word k-grams and select the rightmost minimum in each window."""
    word_hashes = [
        xxhash.xxh64_intdigest(word, 42) for word in (text or "").encode().split()
    ]
    kgram_hashes, rolling_hash = [], 0
    for i, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ word_hash
            ^ (rotate_left(word_hashes[i - k], k) if i >= k else 0)
        )
        if i + 1 >= min(k, len(word_hashes)):
            kgram_hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    windows = (
        range(i, min(i + window, len(kgram_hashes)))
        for i in range(max(len(kgram_hashes) - window + 1, bool(kgram_hashes)))
    )
    return [
        (i, kgram_hashes[i])
        for i in sorted(
            {min(indices, key=lambda i: (kgram_hashes[i], -i)) for indices in windows}
        )
    ]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (2, 3)])
def test_fingerprints_match_reference_winnowing(spark, k, window):
    docs = [row for row in make_edge_case_documents() if "語" not in (row[1] or "")]
    docs += enumerate(
        [
            "tie " * 30,
            "a b " * 20,
            *(generate_text(1, num_words) for num_words in range(1, 15)),
        ],
        20,
    )
    fingerprinted = with_fingerprints(
        with_extra_columns(make_documents_df(spark, docs)), k, window
    )
    rows = fingerprinted.collect()
    assert len(rows) == len(docs) and not has_python_operator(fingerprinted)
    assert all(
        list(map(tuple, row.fingerprint)) == reference_winnowing(row.text, k, window)
        for row in rows
    )
    assert_extra_columns_preserved(rows)


def test_shared_twelve_word_passage_always_matches_at_correct_offset(spark):
    passages = {n: generate_text(n * 1000, 12) for n in range(1, 200)}
    pairs = [
        (
            f"{generate_text(n, 30)} {passage}",
            f"{generate_text(n + 500, 7)} {passage} x",
        )
        for n, passage in passages.items()
    ]
    matches = create_local_df(spark, pairs, "a string, b string").select(
        match_fingerprints(winnow(F.col("a")), winnow(F.col("b")))
    )
    assert all(
        {match.position - match.other_position for match in row[0]} == {23}
        for row in matches.collect()
    )


def test_matches_report_first_occurrence_including_long_and_empty_texts(spark):
    long_text = generate_text(1, 150_000)
    passage = generate_text(2, 40)
    pairs = [
        (f"{long_text} {passage}", f"{passage} {passage} {long_text}"),
        (passage, None),
        ("", passage),
        (passage, "x"),
    ]
    fingerprints = create_local_df(spark, pairs, "a string, b string").select(
        *(winnow(F.col(name)).alias(name) for name in "ab")
    )
    for left, right, matches in fingerprints.select(
        "a", "b", match_fingerprints(F.col("a"), F.col("b"))
    ).collect():
        first_positions = {entry.hash: entry.position for entry in reversed(right)}
        assert list(map(tuple, matches)) == [
            (entry.position, first_positions[entry.hash])
            for entry in left
            if entry.hash in first_positions
        ]


def test_fingerprint_similarity_and_formatting(spark):
    ideographs = "".join(map(chr, range(0x4E00, 0x4F00)))
    pairs = [
        (generate_text(1, 900), generate_text(1, 900)),
        (generate_text(1, 900), generate_text(1, 450)),
        (ideographs, ideographs[:128]),
    ]
    pairs += [(generate_text(1, 900), generate_text(2, 900)), (None, " "), ("", "x")]
    left = winnow(F.col("a"))
    right = winnow(F.col("b"))
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    rows = pairs_df.select(
        fingerprint_similarity(left, right), format_fingerprint(right)
    ).collect()
    assert [row[0] for row in rows] == pytest.approx([1, 0.5, 0.5, 0, 1, 0], abs=0.07)
    assert [row[1] for row in rows[-2:]] == [
        "",
        f"0:{xxhash.xxh64_intdigest(b'x', 42):X}",
    ]
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []
