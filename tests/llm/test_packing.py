from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import queries
from starsift.llm.bin_search import best_fit_decreasing, improve_packing
from starsift.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from starsift.llm.token_ids import BatchEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    count_rows,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
    with_extra_columns,
)

PIECE_COLUMNS = ("doc_id", "piece", "start", "length")


@pytest.fixture(scope="module")
def tokenizer_file():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)


def expected_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = list(range(len(ids), 0, -capacity))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def validate_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [
            piece.offset for piece in pieces
        ] == offsets and total_length <= capacity
    return sequences


def test_local_search_uses_fewer_bins_than_best_fit():
    bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert len(bins) == 3 and list(map(sorted, improve_packing(bins, 10))) == [
        [3, 3, 4],
        [3, 3, 4],
    ]


@given(st.lists(st.integers(1, 50), max_size=80))
def test_local_search_preserves_items_and_never_decreases_sum_of_squared_loads(lengths):
    initial_loads = [sum(items) for items in best_fit_decreasing(lengths, 50)]
    improved_bins = improve_packing(best_fit_decreasing(lengths, 50), 50)
    assert sorted(chain(*improved_bins)) == sorted(lengths) and all(
        0 < sum(items) <= 50 for items in improved_bins
    )
    assert len(improved_bins) <= len(initial_loads) and sum(
        sum(items) ** 2 for items in improved_bins
    ) >= sum(load**2 for load in initial_loads)


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
    encoder = BatchEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from(
        [
            *" \n\t\r\x0b\x1c\x85  .,'!1aZéí×Я",
            "  ",
            "'s",
            "'ll",
            "the",
            "...",
            "<|endoftext|>",
        ]
    )

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(st.lists(fragments, max_size=30).map("".join), min_size=1, max_size=5)
    )
    def assert_encodings_match(texts):
        ((_, ids, offsets),) = encoder.encode(pa.array(texts))
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_packs_edge_case_rows_across_multiple_pools(spark, tokenizer_file):
    rows = [
        *make_edge_case_documents(),
        *((n, generate_text(n, n % 70)) for n in range(20, 300)),
        *[(7, "flood")] * 200,
        (0, " a" * 63),
    ]
    packed_df, repartitioned_packed_df = (
        pack_chunks(
            chunk_documents(
                with_extra_columns(make_documents_df(spark, rows, num_partitions)),
                tokenizer_file,
                2,
                64,
                pool_bytes=100_000,
            ),
            64,
        )
        for num_partitions in (2, 5)
    )
    pieces = packed_df.collect()
    assert count_rows(pieces, *PIECE_COLUMNS, "ids") == Counter(
        expected_pieces(rows, tokenizer_file, 64)
    )
    assert count_rows(pieces) == count_rows(repartitioned_packed_df)
    expected_sequences = {
        sequence_id: b"".join(piece.ids for piece in sequence)
        for sequence_id, sequence in validate_sequences(pieces, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_handles_empty_input(spark, tokenizer_file):
    assert (
        pack_chunks(
            chunk_documents(make_documents_df(spark, []), tokenizer_file, 2)
        ).collect()
        == []
    )


def test_query_matches_reference_with_near_optimal_sequence_count(
    spark, sample_dir, tokenizer_file
):
    rows = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    pieces = queries.best_fit_packing(spark, sample_dir).collect()
    expected = Counter(
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(rows, tokenizer_file, 1024)
    )
    assert count_rows(pieces, *PIECE_COLUMNS, "ids_crc32") == expected
    assert (
        len(validate_sequences(pieces, 1024))
        <= 1.015 * sum(piece.length for piece in pieces) / 1024
    )
