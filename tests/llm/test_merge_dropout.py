from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from starsift.llm import merge_dropout, queries
from starsift.llm.merge_dropout import decode_pieces, encode_pieces
from starsift.llm.token_ids import resolve_tokenizer_path
from starsift.sources.tables import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
    with_extra_columns,
)

EDGE_CASE_DOCUMENTS = list(
    enumerate(
        [
            " ",
            "  two  spaces  ",
            " " * 300,
            "a" * 999,
            "=" * 47,
            "1,234.50\n\n\tnaïve Привет 𝔘",
        ],
        20,
    )
)


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


def count_encoded_rows(docs_df, model_file, **options):
    rows = encode_pieces(docs_df, model_file, **options).collect()
    return Counter(
        (row.doc_id, row.text, row.piece_ids and tuple(row.piece_ids) or ())
        for row in rows
    )


def test_ids_match_sentencepiece_without_dropout(spark, model_file, sample_dir):
    model = SentencePieceProcessor(model_file=str(model_file))
    rows = [
        row
        for row in make_edge_case_documents() + EDGE_CASE_DOCUMENTS
        if "▁" not in (row[1] or "")
    ]
    rows += queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = Counter(
        (doc_id, text, tuple(model.encode(text or ""))) for doc_id, text in rows
    )
    assert (
        count_encoded_rows(make_documents_df(spark, rows), model_file, dropout=0)
        == expected
    )


@pytest.mark.parametrize("dropout", [0.1, 1])
def test_encode_decode_round_trip_is_lossless(spark, model_file, dropout):
    docs_df = with_extra_columns(
        make_documents_df(spark, make_edge_case_documents() + EDGE_CASE_DOCUMENTS)
    )
    rows = decode_pieces(
        encode_pieces(docs_df, model_file, dropout), model_file
    ).collect()
    assert len(rows) == len(make_edge_case_documents() + EDGE_CASE_DOCUMENTS) and all(
        row.decoded_text == row.text for row in rows
    )
    assert {row.text: row.piece_ids for row in rows if not row.text} == {
        None: None,
        "": [],
    }
    assert_extra_columns_preserved(rows)


def test_segmentation_depends_on_seed_not_partitioning_or_code_path(
    spark, model_file, monkeypatch
):
    rows = [*EDGE_CASE_DOCUMENTS, *((n, generate_text(1, 200)) for n in range(20))]
    baseline = count_encoded_rows(make_documents_df(spark, rows, 1), model_file)
    assert len({ids for _, _, ids in baseline}) == len(rows)
    assert baseline != count_encoded_rows(
        make_documents_df(spark, rows, 1), model_file, seed=1
    )
    monkeypatch.setattr(merge_dropout, "_LONG_WORD", 1)
    assert baseline == count_encoded_rows(make_documents_df(spark, rows, 5), model_file)


def test_token_count_with_dropout_matches_sentencepiece_sampling(spark, model_file):
    text = "the international organization announced something interesting " * 2000
    ((_, _, ids),) = count_encoded_rows(
        make_documents_df(spark, [(1, text)]), model_file, dropout=0.2
    )
    reference_ids = SentencePieceProcessor(model_file=str(model_file)).encode(
        text, enable_sampling=True, alpha=0.2
    )
    assert np.isclose(len(ids), len(reference_ids), rtol=0.03)


def test_decodes_control_ids_invalid_utf8_and_empty_input(spark, model_file):
    ids_df = create_local_df(spark, [([1, 272, 3 + 0xC3, 2],)], "piece_ids array<int>")
    assert decode_pieces(ids_df, model_file).first().decoded_text == "the�"
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), model_file), model_file
        ).collect()
        == []
    )


def test_query_round_trips(spark, sample_dir):
    rows = queries.sentencepiece_dropout(spark, sample_dir).collect()
    assert rows and all(
        row.round_trip and row.n_pieces == len(row.piece_ids) for row in rows
    )
