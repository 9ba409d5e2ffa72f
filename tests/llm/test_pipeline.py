from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starsift.llm.queries import BYTE_TOKENIZER_FILE
from starsift.llm.token_ids import resolve_tokenizer_path
from starsift.sources.tables import create_local_df
from starsift.sources.workspace import materialize
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
    with_extra_columns,
)


def write_corpus_dir(spark, path, rows, labels):
    make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    ).write.parquet(f"{path}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {n: generate_text(n, 100 + 3 * n) for n in range(100)}
    # The low-quality documents are synthetic.
    low_quality_docs = {
        n: generate_text(n, 200).replace(" ", "!!! ") for n in range(100, 160)
    }
    shared_passage = generate_text(500, 60)
    duplicate_docs = {
        200: clean_docs[50],
        201: f"{clean_docs[60]} changed",
        202: f"{generate_text(202, 99)}x{shared_passage}",
        203: f"{shared_passage}y{generate_text(203, 99)}",
    }
    labels = [(n, int(n in clean_docs)) for n in range(160)]
    data_dir = write_corpus_dir(
        spark,
        tmp_path,
        (clean_docs | low_quality_docs | duplicate_docs).items(),
        labels,
    )
    pieces = corpus_pipeline.run(spark, data_dir).collect()

    token_ids_by_doc = {}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER_FILE)))
    expected = clean_docs | {
        200: clean_docs[50],
        202: f"{generate_text(202, 99)}x",
        203: f"y{generate_text(203, 99)}",
    }
    del expected[50]
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path):
    data_dir = write_corpus_dir(spark, tmp_path, make_edge_case_documents(), [])
    docs_df = input_df = with_extra_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
    rows = docs_df.collect()
    assert_extra_columns_preserved(rows)
    assert len(rows) == 10 and all(row.n_chars == len(row.text) for row in rows)
    assert packing_stage(spark, docs_df, data_dir).filter("piece = 0").count() == 10


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_dir(spark, tmp_path, [], [])).collect()
        == []
    )
