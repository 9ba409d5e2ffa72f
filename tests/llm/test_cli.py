from __future__ import annotations

import pytest

from starsift.llm.cli import main
from starsift.llm.queries import BYTE_TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE
from starsift.llm.token_ids import resolve_tokenizer_path
from starsift.sources.tables import create_local_df
from tests.llm.corpus import generate_text, make_documents_df


def test_commands_chain_end_to_end(spark, tmp_path):
    def run_command(command, input_dir, *args):
        main([command, *map(str, (tmp_path / input_dir, tmp_path / command, *args))])
        return spark.read.parquet(str(tmp_path / command)).collect()

    # The pages are synthetic test data.
    pages = [
        (n, f"http://{n}.example.org/", f"<nav>menu</nav><p>{generate_text(n % 4, 30)}")
        for n in range(6)
    ]
    create_local_df(
        spark, pages, "page_id long, url string, html string"
    ).write.parquet(str(tmp_path / "pages"))
    assert len(run_command("extract", "pages")) == 6
    assert sorted(row.doc_id for row in run_command("drop-copies", "extract")) == [
        2,
        3,
        4,
        5,
    ]
    assert sorted(row.shard for row in run_command("shard", "drop-copies", 2)) == [
        0,
        0,
        1,
        1,
    ]

    run_command(
        "encode", "shard", resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE), "--seed", 3
    )
    decoded = run_command(
        "decode", "encode", resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    assert {row.doc_id: row.decoded_text for row in decoded} == {
        n: generate_text(n % 4, 30) for n in range(2, 6)
    }
    (sequence,) = run_command(
        "pack",
        "shard",
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        2,
        "--capacity",
        4096,
    )
    assert sorted(sequence.doc_ids) == [2, 3, 4, 5]


@pytest.mark.parametrize("output", [".", "docs", "docs/inner"])
def test_rejects_output_path_that_exists_or_is_inside_input(spark, tmp_path, output):
    make_documents_df(spark, [(1, "a")], 1).write.parquet(str(tmp_path / "docs"))
    with pytest.raises(SystemExit, match="new folder"):
        main(["drop-copies", str(tmp_path / "docs"), str(tmp_path / output)])
