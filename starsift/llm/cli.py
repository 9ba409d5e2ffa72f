"""CLI entry point: ``python -m starsift.llm COMMAND INPUT OUTPUT`` runs one operator from Parquet to Parquet."""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.llm.exact_dedup import drop_duplicates
from starsift.llm.fingerprints import NGRAM_SIZE, WINDOW_SIZE, with_fingerprints
from starsift.llm.html_extraction import extract_main_text
from starsift.llm.line_dedup import MIN_BLOCK_BYTES, remove_shared_blocks
from starsift.llm.merge_dropout import decode_pieces, encode_pieces
from starsift.llm.minhash import SimilarityConfig
from starsift.llm.near_dedup import drop_near_duplicates
from starsift.llm.packing import (
    SEQUENCE_CAPACITY,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from starsift.llm.quality import (
    QUALITY_THRESHOLD,
    filter_quality_documents,
    train_quality_model,
)
from starsift.llm.sharding import write_shards
from starsift.llm.suffix_dedup import (
    MIN_REPEAT_BYTES,
    find_maximal_repeats,
    remove_repeats,
)
from starsift.session import build_session
from starsift.sources.filesystem import exists, is_within

_Command = Callable[[DataFrame, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, creating one if needed. Existing output is never overwritten."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"starsift {options.command}"
    )
    if exists(spark, options.output) or is_within(spark, options.output, options.input):
        raise SystemExit(f"{options.output} must be a new folder outside the input")
    options.run(spark.read.parquet(options.input), options)


def _run_extract(pages: DataFrame, options: Namespace) -> None:
    """Extract the main text of web pages (page_id, url, html) into documents."""
    articles = (
        extract_main_text(pages)
        .drop("html", "doc_id")
        .withColumnRenamed("page_id", "doc_id")
    )
    articles.write.parquet(options.output)


def _run_quality_filter(docs: DataFrame, options: Namespace) -> None:
    """Train a quality model on the labelled documents and filter out low-quality documents."""
    model = train_quality_model(docs, docs.sparkSession.read.parquet(options.labels))
    filter_quality_documents(docs, model, options.accept_from).write.parquet(
        options.output
    )


def _run_exact_dedup(docs: DataFrame, options: Namespace) -> None:
    """Remove exact duplicates, keeping one document per distinct text."""
    drop_duplicates(docs).write.parquet(options.output)


def _run_near_dedup(docs: DataFrame, options: Namespace) -> None:
    """Remove near-duplicates, keeping one document per cluster of similar texts."""
    drop_near_duplicates(
        docs, SimilarityConfig(options.shingle_words, options.threshold)
    ).write.parquet(options.output)


def _run_list_repeats(docs: DataFrame, options: Namespace) -> None:
    """List the repeated passages with all their occurrences."""
    find_maximal_repeats(docs, options.min_bytes).write.parquet(options.output)


def _run_passage_dedup(docs: DataFrame, options: Namespace) -> None:
    """Remove every passage that occurs more than once."""
    remove_repeats(docs, options.min_bytes).write.parquet(options.output)


def _run_line_dedup(docs: DataFrame, options: Namespace) -> None:
    """Remove blocks of lines that also appear in an earlier document."""
    remove_shared_blocks(docs, options.min_bytes).write.parquet(options.output)


def _run_fingerprint(docs: DataFrame, options: Namespace) -> None:
    """Add each document's winnowing fingerprint."""
    with_fingerprints(docs, options.gram_words, options.window).write.parquet(
        options.output
    )


def _run_encode(docs: DataFrame, options: Namespace) -> None:
    """Add each document's SentencePiece ids. Different seeds produce different segmentations."""
    encode_pieces(docs, options.model, seed=options.seed).write.parquet(options.output)


def _run_decode(encoded: DataFrame, options: Namespace) -> None:
    """Add the text decoded from each row's SentencePiece ids."""
    decode_pieces(encoded, options.model).write.parquet(options.output)


def _run_pack(docs: DataFrame, options: Namespace) -> None:
    """Tokenize the documents and pack them into training sequences."""
    chunks = chunk_documents(docs, options.tokenizer, options.end_id, options.capacity)
    assemble_sequences(pack_chunks(chunks, options.capacity)).write.parquet(
        options.output
    )


def _run_shard(docs: DataFrame, options: Namespace) -> None:
    """Shuffle the documents into shards with equal numbers of rows."""
    write_shards(docs, options.output, options.shards, options.seed)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starsift.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: _Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a new folder for the resulting table")
        subparser.set_defaults(run=handler)
        return subparser

    add_command("extract", _run_extract)
    quality = add_command("filter", _run_quality_filter)
    quality.add_argument("labels", help="a Parquet table of doc_id and quality, 0 or 1")
    quality.add_argument(
        "--accept-from",
        type=float,
        default=QUALITY_THRESHOLD,
        help="the least score that is kept",
    )

    add_command("drop-copies", _run_exact_dedup)
    near_dedup = add_command("drop-near-copies", _run_near_dedup)
    near_dedup.add_argument(
        "--shingle-words",
        type=int,
        default=SimilarityConfig.shingle_words,
        help="words per shingle",
    )
    near_dedup.add_argument(
        "--threshold",
        type=float,
        default=SimilarityConfig.threshold,
        help="the least Jaccard similarity",
    )
    for subparser in (
        add_command("list-passages", _run_list_repeats),
        add_command("cut-passages", _run_passage_dedup),
    ):
        subparser.add_argument(
            "--min-bytes",
            type=int,
            default=MIN_REPEAT_BYTES,
            help="the shortest passage",
        )
    line_dedup = add_command("cut-lines", _run_line_dedup)
    line_dedup.add_argument(
        "--min-bytes", type=int, default=MIN_BLOCK_BYTES, help="the shortest block"
    )

    fingerprint = add_command("fingerprint", _run_fingerprint)
    fingerprint.add_argument(
        "--gram-words", type=int, default=NGRAM_SIZE, help="words per hash"
    )
    fingerprint.add_argument(
        "--window", type=int, default=WINDOW_SIZE, help="hashes of which one is kept"
    )
    encode = add_command("encode", _run_encode)
    decode = add_command("decode", _run_decode)
    for subparser in (encode, decode):
        subparser.add_argument("model", help="a SentencePiece BPE model")
    pack = add_command("pack", _run_pack)
    pack.add_argument("tokenizer", help="the JSON file of a tokenizer")
    pack.add_argument("end_id", type=int, help="the token that ends each document")
    pack.add_argument(
        "--capacity", type=int, default=SEQUENCE_CAPACITY, help="tokens per sequence"
    )
    shard = add_command("shard", _run_shard)
    shard.add_argument("shards", type=int, help="the number of shards")
    for subparser in (encode, shard):
        subparser.add_argument(
            "--seed", type=int, default=0, help="the same seed gives the same result"
        )
    return parser
