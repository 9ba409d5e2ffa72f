"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``pages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.boosting import BoostedTrees
from starsift.llm.columns import text_bytes
from starsift.llm.exact_dedup import mark_duplicates
from starsift.llm.html_extraction import extract_main_text
from starsift.llm.line_dedup import remove_shared_blocks
from starsift.llm.merge_dropout import decode_pieces, encode_pieces
from starsift.llm.minhash import SimilarityConfig
from starsift.llm.near_dedup import mark_near_duplicates
from starsift.llm.packing import chunk_documents, pack_chunks
from starsift.llm.quality import QUALITY_THRESHOLD, score_quality, train_quality_model
from starsift.llm.sharding import record_size, write_shards
from starsift.llm.suffix_dedup import with_repeated_spans
from starsift.llm.token_ids import resolve_tokenizer_path
from starsift.sources.filesystem import join_path
from starsift.sources.workspace import new_scratch_path

NUM_SHARDS = 40
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return spark.read.parquet(join_path(data_dir, "documents.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the third of document ids held out to evaluate the quality model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality model on the labels that are not held out."""
    labels = spark.read.parquet(join_path(data_dir, "labels.parquet"))
    return train_quality_model(
        read_documents(spark, data_dir), labels.filter(~is_held_out())
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk documents for packing, and add a checksum of each chunk's token ids."""
    chunks = chunk_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards balanced by row count, and return a manifest of the written records."""
    written = write_shards(
        read_documents(spark, data_dir).select("doc_id", "text"),
        new_scratch_path(spark, "shards"),
        NUM_SHARDS,
    )
    return written.select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, and report what is removed and kept per document."""
    size = F.length(text_bytes()).cast("long")
    return with_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, reporting for each document which copy is kept."""
    marked = mark_duplicates(read_documents(spark, data_dir))
    return marked.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, and flag those held out from training."""
    scored = score_quality(
        read_documents(spark, data_dir), fit_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    return mark_near_duplicates(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def sentencepiece_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with BPE-dropout, and check that its ids round-trip to the original text."""
    model_file = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    return decode_pieces(
        encode_pieces(read_documents(spark, data_dir), model_file), model_file
    ).select(
        "doc_id",
        "piece_ids",
        F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"),
        F.col("decoded_text").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def aligned_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that appear in an earlier document."""
    deduplicated = remove_shared_blocks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed_lines")
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every HTML page."""
    pages = spark.read.parquet(join_path(data_dir, "pages.parquet")).select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return pack_chunks(
        build_training_chunks(read_documents(spark, data_dir)).drop("ids")
    )
