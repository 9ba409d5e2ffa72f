"""Turn raw documents into packed training sequences: filter, deduplicate in three ways, then pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. All stages except the last preserve the document columns.

Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT``.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.exact_dedup import drop_duplicates
from starsift.llm.near_dedup import drop_near_duplicates
from starsift.llm.packing import assemble_sequences, pack_chunks
from starsift.llm.quality import filter_quality_documents
from starsift.llm.queries import (
    read_documents,
    fit_quality_model,
    build_training_chunks,
)
from starsift.llm.suffix_dedup import remove_repeats
from starsift.session import build_session
from starsift.sources.filesystem import exists
from starsift.sources.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return filter_quality_documents(docs, fit_quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at 80% five-word shingle similarity, keeping each cluster's smallest id.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and recompute ``n_chars``. No rows are dropped."""
    deduped_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a position in a sequence. Empty text yields one token."""
    return pack_chunks(build_training_chunks(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Clean a folder's documents and write one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    if exists(spark, options.output):
        raise SystemExit(f"{options.output} must be a new folder")
    assemble_sequences(run(spark, options.data_dir)).write.parquet(options.output)


if __name__ == "__main__":
    main()
