"""Load TSV exports into Parquet: all-or-nothing per export, or incrementally as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.dates import review_year
from starsift.operators.cleaning import (
    clean_reviews,
    first_malformed_value,
    rejected_reviews,
)
from starsift.schema import CLEAN_SCHEMA, REJECTED_SCHEMA, REVIEW_COLUMNS
from starsift.session import run_concurrently
from starsift.sources.filesystem import join_path, literal_path
from starsift.sources.review_files import ExportFile, list_files, read_files
from starsift.sources.store import LogTable, Store
from starsift.sources.tables import create_local_df, write_table
from starsift.sources.workspace import cached

INGESTED_REVIEWS = LogTable(
    "reviews", f"{CLEAN_SCHEMA}, file_name string, review_year int", ("review_year",)
)
INGEST_QUARANTINE = LogTable("quarantine", f"{REJECTED_SCHEMA}, file_name string")
LOADED_FILES = LogTable("loaded_files", "file_name string, uri string")

# At most this many files need reprocessing after an interrupted run.
FILES_PER_BATCH = 10_000

_RECORD_COLUMNS = ("file_name", *REVIEW_COLUMNS)


def load_strict(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load the clean reviews from each export, rejecting the whole export if it has a malformed number or date.

    Writes a ``reviews`` table and an ``audit`` table with one row per export, which includes an
    offending column and value for failed exports. Returns each export's status and counts.
    """
    files = list_files(spark, path)
    malformed_expr = first_malformed_value().alias("fault")
    records = read_files(spark, files, _RECORD_COLUMNS).select(
        "file_name", F.lit(1).alias("record"), malformed_expr
    )
    validation_results = (
        records.unionByName(
            _build_file_table(spark, files).select("file_name"),
            allowMissingColumns=True,
        )
        .groupBy("file_name", "fault")
        .agg(F.count("record").alias("records"))
        .groupBy("file_name")
        .agg(
            F.when(F.count("fault") > 0, "failed").otherwise("loaded").alias("status"),
            F.sum("records").alias("record_count"),
            F.sum(
                F.when(F.col("fault").isNotNull(), F.col("records")).otherwise(0)
            ).alias("malformed_count"),
            F.min("fault")["column"].alias("offending_column"),
            F.min("fault")["value"].alias("offending_value"),
        )
    )
    audit = write_table(validation_results, join_path(out_dir, "audit"))

    # This collects at most one name per listed file, and avoids reading failed exports a second time.
    failed_names = {
        row.file_name
        for row in audit.filter(F.col("status") == "failed")
        .select("file_name")
        .collect()
    }
    accepted = read_files(
        spark,
        [file for file in files if file.name not in failed_names],
        _RECORD_COLUMNS,
    )
    loaded = write_table(
        clean_reviews(accepted, strict=True, keep=["file_name"]),
        join_path(out_dir, "reviews"),
    )
    return audit.join(loaded.groupBy("file_name").count(), "file_name", "left").select(
        "file_name",
        "status",
        "record_count",
        "malformed_count",
        F.zeroifnull("count").alias("loaded_count"),
    )


def read_strict_load_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return an offending column and value for each export that failed :func:`load_strict`."""
    audit = spark.read.parquet(literal_path(join_path(out_dir, "audit")))
    return audit.filter(F.col("status") == "failed").select(
        "file_name", "offending_column", "offending_value"
    )


def ingest_new_files(
    spark: SparkSession,
    path: str,
    store_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> Store:
    """Ingest each file at ``path`` exactly once, skipping those the store has already loaded.

    Valid records go to a clean table partitioned by year, and invalid records are quarantined. Both are
    committed atomically with the list of source files, so a run can be safely interrupted at any point.
    """
    store = Store(spark, store_dir)
    files = list_files(spark, path)
    if store.batch_count:
        new_files = _build_file_table(spark, files).join(
            LOADED_FILES.read(store), "uri", "left_anti"
        )
        new_uris = {row.uri for row in new_files.collect()}
        files = [file for file in files if file.uri in new_uris]
    for start in range(0, len(files), files_per_batch):
        _ingest_batch(store, files[start : start + files_per_batch])
    return store


def ingest_summary(store: Store) -> DataFrame:
    """Summarize the ingested records per export and year. Quarantined records have a null year."""
    quarantined = INGEST_QUARANTINE.read(store).select("file_name")
    return (
        INGESTED_REVIEWS.read(store)
        .unionByName(quarantined, allowMissingColumns=True)
        .groupBy("file_name", "review_year")
        .agg(
            F.count("*").alias("record_count"),
            F.sum("star_rating").alias("rating_sum"),
            F.sum("helpful_votes").alias("total_helpful_votes"),
        )
    )


def _ingest_batch(store: Store, files: list[ExportFile]) -> None:
    with cached(read_files(store.spark, files, _RECORD_COLUMNS)) as records:
        # Rebalance to produce well-sized files for each year and to split skewed years across tasks.
        reviews = (
            clean_reviews(records, keep=["file_name"])
            .select("*", review_year())
            .hint("rebalance", "review_year")
        )
        run_concurrently(
            store.spark,
            lambda: INGESTED_REVIEWS.write(store, reviews),
            lambda: INGEST_QUARANTINE.write(
                store, rejected_reviews(records, keep=["file_name"])
            ),
            lambda: LOADED_FILES.write(
                store, _build_file_table(store.spark, files).coalesce(1)
            ),
        )
    store.commit(f"load-{store.batch_count}")


def _build_file_table(spark: SparkSession, files: list[ExportFile]) -> DataFrame:
    return create_local_df(
        spark, [(file.name, file.uri) for file in files], LOADED_FILES.schema
    )
