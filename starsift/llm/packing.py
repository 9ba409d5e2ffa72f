"""Pack tokenized documents into fixed-size training sequences, splitting only documents that are too long.

Documents are randomly assigned to pools that fit in one task, so that each pool has the same length
distribution as the corpus. Each pool is bin-packed independently; see :mod:`starsift.llm.bin_search`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starsift.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from starsift.llm.bin_search import best_fit_decreasing, improve_packing
from starsift.llm.columns import text_bytes
from starsift.llm.sharding import assign_random_buckets
from starsift.llm.token_ids import BatchEncoder
from starsift.operators.skew import get_shuffle_partitions

SEQUENCE_CAPACITY = 1024
# Target text size per pool. Short documents count as MIN_DOCUMENT_BYTES, which also bounds the row count.
POOL_BYTES = 32 << 20
MIN_DOCUMENT_BYTES = 512


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Only a document's first chunk may be shorter than ``capacity``. Returns ``doc_id``, ``piece`` (the zero-based
    chunk index), ``start``, ``length``, ``ids`` (little-endian uint32), and the ``pool`` and ``key``
    columns required by :func:`pack_chunks`. Null or empty text produces one chunk containing only ``end_id``.
    Each row is treated as a separate document regardless of its id; other columns are dropped.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer_json)
        for batch in batches:
            for row_slice, ids, offsets in encoder.encode(batch["body"]):
                token_counts = np.diff(offsets) + 1
                chunk_counts = -(-token_counts // capacity)
                rows, chunk_index = np.repeat(
                    np.arange(len(token_counts)), chunk_counts
                ), concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
                end = (
                    token_counts[rows]
                    - (chunk_counts[rows] - 1 - chunk_index) * capacity
                )
                length = np.minimum(end, capacity)
                ids_with_eos = np.insert(ids, offsets[1:], end_id).astype(
                    "<u4", copy=False
                )
                yield pa.record_batch(
                    {
                        name: batch[name][row_slice].take(rows)
                        for name in ("pool", "key", "doc_id")
                    }
                    | {
                        "piece": chunk_index.astype(np.int32),
                        "start": end - length,
                        "length": length,
                    }
                    | {"ids": to_binary_array(ids_with_eos, lengths_to_offsets(length))}
                )

    texts = docs.select("doc_id", text_bytes().alias("body"))
    pooled = assign_random_buckets(
        texts,
        F.greatest(F.length("body"), F.lit(MIN_DOCUMENT_BYTES)),
        pool_bytes,
        seed=0,
    ).rows
    doc_schema = (
        f"pool int, key long, doc_id {texts.schema['doc_id'].dataType.simpleString()}"
    )
    return pooled.select(F.col("bucket").alias("pool"), "key", "row.*").mapInArrow(
        tokenize_and_chunk,
        f"{doc_schema}, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Bin-pack chunks into sequences, replacing ``pool`` and ``key`` with ``sequence_id`` and ``offset`` (contiguous from 0).

    The ``ids`` column may be omitted if only the layout is needed. The layout does not depend
    on the input partitioning.
    """

    def pack_pool(pool: pa.Table) -> pa.Table:
        length, key, chunk_index = (
            pool[name].to_numpy() for name in ("length", "key", "piece")
        )
        bins = improve_packing(best_fit_decreasing(length.tolist(), capacity), capacity)
        slot_counts = [len(bin_items) for bin_items in bins]
        slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        pool_offsets = lengths_to_offsets(slot_lengths)[:-1]
        offset = pool_offsets - np.repeat(
            pool_offsets[lengths_to_offsets(slot_counts)[:-1]], slot_counts
        )
        sequence_id = np.repeat(np.arange(len(bins)), slot_counts) + (
            pool["pool"][0].as_py() << 32
        )
        # Assign chunks of equal length to the slots of that length in key order.
        slot_index = np.empty(len(length), np.intp)
        slot_index[np.lexsort((chunk_index, key, length))] = np.argsort(
            slot_lengths, kind="stable"
        )
        packed = pool.drop_columns(["pool", "key"]).append_column(
            "sequence_id", pa.array(sequence_id[slot_index])
        )
        return packed.append_column("offset", pa.array(offset[slot_index]))

    chunks = chunks.drop("sequence_id", "offset")
    layout_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    # Pools are equal in size, so round-robin assignment balances tasks better than hash partitioning.
    pools = chunks.repartitionById(
        get_shuffle_partitions(chunks.sparkSession), "pool"
    ).groupBy("pool")
    return pools.applyInArrow(
        pack_pool, StructType([*chunks.drop("pool", "key").schema, *layout_fields])
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into training rows with ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
