"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

A document is paired only with the earliest documents that contain its shared lines, so the number of
candidate pairs is linear in the number of lines. Each pair is aligned by patience diff on its line
hashes, without shuffling any text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.columns import bind_once, nest_row, text, text_digest, unnest_row
from starsift.llm.patience import find_matching_blocks, find_moved_blocks
from starsift.operators.skew import HotKeys, salted_join
from starsift.sources.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

# Blocks shorter than a sentence, such as a closing brace or a greeting, often repeat without being copied.
MIN_BLOCK_BYTES = 20
# A line is rare if it appears in at most this many distinct texts.
RARE_LINE_MAX_TEXTS = 50

_MAX_DOC_ID = 2**63 - 1


def remove_shared_blocks(
    docs: DataFrame,
    min_block_bytes: int = MIN_BLOCK_BYTES,
    rare_line_max_texts: int = RARE_LINE_MAX_TEXTS,
) -> DataFrame:
    """Remove blocks that align with an earlier document from ``text``, and add their zero-based ``removed_lines``.

    Texts are split on line feeds and lines are trimmed before comparison; tabs and carriage returns
    count as spaces. Blank lines are not compared, and are removed only from inside a block. A block's
    lines must total at least ``min_block_bytes``, but a later duplicate of a whole text is removed
    regardless of length.

    A text is aligned with the earliest document containing each of its rare lines. Common and short
    lines are also looked up as whole blocks, so a passage is found no matter how many documents repeat
    it or its lines. All alignments use the original input. Moved blocks are removed too; one can be
    missed only if all its lines are short and some of them occur more than once in the earlier document.

    Documents are ordered by integer id, nulls last, with ties broken by a hash of the text. Rows with
    the same id and text are treated as one document. No rows are dropped, and a null text stays null.
    """
    texts, row_count = _persist_distinct_texts(docs)
    aligned = _find_aligned_lines(
        _find_candidate_pairs(texts, min_block_bytes, rare_line_max_texts),
        texts,
        min_block_bytes,
    )
    # A later exact duplicate would align with the first occurrence in full.
    all_lines = F.sequence(F.array_min("lines.number"), F.array_max("lines.number"))
    duplicate_lines = F.when((F.size("lines") > 0) & (F.col("copies") > 1), all_lines)
    removals = texts.select(
        "digest", "first_id", "place", duplicate_lines.alias("whole")
    ).join(aligned, "place", "left")
    removals = materialize(
        removals.dropna(how="all", subset=["whole", "aligned"]).drop("place"),
        "line-cuts",
    )

    joined = HotKeys.among(texts, ["digest"], "copies", row_count).join(
        nest_row(docs, digest=text_digest()), removals, "left"
    )
    is_first = F.col("row.doc_id").eqNullSafe(F.col("first_id"))
    removed_lines = F.coalesce(
        F.when(is_first, F.col("aligned")).otherwise(F.col("whole")), F.array()
    )
    deduped_text = F.when(
        F.size(removed_lines) > 0, _remove_lines(F.col("row.text"), removed_lines)
    ).otherwise(F.col("row.text"))
    return unnest_row(joined, text=deduped_text, removed_lines=removed_lines)


def _persist_distinct_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Materialize one row per distinct text, and return the result with the input row count.

    Each row has the text's non-blank ``lines``, its number of ``copies``, and ``place``, the sort key
    of its first occurrence.
    """

    def build_line_entry(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(line).alias("line"),
            F.octet_length(line).alias("bytes"),
        )

    normalized = F.replace(
        F.replace(text(), F.lit("\r"), F.lit(" ")), F.lit("\t"), F.lit(" ")
    )
    trimmed = F.transform(F.split(normalized, "\n"), lambda line: F.trim(line))
    lines = F.filter(
        F.transform(trimmed, build_line_entry), lambda line: line["bytes"] > 0
    )
    texts = docs.groupBy(text_digest().alias("digest"), lines.alias("lines")).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    sort_key = F.struct(
        F.coalesce("first_id", F.lit(_MAX_DOC_ID)).alias("id"),
        F.xxhash64("digest").alias("hash"),
    )
    materialized, metrics = materialize_with_metrics(
        texts.withColumn("place", sort_key),
        "line-hashes",
        rows=F.coalesce(F.sum("copies"), F.lit(0)),
    )
    return materialized, metrics["rows"]


def _find_candidate_pairs(
    texts: DataFrame, min_block_bytes: int, rare_line_max_texts: int
) -> DataFrame:
    """Return the pairs to align: each text's sort key (``place``) and that of an ``earlier`` text."""
    lines, line_count = materialize_counted(
        _find_shared_runs(texts, min_block_bytes), "shared-runs"
    )
    is_rare = F.col("holders") <= rare_line_max_texts
    line_pairs = lines.filter(is_rare).select("place", "earlier")

    # The first text that contains a short line may not contain the surrounding block.
    common_or_short = lines.filter(~is_rare | (F.col("bytes") < min_block_bytes))
    blocks = common_or_short.select("place", F.explode("blocks").alias("block"))
    first_occurrences = blocks.groupBy("block").agg(F.min("place").alias("earlier"))
    block_pairs = salted_join(
        blocks, first_occurrences, ["block"], row_count=2 * line_count
    ).select("place", "earlier")
    return (
        line_pairs.union(block_pairs)
        .filter(F.col("earlier") != F.col("place"))
        .distinct()
    )


def _find_shared_runs(texts: DataFrame, min_block_bytes: int) -> DataFrame:
    """Return the lines that belong to a run of consecutive shared lines totalling at least ``min_block_bytes``.

    Each row has ``holders`` (the number of texts containing the line), ``earlier`` (the first of those
    texts), and ``blocks`` (the hashes of the shortest blocks that start or end at the line).
    """
    entries = texts.select("place", F.posexplode("lines").alias("position", "entry"))
    lines = entries.select("place", "position", "entry.line", "entry.bytes")
    distinct_lines = texts.select(
        "place", F.explode(F.array_distinct("lines.line")).alias("line")
    )
    line_counts = distinct_lines.groupBy("line").agg(
        F.count("*").alias("holders"), F.min("place").alias("earlier")
    )
    shared_lines = materialize(line_counts.filter(F.col("holders") > 1), "shared-lines")

    text_window = Window.partitionBy("place").orderBy("position")
    run_window = Window.partitionBy("place", "run")
    max_offset = max(min_block_bytes - 1, 0)
    frames = (
        run_window.orderBy("start").rangeBetween(0, max_offset),
        run_window.orderBy("end").rangeBetween(-max_offset, 0),
    )
    block_hashes = [
        F.when(
            F.sum("bytes").over(frame) >= min_block_bytes,
            F.xxhash64(F.collect_list("line").over(frame)),
        )
        for frame in frames
    ]
    return (
        salted_join(lines, shared_lines, ["line"])
        .withColumns(
            {
                "run": F.col("position") - F.row_number().over(text_window),
                "end": F.sum("bytes").over(text_window),
            }
        )
        .withColumn("start", F.col("end") - F.col("bytes"))
        .withColumns(
            {
                "run_bytes": F.sum("bytes").over(run_window),
                "blocks": F.array(*block_hashes),
            }
        )
        .filter(F.col("run_bytes") >= min_block_bytes)
        .select(
            "place",
            "bytes",
            "holders",
            "earlier",
            F.array_distinct(F.array_compact("blocks")).alias("blocks"),
        )
    )


def _find_aligned_lines(
    candidate_pairs: DataFrame, texts: DataFrame, min_block_bytes: int
) -> DataFrame:
    """Return, per ``place``, the ``aligned`` line numbers: those in long enough blocks that match an earlier text."""

    def align_pair(
        hashes: list[int],
        line_numbers: list[int],
        sizes: list[int],
        earlier_hashes: list[int],
    ) -> list[int]:
        def is_long_enough(block: tuple[int, int, int]) -> bool:
            start, _, length = block
            return sum(sizes[start : start + length]) >= min_block_bytes

        aligned = list(
            filter(is_long_enough, find_matching_blocks(hashes, earlier_hashes))
        )
        blocks = [
            *aligned,
            *filter(is_long_enough, find_moved_blocks(hashes, earlier_hashes, aligned)),
        ]
        return [
            line
            for start, _, length in blocks
            for line in range(line_numbers[start], line_numbers[start + length - 1] + 1)
        ]

    @F.arrow_udf("array<int>")
    def align(
        hashes: pa.Array,
        line_numbers: pa.Array,
        sizes: pa.Array,
        earlier_hashes: pa.Array,
    ) -> pa.Array:
        pairs = (
            [entry.values.to_numpy().tolist() for entry in pair]
            for pair in zip(hashes, line_numbers, sizes, earlier_hashes)
        )
        return pa.array([align_pair(*pair) for pair in pairs], pa.list_(pa.int32()))

    pairs, pair_count = materialize_counted(candidate_pairs, "line-partners")
    earlier_texts = texts.select("place", "lines.line").toDF("earlier", "earlier_lines")
    joined = HotKeys.find(pairs, ["earlier"], pair_count).join(
        pairs.join(texts.select("place", "lines"), "place"), earlier_texts
    )
    alignments = joined.select(
        "place",
        align("lines.line", "lines.number", "lines.bytes", "earlier_lines").alias(
            "numbers"
        ),
    )
    merged_line_numbers = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("numbers")))
    )
    return alignments.groupBy("place").agg(merged_line_numbers.alias("aligned"))


def _remove_lines(text_col: Column, line_numbers: Column) -> Column:
    def select_remaining(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return F.concat_ws("\n", bind_once(F.split(text_col, "\n"), select_remaining))
