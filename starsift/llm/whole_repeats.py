"""Extend partial repeats found within text fragments to maximal repeats.

The *layout* of a repeat is the position of its occurrences relative to the first one. Overlapping or
adjacent repeats with the same layout belong to one passage, and are merged into a *chain* without
reading the text. Each chain is then extended by the common prefix of the lexicographic min and max of
its occurrences' contexts. Both are aggregates, so occurrences are never collected or compared pairwise.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.interval_tree import common_prefix
from starsift.operators.skew import HotKeys
from starsift.sources.workspace import materialize, materialize_counted

# This encoding maps every byte to exactly one character.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"
_SIDES = ("before", "after")


def extend_repeats(repeats_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Extend repeats in both directions until their occurrences differ, and deduplicate those that become identical.

    ``repeats_df`` and the result have one row per occurrence: ``repeat_id``, ``document``, ``start`` and
    ``end``. The input repeats must cover all repeated bytes. ``texts_df`` has the ``body`` of each ``document``.
    """
    repeats_df, row_count = materialize_counted(repeats_df, "repeat-parts")
    hot_repeats = HotKeys.find(repeats_df, ["repeat_id"], row_count)
    first_occurrences_df = materialize(
        _find_first_occurrences(repeats_df.distinct(), hot_repeats), "repeat-layouts"
    )

    representatives_df = first_occurrences_df.groupBy("layout").agg(
        F.min(F.struct("repeat_id", F.col("start").alias("origin"))).alias("part")
    )
    occurrences_df = hot_repeats.join(
        repeats_df, representatives_df.select("layout", "part.*")
    )
    offsets_df, row_count = materialize_counted(
        occurrences_df.select(
            "layout", "document", _offset_from_origin().alias("shift")
        ),
        "repeat-places",
    )
    hot_layouts = HotKeys.find(offsets_df, ["layout"], row_count)

    # Bound each chain's extension by its neighbors, since it merges with any chain it reaches.
    window = Window.partitionBy("layout").orderBy("start")
    low = F.greatest("low", F.lag("end").over(window))
    high = F.least("high", F.lead("start").over(window))
    chains_df = _merge_overlapping_spans(
        first_occurrences_df, F.min("low").alias("low"), F.max("high").alias("high")
    )
    chain_occurrences_df = hot_layouts.join(
        offsets_df.distinct(), chains_df.withColumns({"low": low, "high": high})
    )
    return hot_layouts.join(
        offsets_df,
        _merge_overlapping_spans(_extend_chains(chain_occurrences_df, texts_df)),
    ).select(
        F.xxhash64("layout", "start").alias("repeat_id"),
        "document",
        *((F.col(name) + F.col("shift")).alias(name) for name in ("start", "end")),
    )


def _offset_from_origin() -> Column:
    return F.col("start") - F.col("origin")


def _find_first_occurrences(repeats_df: DataFrame, hot_repeats: HotKeys) -> DataFrame:
    """Return each repeat's first occurrence, its ``layout``, and the ``low`` and ``high`` bounds of any extension.

    An occurrence cannot be extended beyond the run of repeated bytes that contains it.
    """
    origins_df = repeats_df.groupBy("repeat_id").agg(
        F.min(F.struct("document", "start"))["start"].alias("origin")
    )
    with_runs_df = _with_run_starts(repeats_df, "document")
    with_runs_df = with_runs_df.withColumn(
        "run_end", F.max("end").over(Window.partitionBy("document", "run_start"))
    )
    return (
        hot_repeats.join(with_runs_df, origins_df)
        .groupBy("repeat_id")
        .agg(
            F.bit_xor(F.xxhash64("document", _offset_from_origin())).alias("layout"),
            F.max(F.col("run_start") - _offset_from_origin()).alias("low"),
            F.min(F.col("run_end") - _offset_from_origin()).alias("high"),
            F.min(F.col("end") - _offset_from_origin()).alias("end"),
            F.min("origin").alias("start"),
        )
    )


def _with_run_starts(spans_df: DataFrame, partition_key: str) -> DataFrame:
    """Add ``run_start``, the start of each run of overlapping or adjacent spans within a ``partition_key``."""
    window = Window.partitionBy(partition_key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = spans_df.withColumn(
        "run_start",
        F.when(F.coalesce(prev_max_end, F.lit(-1)) < F.col("start"), F.col("start")),
    )
    return flagged_df.withColumn("run_start", F.max("run_start").over(window))


def _merge_overlapping_spans(spans_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    runs = _with_run_starts(spans_df, "layout").groupBy(
        "layout", F.col("run_start").alias("start")
    )
    return runs.agg(F.max("end").alias("end"), *extra_aggs)


def _extend_chains(chain_occurrences_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Extend each chain's ``start`` and ``end`` over the bytes common to all its occurrences."""

    @F.arrow_udf("int")
    def common_prefix_length(min_context: pa.Array, max_context: pa.Array) -> pa.Array:
        return pa.array(
            map(common_prefix, min_context.to_pylist(), max_context.to_pylist()),
            pa.int32(),
        )

    def add_context(chain: Column) -> Column:
        before, after = (
            F.substring(
                "body",
                chain[start_field] + chain["shift"] + 1,
                chain[end_field] - chain[start_field],
            )
            for start_field, end_field in (("low", "start"), ("end", "high"))
        )
        reversed_before = F.encode(
            F.reverse(F.decode(before, _SINGLE_BYTE_CHARSET)), _SINGLE_BYTE_CHARSET
        )
        return chain.withField("before", reversed_before).withField("after", after)

    chains = F.collect_list(
        F.struct("layout", "shift", "low", "start", "end", "high")
    ).alias("chains")
    documents_df = (
        chain_occurrences_df.groupBy("document")
        .agg(chains)
        .join(texts_df.dropDuplicates(["document"]), "document")
    )
    min_max_aggs = (
        F.struct(F.min(side).alias("least"), F.max(side).alias("greatest")).alias(side)
        for side in _SIDES
    )
    left_extension, right_extension = (
        common_prefix_length(f"{side}.least", f"{side}.greatest") for side in _SIDES
    )
    return (
        documents_df.select(F.inline(F.transform("chains", add_context)))
        .groupBy("layout", "start", "end")
        .agg(*min_max_aggs)
        .select(
            "layout",
            (F.col("start") - left_extension).alias("start"),
            (F.col("end") + right_extension).alias("end"),
        )
    )
