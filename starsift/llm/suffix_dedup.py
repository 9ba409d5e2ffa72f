"""Find and remove duplicate substrings in a corpus using a distributed sparse suffix array.

1. Texts are split into fragments around anchors; see :mod:`starsift.llm.fragments`. Only hashes are
   shuffled to find the anchors that occur more than once, since no others can be part of a repeat.
2. Identical fragments are deduplicated into one suffix with a count, so a million copies cost the same as two.
3. Spark sorts the suffixes that start at these anchors. Each task scans its partition of the array for
   maximal repeats; see :mod:`starsift.llm.interval_tree`.
4. The repeats are joined back to all occurrences of their fragments.

Fragments are treated as identical when both their 64-bit hashes and those of their anchors match.
Distinct fragments are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm.arrays import iter_rows, iter_slices
from starsift.llm.columns import bind_once, nest_row, text_bytes, unnest_row
from starsift.llm.fragments import MAX_WINDOW, find_fragments
from starsift.llm.interval_tree import iter_maximal_repeats
from starsift.llm.whole_repeats import extend_repeats
from starsift.operators.skew import HotKeys
from starsift.sources.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

MIN_REPEAT_BYTES = 200
# Maximum number of distinct suffixes per anchor that a task holds in memory.
MAX_SUFFIXES = 100_000

_FRAGMENT_KEY = ["anchor", "fragment"]
_SPAN_FIELDS = {"offset": pa.int32(), "length": pa.int32()}
_BATCH_ROWS = 50_000
# Matches the seed of Spark's xxhash64.
_HASH_SEED = 42

_RepeatReporter = Callable[
    [Iterator[tuple], Sequence[bytes], Sequence[bytes]], Iterator[tuple]
]


def find_maximal_repeats(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    max_suffixes: int = MAX_SUFFIXES,
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: ``repeat_id``, ``length``, ``doc_id`` and ``start``.

    Lengths and offsets are in bytes. A repeat has at least ``min_length`` bytes and cannot be extended in
    either direction without losing an occurrence. Every duplicate substring of ``min_length`` bytes is
    contained in a repeat with exactly the same occurrences. A longer substring is omitted if its
    occurrences are just the intersection of those of two others.
    A duplicate row is a repeat in its entirety; null and short texts have no repeats.
    """
    keyed_docs = _with_document_key(docs.select("doc_id", "text"))
    repeats = _FragmentIndex.build(keyed_docs, min_length, max_suffixes).repeats()
    repeats = repeats.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.col("times") - 1))
    )
    start = (
        F.col("start") + F.col("offset") + F.col("turn") * _fragment_period(min_length)
    )
    location_cols = {
        "document": _document_key(),
        "start": start,
        "end": start + F.col("length"),
    }
    partial_repeats = repeats.withColumns(location_cols).select(
        "repeat_id", *location_cols
    )
    extended_repeats = extend_repeats(
        partial_repeats, keyed_docs.select("document", _row_text_bytes().alias("body"))
    )
    return extended_repeats.select(
        "repeat_id",
        (F.col("end") - F.col("start")).alias("length"),
        "document.doc_id",
        "start",
    )


def with_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    max_suffixes: int = MAX_SUFFIXES,
) -> DataFrame:
    """Add ``repeated_spans`` (``start`` and ``end`` UTF-8 byte offsets) and ``kept_bytes`` (the bytes outside them).

    The spans are the maximal byte ranges covered by substrings of ``min_length`` bytes that also occur
    elsewhere, in the same text or another. Every occurrence counts, including the first, so a duplicate
    row is fully covered. Matches never cross document boundaries; null and short texts have no spans.
    """
    docs_with_spans = _with_spans(docs, min_length, max_suffixes)
    spans = F.col("spans")
    return unnest_row(
        docs_with_spans,
        repeated_spans=spans,
        kept_bytes=bind_once(_row_text_bytes(), lambda b: _remove_spans(b, spans)).cast(
            "binary"
        ),
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    max_suffixes: int = MAX_SUFFIXES,
) -> DataFrame:
    """Remove the spans found by :func:`with_repeated_spans` from ``text``, including partially covered characters.

    Every row is returned, even if its text becomes empty. Null text stays null.
    """
    docs_with_spans = _with_spans(docs, min_length, max_suffixes)
    spans = F.col("spans")
    cleaned_text = bind_once(
        _row_text_bytes(),
        lambda body: _remove_spans(
            body,
            F.transform(spans, lambda span: _expand_to_char_boundaries(body, span)),
        ),
    )
    return unnest_row(
        docs_with_spans,
        text=F.when(F.size(spans) > 0, cleaned_text).otherwise(F.col("row.text")),
    )


@dataclass(frozen=True)
class _FragmentIndex:
    """The ``occurrences`` of fragments with a shared anchor, and their ``suffixes``, one per distinct fragment."""

    min_length: int
    occurrences: DataFrame
    hot_fragments: HotKeys
    suffixes: DataFrame
    crowded_repeats: DataFrame | None = None

    @classmethod
    def build(
        cls, keyed_docs: DataFrame, min_length: int, max_suffixes: int
    ) -> _FragmentIndex:
        if not 1 <= min_length <= MAX_WINDOW:
            raise ValueError(
                f"min_length must be from 1 to {MAX_WINDOW}, not {min_length}"
            )
        fragments = _extract_fragments(keyed_docs, min_length)
        shared_anchors, hot_anchors, row_count = _find_shared_keys(
            fragments, ["anchor"], "times"
        )
        occurrences = materialize(
            hot_anchors.join(fragments, shared_anchors, "left_semi"), "occurrences"
        )

        example = F.min(
            F.struct(_document_key().alias("document"), "start", "size", "lead")
        ).alias("example")
        count_aggs = (F.sum("times").alias("copies"), F.count("*").alias("rows"))
        distinct_fragments = materialize(
            occurrences.groupBy(*_FRAGMENT_KEY).agg(example, *count_aggs), "fragments"
        )
        oversized_anchors, oversized_count = materialize_counted(
            distinct_fragments.groupBy("anchor")
            .count()
            .where(F.col("count") > max_suffixes)
            .drop("count"),
            "crowded-anchors",
        )
        hot_fragments = HotKeys.among(
            distinct_fragments, _FRAGMENT_KEY, "rows", row_count
        )
        if not oversized_count:
            return cls(
                min_length,
                occurrences,
                hot_fragments,
                _fetch_suffixes(keyed_docs, distinct_fragments),
            )
        regular_suffixes = _fetch_suffixes(
            keyed_docs,
            hot_anchors.join(distinct_fragments, oversized_anchors, "left_anti"),
        )
        overflow_suffixes = _fetch_suffixes(
            keyed_docs,
            hot_anchors.join(distinct_fragments, oversized_anchors, "left_semi"),
        )
        return cls(
            min_length,
            occurrences,
            hot_fragments,
            regular_suffixes,
            _find_repeated_windows(overflow_suffixes, min_length),
        )

    def repeats(self) -> DataFrame:
        """Return one row per occurrence and repeat in its fragment, with ``repeat_id``, ``offset`` and ``length``."""
        repeats = _scan_suffix_array(
            self.suffixes,
            self.min_length,
            _report_all_repeats,
            repeat_id=pa.int64(),
            **_SPAN_FIELDS,
        )
        if self.crowded_repeats is not None:
            repeats = repeats.unionByName(self.crowded_repeats)
        return self.hot_fragments.join(self.occurrences, repeats)

    def covered_spans(self) -> DataFrame:
        """Return one row per occurrence that has repeats, with the ``offset`` and ``length`` of their combined span."""
        spans = _scan_suffix_array(
            self.suffixes, self.min_length, _report_covered_spans, **_SPAN_FIELDS
        )
        if self.crowded_repeats is not None:
            length = F.max("offset") - F.min("offset") + self.min_length
            spans = spans.union(
                self.crowded_repeats.groupBy(*_FRAGMENT_KEY).agg(
                    F.min("offset"), length
                )
            )
        return self.hot_fragments.join(self.occurrences, spans)


def _with_document_key(docs: DataFrame) -> DataFrame:
    """Key rows by id and text hash, so that null and duplicate ids are safe to join on."""
    return nest_row(
        docs, document=F.struct("doc_id", F.xxhash64(text_bytes()).alias("text_hash"))
    )


def _document_key() -> Column:
    return F.struct("doc_id", "text_hash")


def _row_text_bytes() -> Column:
    return F.coalesce(F.col("row.text"), F.lit("")).cast("binary")


def _fragment_period(min_length: int) -> Column:
    """Return the stride between consecutive copies of a fragment, which equals its number of windows."""
    return F.col("size") - (min_length - 1)


def _extract_fragments(keyed_docs: DataFrame, min_length: int) -> DataFrame:
    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["body"]):
                row_indices, fragment_cols = find_fragments(
                    batch["body"][chunk], min_length
                )
                yield pa.record_batch(
                    {
                        name: batch[name][chunk].take(row_indices)
                        for name in ("doc_id", "text_hash")
                    }
                    | fragment_cols
                )

    texts = keyed_docs.select("document.*", _row_text_bytes().alias("body"))
    key_schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_hash long"
    )
    return texts.mapInArrow(
        extract_partition,
        f"{key_schema}, anchor long, fragment long, start int, size int, lead int, times int",
    )


def _find_shared_keys(
    df: DataFrame, key_cols: list[str], weight_col: str
) -> tuple[DataFrame, HotKeys, int]:
    """Return the keys whose summed weight exceeds one, the hot keys among them, and their total weight."""
    key_weights = (
        df.groupBy(*key_cols)
        .agg(F.sum(weight_col).alias("weight"))
        .where(F.col("weight") > 1)
    )
    shared_keys, metrics = materialize_with_metrics(
        key_weights, "shared-keys", weight=F.coalesce(F.sum("weight"), F.lit(0))
    )
    return (
        shared_keys.select(*key_cols),
        HotKeys.among(shared_keys, key_cols, "weight", metrics["weight"]),
        metrics["weight"],
    )


def _fetch_suffixes(keyed_docs: DataFrame, fragments: DataFrame) -> DataFrame:
    """Fetch each fragment's bytes from its example occurrence, split at the anchor into ``lead`` and ``suffix``."""

    def slice_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = None
        for batch in batches:
            bodies = batch["row"].field("text").cast(pa.large_binary())
            for chunk in iter_slices(bodies):
                doc_keys = batch["document"][chunk].to_pylist()
                # Duplicate rows are adjacent after the join, and only the first is needed.
                is_first = pa.array(
                    [
                        key != prev_key
                        for key, prev_key in zip(doc_keys, [last_key, *doc_keys])
                    ]
                )
                last_key = doc_keys[-1]
                texts, request_lists = bodies[chunk].filter(
                    is_first
                ).to_pylist(), batch["wanted"][chunk].filter(is_first)
                request_batch = pa.RecordBatch.from_struct_array(
                    request_lists.flatten()
                )
                columns = (
                    request_lists.value_parent_indices(),
                    request_batch["start"],
                    request_batch["lead"],
                    request_batch["size"],
                )
                locations = list(
                    zip(*(column.to_numpy().tolist() for column in columns))
                )
                leads = [
                    texts[row][start : start + lead]
                    for row, start, lead, _ in locations
                ]
                suffixes = [
                    texts[row][start + lead : start + size]
                    for row, start, lead, size in locations
                ]
                binary_cols = {
                    "lead": pa.array(leads, pa.binary()),
                    "suffix": pa.array(suffixes, pa.binary()),
                }
                yield pa.record_batch(
                    {name: request_batch[name] for name in (*_FRAGMENT_KEY, "copies")}
                    | binary_cols
                )

    request = F.struct(
        *_FRAGMENT_KEY, "copies", "example.start", "example.lead", "example.size"
    )
    requests = fragments.groupBy("example.document").agg(
        F.collect_list(request).alias("wanted")
    )
    # Pass full rows, as in the final join, so that Spark reuses one shuffle of the documents for both joins.
    joined = keyed_docs.join(requests, "document")
    return joined.mapInArrow(
        slice_fragments,
        "anchor long, fragment long, copies long, lead binary, suffix binary",
    )


def _scan_suffix_array(
    suffixes: DataFrame,
    min_length: int,
    report: _RepeatReporter,
    **columns: pa.DataType,
) -> DataFrame:
    """Sort the suffixes, find the maximal repeats per anchor, and return the ``columns`` emitted by ``report``."""
    schema = pa.schema(dict.fromkeys(_FRAGMENT_KEY, pa.int64()) | columns)

    def iter_results(rows: Iterator[tuple]) -> Iterator[tuple]:
        for anchor, anchor_rows in groupby(rows, itemgetter(0)):
            # Add a fragment twice if it has duplicates, so that it is detected as a repeat of itself.
            entries = [
                row for row in dict.fromkeys(anchor_rows) for _ in range(min(row[2], 2))
            ]
            _, fragments, _, leads, tails = zip(*entries)
            groups = iter_maximal_repeats(
                tails, [lead[::-1] for lead in leads], min_length
            )
            for i, *values in report(groups, leads, tails):
                if i == 0 or fragments[i] != fragments[i - 1]:
                    yield anchor, fragments[i], *values

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter_results(iter_rows(batches))
        while rows := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(list(map(list, zip(*rows))), schema)

    sorted_suffixes = suffixes.repartition("anchor").sortWithinPartitions(
        "anchor", "suffix"
    )
    return sorted_suffixes.mapInArrow(scan_partition, from_arrow_schema(schema))


def _report_all_repeats(
    groups: Iterator[tuple], leads: Sequence[bytes], tails: Sequence[bytes]
) -> Iterator[tuple]:
    """Yield the suffix index, repeat id, offset and length for every suffix that contains each repeat."""
    for members, left_len, right_len in groups:
        lead, tail = leads[members[0]], tails[members[0]]
        digest = xxhash.xxh64_digest(
            lead[len(lead) - left_len :] + tail[:right_len], _HASH_SEED
        )
        for i in members:
            yield i, int.from_bytes(digest, signed=True), len(
                leads[i]
            ) - left_len, left_len + right_len


def _report_covered_spans(
    groups: Iterator[tuple], leads: Sequence[bytes], tails: Sequence[bytes]
) -> Iterator[tuple]:
    """Yield one offset and length per suffix. Its repeats all overlap the anchor, so they merge into a single span."""
    left_lens = [0] * len(leads)
    right_lens = [0] * len(tails)
    for members, left_len, right_len in groups:
        for i in members:
            left_lens[i], right_lens[i] = max(left_lens[i], left_len), max(
                right_lens[i], right_len
            )
    return (
        (i, len(leads[i]) - left_lens[i], left_lens[i] + right_len)
        for i, right_len in enumerate(right_lens)
        if right_len
    )


def _find_repeated_windows(suffixes: DataFrame, min_length: int) -> DataFrame:
    """Find repeats for anchors with too many suffixes for one task, by keying each sliding window on its hash."""
    fragments = suffixes.select(
        *_FRAGMENT_KEY, "copies", F.concat("lead", "suffix").alias("body")
    ).distinct()
    window_hash = F.xxhash64(F.substring("body", F.col("offset") + 1, min_length))
    windows = (
        materialize(fragments, "crowded-fragments")
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.length("body") - min_length))
        )
        .select(
            *_FRAGMENT_KEY,
            "copies",
            "offset",
            window_hash.alias("repeat_id"),
            F.lit(min_length).alias("length"),
        )
    )
    shared_windows, hot_windows, _ = _find_shared_keys(
        windows, ["anchor", "repeat_id"], "copies"
    )
    return hot_windows.join(windows.drop("copies"), shared_windows, "left_semi")


def _with_spans(docs: DataFrame, min_length: int, max_suffixes: int) -> DataFrame:
    keyed_docs = _with_document_key(docs)
    start = F.col("start") + F.col("offset")
    span = _make_span(
        start,
        start + F.col("length") + (F.col("times") - 1) * _fragment_period(min_length),
    )
    covered_spans = _FragmentIndex.build(
        keyed_docs, min_length, max_suffixes
    ).covered_spans()
    doc_spans = covered_spans.groupBy(_document_key().alias("document")).agg(
        F.collect_list(span).alias("spans")
    )
    merged_spans = doc_spans.select(
        "document", bind_once(F.sort_array("spans"), _merge_spans).alias("spans")
    )
    return keyed_docs.join(merged_spans, "document", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. They are sorted by start, and also by end because no two share a window."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            F.get(spans, i + 1)["start"] > span["end"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: _make_span(first["start"], last["end"]),
    )


def _remove_spans(body: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans. The result may be invalid UTF-8, which Spark tolerates."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(body))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(body, start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", gaps)


def _expand_to_char_boundaries(body: Column, span: Column) -> Column:
    def snap_to_boundary(offset: Column, step: int) -> Column:
        def skip_continuation_byte(position: Column, _: Column) -> Column:
            is_continuation = F.substring(body, position + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )
            return F.when(is_continuation, position + step).otherwise(position)

        return F.aggregate(F.array_repeat(F.lit(0), 3), offset, skip_continuation_byte)

    return _make_span(
        snap_to_boundary(span["start"], -1), snap_to_boundary(span["end"], 1)
    )
