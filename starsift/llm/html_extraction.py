"""Extract the main text of web pages using a wrapper inferred per host from all of its pages.

Hosts are heavily skewed: one may account for a third of all pages. Each task therefore pre-aggregates
its pages by shape, each host's shapes are merged in several buckets, and only the per-bucket wrappers
are merged in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import iter_rows, iter_slices
from starsift.llm.columns import nest_row, unnest_row
from starsift.llm.main_text import find_article_blocks
from starsift.llm.wrappers import WrapperNode, read_page, merge_nodes
from starsift.operators.skew import HotKeys
from starsift.sources.workspace import materialize_with_metrics

# Wrappers are broadcast up to this total size. Above it, a shuffle join is used.
BROADCAST_BYTES = 32 << 20

_SLICES_PER_HOST = 256
_WRAPPER_SCHEMA = "host string, shape string, wrapper string, pages long"
_PAGE_BATCH_BYTES = 4 << 20


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with its ``wrapper``, a human-readable ``expression`` of it, and its ``pages`` count.

    A wrapper retains every part of every page, so it grows with the variety of the host's markup.
    The result does not depend on the order or partitioning of the pages. Pages without a host
    are grouped under the empty string.
    """

    def aggregate_by_shape(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["html"], _PAGE_BATCH_BYTES):
                pages_by_shape = {}
                for host, html in iter_rows([batch[row_slice]]):
                    page, _ = read_page(html)
                    pages_by_shape.setdefault(
                        (host, xxhash.xxh64_hexdigest(page.shape().encode())), []
                    ).append(page)
                yield from _iter_wrapper_batches(
                    (*key, merge_nodes(group)) for key, group in pages_by_shape.items()
                )

    @F.arrow_udf("string")
    def format_expression(wrappers: pa.Array) -> pa.Array:
        return pa.array(
            [
                WrapperNode.from_json(wrapper).expression()
                for wrapper in wrappers.to_pylist()
            ],
            pa.string(),
        )

    host_pages = pages.select(
        _url_host().alias("host"), _sanitize_html(F.col("html")).alias("html")
    )
    shapes = host_pages.mapInArrow(aggregate_by_shape, _WRAPPER_SCHEMA)
    wrappers = _merge_wrappers(_merge_wrappers(shapes, _SLICES_PER_HOST), 1)
    return wrappers.select(
        "host", "wrapper", format_expression("wrapper").alias("expression"), "pages"
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add each page's main ``text``: the blocks of its article in order, decoded and joined by single spaces.

    ``pages`` must have ``url`` and ``html`` columns. ``wrappers`` may be a saved result of
    :func:`infer_wrappers`; by default they are inferred from ``pages``. A page whose host is unknown or
    has no wrapper falls back to single-page extraction. Null or empty HTML yields an empty text, and
    no rows are dropped.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        load_wrapper = lru_cache(maxsize=256)(WrapperNode.from_json)

        def extract_page(html: str, wrapper: str | None) -> str:
            page, blocks = read_page(html)
            return " ".join(
                [
                    blocks[i]
                    for i in find_article_blocks(
                        merge_nodes([load_wrapper(wrapper), page]) if wrapper else page
                    )
                ]
            )

        for html_batch, wrapper_batch in batches:
            for row_slice in iter_slices(html_batch):
                yield pa.array(
                    map(
                        extract_page,
                        html_batch[row_slice].to_pylist(),
                        wrapper_batch[row_slice].to_pylist(),
                    ),
                    pa.string(),
                )

    wrappers, metrics = materialize_with_metrics(
        (infer_wrappers(pages) if wrappers is None else wrappers).select(
            "host", "wrapper", "pages"
        ),
        "wrappers",
        size=F.coalesce(
            F.sum(F.octet_length("host") + F.octet_length("wrapper")), F.lit(0)
        ),
        pages=F.sum("pages"),
    )
    host_pages = nest_row(pages, host=_url_host())
    if metrics["size"] <= BROADCAST_BYTES:
        joined = host_pages.join(F.broadcast(wrappers), "host", "left")
    else:
        joined = HotKeys.among(wrappers, ["host"], "pages", metrics["pages"]).join(
            host_pages, wrappers, "left"
        )
    return unnest_row(
        joined,
        text=extract(
            _sanitize_html(F.col("row.html")),
            F.when(F.col("host") != "", F.col("wrapper")),
        ),
    )


def _url_host() -> Column:
    """Return the lowercased host of the ``url`` column without user info or port, or an empty string if it has none."""
    host = F.regexp_extract(
        "url",
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)",
        1,
    )
    return F.lower(F.coalesce(host, F.lit("")))


def _sanitize_html(html: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(html, F.lit("")))


def _merge_wrappers(wrappers: DataFrame, num_buckets: int) -> DataFrame:
    """Hash each host's wrappers into buckets by shape, and merge each bucket into one wrapper in shape order."""

    def merge_buckets(rows: Iterator[tuple]) -> Iterator[tuple[str, str, WrapperNode]]:
        for (host, bucket), bucket_rows in groupby(rows, itemgetter(0, 1)):
            shape_groups = (
                (WrapperNode.from_json(row[3]) for row in group)
                for _, group in groupby(bucket_rows, itemgetter(2))
            )
            shape_wrappers = (
                reduce(lambda *pair: merge_nodes(pair), nodes) for nodes in shape_groups
            )
            yield host, str(bucket), reduce(
                lambda *pair: merge_nodes(pair), shape_wrappers
            )

    bucketed = wrappers.select(
        "host",
        F.pmod(F.hash("shape"), F.lit(num_buckets)).alias("slice"),
        "shape",
        "wrapper",
    )
    ordered = bucketed.repartition("host", "slice").sortWithinPartitions(
        "host", "slice", "shape"
    )
    return ordered.mapInArrow(
        lambda batches: _iter_wrapper_batches(merge_buckets(iter_rows(batches))),
        _WRAPPER_SCHEMA,
    )


def _iter_wrapper_batches(
    rows: Iterator[tuple[str, str, WrapperNode]],
) -> Iterator[pa.RecordBatch]:
    while batch := [
        (host, shape, node.to_json(), node.pages)
        for host, shape, node in islice(rows, 1000)
    ]:
        yield pa.record_batch(
            [pa.array(column) for column in zip(*batch)],
            ["host", "shape", "wrapper", "pages"],
        )
