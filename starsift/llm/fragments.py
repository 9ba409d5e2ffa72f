"""Split texts into overlapping fragments so that identical windows fall into fragments with the same anchor.

A window is any ``window_size`` consecutive bytes of a text. Its anchor is its minimizer: the leftmost
n-gram with the smallest hash, where an n-gram is a quarter of the window size. Consecutive windows
usually share an anchor, and each such run forms one fragment (Roberts et al., Bioinformatics 2004).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from starsift.llm.arrays import buffers, hash_spans

# An n-gram's rank and its position within a chunk are packed into one 32-bit integer.
_CHUNK_SIZE = 1 << 16
MAX_WINDOW = _CHUNK_SIZE // 4


def find_fragments(
    texts: pa.Array, window_size: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the row index of each fragment and a dict of fragment columns.

    The columns are ``start`` and ``size`` within the text, ``lead`` (the number of bytes before the
    anchor), and the ``anchor`` and ``fragment`` hashes. Consecutive identical fragments, which occur
    in periodic text, are collapsed into one entry with the repeat count in ``times``.
    """
    data, offsets = buffers(texts)
    ngram_size = max(1, window_size // 4)
    starts, anchors = _find_anchor_runs(data, window_size, ngram_size)
    ends = np.append(starts[1:] - 1 + window_size, len(data))[: len(starts)]

    rows = offsets.searchsorted(anchors, "right") - 1
    starts, ends = np.maximum(starts, offsets[rows]), np.minimum(
        ends, offsets[rows + 1]
    )
    has_window = ends - starts >= window_size
    rows, starts, ends, anchors = (
        values[has_window] for values in (rows, starts, ends, anchors)
    )

    anchor_hashes, fragment_hashes = hash_spans(
        data, (anchors, anchors + ngram_size), (starts, ends)
    )
    run_starts = np.flatnonzero(_change_mask(fragment_hashes) | _change_mask(rows))
    return rows[run_starts], {
        "anchor": anchor_hashes[run_starts].view(np.int64),
        "fragment": fragment_hashes[run_starts].view(np.int64),
        "start": (starts - offsets[rows])[run_starts].astype(np.int32),
        "size": (ends - starts)[run_starts].astype(np.int32),
        "lead": (anchors - starts)[run_starts].astype(np.int32),
        "times": np.diff(run_starts, append=len(rows)).astype(np.int32),
    }


def _find_anchor_runs(
    data: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor offset of each run of windows that share an anchor."""
    positions = np.arange(_CHUNK_SIZE, dtype=np.uint32)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for chunk_start in range(
        0, len(data) - window_size + 1, _CHUNK_SIZE - window_size + 1
    ):
        hashes = _sliding_reduce(
            data[chunk_start : chunk_start + _CHUNK_SIZE].astype(np.uint32),
            ngram_size,
            _combine_hashes,
        )
        ranks = (
            hashes * np.uint32(0x85EBCA6B) & np.uint32(0xFFFF0000)
            | positions[: len(hashes)]
        )
        min_ranks = _sliding_reduce(ranks, window_size - ngram_size + 1, np.minimum)
        run_starts = np.flatnonzero(_change_mask(min_ranks))
        starts.append(chunk_start + run_starts)
        anchors.append(chunk_start + (min_ranks[run_starts] & 0xFFFF).astype(np.int64))
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    is_new_anchor = _change_mask(anchors)
    return starts[is_new_anchor], anchors[is_new_anchor]


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling the span; the last two halves may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * np.uint32(0x9E3779B1)
    combined ^= right
    return combined


def _change_mask(values: np.ndarray) -> np.ndarray:
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed
