"""Executor-side helpers for viewing Arrow text columns as NumPy arrays and hashing their words and spans."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Intermediate arrays are many times larger than the input text, so batches are processed in slices of this size.
SLICE_BYTES = 1 << 20

_CHUNK_SIZE = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MODULUS = 1 << 64

Spans = tuple[np.ndarray, np.ndarray]


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and zero-based offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given element offsets."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``. An oversized value gets its own slice."""
    _, offsets = buffers(values)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the start and end of each run of true values in ``mask``. Runs are split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, *span_lists: Spans) -> list[np.ndarray]:
    """Compute a 64-bit hash of each byte span. Starts and ends must each be sorted in ascending order.

    Each hash is a difference of polynomial prefix sums, so long or overlapping spans cost nothing extra.
    """
    base_inverse = pow(_HASH_BASE, -1, _HASH_MODULUS)
    weights = _compute_powers(_HASH_BASE, _CHUNK_SIZE)
    boundaries = [positions for spans in span_lists for positions in spans]
    prefixes = [np.empty(len(positions), np.uint64) for positions in boundaries]
    chunk_sums = np.zeros(_CHUNK_SIZE + 1, np.uint64)
    carry = 0
    for chunk_start in range(0, len(data) + 1, _CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _CHUNK_SIZE]
        scale = pow(_HASH_BASE, chunk_start, _HASH_MODULUS)
        np.cumsum(chunk * weights[: len(chunk)], out=chunk_sums[1 : len(chunk) + 1])
        for positions, prefix in zip(boundaries, prefixes):
            in_chunk = slice(
                *positions.searchsorted((chunk_start, chunk_start + _CHUNK_SIZE))
            )
            prefix[in_chunk] = chunk_sums[
                positions[in_chunk] - chunk_start
            ] * np.uint64(scale) + np.uint64(carry)
        carry = (carry + int(chunk_sums[len(chunk)]) * scale) % _HASH_MODULUS

    offset_inverses = _compute_powers(base_inverse, _CHUNK_SIZE)
    chunk_inverses = _compute_powers(
        pow(base_inverse, _CHUNK_SIZE, _HASH_MODULUS), len(data) // _CHUNK_SIZE + 1
    )
    return [
        mix_hashes(
            mix_hashes(
                (end_prefix - start_prefix)
                * offset_inverses[starts % _CHUNK_SIZE]
                * chunk_inverses[starts // _CHUNK_SIZE]
            )
            + (ends - starts).astype(np.uint64)
        )
        for (starts, ends), start_prefix, end_prefix in zip(
            span_lists, prefixes[::2], prefixes[1::2]
        )
    ]


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and per-document offsets. A non-empty document shorter than ``ngram_size`` yields one."""
    counts = np.diff(offsets)
    # Zero-pad after each document so n-grams do not cross document boundaries.
    starts = offsets[:-1] + (ngram_size - 1) * np.arange(len(counts))
    padded = np.zeros(len(hashes) + (ngram_size - 1) * (len(counts) + 1), np.uint64)
    padded[concat_ranges(starts, counts)] = hashes
    ngrams = padded[: len(padded) - ngram_size + 1].copy()
    for shift in range(1, ngram_size):
        ngrams *= np.uint64(_HASH_BASE)
        ngrams += padded[shift : shift + len(ngrams)]
    ngram_counts = np.maximum(counts - ngram_size + 1, np.minimum(counts, 1))
    return mix_hashes(ngrams[concat_ranges(starts, ngram_counts)]), lengths_to_offsets(
        ngram_counts
    )


def _compute_powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)
