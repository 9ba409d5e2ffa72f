"""Word shingles, their exact Jaccard similarity, and circulant MinHash signatures (Li and Li, ICML 2022)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starsift.llm.arrays import (
    buffers,
    hash_ngrams,
    is_whitespace,
    mix_hashes,
    find_runs,
    iter_slices,
    hash_spans,
)

# Size of the hash space that shingles are mapped into and that both permutations operate on.
_UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate criterion and the LSH parameters that control candidate recall.

    Text is split on ASCII whitespace, with only A to Z lowercased. A text's shingle set contains its
    distinct n-grams of ``shingle_words`` words. A shorter text is a single shingle, and a text with no words has none.
    Two non-empty sets match if their Jaccard similarity is at least ``threshold``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    rows_per_band: int = 6
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"shingles need a word, and the threshold must be above 0 and at most 1: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """Return the threshold as an integer ratio, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    @property
    def bands(self) -> int:
        """Return the number of bands needed to keep the false negative rate at the threshold within ``miss_probability``."""
        band_miss_probability = 1 - self.threshold**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_probability, band_miss_probability))
            if band_miss_probability
            else 1
        )

    def is_reached(self, overlap, size, other_size):
        """Return whether sets with this overlap and these sizes meet the threshold. Accepts 64-bit numbers, arrays or columns."""
        numerator, denominator = self.ratio
        return overlap * denominator >= (size + other_size - overlap) * numerator

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's exact shingle set, as tuples of words."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def links(self, left: set, right: set) -> bool:
        """Return whether two non-empty shingle sets meet the Jaccard threshold."""
        return self.is_reached(len(left & right), len(left), len(right))

    def hashed_shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted, distinct 64-bit hashes."""
        for row_slice in iter_slices(texts):
            data, offsets = buffers(texts[row_slice])
            word_spans = find_runs(~is_whitespace(data), offsets)
            (word_hashes,) = hash_spans(
                np.frombuffer(data.tobytes().lower(), np.uint8), word_spans
            )
            ngram_hashes, ngram_offsets = hash_ngrams(
                word_hashes, word_spans[0].searchsorted(offsets), self.shingle_words
            )
            for start, end in pairwise(ngram_offsets.tolist()):
                hashes = np.sort(ngram_hashes[start:end])
                yield np.concatenate(
                    [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]
                )


class CirculantMinHash:
    """Computes MinHash signatures from two permutations: one applied once, the other circularly shifted per coordinate.

    A shingle's values for all coordinates are therefore contiguous in memory, and no rehashing is needed.
    """

    def __init__(self, similarity: SimilarityConfig) -> None:
        self._shape = (similarity.bands, similarity.rows_per_band)
        num_hashes = math.prod(self._shape)
        rng = np.random.RandomState(similarity.seed)
        self._initial, circulant_permutation = (
            rng.permutation(_UNIVERSE_SIZE).astype(np.uint32) for _ in range(2)
        )
        self._shifts = np.lib.stride_tricks.sliding_window_view(
            np.resize(circulant_permutation, _UNIVERSE_SIZE + num_hashes), num_hashes
        )
        self._weights = mix_hashes(
            np.arange(1, num_hashes + 1, dtype=np.uint64)
        ).reshape(self._shape)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a set of shingle hashes: the minimum permuted value under each shift."""
        indices = self._initial[shingles.view(np.int64) & (_UNIVERSE_SIZE - 1)]
        min_hashes = np.full(self._shifts.shape[1], _UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                self._shifts[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket key. Equal values in different bands produce different keys."""
        keys = np.einsum(
            "sbr,br->sb",
            signatures.reshape(-1, *self._shape).astype(np.uint64) + 1,
            self._weights,
        )
        return keys.view(np.int64)
