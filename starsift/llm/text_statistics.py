"""Language-agnostic features for classifying text quality, based on composition and repetition."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starsift.llm.arrays import (
    buffers,
    hash_ngrams,
    is_whitespace,
    find_runs,
    hash_spans,
)

# Each class yields one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "sentence_marks": b".,;:?'\"()-",
    "exclamations": b"!",
    "separators": b"|/\\_=~",
    "symbols": b"#$%&*+@^`",
    "brackets": b"<>[]{}",
    "non_ascii": bytes(range(0x80, 0x100)),
}
FEATURE_NAMES = (
    *BYTE_CLASSES,
    "bytes",
    "byte_entropy",
    "mean_word_length",
    "short_words",
    "words_per_line",
    "finished_lines",
    *(
        f"{metric}_{unit}"
        for unit in ("words", "trigrams", "lines")
        for metric in ("repeated", "most_repeated")
    ),
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and the columns in ``FEATURE_NAMES``. Empty texts get all zeros."""
    data, offsets = buffers(texts)
    sizes = np.diff(offsets)
    byte_counts = np.stack(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    byte_freqs = byte_counts / np.maximum(sizes, 1)[:, None]

    words = find_runs(~is_whitespace(data), offsets)
    lines = find_runs(data != ord("\n"), offsets)
    word_hashes, line_hashes = hash_spans(data, words, lines)
    word_offsets = words[0].searchsorted(offsets)
    line_offsets = lines[0].searchsorted(offsets)
    word_lengths = words[1] - words[0]
    return np.column_stack(
        [
            *(
                byte_counts[:, list(byte_class)].sum(axis=1) / np.maximum(sizes, 1)
                for byte_class in BYTE_CLASSES.values()
            ),
            sizes,
            -(
                byte_freqs
                * np.log2(
                    byte_freqs, where=byte_counts > 0, out=np.zeros_like(byte_freqs)
                )
            ).sum(axis=1),
            _segment_means(word_lengths, word_offsets),
            _segment_means(word_lengths <= 3, word_offsets),
            np.diff(word_offsets) / np.maximum(np.diff(line_offsets), 1),
            _segment_means(np.isin(data[lines[1] - 1], list(b'.?"')), line_offsets),
            *_repetition_ratios(word_hashes, word_offsets),
            *_repetition_ratios(*hash_ngrams(word_hashes, word_offsets, 3)),
            *_repetition_ratios(line_hashes, line_offsets),
        ]
    )


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return np.diff(prefix_sums[offsets]) / np.maximum(np.diff(offsets), 1)


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of items that duplicate any earlier item and that duplicate the most frequent one."""
    counts = np.diff(offsets)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    sorted_keys = np.sort(
        text_indices.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24)
    )
    starts, ends = find_runs(sorted_keys[1:] == sorted_keys[:-1], np.zeros(1, np.intp))
    max_duplicates = np.zeros(len(counts), np.int64)
    np.maximum.at(max_duplicates, text_indices[starts], ends - starts)
    total_duplicates = np.bincount(text_indices[starts], ends - starts, len(counts))
    return total_duplicates / np.maximum(counts, 1), max_duplicates / np.maximum(
        counts, 1
    )
