"""Encode and decode text with a SentencePiece BPE vocabulary and BPE-dropout (Provilkov et al., ACL 2020).

Candidate merges of adjacent symbols are held in a priority queue, ordered by best score and then
leftmost position. A hash of the seed, document, position and piece decides whether each popped merge
is dropped. A new seed therefore produces new segmentations, while task retries are deterministic.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import mix_hashes, lengths_to_offsets, find_runs, iter_slices
from starsift.llm.piece_vocabulary import NO_PIECE, PieceVocabulary

DROPOUT = 0.1

# Longer words are merged individually with a heap, so they don't prolong the vectorized loop over all other words.
_LONG_WORD = 48
_SLICE_BYTES = 1 << 17
# A queue entry packs the merge rank into the high bits and the position of its left symbol into the low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_ENTRY = np.iinfo(np.int64).max


def encode_pieces(
    docs: DataFrame, model_file: str | Path, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Add a ``piece_ids`` column, skipping each candidate merge with probability ``dropout``.

    With ``dropout=0`` the ids match SentencePiece's, except that a literal U+2581 is encoded as bytes
    so that it round-trips. Null text produces null, and empty text an empty array. Rows with the same
    ``doc_id`` (including null) and the same text get the same ids.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout is a probability, not {dropout}")
    vocabulary = PieceVocabulary(model_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, doc_hashes in batches:
            for row_slice in iter_slices(texts, _SLICE_BYTES):
                symbols, offsets = vocabulary.spell(texts[row_slice])
                _BpeMerger(
                    vocabulary,
                    symbols,
                    offsets,
                    doc_hashes[row_slice].to_numpy(),
                    dropout,
                ).run()
                has_piece = symbols != NO_PIECE
                ids = symbols[has_piece]
                id_offsets = lengths_to_offsets(has_piece)[offsets]
                yield pa.ListArray.from_arrays(
                    id_offsets, ids, mask=texts[row_slice].is_null()
                )

    return docs.withColumn(
        "piece_ids",
        encode(F.col("text").cast("string"), F.xxhash64(F.lit(seed), "doc_id")),
    )


def decode_pieces(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded_text`` column, preserving nulls. The exact inverse of :func:`encode_pieces`.

    Control pieces decode to an empty string and invalid UTF-8 bytes to U+FFFD. An out-of-vocabulary id raises an error.
    """
    vocabulary = PieceVocabulary(model_file)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), 256):
                batch_slice = id_lists[start : start + 256]
                yield pc.if_else(
                    batch_slice.is_valid(), vocabulary.join(batch_slice), None
                )

    return encoded.withColumn(
        "decoded_text", F.make_valid_utf8(decode("piece_ids").cast("string"))
    )


class _BpeMerger:
    """Applies BPE merges to a batch of texts in place. Each merge replaces the left symbol and clears the right one."""

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        symbols: np.ndarray,
        offsets: np.ndarray,
        doc_hashes: np.ndarray,
        dropout: float,
    ) -> None:
        self._vocabulary = vocabulary
        self._symbols = symbols
        self._skip_below = round(dropout * 2**32)
        positions = np.arange(len(symbols))
        self._next = np.roll(positions, -1)
        self._previous = np.roll(positions, 1)
        self._noise = mix_hashes(
            (positions + np.repeat(doc_hashes - offsets[:-1], np.diff(offsets))).view(
                np.uint64
            )
        ) | np.uint64(1)

    def run(self) -> None:
        # No piece can span two symbols that are never adjacent in the vocabulary, so each word gets its own queue.
        can_merge = self._vocabulary.can_touch(self._symbols[:-1], self._symbols[1:])
        word_starts, word_ends = find_runs(can_merge, np.zeros(1, np.intp))
        is_long = word_ends - word_starts >= _LONG_WORD
        self._merge_together(
            np.column_stack([word_starts[~is_long], word_ends[~is_long]]),
            np.flatnonzero(can_merge),
        )
        for start, end in zip(word_starts[is_long], word_ends[is_long]):
            self._merge_alone(slice(start, end + 1))

    def _merge_together(
        self, word_spans: np.ndarray, left_positions: np.ndarray
    ) -> None:
        """Pop the best candidate of every word in one vectorized step, repeating until all queues are empty."""
        symbols = self._symbols
        next_pos = self._next
        prev_pos = self._previous
        queue = np.full(len(symbols), _NO_ENTRY)
        merged_pieces = np.empty_like(symbols)

        def enqueue_merges(left: np.ndarray) -> None:
            pieces = merged_pieces[left] = self._vocabulary.merge(
                symbols[left], symbols[next_pos[left]]
            )
            entries = self._vocabulary.ranks[pieces] << _POSITION_BITS | left
            queue[left] = np.where(pieces == NO_PIECE, _NO_ENTRY, entries)

        enqueue_merges(left_positions)
        while len(word_spans):
            best_entries = np.minimum.reduceat(queue, word_spans.ravel())[::2]
            active_words = np.flatnonzero(best_entries != _NO_ENTRY)
            word_spans, left = (
                word_spans.take(active_words, axis=0),
                best_entries[active_words] & _POSITION_MASK,
            )
            queue[left] = _NO_ENTRY
            left = left[
                self._noise[left] * self._vocabulary.salts[merged_pieces[left]]
                >> np.uint64(32)
                >= self._skip_below
            ]
            right = next_pos[left]
            symbols[left], symbols[right], queue[right] = (
                merged_pieces[left],
                NO_PIECE,
                _NO_ENTRY,
            )
            successor = next_pos[left] = next_pos[right]
            prev_pos[successor] = left
            enqueue_merges(np.concatenate([prev_pos[left], left]))

    def _merge_alone(self, word_span: slice) -> None:
        """Apply the same algorithm to a single word, using a heap as the priority queue."""
        symbols = [*self._symbols[word_span].tolist(), NO_PIECE]
        noise = self._noise[word_span].tolist()
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        vocabulary, queue = self._vocabulary, []

        def enqueue_merge(left: int, right: int) -> None:
            if piece := vocabulary.merges.get((symbols[left], symbols[right])):
                heapq.heappush(queue, (int(vocabulary.ranks[piece]), left, piece))

        for left in range(len(noise)):
            enqueue_merge(left, left + 1)
        while queue:
            _, left, piece = heapq.heappop(queue)
            right = next_pos[left]
            is_current = vocabulary.merges.get((symbols[left], symbols[right])) == piece
            if (
                is_current
                and noise[left] * int(vocabulary.salts[piece]) % 2**64 >> 32
                >= self._skip_below
            ):
                symbols[left], symbols[right] = piece, NO_PIECE
                successor = next_pos[left] = next_pos[right]
                prev_pos[successor] = left
                enqueue_merge(prev_pos[left], left)
                enqueue_merge(left, successor)
        self._symbols[word_span] = symbols[:-1]
