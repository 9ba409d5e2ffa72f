"""The vocabulary of a SentencePiece BPE model, stored as lookup tables for vectorized encoding and decoding."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from starsift.llm.arrays import to_binary_array, buffers, lengths_to_offsets

NO_PIECE = -1

# The meta symbol that SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"


class PieceVocabulary:
    """Lookup tables for a lossless model: it must have byte fallback and no normalization except a leading space.

    ``merges`` maps a pair of piece ids to the merged piece id, ``ranks`` ranks pieces by descending
    score, and ``salts`` holds a random odd integer per piece.
    """

    def __init__(self, model_file: str | Path) -> None:
        model = SentencePieceProcessor(model_file=str(model_file))
        self._size = model.get_piece_size()
        self._bytes = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        probe = " Ａ  b\tﬁ\n"
        if model.unk_id() in self._bytes or model.normalize(
            probe
        ) != f" {probe}".replace(" ", _SPACE_MARKER):
            raise ValueError(
                f"{model_file} normalizes text or lacks byte fallback, so decoding could not restore it"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(self._size)
            if not any(check(piece_id) for check in special_checks)
        )
        text_to_id = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in normal_ids
        }
        self.merges = {
            (text_to_id[text[:split]], text_to_id[text[split:]]): piece_id
            for text, piece_id in text_to_id.items()
            for split in range(1, len(text))
            if text[:split] in text_to_id and text[split:] in text_to_id
        }
        self.ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in range(self._size)],
            return_inverse=True,
        )[1]
        self.salts = np.random.RandomState(0).randint(
            0, 2**64, self._size, np.uint64
        ) | np.uint64(1)
        self._pairs = pd.Index(self._pair(*np.array(list(self.merges)).T))
        self._merged = np.array([*self.merges.values(), NO_PIECE], np.int32)

        code_point_to_id = {
            ord(text): piece_id
            for text, piece_id in text_to_id.items()
            if len(text) == 1
        }
        self._characters = np.full(max(code_point_to_id) + 2, NO_PIECE, np.int32)
        self._characters[list(code_point_to_id)] = list(code_point_to_id.values())

        bigrams = {pair for text in text_to_id for pair in pairwise(text)}
        bigram_ids = np.array(
            [
                (text_to_id[left], text_to_id[right])
                for left, right in bigrams
                if left in text_to_id and right in text_to_id
            ]
        )
        char_ids = np.unique(bigram_ids)
        self._letters = np.zeros(self._size + 1, np.int32)
        self._letters[char_ids] = 1 + np.arange(len(char_ids))
        self._touching = np.zeros((len(char_ids) + 1,) * 2, bool)
        self._touching[tuple(self._letters[bigram_ids].T)] = True

        id_to_bytes = {piece_id: text.encode() for text, piece_id in text_to_id.items()}
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._bytes.tolist())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self._size)]
        )

    def spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one piece id per character, with byte fallback for unknown characters, and the text offsets.

        Non-empty texts are prefixed with a space, and every text is terminated by ``NO_PIECE``.
        """
        data, offsets = buffers(texts)
        is_char_start = data & 0xC0 != 0x80
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        piece_ids = self._characters.take(code_points, mode="clip")[
            np.cumsum(is_char_start) - 1
        ]
        is_unknown = piece_ids == NO_PIECE
        piece_ids[is_unknown] = self._bytes[data[is_unknown]]
        piece_starts = np.flatnonzero(is_char_start | is_unknown)

        offsets = piece_starts.searchsorted(offsets)
        prefix_ids = np.where(
            np.diff(offsets) > 0, self._characters[ord(" ")], NO_PIECE
        )
        boundary_ids = np.column_stack(
            [prefix_ids, np.full(len(prefix_ids), NO_PIECE)]
        ).ravel()
        return np.insert(
            piece_ids[piece_starts], np.repeat(offsets, 2)[1:-1], boundary_ids
        ), offsets + 2 * np.arange(len(offsets))

    def can_touch(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the character pairs that are adjacent in at least one piece."""
        return self._touching.take(
            self._letters[left] * len(self._touching) + self._letters[right]
        )

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or ``NO_PIECE`` if the pair has no merge."""
        return self._merged[self._pairs.get_indexer(self._pair(left, right))]

    def join(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes, stripping the leading space."""
        data, offsets = buffers(self._spellings.take(id_lists.flatten()))
        offsets = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        starts = offsets[:-1][np.diff(offsets) > 0]
        leading_spaces = starts[data[starts] == ord(" ")]
        return to_binary_array(
            np.delete(data, leading_spaces),
            offsets - leading_spaces.searchsorted(offsets),
        )

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._size + 1) + right
