"""Batch tokenization from a ``tokenizers`` file, encoding each distinct word in a batch only once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from starsift.llm.arrays import (
    to_binary_array,
    buffers,
    is_whitespace,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)

_ENCODE_BATCH_BYTES = 1 << 16
# Latin or Cyrillic letters after an optional space, which a byte-level tokenizer passes to its model unsplit.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+\z"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default ``$TOKENIZER_DIR``). Executors need no access to it."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class BatchEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    With a byte-level tokenizer, no token spans a word and the whitespace or punctuation after it, so
    texts can be split at those boundaries. With any other tokenizer, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._can_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and not any(
                _word_end_mask(np.frombuffer(token.content.encode(), np.uint8)).any()
                for token in added_tokens
            )
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode a batch in chunks, yielding each chunk's row slice, token ids and per-text offsets into those ids."""
        row_slices = list(iter_slices(texts))
        words, word_offsets = zip(
            *(self._words(texts[row_slice]) for row_slice in row_slices)
        )
        dict_array = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids, id_offsets = self._encode_each(dict_array.dictionary.cast(pa.string()))
        chunk_indices = np.split(
            dict_array.indices.to_numpy(),
            lengths_to_offsets([len(chunk) for chunk in words])[1:-1],
        )
        for row_slice, word_indices, offsets in zip(
            row_slices, chunk_indices, word_offsets
        ):
            starts = id_offsets[word_indices]
            lengths = id_offsets[word_indices + 1] - starts
            yield row_slice, ids[concat_ranges(starts, lengths)], lengths_to_offsets(
                lengths
            )[offsets]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = buffers(texts)
        is_boundary = (
            _word_end_mask(data) if self._can_cut else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), boundaries.searchsorted(offsets)

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for word_slice in iter_slices(words, _ENCODE_BATCH_BYTES):
            id_lists = list(self._id_lists(words[word_slice]))
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths += map(len, id_lists)
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _id_lists(self, words: pa.Array) -> Iterator[list[int]]:
        """Yield each word's token ids. Plain words go directly to the model, several times faster than the full pipeline."""
        data, offsets = buffers(words)
        byte_chars = _build_byte_alphabet()[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        plain_mask = (
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._can_cut
        )
        fallback_encodings = iter(
            self._tokenizer.encode_batch_fast(
                words.filter(~plain_mask).to_pylist(), add_special_tokens=False
            )
        )
        for (start, end), is_plain in zip(
            pairwise(offsets.tolist()), plain_mask.tolist()
        ):
            yield (
                [token.id for token in tokenize(byte_chars[start:end])]
                if is_plain
                else next(fallback_encodings).ids
            )


def _build_byte_alphabet() -> np.ndarray:
    """Build the byte-to-Unicode table: visible Latin-1 bytes map to themselves, the rest to code points from U+0100 up."""
    needs_remap = np.array(
        [byte == ord(" ") or not chr(byte).isprintable() for byte in range(256)]
    )
    return np.where(needs_remap, 0xFF + np.cumsum(needs_remap), np.arange(256)).astype(
        "<u2"
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets between visible ASCII and whitespace, or between a letter and a period or comma."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = prev_bytes - np.uint8(0x21) < 0x5E
    is_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = is_visible & is_whitespace(next_bytes) | is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return mask
