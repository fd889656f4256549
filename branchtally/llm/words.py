"""Tokenize a batch of texts into 64-bit word hashes without allocating a Python object per word."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from branchtally.llm.arrays import (
    eight_byte_windows,
    mix64,
    concat_ranges,
    to_byte_buffer,
)

_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. The words of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    folded: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.offsets[1:-1])

    def character_spans(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based start and end character offsets of the words in one text."""
        byte_start, byte_end = self.text_offsets[text_index : text_index + 2]
        char_offsets = np.concatenate(
            [[0], np.cumsum(self.folded[byte_start:byte_end] & 0xC0 != 0x80)]
        )
        word_slice = slice(*self.offsets[text_index : text_index + 2])
        return (
            char_offsets[self.starts[word_slice] - byte_start],
            char_offsets[self.ends[word_slice] - byte_start],
        )


def split_words(texts: pa.Array) -> HashedWords:
    """Split texts into hashed lowercase words, each a maximal run of Unicode letters, marks and digits."""
    folded, text_offsets, in_word = fold(texts)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    hashes = hash_spans(folded, starts, ends - starts)
    return HashedWords(
        hashes,
        np.searchsorted(starts, text_offsets),
        folded,
        text_offsets,
        starts,
        ends,
    )


def fold(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase and space-terminate each text. Return the UTF-8 bytes, the text offsets and a mask of word bytes."""
    folded, offsets = to_byte_buffer(with_trailing_space(pc.utf8_lower(texts)))
    in_word = np.frombuffer(bytearray(folded).translate(_WORD_BYTES), bool)
    lead_byte_indices = np.flatnonzero(folded >= 0xC0)
    widths = (
        2 + (folded[lead_byte_indices] >= 0xE0) + (folded[lead_byte_indices] >= 0xF0)
    )
    multibyte_chars = (
        eight_byte_windows(folded)[lead_byte_indices] & _LOW_BYTE_MASKS[widths]
    )
    separators = [
        code
        for code in pc.unique(multibyte_chars).to_pylist()
        if not _is_word_character(code)
    ]
    is_separator = np.isin(multibyte_chars, np.array(separators, np.uint64))
    in_word[concat_ranges(lead_byte_indices[is_separator], widths[is_separator])] = (
        False
    )
    return folded, offsets, in_word


def with_trailing_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )


def _is_word_character(encoded: int) -> bool:
    return (
        unicodedata.category(encoded.to_bytes(4, "little").decode(errors="replace")[0])[
            0
        ]
        in "LMN"
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte blocks. Only the rare spans over 16 bytes need their interior blocks enumerated."""
    windows = eight_byte_windows(data)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    spans_over_8 = np.flatnonzero(lengths > 8)
    hashes[spans_over_8] = mix64(
        hashes[spans_over_8] + windows[(starts + lengths)[spans_over_8] - 8]
    ) + lengths[spans_over_8].view(np.uint64)
    spans_over_16 = spans_over_8[lengths[spans_over_8] > 16]
    block_counts = (lengths[spans_over_16] - 9) // 8
    block_offsets = 8 * concat_ranges(np.ones_like(block_counts), block_counts)
    span_indices = spans_over_16.repeat(block_counts)
    np.add.at(
        hashes,
        span_indices,
        mix64(
            mix64(windows[starts[span_indices] + block_offsets])
            + block_offsets.view(np.uint64)
        ),
    )
    return hashes
