"""Vectorized tokenization and hashing for blocks of texts.

Words are compared by 64-bit hashes throughout this package, so no operator handles them as strings.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.arrays import (
    SPLITMIX_INCREMENT,
    ragged_indices,
    from_binary_array,
    parent_indices,
    reduce_each,
    run_offsets,
    mix64,
)

# Limit the number of texts per block so that a text index and a truncated hash can be packed into 64 bits.
TEXT_INDEX_BITS = 12
MAX_BLOCK_TEXTS = 1 << TEXT_INDEX_BITS


@dataclass(frozen=True)
class Words:
    """Words in text order, stored as byte ranges of `data`, the concatenated UTF-8 bytes of the block's texts."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed by summing the hashes of its 8-byte chunks."""
        word_indices, chunk_indices = ragged_indices((self.ends - self.starts + 7) >> 3)
        positions = self.starts[word_indices] + 8 * chunk_indices
        bytes_left = (self.ends[word_indices] - positions).view(np.uint64)
        chunk_hashes = mix64(
            self._pieces(positions, bytes_left) + bytes_left * SPLITMIX_INCREMENT
        )
        return reduce_each(np.add, chunk_hashes, run_offsets(word_indices))

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word as a little-endian integer."""
        return self._pieces(self.starts, (self.ends - self.starts).view(np.uint64))

    def ngrams(
        self, width: int, *, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and last word index of each n-gram of `width` words within a text.

        With `keep_short`, a text with fewer words counts as a single n-gram.
        """
        positions = np.arange(len(self.starts)) - self.offsets[self.owners]
        min_words = np.minimum(self.counts, width)[self.owners] if keep_short else width
        last_words = np.flatnonzero(positions + 1 >= min_words)
        return (
            hash_trailing_ngrams(self.hashes, positions, width)[last_words],
            last_words,
        )

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each word range within its text, in code points."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        positions = np.stack(
            [self.text_offsets[self.owners[first]], self.starts[first], self.ends[last]]
        )
        text_start, start, end = positions - np.searchsorted(
            continuation_bytes, positions
        )
        return start - text_start, end - text_start

    def _pieces(self, positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        unused_bits = 64 - 8 * np.minimum(bytes_left, 8)
        return uint64_windows[positions] << unused_bits >> unused_bits


@dataclass(frozen=True)
class Bags:
    """One weighted set per text: its distinct `elements` in ascending order, with their `weights`."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        return parent_indices(np.diff(self.offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    data, text_offsets = from_binary_array(texts)
    return _words_from_mask(
        data,
        text_offsets,
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))),
    )


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of Unicode letters, marks and digits."""
    data, text_offsets = from_binary_array(pc.utf8_lower(texts))
    word_mask = (data - ord("a") < 26) | (data - ord("0") < 10)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_chars = [
        point
        for point in np.unique(code_points)
        if unicodedata.category(chr(point))[0] in "LMN"
    ]
    word_mask[non_ascii_indices] = np.isin(code_points, word_chars)[
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return _words_from_mask(data, text_offsets, word_mask)


def hash_trailing_ngrams(
    hashes: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    """Return a Karp-Rabin hash of each word together with up to `width` - 1 preceding words in the same text."""
    ngram_hashes = hashes
    for _ in range(width - 1):
        ngram_hashes = (
            np.where(positions > 0, np.roll(ngram_hashes, 1), 1) * SPLITMIX_INCREMENT
            + hashes
        )
    return mix64(ngram_hashes)


def build_bags(hashes: np.ndarray, text_indices: np.ndarray, num_texts: int) -> Bags:
    """Count the occurrences of each hash in each text of a block."""
    shift = 64 - TEXT_INDEX_BITS
    packed_keys = np.sort(
        text_indices.astype(np.uint64) << shift | hashes >> TEXT_INDEX_BITS
    )
    runs = run_offsets(packed_keys)
    distinct_keys = packed_keys[runs[:-1]]
    offsets = np.searchsorted(
        distinct_keys >> shift, np.arange(num_texts + 1, dtype=np.uint64)
    )
    return Bags(
        distinct_keys << TEXT_INDEX_BITS >> TEXT_INDEX_BITS, np.diff(runs), offsets
    )


def _words_from_mask(
    data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = word_mask[:-1] & word_mask[1:]
    continues[text_offsets] = False
    starts = np.flatnonzero(word_mask & ~continues[:-1])
    last_bytes = np.flatnonzero(word_mask & ~continues[1:])
    return Words(data, text_offsets, starts, last_bytes + 1)
