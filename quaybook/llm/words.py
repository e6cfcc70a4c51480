"""Vectorized tokenization and 64-bit word hashing, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quaybook.llm.arrays import RaggedArray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijection in which each output bit depends on every input bit."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)


def hash_sequences(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute an order-sensitive hash of each row across the given 64-bit columns."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = mix64(hashes + column.view(np.uint64))
    return hashes


@dataclass(frozen=True)
class Words:
    """Texts tokenized on ASCII whitespace. Each word is `data[start:end]`; `starts` has one row per text."""

    data: np.ndarray
    starts: RaggedArray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        text = RaggedArray.of_bytes(texts)
        in_word = np.zeros(len(text.values) + 2, bool)
        in_word[1:-1] = (text.values != ord(" ")) & (
            (text.values < ord("\t")) | (text.values > ord("\r"))
        )
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[text.bounds] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        return cls(
            text.values,
            RaggedArray(starts, np.searchsorted(starts, text.bounds)),
            np.flatnonzero(is_boundary & prev_in_word),
        )

    def hashes(self) -> RaggedArray:
        """Return the word hashes of each text, vectorized over all words in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def read_chunks(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return uint64_windows[offsets] << (
                8 * np.maximum(offsets + 8 - ends, 0)
            ).view(np.uint64)

        starts = self.starts.values
        lengths = self.ends - self.starts.values
        hashes = mix64(read_chunks(starts, self.ends)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        tail_starts = np.cumsum(tail_counts) - tail_counts
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * (
            np.arange(len(word_indices)) - np.repeat(tail_starts, tail_counts) + 1
        )
        tail_hashes = hash_sequences(
            [
                byte_offsets,
                read_chunks(
                    starts[word_indices] + byte_offsets, self.ends[word_indices]
                ),
            ]
        )
        hashes[long_words] += np.add.reduceat(tail_hashes, tail_starts)
        return self.starts.holding(hashes)


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of `width` consecutive words in each text. Shorter texts produce no shingles."""
    padded = np.concatenate([np.zeros(width - 1, np.uint64), words.values])
    window_hashes = hash_sequences(
        [padded[offset : offset + len(words.values)] for offset in range(width)]
    )
    shingle_ends = np.flatnonzero(words.places >= width - 1)
    return RaggedArray(
        window_hashes[shingle_ends], np.searchsorted(shingle_ends, words.bounds)
    )
