"""Tokenize Arrow batches with the `tokenizers` library.

Most tokenizers never merge a word with the whitespace or punctuation after it. Texts are split into pieces at these
boundaries, and each Python worker encodes each distinct piece once and caches the result. This avoids most of the
tokenizer's work, and it never has to hold the full encoding of a long text in memory.
"""

from __future__ import annotations

import os
from array import array
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from string import ascii_letters
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quaybook.llm.arrays import RaggedArray, sizes_to_offsets

CACHE_BYTES = 2**26

_PIECES_PER_CALL = 256
# A UTF-8 character that ends in one of these bytes may be whitespace.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_PROBE_TEXT = "It's 12 345 o'clock, e.g., so...\nNew York ,  NY!\n\n\tnaïve é ́a ΟΔΟΣ 東京 の\r\nof the end "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. `directory` defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class BatchEncoder:
    """Encodes text columns, matching the library's output for each full text without added special tokens.

    With `plain_specials`, special token strings in the input are encoded as ordinary text. Half of the cached pieces
    are evicted when the cache exceeds `cache_bytes`.
    """

    def __init__(
        self, definition: str, plain_specials: bool, cache_bytes: int = CACHE_BYTES
    ) -> None:
        self._cache_bytes = cache_bytes
        # Each call scans the whole cache, so pass about this much text per call to amortise the cost.
        self.chunk_bytes = cache_bytes // 16 + 1
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = plain_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.record_batch(
            {"piece": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )
        # Disable splitting if it changes how the probe text is pre-tokenized.
        probe = _PROBE_TEXT.encode()
        boundaries = [
            0,
            *np.flatnonzero(_find_word_ends(np.frombuffer(probe, np.uint8))),
            len(probe),
        ]
        piece_words = [
            word
            for start, end in pairwise(boundaries)
            for word in self._words(probe[start:end].decode())
        ]
        self._cuts = piece_words == self._words(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text as 32-bit integers."""
        text_bytes = RaggedArray.of_bytes(texts)
        is_boundary = self._may_cut(text_bytes.values)
        is_boundary[text_bytes.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = (
            RaggedArray(text_bytes.values, boundaries).to_binary().dictionary_encode()
        )
        ids = RaggedArray.of_bytes(
            self._ids_of(pieces.dictionary).take(pieces.indices), "i4"
        )
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(boundaries, text_bytes.bounds)]
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Look up the packed token ids of distinct pieces, encoding and caching any misses."""
        if self._known.nbytes > self._cache_bytes:
            # Evict the newest half, since the pieces added last tend to be the rarest.
            self._known = self._known[: len(self._known) // 2]
        piece_idx = np.asarray(pc.index_in(self._known["piece"], pieces).fill_null(-1))
        cache_idx = np.full(len(pieces), -1)
        cache_idx[piece_idx[piece_idx >= 0]] = np.flatnonzero(piece_idx >= 0)
        if len(misses := pieces.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
            self._known = pa.concat_batches(
                [
                    self._known,
                    pa.record_batch({"piece": misses, "ids": self._encoded(misses)}),
                ]
            )
        return self._known["ids"].take(cache_idx)

    def _words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text into the words that the tokenizer's model encodes independently."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return _find_word_ends(data) if self._cuts else np.zeros(len(data) + 1, bool)

    def _encoded(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, batching those that are safe to concatenate, then split the ids per piece by offset."""
        piece_bytes = RaggedArray.of_bytes(pieces)
        text = piece_bytes.values.tobytes().decode()
        offsets = sizes_to_offsets(np.asarray(pc.utf8_length(pieces.view(pa.string()))))
        is_batch_start = ~self._may_cut(piece_bytes.values)[piece_bytes.bounds]
        is_batch_start[::_PIECES_PER_CALL] = True
        ids = array("i")
        token_starts = array("i")
        token_counts = []
        for start, end in pairwise(offsets[is_batch_start].tolist()):
            encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
            ids.fromlist(encoding.ids)
            token_starts.fromlist([offset for offset, _ in encoding.offsets])
            token_counts.append(len(encoding))
        absolute_starts = (
            np.repeat(offsets[is_batch_start][:-1], token_counts) + token_starts
        )
        return RaggedArray(
            np.asarray(ids), np.searchsorted(absolute_starts, offsets)
        ).to_binary()


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition broadcast to the executors, so they need no local copy of the file."""

    _sent: Broadcast

    @classmethod
    def of(cls, spark: SparkSession, path: str, **options: Any) -> SharedTokenizer:
        """Read and broadcast a tokenizer file. `options` are passed to `BatchEncoder`."""
        definition = Path(path).read_text(encoding="utf-8")
        return cls(spark.sparkContext.broadcast({"definition": definition, **options}))

    @property
    def definition(self) -> str:
        return self._sent.value["definition"]

    @property
    def encoder(self) -> BatchEncoder:
        """This worker's encoder, cached in its copy of the broadcast value for the duration of the stage."""
        worker_state = self._sent.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = BatchEncoder(**worker_state)
        return worker_state["encoder"]


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Mark the byte offsets where a space or newline follows non-whitespace, or a period or comma follows a letter."""
    is_word_end = np.zeros(len(data) + 1, bool)
    next_bytes = data[1:]
    before_space = np.flatnonzero((next_bytes == ord(" ")) | (next_bytes == ord("\n")))
    before_punctuation = np.flatnonzero(
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_word_end[before_space + 1] = ~_IS_WHITESPACE_LAST_BYTE[data[before_space]]
    is_word_end[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    return is_word_end
