"""Encoding and sharding of n-grams, which are shuffled between document blocks and shards as packed word id columns.

A frequent word's id is its frequency rank, which packs into a byte or two. Any other word's id is its hash, so the
vocabulary size is unbounded. N-grams are sharded by their last two words, which co-locates each one with the
lower-order n-grams it backs off to and avoids skew from even the most frequent word. If the last word is rare, it
alone is the shard key, so the shard also has that word's full unigram count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quaybook.llm.arrays import RaggedArray, sizes_to_offsets
from quaybook.llm.words import Words, hash_sequences

# Start-of-text and end-of-text markers. They take the first two frequent word ids.
START, END = 0, 1
# Hashed ids are at or above this value, and rank ids are below it.
MIN_HASHED_ID = 2**62
# Approximate target sizes: bytes of text per block, and corpus tokens per shard.
BLOCK_BYTES = 2**22
SHARD_TOKENS = 2_000_000

_VARINT_LIMITS = 128 ** np.arange(1, 9)


def hash_tokens(texts: pa.Array) -> RaggedArray:
    """Hash each word after ASCII lowercasing, and append END to each text."""
    words = Words.of(pc.ascii_lower(texts)).hashes()
    hashes = words.values.view(np.int64) & MIN_HASHED_ID - 1 | MIN_HASHED_ID
    return RaggedArray(
        np.insert(hashes, words.bounds[1:], END), sizes_to_offsets(words.sizes + 1)
    )


def ngram_keys(words: Sequence[np.ndarray]) -> np.ndarray:
    """Return an integer key per n-gram, given one column of word ids per position. A unigram's key is its word id."""
    return words[0] if len(words) == 1 else hash_sequences(words).view(np.int64)


def assign_shards(words: Sequence[np.ndarray], num_shards: int) -> np.ndarray:
    return (
        np.where(words[-1] >= MIN_HASHED_ID, words[-1], ngram_keys(words[-2:]))
        % num_shards
    )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize `keys`, returning a code for each key and the index of one occurrence of each distinct key."""
    codes, unique_keys = pd.factorize(keys)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[codes] = np.arange(len(keys))
    return codes, unique_indices


@dataclass(frozen=True)
class BlockNgrams:
    """The deduplicated n-grams of a block of documents, grouped by shard.

    Their order depends only on the block's contents, so shard lookup responses can be matched by position.
    """

    shards: np.ndarray
    # One array of word ids per n-gram position, each with one row per entry in `shards`.
    words: list[RaggedArray]
    # For each token, the index of the n-gram that ends at it.
    of_token: np.ndarray

    @classmethod
    def of(cls, word_ids: RaggedArray, order: int, num_shards: int) -> BlockNgrams:
        positions = word_ids.places
        columns = [
            np.where(positions >= lag, np.roll(word_ids.values, lag), START)
            for lag in reversed(range(order))
        ]
        codes, unique_indices = distinct(ngram_keys(columns))
        columns = [column[unique_indices] for column in columns]
        shard_ids = assign_shards(columns, num_shards)
        sort_indices = argsort_by_shard(shard_ids, columns[0])
        inverse_indices = np.empty_like(sort_indices)
        inverse_indices[sort_indices] = np.arange(len(sort_indices))
        offsets = np.flatnonzero(
            np.diff(shard_ids[sort_indices], prepend=-1, append=-1)
        )
        words = [RaggedArray(column[sort_indices], offsets) for column in columns]
        return cls(shard_ids[sort_indices[offsets[:-1]]], words, inverse_indices[codes])


def argsort_by_shard(shard_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return indices that sort deterministically by shard, keeping equal words mostly adjacent for compression."""
    index_bits = len(word_ids).bit_length()
    word_bits = 63 - index_bits - int(shard_ids.max(initial=0)).bit_length()
    sort_keys = (
        shard_ids << word_bits | word_ids & 2**word_bits - 1
    ) << index_bits | np.arange(len(word_ids))
    return np.sort(sort_keys) & 2**index_bits - 1


def frequent_words(word_counts: DataFrame, min_count: int) -> pd.DataFrame:
    """Collect the `word` hash and `count` of each frequent word to the driver, ordered by word id."""
    frequent_words = (
        word_counts.where((col("count") >= min_count) | (col("word") == END))
        .toArrow()
        .to_pandas()
    )
    ranked_words = frequent_words[frequent_words["word"] != END].sort_values(
        ["count", "word"], ascending=False
    )["word"]
    frequent_index = pd.Index(np.concatenate([[START, END], ranked_words]), name="word")
    return (
        frequent_words.set_index("word")
        .reindex(frequent_index, fill_value=0)
        .reset_index()
    )


def encode_word_ids(texts: pa.Array, frequent_index: pd.Index) -> RaggedArray:
    tokens = hash_tokens(texts)
    ranks = frequent_index.get_indexer(tokens.values)
    return tokens.holding(np.where(ranks >= 0, ranks, tokens.values))


def message_schema(order: int) -> str:
    return ", ".join(
        ["shard long", *(f"word_{position} binary" for position in range(order))]
    )


def encode_messages(ngrams: BlockNgrams) -> dict[str, pa.Array]:
    return {"shard": pa.array(ngrams.shards)} | {
        f"word_{position}": pack_varints(word_ids)
        for position, word_ids in enumerate(ngrams.words)
    }


def decode_messages(
    messages: pa.Table | pa.RecordBatch, order: int
) -> list[np.ndarray]:
    return [
        unpack_varints(messages[f"word_{position}"].drop_null()).values
        for position in range(order)
    ]


def sum_ngram_counts(
    words: Sequence[np.ndarray], counts: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct n-grams and the summed count of each."""
    codes, unique_indices = distinct(ngram_keys(words))
    return [column[unique_indices] for column in words], np.bincount(
        codes, counts
    ).astype(np.int64)


def lookup_values(
    query_keys: np.ndarray, keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Look up each column's values for `query_keys`, returning 0 for missing keys."""
    indices = pd.Index(keys).get_indexer(query_keys)
    return [np.append(column, 0)[indices] for column in columns]


def lookup_ngram_counts(
    query_words: Sequence[np.ndarray], words: Sequence[np.ndarray], counts: np.ndarray
) -> np.ndarray:
    """For each query n-gram, return the total count of the shard's n-grams that have it as a suffix."""
    if len(query_words) < len(words):
        words, counts = sum_ngram_counts(words[-len(query_words) :], counts)
    return lookup_values(ngram_keys(query_words), ngram_keys(words), counts)[0]


def select_by_frequency(
    word_ids: np.ndarray, rare_values: np.ndarray, values_by_rank: pd.Series
) -> np.ndarray:
    return np.where(
        word_ids >= MIN_HASHED_ID,
        rare_values,
        values_by_rank.to_numpy().take(word_ids, mode="clip"),
    )


def pack_varints(numbers: RaggedArray) -> pa.Array:
    """Encode each row of non-negative integers as varints: 7 bits per byte, with the high bit marking continuation."""
    byte_offsets = sizes_to_offsets(
        np.searchsorted(_VARINT_LIMITS, numbers.values, side="right") + 1
    )
    packed = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    remaining = numbers.values
    while len(remaining):
        packed[positions] = remaining.astype(np.uint8) | 128
        pending = np.flatnonzero(remaining > 127)
        positions = positions[pending] + 1
        remaining = remaining[pending] >> 7
    packed[byte_offsets[1:] - 1] &= 127
    return RaggedArray(packed, byte_offsets[numbers.bounds]).to_binary()


def unpack_varints(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    packed = RaggedArray.of_bytes(column)
    end_positions = np.flatnonzero(packed.values < 128)
    numbers = packed.values[end_positions].astype(np.int64)
    # Index -1 wraps around to the last byte, which is safe because that byte also terminates a varint.
    pending = np.flatnonzero(packed.values[end_positions - 1] >= 128)
    positions = end_positions[pending] - 1
    while len(pending):
        numbers[pending] = numbers[pending] << 7 | packed.values[positions] & 127
        still_pending = np.flatnonzero(packed.values[positions - 1] >= 128)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return RaggedArray(numbers, np.searchsorted(end_positions, packed.bounds))
