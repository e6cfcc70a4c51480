"""Byte-level BPE: encode text to token ids with character offsets, and decode ids to bytes and text, without a shuffle.

A byte-level vocabulary maps each byte to one printable character, so a token can end in the middle of a UTF-8
character. When encoding, all tokens that share a character get that character's offsets. When decoding, the bytes of
all tokens are concatenated before being converted to text.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from quaybook.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    iter_chunk_slices,
    iter_chunks,
)
from quaybook.llm.corpus import select_texts
from quaybook.llm.tokenizing import SharedTokenizer
from quaybook.runtime.in_tasks import Batches

_ENCODED_SCHEMA = (
    "doc_id long, token_ids array<int>, token_starts array<int>, token_ends array<int>"
)
# Compute offsets in small chunks, since this takes about 30 times the text's size in memory.
_ENCODED_CHUNK_BYTES = 2**18
# Keep the cache small: encoding usually runs last in a pipeline, when the JVM holds most of the executor's memory.
_CACHE_BYTES = 2**25


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to its Latin-1 character if that is visible, otherwise to the next code point from U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {byte: chr(byte) for byte in visible_bytes} | {
        byte: chr(256 + index) for index, byte in enumerate(remapped_bytes)
    }


class ByteVocabulary:
    """Mapping from the token ids of a byte-level tokenizer to their bytes."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        if (config["decoder"] or {}).get("type") != "ByteLevel" or config["normalizer"]:
            raise ValueError(
                "the tokenizer must be byte-level and must not normalise its input"
            )
        to_latin1 = {
            ord(character): byte for byte, character in bytes_to_unicode().items()
        }
        bytes_by_id = {
            id_: token.translate(to_latin1).encode("latin-1")
            for token, id_ in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        # Reserve the entry after the highest id for out-of-vocabulary ids.
        self._unknown = max(bytes_by_id) + 1
        self._bytes = pa.array(
            [bytes_by_id.get(id_, "�".encode()) for id_ in range(self._unknown + 1)],
            pa.binary(),
        )
        self._sizes = np.asarray(pc.binary_length(self._bytes))

    def decode(self, ids: RaggedArray) -> pa.Array:
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < self._unknown), ids.values, self._unknown
        )
        token_bytes = RaggedArray.of_bytes(self._bytes.take(lookup_ids))
        return RaggedArray(
            token_bytes.values, token_bytes.bounds[ids.bounds]
        ).to_binary()

    def offsets(
        self, ids: RaggedArray, text: RaggedArray
    ) -> tuple[RaggedArray, RaggedArray]:
        """Return each token's start and end offsets within its text, in code points."""
        byte_offsets = sizes_to_offsets(self._sizes[ids.values])
        if not np.array_equal(byte_offsets[ids.bounds], text.bounds):
            raise ValueError(
                "the tokenizer adds or drops bytes, so its tokens have no exact offsets"
            )
        is_leading_byte = text.values & 0xC0 != 0x80
        char_offsets = sizes_to_offsets(is_leading_byte).astype(np.int32)
        text_starts = np.repeat(char_offsets[text.bounds[:-1]], ids.sizes)
        return ids.holding(
            char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts
        ), ids.holding(char_offsets[byte_offsets[1:]] - text_starts)


def encode_documents(
    docs: DataFrame, tokenizer_path: str, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row, returning doc_id, `token_ids`, and the code point offsets `token_starts` and `token_ends`.

    No special tokens are added, and any in the input are encoded as plain text. Null or empty text produces no tokens.
    Rows are encoded independently, regardless of doc_id; other columns are ignored. With `round_trip`, the same task
    also decodes the ids into the binary column `decoded`.
    """
    tokenizer = _load_byte_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Batches) -> Batches:
        vocabulary = ByteVocabulary(tokenizer.definition)
        for chunk in iter_chunks(batches, size=tokenizer.encoder.chunk_bytes):
            ids = tokenizer.encoder.encode(chunk["text"])
            for row_slice in iter_chunk_slices(chunk["text"], _ENCODED_CHUNK_BYTES):
                yield _build_encoded_batch(
                    chunk[row_slice], ids.part(row_slice), vocabulary, round_trip
                )

    schema = f"{_ENCODED_SCHEMA}, decoded binary" if round_trip else _ENCODED_SCHEMA
    return (
        select_texts(docs).select("doc_id", "text").mapInArrow(encode_batches, schema)
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `token_ids`, returning doc_id, the exact bytes as `decoded`, and their UTF-8 string as `text`.

    A slice of a longer token sequence can start or end mid-character. Partial characters become U+FFFD in `text`,
    while `decoded` can be concatenated losslessly with adjacent slices. Null lists are treated as empty. Null or
    unknown ids decode to U+FFFD.
    """
    tokenizer = _load_byte_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        vocabulary = ByteVocabulary(tokenizer.definition)
        for chunk in iter_chunks(batches, "token_ids"):
            ids = RaggedArray.of_lists(chunk["token_ids"])
            ids = ids.holding(np.asarray(chunk["token_ids"].flatten().fill_null(-1)))
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "decoded": vocabulary.decode(ids)}
            )

    decoded_df = encoded_df.select(col("doc_id").cast("long"), "token_ids").mapInArrow(
        decode_batches, "doc_id long, decoded binary"
    )
    return decoded_df.withColumn("text", make_valid_utf8(col("decoded").cast("string")))


def _build_encoded_batch(
    batch: pa.RecordBatch,
    ids: RaggedArray,
    vocabulary: ByteVocabulary,
    round_trip: bool,
) -> pa.RecordBatch:
    starts, ends = vocabulary.offsets(ids, RaggedArray.of_bytes(batch["text"]))
    token_columns = {
        "token_ids": ids.to_lists(),
        "token_starts": starts.to_lists(),
        "token_ends": ends.to_lists(),
    }
    decoded_columns = {"decoded": vocabulary.decode(ids)} if round_trip else {}
    return pa.record_batch(
        {"doc_id": batch["doc_id"], **token_columns, **decoded_columns}
    )


def _load_byte_tokenizer(spark: SparkSession, path: str) -> SharedTokenizer:
    """Load the tokenizer, failing fast on the driver if it is not byte-level."""
    tokenizer = SharedTokenizer.of(
        spark, path, plain_specials=True, cache_bytes=_CACHE_BYTES
    )
    ByteVocabulary(tokenizer.definition)
    return tokenizer
