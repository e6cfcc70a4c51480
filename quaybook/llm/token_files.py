"""Read and write a corpus as binary files of token ids, using a byte-aligned variable-length encoding.

Ids are replaced by their frequency rank in the corpus, so the most frequent take one byte. Ranks are encoded as in
Lemire et al., "Stream VByte" (2018): each control byte holds the lengths of four values and is stored separately from
their data bytes. Decoding takes two table lookups: one maps control bytes to data byte positions, and the other maps
ranks to ids. All numbers are little-endian. File layout:

    "QTK1", u32 vocabulary size, u32 id of each rank
    blocks: u32 document count, u64 data byte count, u32 CRC-32 of the rest of the block,
            for each document (i64 doc_id, u8 null flag, u32 token count), control bytes, data bytes

The Parquet table `manifest` in the same directory lists each file and its `start` offset in the corpus. It is written
last. Files missing from the manifest are orphans from failed tasks and are never read.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import BinaryIO
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from tokenizers import Tokenizer

from quaybook.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    iter_chunks,
    iter_run_slices,
)
from quaybook.llm.corpus import document_sort_keys, save_step, select_texts
from quaybook.llm.folders import create_task_folder, resolve_task_folder
from quaybook.llm.tokenizing import SharedTokenizer
from quaybook.runtime.in_tasks import Batches
from quaybook.runtime.scratch import scratch_scope

MAGIC = b"QTK1"

_FILE_HEADER_FORMAT = "<4sI"
_BLOCK_HEADER_FORMAT = "<IQI"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<u4")])
# Maps each control byte to a mask of the stored bytes among the sixteen bytes of its four values.
_STORED_BYTE_MASKS = np.array(
    [
        [byte <= control >> 2 * slot & 3 for slot, byte in np.ndindex(4, 4)]
        for control in range(256)
    ]
)
_MANIFEST_SCHEMA = (
    "file string, first_row long, documents long, n_tokens long, bytes long"
)


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32-bit values as Stream VByte control and data bytes, zero-padding to a multiple of four values."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    extra_bytes = sum((padded >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = sum(extra_bytes[slot::4] << 2 * slot for slot in range(4))
    return control, padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode_values(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode Stream VByte data into four 32-bit values per control byte."""
    values = np.zeros(4 * len(control), "<u4")
    values.view(np.uint8)[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = (
        data
    )
    return values


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eod_id: int,
    *,
    plain_specials: bool = False,
) -> DataFrame:
    """Tokenize all rows, append `eod_id` to each, write them to a new directory by doc_id and return the manifest.

    Null ids sort last, ties are broken by text hash, and duplicate rows are preserved. Null or empty text produces
    only the end-of-document id. Empty input produces an empty manifest and no files. Other columns are ignored.
    With `plain_specials`, special token strings in the input are encoded as ordinary text.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer.of(spark, tokenizer_path, plain_specials=plain_specials)
    vocab_size = (
        max(eod_id, *Tokenizer.from_str(tokenizer.definition).get_vocab().values()) + 1
    )
    dtype = np.min_scalar_type(vocab_size).str
    fs, root = create_task_folder(spark, output_dir)

    def tokenize(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, size=tokenizer.encoder.chunk_bytes):
            ids = tokenizer.encoder.encode(chunk["text"])
            values = np.insert(ids.values.astype(dtype), ids.bounds[1:], eod_id)
            ids_with_eod = RaggedArray(values, sizes_to_offsets(ids.sizes + 1))
            yield chunk.drop_columns(["text"]).append_column(
                "ids", ids_with_eod.to_binary()
            )

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in iter_chunks(batches, "ids"):
            counts += np.bincount(
                RaggedArray.of_bytes(chunk["ids"], dtype).values, minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    sorted_df = (
        select_texts(docs)
        .repartitionByRange(*document_sort_keys())
        .sortWithinPartitions(*document_sort_keys())
    )
    numbered_df = sorted_df.select(
        monotonically_increasing_id().alias("row"), "doc_id", "text"
    )
    with scratch_scope(spark):
        staged_df = save_step(
            numbered_df.mapInArrow(tokenize, "row long, doc_id long, ids binary")
        ).rows
        counts_df = (
            staged_df.select("ids")
            .mapInArrow(count_tokens, "id long, uses long")
            .groupBy("id")
            .sum("uses")
        )
        ids, counts = map(np.asarray, counts_df.toArrow().columns)
        ids_by_rank = ids[np.lexsort([ids, -counts])].astype("<u4")
        files_df = save_step(
            staged_df.mapInArrow(
                partial(_write_files, fs, root, ids_by_rank, dtype), _MANIFEST_SCHEMA
            )
        ).rows
        start_offset = F.sum("n_tokens").over(Window.orderBy("first_row")) - col(
            "n_tokens"
        )
        return save_step(
            files_df.withColumn("start", start_offset).drop("first_row"),
            f"{output_dir}/manifest",
        ).rows


def read_token_files(
    spark: SparkSession, input_dir: str, *, packed: bool = False
) -> DataFrame:
    """Read token files into rows of doc_id, `start` (the token offset in the corpus) and `token_ids`.

    With `packed`, `token_ids` is a binary value of little-endian 32-bit integers instead of an array.
    """
    fs, root = resolve_task_folder(spark, input_dir)

    def read_files(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            offset = entry["start"]
            with fs.open_input_stream(f"{root}/{entry['file']}") as stream:
                for doc_ids, ids in read_blocks(stream):
                    column = ids.to_binary() if packed else ids.to_lists()
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": offset + ids.bounds[:-1],
                            "token_ids": column,
                        }
                    )
                    offset += len(ids.values)
            if offset != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} does not hold the ids that the manifest lists"
                )

    manifest_df = spark.read.parquet(f"{input_dir}/manifest")
    schema = (
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
    )
    return manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "start"
    ).mapInArrow(read_files, schema)


def read_blocks(stream: BinaryIO) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Yield the doc_ids and token ids of each block in a file. Data loaders can call this without Spark."""
    magic, vocab_size = struct.unpack(
        _FILE_HEADER_FORMAT, stream.read(struct.calcsize(_FILE_HEADER_FORMAT))
    )
    if magic != MAGIC:
        raise ValueError("not a token file")
    ids_by_rank = np.frombuffer(stream.read(4 * vocab_size), "<i4")
    while header := stream.read(struct.calcsize(_BLOCK_HEADER_FORMAT)):
        n_docs, data_size, checksum = struct.unpack(_BLOCK_HEADER_FORMAT, header)
        metadata_bytes = stream.read(n_docs * _DOCUMENT_DTYPE.itemsize)
        doc_metadata = np.frombuffer(metadata_bytes, _DOCUMENT_DTYPE)
        offsets = sizes_to_offsets(doc_metadata["n_tokens"])
        control_size = -(-int(offsets[-1]) // 4)
        encoded = np.frombuffer(stream.read(control_size + data_size), np.uint8)
        if zlib.crc32(encoded, zlib.crc32(metadata_bytes)) != checksum:
            raise ValueError("a block of the token file is damaged")
        ranks = decode_values(encoded[:control_size], encoded[control_size:])[
            : offsets[-1]
        ]
        doc_ids = pa.array(
            doc_metadata["doc_id"].copy(), mask=doc_metadata["unnamed"].copy()
        )
        yield doc_ids, RaggedArray(ids_by_rank.take(ranks), offsets)


def _write_files(
    fs: arrow_fs.FileSystem,
    root: str,
    ids_by_rank: np.ndarray,
    dtype: str,
    batches: Batches,
) -> Batches:
    """Write one file per run of consecutive row numbers. File names are unique across task attempts."""
    ranks_by_id = np.zeros(int(ids_by_rank.max(initial=0)) + 1, "<u4")
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    for first_row, blocks in groupby(
        _split_at_row_gaps(iter_chunks(batches, "ids")), key=lambda block: block[0]
    ):
        entry = {
            "file": f"{first_row:020d}-{uuid4().hex}.tok",
            "first_row": first_row,
            "documents": 0,
            "n_tokens": 0,
        }
        with fs.open_output_stream(f"{root}/{entry['file']}") as stream:
            stream.write(
                struct.pack(_FILE_HEADER_FORMAT, MAGIC, len(ids_by_rank))
                + ids_by_rank.tobytes()
            )
            for _, block in blocks:
                ids = RaggedArray.of_bytes(block["ids"], dtype)
                stream.write(
                    _serialize_block(
                        block["doc_id"], ids.holding(ranks_by_id.take(ids.values))
                    )
                )
                entry["documents"] += len(ids)
                entry["n_tokens"] += len(ids.values)
            entry["bytes"] = stream.tell()
        yield pa.RecordBatch.from_pylist([entry])


def _split_at_row_gaps(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at gaps in their row numbers, yielding each slice with the first row number of its run."""
    first_row = next_row = None
    for batch in batches:
        row_numbers = np.asarray(batch["row"])
        for run in iter_run_slices(row_numbers - np.arange(len(row_numbers))):
            if row_numbers[run.start] != next_row:
                first_row = int(row_numbers[run.start])
            next_row = row_numbers[run.stop - 1] + 1
            yield first_row, batch[run]


def _serialize_block(doc_ids: pa.Array, ranks: RaggedArray) -> bytes:
    fields = [
        np.asarray(doc_ids.fill_null(0)),
        np.asarray(doc_ids.is_null()),
        ranks.sizes,
    ]
    control, data = encode_values(ranks.values)
    body = b"".join(
        part.tobytes()
        for part in (np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE), control, data)
    )
    return (
        struct.pack(_BLOCK_HEADER_FORMAT, len(ranks), len(data), zlib.crc32(body))
        + body
    )
