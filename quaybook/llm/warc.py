"""Parse, serialize, read and write WARC records (ISO 28500). Each row holds one complete `record`."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import BinaryIO
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quaybook.llm.arrays import CHUNK_BYTES, sizes_to_offsets, iter_chunks
from quaybook.llm.corpus import save_step
from quaybook.llm.folders import create_task_folder, resolve_task_folder
from quaybook.runtime.in_tasks import Batches

RECORD_END = b"\r\n\r\n"

_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_LOCATION_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_READ_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "number": pa.int64(),
        "record": pa.binary(),
        "problem": pa.string(),
    }
)


class MalformedRecord(ValueError):
    """Raised when bytes cannot be parsed as a WARC record or HTTP message."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP message, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes, protocol: str) -> Message:
        blank_line = _BLANK_LINE.search(data)
        if not data.startswith(f"{protocol}/".encode()) or not blank_line:
            raise MalformedRecord(f"no complete {protocol} header")
        first_line, *lines = _HEADER_FOLD.sub(
            " ", data[: blank_line.start()].decode(errors="replace")
        ).split("\n")
        fields = [
            (name.strip(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        return cls(first_line.strip(), fields, data[blank_line.end() :])

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        return self._first_values.get(name.lower())

    @property
    def content_length(self) -> int:
        declared_length = self.get("Content-Length") or ""
        if not re.fullmatch("[0-9]{1,18}", declared_length):
            raise MalformedRecord("no valid Content-Length")
        return int(declared_length)

    @cached_property
    def _first_values(self) -> dict[str, str]:
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(record: bytes) -> Message:
    """Parse a WARC record into a message whose body is the content block."""
    message = Message.parse(record, "WARC")
    length = message.content_length
    if len(message.body) < length:
        raise MalformedRecord("the record is cut off")
    return Message(message.first_line, message.fields, message.body[:length])


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty header fields and adding Content-Length."""
    lines = [
        f"{name}: {' '.join(value.splitlines())}"
        for name, value in fields.items()
        if value
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_END
    )


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in web archives."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Check the data against an `algorithm:value` digest in Base32 or hex.

    Returns None if the digest is missing or its algorithm is unsupported.
    """
    label, _, value = (expected or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value.upper().rstrip("=") in (
        base64.b32encode(actual).decode().rstrip("="),
        actual.hex().upper(),
    )


def read_warc(files: DataFrame, folder: str) -> DataFrame:
    """Read the WARC files listed in the `file` column from `folder`, decompressing those that end in `.gz`.

    Returns `file`, `number` (the record's index in the file), `record` and `problem`. Files are streamed, so they can
    be any size. A missing or corrupt file yields the records before the error, then a row with a `problem` and no
    record.
    """
    fs, root = resolve_task_folder(files.sparkSession, folder)

    def read_file(name: str) -> Iterator[dict]:
        record_number = 0
        try:
            with fs.open_input_stream(f"{root}/{name}", compression=None) as raw:
                for record in _iter_records(
                    gzip.open(raw) if name.endswith(".gz") else io.BufferedReader(raw)
                ):
                    yield {"file": name, "number": record_number, "record": record}
                    record_number += 1
        except (
            MalformedRecord,
            FileNotFoundError,
            EOFError,
            gzip.BadGzipFile,
            zlib.error,
        ) as error:
            yield {"file": name, "number": record_number, "problem": str(error)}

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for name in batch["file"].to_pylist()
            for row in read_file(name)
        ):
            rows.append(row)
            buffered_bytes += len(row.get("record", b""))
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)

    file_names = save_step(files.select("file").dropna().distinct())
    partitioned = file_names.rows.repartitionByRange(max(file_names.count, 1), "file")
    return partitioned.mapInArrow(
        read_partition, "file string, number long, record binary, problem string"
    )


def write_warc(
    records: DataFrame, folder: str, compression_level: int = 1
) -> DataFrame:
    """Write the `record` column to WARC files in a new folder, with one gzip member per record.

    Returns the index, which is written last as the `index` table in that folder. It holds each row's other columns
    plus the `file`, `offset` and `length` of its gzip member, replacing any input columns with those names. A null
    record has length 0. Files not listed in the index are orphans from failed tasks.
    """
    fs, root = create_task_folder(records.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        chunks = iter_chunks(batches, "record")
        if (first_chunk := next(chunks, None)) is None:
            return
        name = f"{uuid4().hex}.warc.gz"
        with fs.open_output_stream(f"{root}/{name}", compression=None) as stream:
            for chunk in chain([first_chunk], chunks):
                records = chunk["record"].to_pylist()
                members = [
                    gzip.compress(record, compression_level, mtime=0) if record else b""
                    for record in records
                ]
                offsets = stream.tell() + sizes_to_offsets(list(map(len, members)))
                stream.write(b"".join(members))
                metadata = chunk.drop_columns(["record"])
                location = pa.record_batch(
                    [[name] * len(chunk), offsets[:-1], np.diff(offsets)],
                    _LOCATION_SCHEMA,
                )
                yield pa.record_batch(
                    metadata.columns + location.columns,
                    metadata.schema.names + _LOCATION_SCHEMA.names,
                )

    records = records.drop(*_LOCATION_SCHEMA.names)
    location_schema = StructType.fromDDL("file string, offset long, length long")
    index = records.mapInArrow(
        write_partition, StructType([*records.drop("record").schema, *location_schema])
    )
    return save_step(index, f"{folder}/index").rows


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    header_lines = []
    for line in stream:
        if line.strip():
            header_lines.append(line)
            if not header_lines[0].startswith(b"WARC/"):
                raise MalformedRecord("no WARC header where a record should begin")
        elif header_lines:
            parts = [b"".join([*header_lines, line])]
            header_lines = []
            remaining_bytes = Message.parse(parts[0], "WARC").content_length
            while remaining_bytes and (
                chunk := stream.read(min(remaining_bytes, CHUNK_BYTES))
            ):
                parts.append(chunk)
                remaining_bytes -= len(chunk)
            if remaining_bytes:
                raise MalformedRecord("the record is cut off")
            yield b"".join([*parts, RECORD_END])
    if header_lines:
        raise MalformedRecord("the record is cut off")
