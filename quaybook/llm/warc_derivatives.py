"""Derive a metadata record and a plain-text conversion record from each WARC response.

Both reference the response in WARC-Refers-To and copy its URI and date. The metadata record is JSON. It contains all
WARC and HTTP headers of the response, the digest verification results, and the page's title and links, and it
references its conversion record in WARC-Concurrent-To. Record IDs are derived from the response's ID and content
block, so reruns and task retries produce identical bytes. No shuffle is required.
"""

from __future__ import annotations

import json
from typing import Any
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from quaybook.llm.arrays import iter_chunks
from quaybook.llm.warc import (
    MalformedRecord,
    Message,
    digest,
    digest_matches,
    parse_record,
    serialize_record,
)
from quaybook.llm.web_pages import Page, decode_payload, decode_transfer_encoding
from quaybook.runtime.in_tasks import Batches

HTML_TYPES = ("text/html", "application/xhtml+xml")

# Maps output columns to the corresponding header fields of the derived record.
_HEADER_COLUMNS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "concurrent_to": "WARC-Concurrent-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}
DERIVED_SCHEMA = StructType(
    [
        *(
            StructField(name, StringType())
            for name in (*_HEADER_COLUMNS, "source_payload_digest", "problem")
        ),
        StructField("source_intact", BooleanType()),
        StructField("record", BinaryType()),
    ]
)


def derive_records(records: DataFrame) -> DataFrame:
    """Derive records from the WARC records in the `record` column, returning one per row in `DERIVED_SCHEMA`.

    Every response yields a metadata record. It also yields a conversion record, possibly empty, if its status is 2xx
    and its payload is HTML or other text. Other record types are skipped. A null or malformed record yields a row
    with only `problem` set; an unreadable payload is reported in `problem` on the metadata row.
    `source_intact` is null if the response declares no digest. Records are not deduplicated, and other input columns
    are ignored.
    """
    arrow_schema = to_arrow_schema(DERIVED_SCHEMA)

    def derive_partition(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "record"):
            rows = [
                row
                for record in chunk["record"].to_pylist()
                for row in build_derivatives(record or b"")
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return records.select("record").mapInArrow(derive_partition, DERIVED_SCHEMA)


def build_derivatives(record: bytes) -> list[dict[str, Any]]:
    """Build the `derive_records` output rows for a single WARC record."""
    try:
        source = parse_record(record)
    except MalformedRecord as error:
        return [{"problem": str(error)}]
    if source.get("WARC-Type") != "response":
        return []

    payload_metadata = {
        "Actual-Content-Length": len(source.body),
        "Block-Digest": digest(source.body),
    }
    payload_metadata["Block-Digest-Matches"] = digest_matches(
        source.get("WARC-Block-Digest"), source.body
    )
    http_metadata, text, problem = {}, None, None
    try:
        response = Message.parse(source.body, "HTTP")
        payload = decode_transfer_encoding(response)
        http_metadata = payload_metadata["HTTP-Response-Metadata"] = (
            _build_http_metadata(source, response, payload)
        )
        text, http_metadata["HTML-Metadata"] = _extract_content(response, payload)
    except MalformedRecord as error:
        problem = payload_metadata["Problem"] = str(error)

    digest_checks = {
        payload_metadata["Block-Digest-Matches"],
        http_metadata.get("Entity-Digest-Matches"),
    } - {None}
    common_columns = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "date": source.get("WARC-Date"),
        "source_payload_digest": source.get("WARC-Payload-Digest")
        or http_metadata.get("Entity-Digest"),
        "source_intact": all(digest_checks) if digest_checks else None,
    }

    def build_row(
        warc_type: str, content_type: str, content: str, **extra_columns: str | None
    ) -> dict[str, Any]:
        block = content.encode(errors="replace")
        record_uuid = uuid5(
            NAMESPACE_URL,
            f"{common_columns['refers_to']} {payload_metadata['Block-Digest']} {warc_type}",
        )
        record_columns = {
            "warc_type": warc_type,
            "record_id": f"<{record_uuid.urn}>",
            "content_type": content_type,
        }
        row = {
            **common_columns,
            **record_columns,
            **extra_columns,
            "block_digest": digest(block),
        }
        fields = {field: row.get(column) for column, field in _HEADER_COLUMNS.items()}
        return row | {
            "record": serialize_record(
                fields | {"WARC-Truncated": source.get("WARC-Truncated")}, block
            )
        }

    conversions = (
        []
        if text is None
        else [build_row("conversion", "text/plain; charset=utf-8", text)]
    )
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _headers_to_dict(source),
        "Payload-Metadata": payload_metadata,
    }
    metadata_json = json.dumps(
        {"Envelope": envelope}, ensure_ascii=False, separators=(",", ":")
    )
    conversion_id = conversions[0]["record_id"] if conversions else None
    return [
        build_row(
            "metadata",
            "application/json",
            metadata_json,
            concurrent_to=conversion_id,
            problem=problem,
        ),
        *conversions,
    ]


def _build_http_metadata(
    source: Message, response: Message, payload: bytes
) -> dict[str, Any]:
    # Crawlers may compute the digest before or after decoding chunked transfer encoding, so accept either.
    expected_digest = source.get("WARC-Payload-Digest")
    return {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), response.first_line.split(maxsplit=2))
        ),
        "Headers": _headers_to_dict(response),
        "Entity-Length": len(payload),
        "Entity-Digest": digest(payload),
        "Entity-Digest-Matches": digest_matches(expected_digest, payload)
        or digest_matches(expected_digest, response.body),
    }


def _extract_content(
    response: Message, payload: bytes
) -> tuple[str | None, dict[str, Any] | None]:
    """Extract plain text and any HTML metadata from a 2xx text response. Content-Type defaults to HTML."""
    media_type = (
        (response.get("Content-Type") or HTML_TYPES[0])
        .partition(";")[0]
        .strip()
        .lower()
    )
    is_success = response.first_line.partition(" ")[2].startswith("2")
    if not is_success or not media_type.startswith(("text/", *HTML_TYPES)):
        return None, None
    text = decode_payload(response, payload)
    if media_type not in HTML_TYPES:
        return text, None
    page = Page.parse(text)
    return page.text, {
        "Head": {"Title": page.title, "Metas": page.metas},
        "Links": page.links,
    }


def _headers_to_dict(message: Message) -> dict[str, str | list[str]]:
    """Convert headers to a JSON-serializable dict. A repeated field maps to a list of its values."""
    headers: dict[str, list[str]] = {}
    for name, value in message.fields:
        headers.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in headers.items()
    }
