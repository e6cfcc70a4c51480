"""JSON files, and the pages among them: objects with a list of identified elements under `_embedded`."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    is_valid_utf8,
    isnull,
    length,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from quaybook.functions.json_values import parse_document
from quaybook.operators.columns import with_columns_once
from quaybook.schemas import API_ID_SCHEMA, STRING, build_struct
from quaybook.sources.json_text import parse_without_limits

# The columns that say why a page is refused.
VALIDATION_COLUMNS = ("reason", "cause")


def parse_json(files: DataFrame, schema: StructType | MapType) -> DataFrame:
    """Replace `content` with `document`: the file's one JSON object read by the schema, or null if it has none.

    `flaw` then says why: `empty_file`, `not_utf8`, `not_an_object` or `malformed_json`. Files are parsed in the JVM.
    Only those that fail there go to Python, which tells a damaged file from one that is beyond the parser's limits.
    """
    parsed = with_columns_once(files, document=_build_document_expr(schema))
    unread = when(isnull("document"), col("content"))
    text = col("content").cast("string")
    flaw = coalesce(
        detect_text_error(col("content")),
        when(text.rlike(r"\A[ \t\r\n]*+\{"), "malformed_json").when(
            text.isNotNull(), "not_an_object"
        ),
    )
    flawed = with_columns_once(parsed, content=unread).withColumn("flaw", flaw)
    second_reading = parse_without_limits(
        when(col("flaw") == "malformed_json", col("content")), schema
    )
    documents = flawed.withColumn(
        "document", coalesce("document", second_reading)
    ).drop("content")
    return documents.withColumn("flaw", when(isnull("document"), col("flaw")))


def detect_text_error(content: Column) -> Column:
    """`empty_file` or `not_utf8` for bytes that are no text at all, else null."""
    return when(length(content) == 0, "empty_file").when(
        ~is_valid_utf8(content.cast("string")), "not_utf8"
    )


def parse_pages(files: DataFrame, endpoint: str, item_schema: StructType) -> DataFrame:
    """Replace `content` with the page's list, `items`, and the `reason` why it is no good page, if any.

    The reasons are `unreadable` (no JSON object), `no_events` (no list) and `null_key` (an element without
    an id). `cause` is the same, but names the flaw of an unreadable file. A page is taken whole or not at all, so
    a bad one has no items.
    """
    return _parse_page_items(files, endpoint, item_schema).withColumn(
        "items", when(isnull("reason"), col("items"))
    )


def parse_page_ids(files: DataFrame, endpoint: str | Column) -> DataFrame:
    """Like `parse_pages`, but with only the elements' `ids`, also those that a bad page does list.

    For pages of several endpoints, `endpoint` is the column that names each file's own.
    """
    return (
        _parse_page_items(files, endpoint, API_ID_SCHEMA)
        .withColumn("ids", col("items.id"))
        .drop("items")
    )


def _parse_page_items(
    files: DataFrame, endpoint: str | Column, item_schema: StructType
) -> DataFrame:
    listed = ArrayType(item_schema)
    embedded = (
        build_struct(**{endpoint: listed})
        if isinstance(endpoint, str)
        else MapType(STRING, listed)
    )
    documents = parse_json(files, build_struct(_embedded=embedded))
    items = col("document._embedded")[endpoint]
    reason = (
        when(isnull("document"), "unreadable")
        .when(items.isNull(), "no_events")
        .when(exists(items, lambda item: item["id"].isNull()), "null_key")
    )
    judged = with_columns_once(documents, reason=reason)
    return judged.withColumns(
        {"cause": coalesce("flaw", "reason"), "items": items}
    ).drop("document", "flaw")


@cache
def _build_document_expr(schema: DataType) -> Column:
    """Building the expression for a wide schema takes hundreds of calls into the JVM, so it is done once."""
    return parse_document(col("content"), schema)
