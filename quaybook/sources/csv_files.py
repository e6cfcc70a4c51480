"""Parse binary CSV content using each file's own header, with all values as strings.

A file is readable if it is valid UTF-8, follows RFC 4180, has a header and has no record with more fields than the header.
A byte order mark and blank lines are skipped. Spark's CSV reader uses one header for all files and
silently repairs malformed quoting, so the files are parsed here with regular expressions, in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    exists,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    try_validate_utf8,
    when,
)

from quaybook.functions.naming import snake_case
from quaybook.operators.columns import with_columns_once

# All quantifiers are possessive, so matching takes linear time and constant stack space on files of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_FILE_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
_LINE_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)++'
_BOM_PATTERN = r"\A\x{FEFF}"


def parse_csv(files: DataFrame) -> DataFrame:
    """Replace `content` with the parsed `header` and `records`, setting `reason` to `unreadable` for invalid files."""
    text, lines = col("_text"), col("_lines")
    decoded = regexp_replace(
        try_validate_utf8(col("content").cast("string")), _BOM_PATTERN, ""
    )
    rows = when(
        text.rlike(_FILE_PATTERN),
        transform(regexp_extract_all(text, lit(_LINE_PATTERN), 0), _split_fields),
    )
    header = get(lines, 0)
    is_unreadable = header.isNull() | exists(
        lines, lambda line: size(line) > size(header)
    )
    files = with_columns_once(
        files, _text=decoded, _lines=rows, reason=when(is_unreadable, "unreadable")
    )
    is_readable = isnull("reason")
    output_columns = {
        "header": when(is_readable, header),
        "records": when(is_readable, F.slice(lines, 2, size(lines))),
    }
    return files.withColumns(output_columns).drop("content", "_text", "_lines")


def explode_cells(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed files into one row per record and header field. Empty and missing fields become null cells."""
    passthrough_columns = _get_passthrough_columns(parsed_files)
    return (
        parsed_files.select(
            *passthrough_columns,
            "header",
            posexplode("records").alias("_record", "_fields"),
        )
        .select("*", posexplode("header").alias("_column", "column_name"))
        .select(
            *passthrough_columns,
            (col("_record").cast("long") + 1).alias("record_no"),
            (col("_column") + 1).alias("column_no"),
            "column_name",
            _get_cell(col("_fields"), col("_column")).alias("cell"),
        )
    )


def explode_headers(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed files into one row per header field, with its snake-case name and a flag for name collisions."""
    snake_name = get("_names", "_column")
    return (
        _with_snake_case_names(parsed_files)
        .select("*", posexplode("header").alias("_column", "column_name"))
        .select(
            *_get_passthrough_columns(parsed_files),
            (col("_column") + 1).alias("column_no"),
            "column_name",
            snake_name.alias("snake_name"),
            (size("_names") - size(array_remove("_names", snake_name)) > 1).alias(
                "collides"
            ),
        )
    )


def extract_keyed_records(
    parsed_files: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return one row per record, with its `list_position` and the given columns, matched by snake-case header name.

    A file is rejected entirely if its headers collide (`header_clash`) or any record has a null key (`null_key`).
    Rejected files and files without records produce one row with a null position. `absent_columns` lists the
    requested columns missing from a readable file's header.
    """
    requested_columns = lit(list(columns))
    indices = transform(
        requested_columns, lambda name: array_position("_names", name).cast("int") - 1
    )
    projected = transform(
        "records",
        lambda fields: transform("_places", lambda index: _get_cell(fields, index)),
    )
    reason = (
        when(isnotnull("reason"), col("reason"))
        .when(size(array_distinct("_names")) < size("_names"), "header_clash")
        .when(
            exists("records", lambda values: values[columns.index(key)].isNull()),
            "null_key",
        )
    )
    validated = with_columns_once(
        _with_snake_case_names(parsed_files),
        _places=indices,
        records=projected,
        reason=reason,
    )
    valid_records = when(isnull("reason"), col("records"))
    files = validated.select(
        *_get_passthrough_columns(parsed_files),
        "reason",
        array_except(requested_columns, "_names").alias("absent_columns"),
        array_size(valid_records).alias("row_count"),
        valid_records.alias("_records"),
    )
    records = files.select(
        "*", posexplode_outer("_records").alias("list_position", "_values")
    )
    value_columns = {name: get("_values", index) for index, name in enumerate(columns)}
    return records.withColumns(value_columns).drop("_records", "_values")


def _split_fields(line: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _get_cell(fields: Column, index: Column) -> Column:
    field = get(fields, index)
    return when(field != "", field)


def _with_snake_case_names(parsed_files: DataFrame) -> DataFrame:
    return with_columns_once(parsed_files, _names=transform("header", snake_case))


def _get_passthrough_columns(parsed_files: DataFrame) -> list[str]:
    """Return the names of the input columns that `parse_csv` passed through."""
    return [
        name
        for name in parsed_files.columns
        if name not in ("header", "records", "reason")
    ]
