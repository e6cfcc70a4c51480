"""Parse binary Parquet content using each file's own schema. Arrow decodes it because Spark reads Parquet only from paths."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from quaybook.operators.columns import unnest
from quaybook.runtime.in_tasks import Batches, map_content, register_module_by_value
from quaybook.schemas import INT, LONG, STRING, build_struct

register_module_by_value(__name__)

# Decoded files can be 100 times their stored size, so a task flushes its buffer once it holds this many records.
RECORDS_PER_BATCH = 10_000

_METADATA_SCHEMA = build_struct(
    row_count=LONG, columns=ArrayType(build_struct(column_name=STRING, sql_type=STRING))
)


def describe_parquet(files: DataFrame) -> DataFrame:
    """Replace `content` with the `row_count` and top-level `columns`, both null if the file is truncated or invalid."""
    return unnest(map_content(files, "_layout", _METADATA_SCHEMA, _layout), "_layout")


def parse_parquet(files: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per record, with its 1-based `record_no` and the schema's columns, matched by exact name.

    Columns that are missing or have a mismatched type are null. A truncated or invalid file
    produces a single row with `reason` set to `unreadable`.
    """
    record_schema = build_struct(build_struct(reason=STRING, record_no=LONG), schema)
    arrow_schema = to_arrow_schema(record_schema)
    data_schema = to_arrow_schema(schema)

    def to_records(table: pa.Table | None) -> pa.Table:
        if table is None:
            return pa.Table.from_pylist([{"reason": "unreadable"}], arrow_schema)
        metadata = [
            pa.nulls(len(table), pa.string()),
            pa.array(np.arange(1, len(table) + 1)),
        ]
        return pa.Table.from_arrays(
            metadata + [_get_column_or_nulls(table, field) for field in data_schema],
            schema=arrow_schema,
        )

    return _explode_records(files, record_schema, to_records)


def parse_keyed_parquet(files: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Like `parse_parquet`, but with each record's 0-based `list_position` and its file's `row_count`.

    A file is rejected entirely if any record has a null key (`null_key`). Rejected files, unreadable files and files
    without records produce one row with a null position. On a file's first record, `absent_columns` lists the
    columns that are missing or have a mismatched type.
    """
    record_schema = build_struct(
        build_struct(
            reason=STRING,
            row_count=INT,
            list_position=INT,
            absent_columns=ArrayType(STRING),
        ),
        schema,
    )
    arrow_schema = to_arrow_schema(record_schema)
    data_schema = to_arrow_schema(schema)

    def to_records(table: pa.Table | None) -> pa.Table:
        if table is None:
            return pa.Table.from_pylist([{"reason": "unreadable"}], arrow_schema)
        if _get_column_or_nulls(table, data_schema.field(key)).null_count:
            return pa.Table.from_pylist([{"reason": "null_key"}], arrow_schema)
        if not (row_count := len(table)):
            return pa.Table.from_pylist([{"row_count": 0}], arrow_schema)
        metadata = [
            pa.nulls(row_count, pa.string()),
            np.full(row_count, row_count, np.int32),
            np.arange(row_count, dtype=np.int32),
        ]
        absent_columns = [
            [field.name for field in data_schema if _find_column(table, field) is None]
        ] + [None] * (row_count - 1)
        data_columns = [_get_column_or_nulls(table, field) for field in data_schema]
        return pa.Table.from_arrays(
            [*metadata, absent_columns, *data_columns], schema=arrow_schema
        )

    return _explode_records(files, record_schema, to_records)


def _explode_records(
    files: DataFrame,
    record_schema: StructType,
    to_records: Callable[[pa.Table | None], pa.Table],
) -> DataFrame:
    """Explode each file into the rows that `to_records` returns for its decoded `content`, passing other columns through."""

    def build_output_batches(
        passthrough: pa.RecordBatch, tables: Mapping[int, pa.Table]
    ) -> list[pa.RecordBatch]:
        file_rows = passthrough.take(
            np.repeat(list(tables), [len(table) for table in tables.values()])
        )
        records = pa.concat_tables(tables.values()).combine_chunks()
        combined = pa.table(
            file_rows.columns + records.columns,
            file_rows.column_names + records.column_names,
        )
        return combined.to_batches(max_chunksize=RECORDS_PER_BATCH)

    def read_batches(batches: Batches) -> Batches:
        for batch in batches:
            passthrough = batch.drop_columns(["content"])
            tables = {}
            buffered_rows = 0
            for index, content in enumerate(batch["content"]):
                tables[index] = to_records(_decode_parquet(content.as_py()))
                buffered_rows += len(tables[index])
                if buffered_rows >= RECORDS_PER_BATCH or index == len(batch) - 1:
                    yield from build_output_batches(passthrough, tables)
                    tables, buffered_rows = {}, 0

    return files.mapInArrow(
        read_batches, build_struct(files.drop("content").schema, record_schema)
    )


def _decode_parquet(content: bytes) -> pa.Table | None:
    try:
        table = pq.ParquetFile(
            pa.BufferReader(content), coerce_int96_timestamp_unit="us"
        ).read(use_threads=False)
        table.validate(full=True)
    except (pa.ArrowException, OSError, ValueError):
        return None
    return table


def _get_column_or_nulls(
    table: pa.Table, field: pa.Field
) -> pa.Array | pa.ChunkedArray:
    column = _find_column(table, field)
    return (
        pa.nulls(len(table), field.type)
        if column is None
        else column.cast(field.type, safe=False)
    )


def _find_column(table: pa.Table, field: pa.Field) -> pa.ChunkedArray | None:
    """Find a column by the field's name and type. Spark has no time type, so string fields accept time columns as HH:mm:ss."""
    for column in map(table.column, table.schema.get_all_field_indices(field.name)):
        if _to_logical_type(column.type) == _to_logical_type(field.type):
            return column
        if pa.types.is_time(column.type) and pa.types.is_string(field.type):
            return column.cast(pa.time32("s"), safe=False)
    return None


def _to_logical_type(data_type: pa.DataType) -> pa.DataType:
    """Normalize an Arrow type by removing writer-specific encoding details."""
    if pa.types.is_dictionary(data_type):
        return _to_logical_type(data_type.value_type)
    if pa.types.is_large_string(data_type) or pa.types.is_string_view(data_type):
        return pa.string()
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    if pa.types.is_time(data_type):
        return pa.time64("us")
    return pa.date32() if pa.types.is_date(data_type) else data_type


def _layout(content: bytes) -> dict | None:
    # SQL types for target tables. All other types, including numeric ones, map to TEXT.
    sql_types = {
        pa.bool_(): "BOOLEAN",
        pa.timestamp("us"): "TIMESTAMPTZ",
        pa.date32(): "DATE",
        pa.time64("us"): "TIME",
    }
    table = _decode_parquet(content)
    if table is None:
        return None
    columns = [
        (field.name, sql_types.get(_to_logical_type(field.type), "TEXT"))
        for field in table.schema
    ]
    return {"row_count": len(table), "columns": columns}
