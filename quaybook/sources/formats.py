"""Load JSON, CSV and Parquet files, dispatching on file type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import MapType, StructType, VariantType

from quaybook.schemas import STRING
from quaybook.sources.csv_files import parse_csv
from quaybook.sources.json_pages import parse_json
from quaybook.sources.parquet_files import describe_parquet
from quaybook.sources.stored import read_stored_files

# Each JSON file is a single document. CSV files have a header, RFC 4180 quoting and only string columns.
READER_OPTIONS = {
    "json": {"multiLine": "true", "mode": "FAILFAST"},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "enforceSchema": "false",
    },
    "parquet": {},
}


def load_files(
    spark: SparkSession, path: str, file_type: str, schema: StructType | None = None
) -> DataFrame:
    """Read files that share a type and schema with Spark's built-in reader. Raise ValueError for an unsupported type."""
    if file_type not in READER_OPTIONS:
        raise ValueError(
            f"unsupported file type {file_type!r}; expected one of {sorted(READER_OPTIONS)}"
        )
    return spark.read.load(
        path, format=file_type, schema=schema, **READER_OPTIONS[file_type]
    )


def compute_file_shapes(jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """Parse each job's object according to its `file_type`, and return the `outcome` and the row and column counts."""
    is_supported = col("file_type").isin(*READER_OPTIONS)
    extension = substring_index("file_path", ".", -1)

    def parse_by_extension(files: DataFrame) -> DataFrame:
        return _with_shapes(files.withColumn("file_type", extension))

    # A file whose extension matches its job's file type can be parsed before the join. Paths written by bronze always match.
    extension_matches = col("file_type") == extension
    matched = read_stored_files(
        jobs.filter(is_supported & extension_matches),
        objects,
        "ingestion_id",
        parse=parse_by_extension,
    )
    mismatched = _with_shapes(
        read_stored_files(
            jobs.filter(is_supported & ~extension_matches),
            objects,
            "ingestion_id",
            "file_type",
        )
    )
    shapes = matched.unionByName(mismatched).withColumn("found", lit(True))

    outcome = (
        when(~is_supported, "unsupported")
        .when(isnull("found"), "missing")
        .when(isnull("shape"), "unreadable")
        .otherwise("loaded")
    )
    jobs_with_shapes = jobs.join(shapes, "ingestion_id", "left")
    return jobs_with_shapes.select(
        "ingestion_id", "file_type", outcome.alias("outcome"), "shape.*"
    )


def _with_shapes(files: DataFrame) -> DataFrame:
    """Replace `file_type` and `content` with the file's `shape`."""
    # Route the content into one column per file type and replace each with its shape, so the files are scanned only once.
    shape_fns = {
        "csv": _with_csv_shape,
        "json": _with_json_shape,
        "parquet": _add_parquet_shape,
    }
    content_by_type = {
        name: when(col("file_type") == name, col("content")) for name in shape_fns
    }
    files = files.withColumns(content_by_type).drop("file_type", "content")
    for name, shape_fn in shape_fns.items():
        files = (
            shape_fn(files.withColumnRenamed(name, "content"))
            .withColumnRenamed("shape", name)
            .select(files.columns)
        )
    return files.withColumn("shape", coalesce(*shape_fns)).drop(*shape_fns)


def _with_json_shape(files: DataFrame) -> DataFrame:
    documents = parse_json(files, MapType(STRING, VariantType()))
    return documents.withColumn("shape", _build_shape(lit(1), "document"))


def _with_csv_shape(files: DataFrame) -> DataFrame:
    return parse_csv(files).withColumn("shape", _build_shape(size("records"), "header"))


def _add_parquet_shape(files: DataFrame) -> DataFrame:
    return describe_parquet(files).withColumn(
        "shape", _build_shape(col("row_count"), "columns")
    )


def _build_shape(row_count: Column, fields_column: str) -> Column:
    """Build a struct of row and column counts, or null for a file whose columns could not be read."""
    counts = struct(
        row_count.cast("long").alias("row_count"),
        size(fields_column).alias("column_count"),
    )
    return when(isnotnull(fields_column), counts)
