"""Read input tables from a data directory that holds one `NAME.parquet` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaybook import schemas

TABLE_SCHEMAS = {
    "feeds": schemas.FEED_SCHEMA,
    "feed_polls": schemas.FEED_POLL_SCHEMA,
    "api_responses": schemas.RESPONSE_SCHEMA,
    "job_ledger": schemas.LEDGER_SCHEMA,
    "raw_objects": schemas.RAW_OBJECT_SCHEMA,
    "event_pages": schemas.LOADED_PAGE_SCHEMA,
    "silver_events": schemas.EVENT_SCHEMA,
    "stage_loads": schemas.STAGE_LOAD_SCHEMA,
    "staged_events": schemas.STAGED_EVENT_SCHEMA,
    "job_calls": schemas.CALL_SCHEMA,
    "retry_requests": schemas.RETRY_REQUEST_SCHEMA,
}

# Input size limit per micro-batch when a stream is catching up on a backlog.
MICRO_BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema, oldest files first."""
    # The streaming file source rejects a path to a single file, but accepts a glob pattern that matches one.
    glob_pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
        .parquet(glob_pattern)
    )
