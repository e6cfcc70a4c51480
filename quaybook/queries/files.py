"""Jobs that read, list, compact and export stored files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quaybook.functions.naming import byte_count, content_hash
from quaybook.functions.times import utc_day
from quaybook.operators.jobs import (
    LANDED,
    PENDING_SILVER,
    WORK_ITEM_COLUMNS,
    filter_by_endpoint,
)
from quaybook.operators.keyed import filter_new_rows
from quaybook.plans import housekeeping
from quaybook.plans.download import download_batches
from quaybook.plans.lake import Lake
from quaybook.reports import store
from quaybook.runtime.scratch import materialize
from quaybook.schemas import PARQUET_EXPORT_SCHEMA
from quaybook.sources.csv_files import explode_cells, explode_headers, parse_csv
from quaybook.sources.formats import compute_file_shapes
from quaybook.sources.parquet_files import parse_parquet
from quaybook.sources.tables import read_table, read_tables
from quaybook.storage.raw_store import add_size_and_hash


def _read_files_by_extension(
    spark: SparkSession, data_dir: str, extension: str
) -> DataFrame:
    objects = read_table(spark, data_dir, "raw_objects")
    return objects.filter(col("file_path").endswith(f".{extension}")).select(
        "file_path", "content"
    )


def _filter_readable_files(lake: Lake, parsed: DataFrame) -> DataFrame:
    """Return the rows from successfully parsed files and report the unreadable files."""
    parsed = materialize(parsed)
    lake.report(
        "unreadable_files", parsed.filter("reason IS NOT NULL").select("file_path")
    )
    return parsed.filter("reason IS NULL").drop("reason")


def waiting_silver_files(
    spark: SparkSession, data_dir: str, endpoint: str = "events"
) -> DataFrame:
    """Return an endpoint's pending silver work items with their file content, which is null if the file is missing."""
    lake = Lake.working_copy(spark, data_dir, "job_ledger", "raw_objects")
    pending_jobs = (
        filter_by_endpoint(lake.ledger.read(), endpoint.lower())
        .filter(PENDING_SILVER)
        .select(*WORK_ITEM_COLUMNS)
    )
    fetched_files = lake.store.fetch(pending_jobs).select(
        *WORK_ITEM_COLUMNS, "content_type", "content"
    )
    missing_files = filter_new_rows(
        lake.store.paths(near=pending_jobs), pending_jobs, ["file_path"]
    )
    return fetched_files.unionByName(missing_files, allowMissingColumns=True)


def download_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download each batch requested by operators and check its content against the hash recorded at ingestion."""
    lake = Lake.working_copy(spark, data_dir, "job_ledger", "raw_objects")
    return download_batches(lake, read_table(spark, data_dir, "retry_requests"))


def load_files_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed file according to its format and return the outcome and the file's shape."""
    jobs, objects = read_tables(spark, data_dir, "job_ledger", "raw_objects")
    return compute_file_shapes(jobs.filter(LANDED), objects)


def load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell of the stored CSV files as a string with its original header. Unreadable files are reported."""
    parsed = parse_csv(_read_files_by_extension(spark, data_dir, "csv"))
    return explode_cells(
        _filter_readable_files(Lake.working_copy(spark, data_dir), parsed)
    )


def load_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored Parquet files into one DataFrame, even if their schemas differ. Unreadable files are reported."""
    parsed = parse_parquet(
        _read_files_by_extension(spark, data_dir, "parquet"), PARQUET_EXPORT_SCHEMA
    )
    return _filter_readable_files(Lake.working_copy(spark, data_dir), parsed)


def snake_case_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snake_case name of each stored CSV header and flag name collisions within a file."""
    return explode_headers(parse_csv(_read_files_by_extension(spark, data_dir, "csv")))


def list_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in all of the store's raw and clean folders."""
    return store.listing(add_size_and_hash(read_table(spark, data_dir, "raw_objects")))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store against the ledger, classifying files as missing, corrupt, unconfirmed, orphaned or intact."""
    return store.reconcile_store(
        *read_tables(spark, data_dir, "job_ledger", "raw_objects")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the landed JSON files: each field, its types, and when each was first seen."""
    return store.profile_schema_drift(
        *read_tables(spark, data_dir, "job_ledger", "raw_objects")
    )


def compact_raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed files into one bronze table and return each file's size and hash as read back from it."""
    lake = Lake.working_copy(spark, data_dir)
    return housekeeping.compact_raw_files(
        lake, *read_tables(spark, data_dir, "job_ledger", "raw_objects")
    ).select(
        "ingestion_id",
        "source_system",
        "endpoint",
        "file_path",
        "content_type",
        utc_day("stored_at").alias("stored_day"),
        byte_count("content").alias("size_bytes"),
        content_hash("content").alias("stored_hash"),
    )


def export_clean_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows from processed event pages to each source's clean folder and summarize the output."""
    lake = Lake.working_copy(spark, data_dir)
    clean_zone = housekeeping.export_clean_events(
        lake, *read_tables(spark, data_dir, "job_ledger", "raw_objects")
    )
    return store.summarize_clean_folders(clean_zone.read())


def create_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table per source from its Parquet file schemas and return the columns with their SQL types."""
    lake = Lake.working_copy(spark, data_dir)
    return housekeeping.create_export_tables(
        lake, *read_tables(spark, data_dir, "job_ledger", "raw_objects")
    )
