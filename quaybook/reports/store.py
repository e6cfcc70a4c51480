"""Object store reports: file inventory, reconciliation with the ledger, and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    expr,
    get,
    isnull,
    size,
    split,
    when,
)

from quaybook.functions.naming import LAYERS
from quaybook.operators.jobs import LANDED
from quaybook.sources.json_text import json_paths
from quaybook.sources.stored import read_stored_files
from quaybook.storage.raw_store import add_size_and_hash

PATH_COMPONENTS = ("source_system", "endpoint", "layer", "file_name")
# Findings that indicate a file was lost or modified after landing.
INTEGRITY_ERRORS = ("missing", "size_mismatch", "hash_mismatch")


def listing(objects: DataFrame, folder: str | None = None) -> DataFrame:
    """List the files directly under all raw and clean folders, or under one `{source}/{endpoint}/{layer}` folder.

    `objects` must already have the size column from `add_size_and_hash`, as a lake's objects do. No content is read.
    """
    if folder is not None:
        objects = objects.filter(col("file_path").startswith(f"{folder}/"))
    path_parts = split("file_path", "/")
    matches_layout = (size(path_parts) == len(PATH_COMPONENTS)) & ~array_contains(
        path_parts, ""
    )
    files = objects.filter(matches_layout).select(
        "file_path",
        *(
            get(path_parts, index).alias(name)
            for index, name in enumerate(PATH_COMPONENTS)
        ),
        "size_bytes",
        "content_type",
        "stored_at",
    )
    return files.filter(col("layer").isin(*LAYERS))


def reconcile_store(jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """Return a finding for each job and orphaned object. Content is hashed before the join to avoid shuffling it."""
    object_metadata = add_size_and_hash(objects).selectExpr(
        "file_path", "size_bytes AS stored_size", "stored_hash"
    )
    is_landed = expr(LANDED)
    finding = (
        when(isnull("bronze_status"), "orphan")
        .when(isnull("stored_size") & is_landed, "missing")
        .when(isnull("stored_size"), "not_landed")
        .when(col("stored_size") != col("bytes_size"), "size_mismatch")
        .when(col("stored_hash") != col("content_hash"), "hash_mismatch")
        .when(~is_landed, "unconfirmed")
        .otherwise("ok")
    )
    return (
        jobs.join(object_metadata, "file_path", "full")
        .select(
            "file_path",
            "ingestion_id",
            "bronze_status",
            finding.alias("finding"),
            "stored_size",
            "stored_hash",
        )
        .fillna("", "ingestion_id")
    )


def profile_schema_drift(jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """Profile each path and type in landed JSON files per endpoint, with counts and first and last seen times."""
    landed_jobs = jobs.filter(LANDED).filter("file_type = 'json'")
    return (
        read_stored_files(
            landed_jobs, objects, "endpoint", "created_at", parse=json_paths
        )
        .groupBy("endpoint", "json_path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count("*").alias("files"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )


def summarize_clean_folders(exported_events: DataFrame) -> DataFrame:
    """Summarize the file counts, event counts and date range of each clean folder from exported rows."""
    return exported_events.groupBy("folder").agg(
        count_distinct("ingestion_id").alias("source_files"),
        count("*").alias("event_rows"),
        count_distinct("event_id").alias("distinct_events"),
        F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
    )
