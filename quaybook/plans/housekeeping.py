"""Maintenance tasks: compact raw files, publish clean rows, and create tables for Parquet exports."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, inline, when
from pyspark.sql.types import StructType

from quaybook.functions.naming import folder_name, folder_text
from quaybook.operators.jobs import LANDED, PROCESSED, filter_by_endpoint
from quaybook.operators.keyed import filter_new_rows
from quaybook.plans.lake import Lake
from quaybook.runtime.scratch import materialize
from quaybook.schemas import (
    BOOLEAN,
    DATE,
    RAW_OBJECT_SCHEMA,
    STRING,
    TIMESTAMP,
    build_struct,
)
from quaybook.sources.parquet_files import describe_parquet
from quaybook.sources.stored import join_objects, read_stored_events, read_stored_files
from quaybook.storage.clean_zone import CleanZone

BRONZE_FILE_SCHEMA = build_struct(
    build_struct(ingestion_id=STRING),
    RAW_OBJECT_SCHEMA,
    source_system=STRING,
    endpoint=STRING,
)
BRONZE_PARTITION_COLUMNS = ("source_system", "endpoint")

# The Spark type used to store each SQL type.
STORAGE_TYPES = {
    "TEXT": STRING,
    "BOOLEAN": BOOLEAN,
    "TIMESTAMPTZ": TIMESTAMP,
    "DATE": DATE,
    "TIME": STRING,
}


def compact_raw_files(lake: Lake, jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """Append landed jobs' objects to `bronze_files`, partitioned by source and endpoint, and return the table's rows.

    The copy is incremental: jobs already in the table are skipped.
    """
    table = lake.table(
        "bronze_files", BRONZE_FILE_SCHEMA, ["ingestion_id"], BRONZE_PARTITION_COLUMNS
    )
    partition_columns = (
        folder_name(name).alias(name) for name in BRONZE_PARTITION_COLUMNS
    )
    landed_jobs = jobs.filter(LANDED).select(
        "ingestion_id", "file_path", *partition_columns
    )

    def select_new_files(existing: DataFrame) -> DataFrame:
        # Rebalance to get evenly sized files in each partition, regardless of skew.
        return join_objects(
            filter_new_rows(existing, landed_jobs, table.key), objects
        ).hint("rebalance", *BRONZE_PARTITION_COLUMNS)

    table.append(select_new_files)
    return table.read().withColumns(
        {name: folder_text(name) for name in BRONZE_PARTITION_COLUMNS}
    )


def export_clean_events(lake: Lake, jobs: DataFrame, objects: DataFrame) -> CleanZone:
    """Publish all events from processed pages to each source's clean zone folder, overwriting the previous export."""
    zone = CleanZone(lake.spark, f"{lake.root}/clean_zone", "events")
    events = read_stored_events(
        filter_by_endpoint(jobs, "events").filter(PROCESSED),
        objects,
        "source_system",
        "ingestion_id",
    )
    zone.publish(events.drop("list_position"))
    return zone


def create_export_tables(
    lake: Lake, jobs: DataFrame, objects: DataFrame, key: str = "event_id"
) -> DataFrame:
    """Infer each source's schema from its Parquet files and create `exports_{source}` if it does not exist.

    Return the inferred columns. A column with conflicting types across files falls back to TEXT.
    """
    export_jobs = jobs.filter(LANDED).filter("file_type = 'parquet'")
    types_match = F.min("sql_type") == F.max("sql_type")
    columns = materialize(
        describe_parquet(
            read_stored_files(export_jobs, objects, "source_system", "ingestion_id")
        )
        .select("source_system", "ingestion_id", inline("columns"))
        .groupBy("source_system", "column_name")
        .agg(
            when(types_match, F.min("sql_type")).otherwise("TEXT").alias("sql_type"),
            (col("column_name") == key).alias("primary_key"),
            count_distinct("ingestion_id").alias("files"),
        )
    )
    # The table definitions are safe to collect: one row per source and column, regardless of file count.
    schemas = defaultdict(StructType)
    for source, column_name, sql_type in sorted(
        columns.select("source_system", "column_name", "sql_type").collect()
    ):
        schemas[f"exports_{source}"].add(
            column_name, STORAGE_TYPES[sql_type], metadata={"sql_type": sql_type}
        )
    for table_name, schema in schemas.items():
        if lake.existing_table(table_name) is None:
            lake.table(table_name, schema, [key] if key in schema.names else [])
    return columns
