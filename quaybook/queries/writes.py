"""Jobs that validate staged events and write them in each write mode."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quaybook.operators.loads import (
    APPEND,
    REPLACE,
    UPSERT,
    check_loads,
    classify_upsert_changes,
)
from quaybook.plans.lake import Lake
from quaybook.plans.writer import (
    LOADED_EVENT_SCHEMA,
    apply_load_queue,
    upsert_loads,
    write,
)
from quaybook.runtime.scratch import create_empty_df
from quaybook.schemas import EVENT_SCHEMA, STAGING_ORDER, STRING, build_struct
from quaybook.sources.tables import read_table, read_tables

SCHEDULE_COLUMNS = (
    "event_id",
    "local_date",
    "local_time",
    "event_datetime",
    "status_code",
)


def _write_staged(
    spark: SparkSession,
    data_dir: str,
    mode: str,
    key: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    lake = Lake.working_copy(spark, data_dir, "silver_events")
    target = lake.table("silver_events", EVENT_SCHEMA, key)
    write(
        lake,
        target,
        read_table(spark, data_dir, "staged_events"),
        mode,
        order=STAGING_ORDER,
        columns=columns,
    )
    return target.read()


def write_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the earliest staged row for each new event and return the silver table."""
    return _write_staged(spark, data_dir, APPEND, ["event_id"])


def write_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged row for each event and return the silver table."""
    return _write_staged(spark, data_dir, UPSERT, ["event_id"])


def write_upsert_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = SCHEDULE_COLUMNS,
    key: str = "event_id",
) -> DataFrame:
    """Upsert only the given columns (event schedule and status by default) and return the silver table."""
    return _write_staged(spark, data_dir, UPSERT, [key], columns)


def write_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the silver table with all staged rows, without a primary key, and return the table."""
    return _write_staged(spark, data_dir, REPLACE, [])


def write_upsert_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the upsert loads and return the silver table. A load that violates the primary key is rejected in full."""
    lake = Lake.working_copy(spark, data_dir, "silver_events")
    target = lake.table("silver_events", EVENT_SCHEMA, ["event_id"])
    upsert_loads(
        lake, target, *read_tables(spark, data_dir, "stage_loads", "staged_events")
    )
    return target.read()


def write_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each queued load to its target table using its write mode and return the union of the target tables."""
    lake = Lake.working_copy(spark, data_dir)
    targets = apply_load_queue(
        lake, *read_tables(spark, data_dir, "stage_loads", "staged_events")
    )
    target_dfs = (
        table.read().select(lit(name).alias("target_table"), "*")
        for name, table in targets.items()
    )
    return reduce(
        DataFrame.union,
        target_dfs,
        create_empty_df(
            spark, build_struct(build_struct(target_table=STRING), LOADED_EVENT_SCHEMA)
        ),
    )


def staging_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's key counts and whether it passes write mode and primary key validation."""
    validation_results = check_loads(
        *read_tables(spark, data_dir, "stage_loads", "staged_events")
    )
    return validation_results.drop("target_table", "submitted_at")


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed for downstream consumers: events an upsert would insert or update, with changed columns."""
    return classify_upsert_changes(
        *read_tables(spark, data_dir, "silver_events", "staged_events")
    )
