"""Validate queued loads against the primary key and compute their net changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    max_by,
    struct,
    unix_micros,
    when,
)

from quaybook.functions.values import differing_fields
from quaybook.operators.joins import join_lookup, prefilter_by_batch_keys
from quaybook.operators.keyed import last_per_key
from quaybook.schemas import EVENT_COLUMNS, LOAD_ORDER, STAGING_ORDER

APPEND, UPSERT, REPLACE = WRITE_MODES = ("append", "upsert", "replace")


def check_loads(
    loads: DataFrame, staged: DataFrame, key: str = "event_id"
) -> DataFrame:
    """Validate each load that is queued or has staged rows, returning its columns, key counts and `verdict`.

    The verdict is the first match among `unknown_load`, `bad_mode`, `null_key`, `repeated_key` (skipped
    for appends) and `ok`. A row that was staged twice counts once.
    """
    # The verdict does not depend on the distinct count, so callers that select only the verdict avoid its shuffle.
    key_stats = staged.groupBy("load_id", key).agg(
        count_distinct("row_id").alias("key_rows"),
        (F.min("row_id") < F.max("row_id")).alias("repeats"),
    )
    counts = {
        "staged_rows": F.sum("key_rows"),
        "null_keys": F.sum(when(isnull(key), F.col("key_rows"))),
        "distinct_keys": F.count(key),
        "repeated_keys": count_if(isnotnull(key) & F.col("repeats")),
    }
    load_stats = key_stats.groupBy("load_id").agg(
        bool_or(isnull(key)).alias("has_null_key"),
        *(count.alias(name) for name, count in counts.items()),
    )
    mode = F.col("write_mode")
    verdict = (
        when(isnull("submitted_at"), "unknown_load")
        .when(mode.isNull() | ~mode.isin(*WRITE_MODES), "bad_mode")
        .when(F.col("has_null_key"), "null_key")
        .when((F.col("repeated_keys") > 0) & (mode != APPEND), "repeated_key")
        .otherwise("ok")
    )
    loads_with_stats = loads.join(load_stats, "load_id", "full").fillna(0, list(counts))
    return loads_with_stats.withColumn("verdict", verdict).drop("has_null_key")


def join_staged_rows(loads: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the staged rows of the given loads, joined with their load's columns."""
    return join_lookup(staged, loads, ["load_id"], "inner", salt_by=["row_id"])


def drop_superseded_loads(loads: DataFrame) -> DataFrame:
    """Drop accepted loads that are superseded by a later replace of the same target table."""
    order = struct(*LOAD_ORDER)
    last_replaces = (
        loads.filter(F.col("write_mode") == REPLACE)
        .groupBy("target_table")
        .agg(F.max(order).alias("wipe"))
    )
    joined = join_lookup(
        loads, last_replaces, ["target_table"], "left", salt_by=["load_id"]
    )
    return joined.filter(isnull("wipe") | (order >= F.col("wipe"))).drop("wipe")


def compute_net_rows(
    load_rows: DataFrame, columns: Sequence[str], key: str = "event_id"
) -> DataFrame:
    """Return the final row for each target and key, as if the non-superseded loads were applied in order.

    Keep the row from the last load that `overwrites` (an upsert or a replace), falling back to the first
    appended row. This resolves a queue of any length in a single aggregation.
    """
    overwrites = F.col("write_mode") != APPEND
    sort_columns = (
        unix_micros("submitted_at"),
        F.col("load_id"),
        unix_micros("staged_at"),
        F.col("row_id"),
    )
    # Bitwise NOT reverses the sort order, so the earliest row ranks highest among appends.
    rank = struct(
        overwrites,
        *(when(overwrites, col).otherwise(bitwise_not(col)) for col in sort_columns),
    )
    value_struct = struct(
        overwrites.alias("overwrites"), *(name for name in columns if name != key)
    )
    net_rows = load_rows.groupBy("target_table", key).agg(
        max_by(value_struct, rank).alias("winner")
    )
    return net_rows.select("target_table", key, "winner.*")


def drop_conflicting_appends(
    target: DataFrame, net_rows: DataFrame, key: str = "event_id"
) -> DataFrame:
    """Drop appended net rows whose key already exists in the target."""
    existing_keys = prefilter_by_batch_keys(net_rows, target.select(key), [key]).toDF(
        "held_key"
    )
    return net_rows.join(
        existing_keys,
        (F.col(key) == F.col("held_key")) & ~F.col("overwrites"),
        "left_anti",
    )


def classify_upsert_changes(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Classify the effect of an upsert on each staged event key as `insert`, `update` or `unchanged`."""
    valid_rows = staged.filter("event_id IS NOT NULL")
    event = struct(*EVENT_COLUMNS)
    superseded_counts = valid_rows.groupBy("event_id").agg(
        (count_distinct("row_id") - 1).alias("superseded_rows")
    )
    change_type = (
        when(isnull("old"), "insert")
        .when(equal_null("old", "new"), "unchanged")
        .otherwise("update")
    )
    return (
        last_per_key(valid_rows.drop("load_id"), ["event_id"], STAGING_ORDER)
        .select("event_id", "row_id", event.alias("new"))
        .join(superseded_counts, "event_id")
        .join(target.select("event_id", event.alias("old")), "event_id", "left")
        .withColumn("change_type", change_type)
        .select(
            "event_id",
            "row_id",
            "change_type",
            when(
                F.col("change_type") == "update",
                differing_fields("old", "new", EVENT_COLUMNS),
            ).alias("changed_columns"),
            F.col("old.status_code").alias("old_status_code"),
            F.col("new.status_code").alias("new_status_code"),
            "superseded_rows",
        )
    )
