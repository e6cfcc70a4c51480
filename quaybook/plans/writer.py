"""Write staged rows to tables in append, upsert or replace mode, enforcing primary key constraints."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.types import StructType

from quaybook.functions.naming import folder_name
from quaybook.operators.columns import select_by_name
from quaybook.operators.keyed import (
    filter_new_rows,
    fill_missing_columns,
    first_per_key,
    has_non_null_key,
    find_key_violations,
    last_per_key,
)
from quaybook.operators.loads import (
    APPEND,
    REPLACE,
    UPSERT,
    WRITE_MODES,
    check_loads,
    drop_conflicting_appends,
    compute_net_rows,
    join_staged_rows,
    drop_superseded_loads,
)
from quaybook.plans.lake import Lake
from quaybook.runtime.scratch import materialize, save, scratch_scope
from quaybook.schemas import (
    EVENT_SCHEMA,
    LOAD_ORDER,
    LONG,
    STAGE_LOAD_SCHEMA,
    build_struct,
)
from quaybook.storage.table import Table

LOADED_EVENT_SCHEMA = build_struct(build_struct(load_id=LONG), EVENT_SCHEMA)
MAX_CONCURRENT_TARGETS = 8


class PrimaryKeyViolationError(ValueError):
    """Raised when rows would violate the target's primary key. Nothing is written."""


def write(
    lake: Lake,
    target: Table,
    staged: DataFrame,
    mode: str,
    *,
    order: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> None:
    """Atomically write staged rows to a table by its primary key.

    `append` inserts only new keys, `upsert` also updates existing keys, and `replace` overwrites the table.
    With `order`, rows are deduplicated by key: `append` keeps the first row and the other modes keep the last.
    Rows with a null key are reported and dropped. Without `order`, a null or duplicate key raises
    `PrimaryKeyViolationError`. Only `columns` are written (default: all); the others keep their values or are null.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    if mode == UPSERT and not target.key:
        raise ValueError("an upsert needs a target with a key")
    columns = target.schema.names if columns is None else list(columns)
    if not set(target.key) <= set(columns) <= set(target.schema.names):
        raise ValueError(
            f"the written columns must include the key {target.key} and exist in the target"
        )

    rows = select_by_name(staged, [*columns, *order])
    if target.key and order:
        lake.report("rows_without_key", staged.filter(~has_non_null_key(target.key)))
        deduplicate = first_per_key if mode == APPEND else last_per_key
        rows = deduplicate(rows.filter(has_non_null_key(target.key)), target.key, order)
    elif target.key and (violation := find_key_violations(rows, target.key).first()):
        raise PrimaryKeyViolationError(
            f"null or repeated key in the rows for {target.path}: {violation.asDict()}"
        )
    _write_to_target(target, select_by_name(rows, columns), mode)


def upsert_loads(
    lake: Lake, target: Table, loads: DataFrame, staged: DataFrame
) -> None:
    """Apply queued upserts to one table in order. Loads that violate the primary key are rejected and reported."""
    (key,) = target.key
    with scratch_scope(lake.spark):
        accepted_loads = _filter_accepted_loads(
            lake, check_loads(loads, staged, key).filter(col("write_mode") == UPSERT)
        )
        rows = select_by_name(
            join_staged_rows(accepted_loads.select(*LOAD_ORDER), staged),
            [*target.schema.names, *LOAD_ORDER],
        )
        target.upsert(last_per_key(rows, target.key, LOAD_ORDER))


def apply_load_queue(
    lake: Lake,
    loads: DataFrame,
    staged: DataFrame,
    schema: StructType = LOADED_EVENT_SCHEMA,
    key: str = "event_id",
) -> dict[str, Table]:
    """Apply each load to its target using its write mode, creating missing tables. Return the tables by name.

    Equivalent to applying the loads sequentially, but the net changes are computed in a single pass
    and each target is written once. Rejected loads are skipped and reported.
    """
    with scratch_scope(lake.spark):
        accepted_loads = _filter_accepted_loads(
            lake, check_loads(loads, staged, key).filter("verdict <> 'unknown_load'")
        )
        effective_loads = materialize(drop_superseded_loads(accepted_loads))
        net_rows = compute_net_rows(
            join_staged_rows(effective_loads, staged), schema.names, key
        ).withColumn("folder", folder_name("target_table"))
        net_rows = save(net_rows, partition_by=["folder"]).rows

        def apply_write_plan(plan: Row) -> Table:
            target = lake.table(plan.target_table, schema, [key])
            rows = net_rows.filter(col("folder") == plan.folder)
            if plan.replaced:
                target.replace(rows)
            else:
                target.upsert(
                    lambda current: drop_conflicting_appends(current, rows, key)
                )
            return target

        # Collects one row per target table to the driver.
        target_modes = loads.select("target_table").unionByName(
            effective_loads, allowMissingColumns=True
        )
        write_plans = target_modes.groupBy("target_table").agg(
            folder_name("target_table").alias("folder"),
            bool_or(col("write_mode") == REPLACE).alias("replaced"),
        )
        with ThreadPoolExecutor(MAX_CONCURRENT_TARGETS) as pool:
            wrap_thread_target = inheritable_thread_target(lake.spark)
            futures = {
                plan.target_table: pool.submit(
                    wrap_thread_target(apply_write_plan), plan
                )
                for plan in write_plans.collect()
            }
            return {name: future.result() for name, future in futures.items()}


def _write_to_target(target: Table, rows: DataFrame, mode: str) -> None:
    """Write rows in the given mode. Rows must be unique by key and may have a subset of the target's columns."""
    missing_fields = [
        field for field in target.schema if field.name not in rows.columns
    ]
    padded_rows = rows.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
    if mode == REPLACE:
        target.replace(padded_rows)
    elif not target.key:
        target.append(padded_rows)
    elif mode == APPEND or set(rows.columns) == set(target.key):
        target.append(lambda current: filter_new_rows(current, padded_rows, target.key))
    elif missing_fields:
        target.upsert(lambda current: fill_missing_columns(current, rows, target.key))
    else:
        target.upsert(rows)


def _filter_accepted_loads(lake: Lake, validated_loads: DataFrame) -> DataFrame:
    """Return the accepted loads and report the rejected ones with their validation results."""
    validated_loads = materialize(
        validated_loads.select(*STAGE_LOAD_SCHEMA.names, "verdict")
    )
    lake.report("refused_loads", validated_loads.filter("verdict <> 'ok'"))
    return validated_loads.filter("verdict = 'ok'").drop("verdict")
