"""Key-based operations: deduplicating rows and merging a batch into a target table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, max_by, min_by, struct

from quaybook.functions.values import quoted
from quaybook.operators.columns import select_by_name
from quaybook.operators.joins import prefilter_by_batch_keys


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the entire first row for each key, sorted by the `order` columns ascending with nulls first."""
    return _deduplicate_by_key(rows, key, order, min_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the entire last row for each key, sorted by the `order` columns ascending with nulls first."""
    return _deduplicate_by_key(rows, key, order, max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Partial aggregation runs before the shuffle, so even a hot key shuffles only one row per task.
    value_struct = _struct([name for name in rows.columns if name not in key])
    deduplicated = rows.groupBy(*map(quoted, key)).agg(
        agg_func(value_struct, _struct(order)).alias("_row")
    )
    return deduplicated.select(*map(quoted, key), "_row.*")


def has_non_null_key(key: Sequence[str]) -> Column:
    """Check whether all key columns are non-null."""
    return reduce(and_, (isnotnull(quoted(name)) for name in key))


def find_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return null or duplicate primary key values, with their row counts in `uses`."""
    key_counts = rows.groupBy(*map(quoted, key)).agg(count("*").alias("uses"))
    return key_counts.filter((col("uses") > 1) | ~has_non_null_key(key))


def filter_new_rows(
    target: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows to append: those whose key is not in the target."""
    return rows.join(
        prefilter_by_batch_keys(rows, select_by_name(target, key), key),
        list(key),
        "left_anti",
    )


def upsert_rows(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the target after upserting `rows`, which must be unique by key."""
    unchanged_rows = target.join(rows, list(key), "left_anti")
    return select_by_name(unchanged_rows, target.columns).unionByName(rows)


def fill_missing_columns(
    target: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Fill the columns missing from `rows` with the target's values, or null for new keys."""
    existing_values = select_by_name(
        target, [*key, *(name for name in target.columns if name not in rows.columns)]
    )
    return rows.join(
        prefilter_by_batch_keys(rows, existing_values, key), list(key), "left"
    )


def filter_newer_rows(
    target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows that have a new key or are newer than the target's row by the `order` columns."""
    existing = target.select(*map(quoted, key), _struct(order).alias("_held"))
    joined = rows.join(prefilter_by_batch_keys(rows, existing, key), list(key), "left")
    return joined.filter(isnull("_held") | (_struct(order) > col("_held"))).drop(
        "_held"
    )


def _struct(columns: Sequence[str]) -> Column:
    """Pack the columns into a struct, which compares field by field with nulls first."""
    return struct(*map(quoted, columns))
