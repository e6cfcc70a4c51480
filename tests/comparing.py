"""Helpers to locate test data, inspect Spark results and query plans, and compare results against DuckDB."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quaybook.sources.tables import TABLE_SCHEMAS


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    """Collect the rows as dicts. Unlike `collect`, this keeps timestamps timezone-aware."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) as sorted tuples, or as scalars for a single column."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def get_query_plan(df: DataFrame) -> str:
    """Return the `explain("formatted")` output. Capturing stdout would interleave plans from multiple threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def find_plan_nodes(plans: Iterable[str], pattern: str) -> list[str]:
    """Return the descriptions of all plan nodes whose name matches the regex pattern."""
    return [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {pattern}\b", node)
    ]


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual_df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB result, ignoring row order."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, input_dir)
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    actual_exact, expected_exact = (
        Counter(exact for exact, _ in rows) for rows in (actual_rows, expected_rows)
    )
    assert (
        actual_exact == expected_exact
    ), f"unexpected: {list(actual_exact - expected_exact)[:3]}, missing: {list(expected_exact - actual_exact)[:3]}"
    for (exact, actual_floats), (_, expected_floats) in zip(
        actual_rows, expected_rows, strict=True
    ):
        for left, right in zip(actual_floats, expected_floats, strict=True):
            assert left == right or math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-12
            ), exact


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple[tuple, tuple]]:
    """Split each row into (exact values, float values). Sort by the exact values if there are float columns."""
    exact, floats = [], []
    for column in table.columns:
        values = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        )
        (floats if pa.types.is_floating(column.type) else exact).append(
            values.to_pylist()
        )
    rows = [
        (tuple(c[row] for c in exact), tuple(c[row] for c in floats))
        for row in range(len(table))
    ]
    return sorted(rows, key=lambda row: repr(row[0])) if floats else rows
