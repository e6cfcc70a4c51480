"""Select, unnest, rename and cast DataFrame columns."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import StringType, StructType

from quaybook.functions.casts import parse_text
from quaybook.functions.naming import to_snake_case
from quaybook.functions.values import quoted

log = logging.getLogger(__name__)


def select_by_name(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by literal name in the given order, ignoring duplicate names."""
    names = list(dict.fromkeys(names))
    return df if names == df.columns else df.selectExpr(*map(quoted, names))


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in order, ensuring each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter it pushes down, which would parse the same
    file several times. Wrapping the expression in a generator prevents this.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, explode(array(expr)))
    return df


def unnest(df: DataFrame, *names: str) -> DataFrame:
    """Replace each named struct column with its fields, in order. Raises ValueError on a name collision."""
    for name in names:
        data_type = df.schema[name].dataType
        if not isinstance(data_type, StructType):
            raise TypeError(
                f"column {name!r} is {data_type.simpleString()}, not a struct"
            )
        _check_unique_names(
            [column for column in df.columns if column != name] + data_type.names
        )
        df = df.select(
            *(
                f"{quoted(column)}.*" if column == name else quoted(column)
                for column in df.columns
            )
        )
    return df


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake case. Raises ValueError on a name collision."""
    names = [to_snake_case(name) for name in df.columns]
    _check_unique_names(names)
    return df.toDF(*names)


def cast_leniently(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types, converting invalid values to null.

    Other columns pass through unchanged. Columns missing from the DataFrame are skipped with a warning.
    """
    missing_columns = [name for name in types if name not in df.columns]
    if missing_columns:
        log.warning(
            "cannot cast columns that are absent: %s", ", ".join(missing_columns)
        )

    def cast_column(name: str) -> Column:
        column = col(quoted(name))
        if isinstance(df.schema[name].dataType, StringType) or types[name] == "time":
            return parse_text(column.cast("string"), types[name])
        return column.try_cast(types[name])

    return df.withColumns(
        {name: cast_column(name) for name in types if name not in missing_columns}
    )


def _check_unique_names(names: Sequence[str]) -> None:
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"these column names would occur more than once: {duplicates}")
