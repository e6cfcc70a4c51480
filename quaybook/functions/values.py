"""Helpers for quoting identifiers, looking up values and comparing structs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    create_map,
    equal_null,
    lit,
    try_element_at,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats its dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def map_lookup(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up a key in a small, static mapping, returning null if it is missing."""
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), key
    )


def differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of fields that differ between two struct columns, using null-safe equality."""
    return concat_ws(
        ",",
        *(
            when(~equal_null(f"{left}.{name}", f"{right}.{name}"), name)
            for name in fields
        ),
    )
