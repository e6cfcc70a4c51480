"""Safe casts with strict format validation: malformed dates, times and booleans become null.

Spark's built-in casts are too permissive for this. They parse `2026` as January 1, `20:00` as that time on the
current date, and a timestamp without a time zone in the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, right, rpad, when

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECOND_PATTERN = r":[0-5]\d"

# Accepted string formats, by target type.
TYPE_PATTERNS = {
    "date": _DATE_PATTERN,
    "time": rf"{_HOUR_MINUTE_PATTERN}(?:{_SECOND_PATTERN})?",
    "timestamp": rf"{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})",
    "boolean": "(?i:true|false)",
}


def parse_text(text: Column, type_name: str) -> Column:
    """Parse a string as a Spark SQL type, returning null if invalid. The type `time` returns an `HH:mm:ss` string."""
    value = (
        rpad(text, len("HH:mm:ss"), ":00")
        if type_name == "time"
        else text.try_cast(type_name)
    )
    if type_name == "timestamp":
        value = coalesce(value, _parse_timestamp_with_offset(text))
    if type_name not in TYPE_PATTERNS:
        return value
    return when(text.rlike(rf"\A{TYPE_PATTERNS[type_name]}\z"), value)


def _parse_timestamp_with_offset(text: Column) -> Column:
    """Parse a timestamp whose UTC offset may exceed the 18-hour limit of Spark's cast."""
    offset = right(text, lit(len("+HH:mm")))
    return replace(text, offset, lit("Z")).try_cast("timestamp") - offset.try_cast(
        "interval hour to minute"
    )
