"""Silver-layer transform that flattens the nested items of a page into typed rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exists,
    isnotnull,
    isnull,
    posexplode,
    posexplode_outer,
    when,
)

from quaybook.operators.columns import cast_leniently, with_columns_once
from quaybook.schemas import BOOLEAN, EVENT_SCHEMA

# Maps each event column to the SQL expression that extracts it from the `item` struct.
EVENT_FIELDS = {
    "event_id": "item.id",
    "event_name": "item.name",
    "event_type": "item.type",
    "event_url": "item.url",
    "locale": "item.locale",
    "venue_id": "get(item._embedded.venues, 0).id",
    "attraction_id": "get(item._embedded.attractions, 0).id",
    "promoter_id": "item.promoter.id",
    "segment_id": "get(item.classifications, 0).segment.id",
    "genre_id": "get(item.classifications, 0).genre.id",
    "subgenre_id": "get(item.classifications, 0).subGenre.id",
    "type_id": "get(item.classifications, 0).type.id",
    "subtype_id": "get(item.classifications, 0).subType.id",
    "local_date": "item.dates.start.localDate",
    "local_time": "item.dates.start.localTime",
    "event_datetime": "item.dates.start.dateTime",
    "timezone": "coalesce(item.dates.start.timezone, item.dates.timezone)",
    "date_tbd": "item.dates.start.dateTBD",
    "date_tba": "item.dates.start.dateTBA",
    "time_tba": "item.dates.start.timeTBA",
    "no_specific_time": "item.dates.start.noSpecificTime",
    "status_code": "item.dates.status.code",
    "span_multiple_days": "item.dates.spanMultipleDays",
}
# The equivalent mapping for attractions and venues.
ENTITY_FIELDS = {
    "entity_id": "item.id",
    "entity_name": "item.name",
    "entity_type": "item.type",
    "entity_url": "item.url",
    "locale": "item.locale",
}

# Nested structures that the transform requires, mapped to their field paths within an event.
REQUIRED_STRUCTURES = {
    "venues": "_embedded.venues",
    "attractions": "_embedded.attractions",
    "promoter": "promoter",
    "classifications": "classifications",
    "start": "dates.start",
    "status": "dates.status",
}

# Target types for event columns that arrive as strings: TEMPORAL_TYPES for pages, NON_TEXT_TYPES for CSV files.
TEMPORAL_TYPES = {
    "local_date": "date",
    "local_time": "time",
    "event_datetime": "timestamp",
}
NON_TEXT_TYPES = TEMPORAL_TYPES | {
    column.name: "boolean" for column in EVENT_SCHEMA if column.dataType == BOOLEAN
}


def explode_items(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode the `items` column into one row per `item`, with its zero-based `list_position`.

    With `keep_empty`, a page with no items produces one row in which both columns are null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return pages.select("*", explode("items").alias("list_position", "item")).drop(
        "items"
    )


def find_missing_structures(events_column: str) -> Column:
    """Return the comma-separated names of required structures that are missing from every event in the array."""
    missing = (
        when(exists(f"{events_column}.{path}", isnotnull), None).otherwise(name)
        for name, path in REQUIRED_STRUCTURES.items()
    )
    return concat_ws(",", *missing)


def refuse_incomplete(pages: DataFrame) -> DataFrame:
    """Reject otherwise valid pages where no item has a required structure, setting `reason` and nulling `items`."""
    rejection_reason = when(find_missing_structures("items") != "", "missing_structure")
    validated = with_columns_once(pages, reason=coalesce("reason", rejection_reason))
    return validated.withColumn("items", when(isnull("reason"), col("items")))


def flatten_events(listed: DataFrame) -> DataFrame:
    """Flatten `item` into typed event columns. Missing or malformed values become null."""
    return cast_leniently(_flatten(listed, EVENT_FIELDS), TEMPORAL_TYPES)


def flatten_entities(listed: DataFrame) -> DataFrame:
    """Flatten `item` into attraction or venue columns."""
    return _flatten(listed, ENTITY_FIELDS)


def _flatten(listed: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    return listed.withColumns(
        {name: F.expr(expr) for name, expr in fields.items()}
    ).drop("item")
