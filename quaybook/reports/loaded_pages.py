"""Views of event pages that are loaded as nested rows but not yet flattened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from quaybook.functions.casts import parse_text
from quaybook.operators.columns import cast_leniently, snake_case_columns, unnest
from quaybook.operators.events import (
    EVENT_FIELDS,
    TEMPORAL_TYPES,
    flatten_events,
    explode_items,
    find_missing_structures,
)
from quaybook.operators.joins import join_lookup
from quaybook.operators.keyed import last_per_key

_EVENTS_PATH = "payload._embedded.events"
_OCCURRENCE_ORDER = ("fetched_at", "page_id", "list_position")


def flatten_page_events(pages: DataFrame) -> DataFrame:
    """Flatten pages into one typed row per page and array element, including null elements."""
    return flatten_events(
        explode_items(_with_items(pages, "page_id").dropDuplicates(["page_id"]))
    )


def links(pages: DataFrame) -> DataFrame:
    """Return the venue and attraction ids of each event's latest occurrence, with their array positions."""
    id_array_exprs = (
        "item._embedded.venues.id AS venue",
        "item._embedded.attractions.id AS attraction",
    )
    return (
        _get_latest_occurrences(pages, *id_array_exprs)
        .unpivot(["event_id", "page_id"], ["venue", "attraction"], "link_type", "ids")
        .select(
            "event_id",
            "link_type",
            posexplode("ids").alias("link_position", "linked_id"),
            "page_id",
        )
        .filter("linked_id IS NOT NULL")
    )


def get_latest_schedules(pages: DataFrame) -> DataFrame:
    """Flatten the `dates` struct of each event's latest occurrence into typed columns.

    Unlike the silver table, this keeps both time zone fields so that mismatches are visible.
    """
    dates = unnest(
        _get_latest_occurrences(pages, "item.dates").select(
            "event_id", "page_id", "dates"
        ),
        "dates",
    )
    flattened = unnest(
        dates.withColumnRenamed("timezone", "listing_timezone"), "start", "status"
    )
    target_types = {
        "local_date": "date",
        "local_time": "time",
        "date_time": "timestamp",
    }
    return cast_leniently(
        snake_case_columns(flattened), target_types
    ).withColumnRenamed("code", "status_code")


def count_cast_failures(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count values that are missing, parsed, or nulled by the lenient cast, per source and temporal column."""
    elements = explode_items(_with_items(pages, "page_id", "feed_id")).filter(
        "item IS NOT NULL"
    )
    raw_values = elements.select(
        "page_id",
        "list_position",
        "feed_id",
        *(expr(EVENT_FIELDS[name]).alias(name) for name in TEMPORAL_TYPES),
    )
    sources = feeds.select("feed_id", "source_system")

    def build_cast_result(name: str) -> Column:
        is_parseable = parse_text(col(name), TEMPORAL_TYPES[name]).isNotNull()
        invalid_value = when(~is_parseable, col(name))
        return struct(
            lit(name).alias("column_name"),
            is_parseable.alias("parses"),
            invalid_value.alias("lost"),
        )

    def count_values(condition: Column) -> Column:
        return F.sum(when(condition, col("uses")).otherwise(0))

    is_invalid = isnotnull("lost")
    return (
        join_lookup(
            raw_values.distinct(), sources, ["feed_id"], "left", salt_by=["page_id"]
        )
        .fillna("unknown", "source_system")
        .select("source_system", inline(array(*map(build_cast_result, TEMPORAL_TYPES))))
        .groupBy("source_system", "column_name", "parses", "lost")
        .agg(count("*").alias("uses"))
        .groupBy("source_system", "column_name")
        .agg(
            count_values(~col("parses") & ~is_invalid).alias("absent_values"),
            count_values(col("parses")).alias("parsed_values"),
            count_values(is_invalid).alias("lost_values"),
            min_by("lost", when(is_invalid, struct(-col("uses"), "lost"))).alias(
                "top_lost_value"
            ),
        )
    )


def validate_pages_strictly(pages: DataFrame) -> DataFrame:
    """Check that each page has every required structure in at least one event, and no null event ids."""
    validation_results = pages.select(
        "page_id",
        zeroifnull(array_size(f"{_EVENTS_PATH}.id")).alias("event_count"),
        find_missing_structures(_EVENTS_PATH).alias("missing_structures"),
        zeroifnull(array_size(F.filter(f"{_EVENTS_PATH}.id", isnull))).alias(
            "null_ids"
        ),
    )
    return validation_results.distinct().withColumn(
        "accepted", expr("missing_structures = '' AND null_ids = 0")
    )


def _with_items(pages: DataFrame, *columns: str) -> DataFrame:
    return pages.select(*columns, col(_EVENTS_PATH).alias("items"))


def _get_latest_occurrences(pages: DataFrame, *fields: str) -> DataFrame:
    """Return the latest occurrence of each `event_id`, with its `page_id` and the requested `item` fields."""
    elements = explode_items(_with_items(pages, "page_id", "fetched_at"))
    occurrences = elements.selectExpr(
        "item.id AS event_id", *_OCCURRENCE_ORDER, *fields
    )
    return last_per_key(
        occurrences.filter("event_id IS NOT NULL"), ["event_id"], _OCCURRENCE_ORDER
    )
