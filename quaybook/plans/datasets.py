"""Silver dataset definitions for each endpoint's files. To support a new endpoint, add a `Dataset`."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, length, lit, when
from pyspark.sql.types import StructType

from quaybook.operators.columns import cast_leniently
from quaybook.operators.events import (
    NON_TEXT_TYPES,
    flatten_entities,
    flatten_events,
    explode_items,
    refuse_incomplete,
)
from quaybook.plans.lake import Lake
from quaybook.schemas import (
    ENTITY_SCHEMA,
    EVENT_SCHEMA,
    EVENT_COLUMNS,
    API_ENTITY_SCHEMA,
    API_EVENT_SCHEMA,
    STRING,
    build_struct,
)
from quaybook.sources.csv_files import extract_keyed_records, parse_csv
from quaybook.sources.json_pages import parse_pages, detect_text_error
from quaybook.sources.parquet_files import parse_keyed_parquet
from quaybook.storage.table import Table

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Dataset:
    """Maps an endpoint's files, optionally of a single file type, to a keyed silver table.

    `parse` turns rows with a file's `content` into one row per record, passing other columns through. It
    adds the schema's columns, the record's zero-based `list_position`, and the file's `row_count` and
    rejection `reason`, optionally with a more specific `cause`. A rejected or empty file produces one row with a
    null position.
    """

    endpoint: str
    table_name: str
    schema: StructType
    key: str
    parse: Transform
    file_type: str | None = None

    def owns_job(self) -> Column:
        """Return a predicate matching jobs whose file belongs to this dataset."""
        matches_endpoint = col("endpoint") == self.endpoint
        return (
            matches_endpoint & (col("file_type") == self.file_type)
            if self.file_type
            else matches_endpoint
        )

    def table(self, lake: Lake) -> Table:
        """Return the silver table, creating it if needed. Each row has the `ingestion_id` of the job that wrote it."""
        return lake.table(
            self.table_name, build_struct(self.schema, ingestion_id=STRING), [self.key]
        )

    def rows(self, lake: Lake) -> DataFrame:
        """Read the silver table's current rows without `ingestion_id`."""
        return self.table(lake).read().drop("ingestion_id")


def filter_jobs_by_datasets(datasets: Sequence[Dataset], jobs: DataFrame) -> DataFrame:
    """Return the jobs whose files belong to any of the datasets."""
    return jobs.filter(
        reduce(or_, (dataset.owns_job() for dataset in datasets), lit(False))
    )


def get_endpoint_datasets(*endpoints: str) -> list[Dataset]:
    """Return the endpoints' built-in datasets: one per endpoint, or one per file type if it has several."""
    return [dataset for dataset in DATASETS if dataset.endpoint in endpoints]


def include_datasets_sharing_tables(datasets: Sequence[Dataset]) -> list[Dataset]:
    """Return the datasets plus the built-in datasets of other endpoints that write to the same tables."""
    tables = {dataset.table_name for dataset in datasets}
    endpoints = {dataset.endpoint for dataset in datasets}
    return [
        *datasets,
        *(
            other
            for other in DATASETS
            if other.table_name in tables and other.endpoint not in endpoints
        ),
    ]


def make_page_parser(
    endpoint: str, item_schema: StructType, flatten: Transform, *validators: Transform
) -> Transform:
    """Build a `Dataset.parse` function for JSON pages. `flatten` expands the `item` column into the table's columns.

    Each of the `validators` may reject additional pages by setting their `reason` and clearing their `items`.
    """

    def parse(files: DataFrame) -> DataFrame:
        pages = parse_pages(files, endpoint, item_schema)
        for validator in validators:
            pages = validator(pages)
        return flatten(
            explode_items(
                pages.withColumn("row_count", array_size("items")), keep_empty=True
            )
        )

    return parse


def _parse_csv_events(files: DataFrame) -> DataFrame:
    parsed = parse_csv(files.withColumn("cause", detect_text_error(col("content"))))
    return cast_leniently(
        extract_keyed_records(parsed, EVENT_COLUMNS, "event_id"), NON_TEXT_TYPES
    )


def _parse_parquet_events(files: DataFrame) -> DataFrame:
    checked_files = files.withColumn(
        "cause", when(length("content") == 0, "empty_file")
    )
    return cast_leniently(
        parse_keyed_parquet(checked_files, EVENT_SCHEMA, "event_id"), NON_TEXT_TYPES
    )


def _make_entity_dataset(endpoint: str) -> Dataset:
    parse = make_page_parser(endpoint, API_ENTITY_SCHEMA, flatten_entities)
    return Dataset(endpoint, f"silver_{endpoint}", ENTITY_SCHEMA, "entity_id", parse)


EVENTS = Dataset(
    "events",
    "silver_events",
    EVENT_SCHEMA,
    "event_id",
    make_page_parser("events", API_EVENT_SCHEMA, flatten_events),
)
CSV_EXPORTS = Dataset(
    "exports",
    "silver_events",
    EVENT_SCHEMA,
    "event_id",
    _parse_csv_events,
    file_type="csv",
)
PARQUET_EXPORTS = replace(CSV_EXPORTS, parse=_parse_parquet_events, file_type="parquet")
ATTRACTIONS = _make_entity_dataset("attractions")
VENUES = _make_entity_dataset("venues")

DATASETS = (EVENTS, CSV_EXPORTS, PARQUET_EXPORTS, ATTRACTIONS, VENUES)
ENDPOINTS = tuple(dict.fromkeys(dataset.endpoint for dataset in DATASETS))
PAGE_ENDPOINTS = tuple(dataset.endpoint for dataset in (EVENTS, ATTRACTIONS, VENUES))

# Strict alternative to EVENTS: if a source drops a field (e.g. promoters), its pages fail instead of nulling the column.
STRICT_EVENTS = replace(
    EVENTS,
    parse=make_page_parser(
        "events", API_EVENT_SCHEMA, flatten_events, refuse_incomplete
    ),
)
