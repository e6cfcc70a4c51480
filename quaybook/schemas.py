"""Schemas for all data that the library reads and stores, and the ledger's constants."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of `base_schemas`, followed by `fields`."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The two job stages and their possible statuses.
BRONZE, SILVER = STAGES = ("bronze", "silver")
PENDING, PROCESSING, COMPLETED, FAILED = STATUSES = (
    "pending",
    "processing",
    "completed",
    "failed",
)

# Supported file types, mapped to the content type they are stored with.
CONTENT_TYPES = {
    "json": "application/json",
    "csv": "text/csv",
    "parquet": "application/octet-stream",
}

# Sort keys that define total orders, oldest first. They resolve all conflicts, so results never depend on row order.
JOB_ORDER = ("created_at", "content_hash")
RECORD_ORDER = (*JOB_ORDER, "list_position")
FETCH_ORDER = ("fetched_at", "fetch_id")
CALL_ORDER = ("called_at", "call_id")
STAGING_ORDER = ("staged_at", "row_id")
LOAD_ORDER = ("submitted_at", "load_id")

JOB_IDENTITY_SCHEMA = build_struct(
    ingestion_id=STRING,
    source_system=STRING,
    file_type=STRING,
    source_url=STRING,
    endpoint=STRING,
    bytes_size=LONG,
    content_hash=STRING,
    batch_id=STRING,
    file_path=STRING,
    created_at=TIMESTAMP,
)
JOB_STATE_SCHEMA = build_struct(
    bronze_status=STRING,
    silver_status=STRING,
    bronze_started_at=TIMESTAMP,
    bronze_finished_at=TIMESTAMP,
    silver_started_at=TIMESTAMP,
    silver_finished_at=TIMESTAMP,
    bronze_run_duration_seconds=LONG,
    silver_run_duration_seconds=LONG,
    error_msg=STRING,
)
LEDGER_SCHEMA = build_struct(JOB_IDENTITY_SCHEMA, JOB_STATE_SCHEMA)

FEED_SCHEMA = build_struct(
    feed_id=LONG,
    source_system=STRING,
    endpoint=STRING,
    file_type=STRING,
    source_url=STRING,
    city=STRING,
    country_code=STRING,
    classification_name=STRING,
    page_size=INT,
)
# A scheduled poll of a feed, with the service's response to each attempt.
FEED_POLL_SCHEMA = build_struct(
    poll_id=LONG,
    feed_id=LONG,
    polled_at=TIMESTAMP,
    replies=ArrayType(build_struct(http_status=INT, body=BINARY)),
)
RESPONSE_SCHEMA = build_struct(
    fetch_id=LONG,
    feed_id=LONG,
    source_system=STRING,
    endpoint=STRING,
    file_type=STRING,
    source_url=STRING,
    fetched_at=TIMESTAMP,
    received_at=TIMESTAMP,
    attempts=INT,
    http_status=INT,
    body=BINARY,
)
RAW_OBJECT_SCHEMA = build_struct(
    file_path=STRING, content_type=STRING, stored_at=TIMESTAMP, content=BINARY
)
CALL_SCHEMA = build_struct(
    call_id=LONG,
    ingestion_id=STRING,
    stage=STRING,
    verb=STRING,
    called_at=TIMESTAMP,
    received_at=TIMESTAMP,
    worker=STRING,
    error_msg=STRING,
)
RETRY_REQUEST_SCHEMA = build_struct(
    request_id=LONG, requested_at=TIMESTAMP, batch_id=STRING, endpoint=STRING
)

# Schemas for the items in an API page, limited to the fields that the silver stage reads.
API_ID_SCHEMA = build_struct(id=STRING)
API_ENTITY_SCHEMA = build_struct(
    API_ID_SCHEMA, name=STRING, type=STRING, url=STRING, locale=STRING
)
API_EVENT_SCHEMA = build_struct(
    API_ENTITY_SCHEMA,
    _embedded=build_struct(
        venues=ArrayType(API_ID_SCHEMA), attractions=ArrayType(API_ID_SCHEMA)
    ),
    promoter=API_ID_SCHEMA,
    classifications=ArrayType(
        build_struct(
            segment=API_ID_SCHEMA,
            genre=API_ID_SCHEMA,
            subGenre=API_ID_SCHEMA,
            type=API_ID_SCHEMA,
            subType=API_ID_SCHEMA,
        )
    ),
    dates=build_struct(
        start=build_struct(
            localDate=STRING,
            localTime=STRING,
            dateTime=STRING,
            timezone=STRING,
            dateTBD=BOOLEAN,
            dateTBA=BOOLEAN,
            timeTBA=BOOLEAN,
            noSpecificTime=BOOLEAN,
        ),
        status=build_struct(code=STRING),
        timezone=STRING,
        spanMultipleDays=BOOLEAN,
    ),
)
LOADED_PAGE_SCHEMA = build_struct(
    page_id=LONG,
    feed_id=LONG,
    fetched_at=TIMESTAMP,
    payload=build_struct(_embedded=build_struct(events=ArrayType(API_EVENT_SCHEMA))),
)

# Silver table schemas. local_time is an HH:mm:ss string because Spark's TIME type is disabled by default.
EVENT_SCHEMA = build_struct(
    event_id=STRING,
    event_name=STRING,
    event_type=STRING,
    event_url=STRING,
    locale=STRING,
    venue_id=STRING,
    attraction_id=STRING,
    promoter_id=STRING,
    segment_id=STRING,
    genre_id=STRING,
    subgenre_id=STRING,
    type_id=STRING,
    subtype_id=STRING,
    local_date=DATE,
    local_time=STRING,
    event_datetime=TIMESTAMP,
    timezone=STRING,
    date_tbd=BOOLEAN,
    date_tba=BOOLEAN,
    time_tba=BOOLEAN,
    no_specific_time=BOOLEAN,
    status_code=STRING,
    span_multiple_days=BOOLEAN,
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
ENTITY_SCHEMA = build_struct(
    entity_id=STRING,
    entity_name=STRING,
    entity_type=STRING,
    entity_url=STRING,
    locale=STRING,
)

STAGE_LOAD_SCHEMA = build_struct(
    load_id=LONG, target_table=STRING, write_mode=STRING, submitted_at=TIMESTAMP
)
STAGED_EVENT_SCHEMA = build_struct(
    build_struct(row_id=LONG, load_id=LONG, staged_at=TIMESTAMP), EVENT_SCHEMA
)

# Columns read from incoming Parquet exports.
PARQUET_EXPORT_SCHEMA = build_struct(
    event_id=STRING,
    event_name=STRING,
    venue_id=STRING,
    local_date=DATE,
    event_datetime=TIMESTAMP,
    status_code=STRING,
    date_tbd=BOOLEAN,
    seats=LONG,
    min_price=DOUBLE,
)
