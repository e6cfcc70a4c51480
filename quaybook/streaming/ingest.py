"""Streams that land files and upsert into keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from quaybook.operators.columns import select_by_name
from quaybook.operators.keyed import filter_new_rows, last_per_key, filter_newer_rows
from quaybook.operators.payloads import (
    get_earliest_fetches,
    extract_fetch_metadata,
    join_response_bodies,
)
from quaybook.plans.bronze import ResponseBatch, retry_landing, land_new_files
from quaybook.plans.datasets import EVENTS, Dataset
from quaybook.plans.ingest import ingest_entries
from quaybook.plans.lake import Lake
from quaybook.plans.silver import get_rejection_message, run_silver
from quaybook.runtime.errors import run_all_steps
from quaybook.runtime.scratch import materialize, save
from quaybook.schemas import (
    EVENT_SCHEMA,
    FETCH_ORDER,
    INT,
    LONG,
    STAGING_ORDER,
    STRING,
    TIMESTAMP,
    build_struct,
)
from quaybook.sources.landing import LandingFolder
from quaybook.storage.table import Table
from quaybook.streaming.runner import start_stream

RECEIPT_SCHEMA = build_struct(
    batch_number=LONG,
    fetched_at=TIMESTAMP,
    fetch_id=LONG,
    source_system=STRING,
    endpoint=STRING,
    file_type=STRING,
    source_url=STRING,
    content_hash=STRING,
    bytes_size=LONG,
)
LANDING_ENTRY_SCHEMA = build_struct(path=STRING, modified_at=TIMESTAMP)
REJECTED_PAGE_SCHEMA = build_struct(
    content_hash=STRING, fetch_id=LONG, reason=STRING, error_msg=STRING
)
# Each row stores its ordering columns, so late-arriving rows can be distinguished from newer ones.
FETCHED_EVENT_SCHEMA = build_struct(
    EVENT_SCHEMA, fetched_at=TIMESTAMP, fetch_id=LONG, list_position=INT
)
LATEST_STAGED_EVENT_SCHEMA = build_struct(
    EVENT_SCHEMA, row_id=LONG, staged_at=TIMESTAMP
)


def get_receipts_table(lake: Lake) -> Table:
    return lake.table("receipts", RECEIPT_SCHEMA)


def live_events(lake: Lake) -> Table:
    return lake.table("live_events", FETCHED_EVENT_SCHEMA, ["event_id"])


def refused_pages(lake: Lake) -> Table:
    return lake.table("refused_pages", REJECTED_PAGE_SCHEMA, ["content_hash"])


def latest_staged_events(lake: Lake) -> Table:
    return lake.table("latest_staged_events", LATEST_STAGED_EVENT_SCHEMA, ["event_id"])


def start_landing(
    lake: Lake,
    responses: DataFrame,
    every: str | None = None,
    datasets: Sequence[Dataset] = (),
) -> StreamingQuery:
    """Start a stream that registers and lands each distinct payload once.

    Deduplication uses the ledger, so its state never expires. After each batch, the tracked silver stage
    runs for `datasets`.
    """

    def process_batch(lake: Lake, batch_df: DataFrame, batch_number: int) -> None:
        receipts = get_receipts_table(lake).append(
            extract_fetch_metadata(batch_df).withColumn(
                "batch_number", lit(batch_number).cast("long")
            )
        )
        response_batch = ResponseBatch(
            batch_df, materialize(get_earliest_fetches(receipts.rows))
        )
        # When a batch is retried, the interrupted attempt may already have registered its files.
        run_all_steps(
            lambda: retry_landing(
                lake,
                lambda jobs_df: jobs_df.join(
                    response_batch.firsts, "content_hash", "left_semi"
                ),
                response_batch,
            ),
            lambda: land_new_files(lake, response_batch),
            lambda: datasets and run_silver(lake, datasets),
        )

    return start_stream(lake, "landing", responses, process_batch, every)


def start_folder_ingest(
    lake: Lake,
    landing: LandingFolder,
    every: str | None = None,
    datasets: Sequence[Dataset] = (EVENTS,),
) -> StreamingQuery:
    """Start a stream that ingests new and modified files from a landing folder, exactly as `ingest_folder` would.

    Spark's file source skips empty files, so a rate source only triggers the batches, and tasks list the folder
    on each trigger. The `landing_entries` table tracks processed files. It is written last, so the next batch
    picks up the files of an interrupted one.
    """

    def process_batch(lake: Lake, _: DataFrame, __: int) -> None:
        entries_table = lake.table(
            "landing_entries", LANDING_ENTRY_SCHEMA, LANDING_ENTRY_SCHEMA.names
        )
        new_entries = save(
            filter_new_rows(entries_table.read(), landing.entries(), entries_table.key)
        )
        if new_entries.count:
            ingest_entries(lake, landing, new_entries.rows, datasets)
            entries_table.append(new_entries.rows)

    trigger_df = (
        lake.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_stream(lake, "folder_ingest", trigger_df, process_batch, every)


def summarize_landed_contents(lake: Lake) -> DataFrame:
    """Return the delivery count, bronze status and first fetch of each payload seen by the landing stream."""
    return (
        get_receipts_table(lake)
        .read()
        .groupBy("content_hash", "bytes_size")
        .agg(
            count_distinct("fetch_id").alias("deliveries"),
            F.min("fetched_at").alias("first_fetched_at"),
            min_by("fetch_id", struct("batch_number", *FETCH_ORDER)).alias(
                "registered_fetch_id"
            ),
        )
        .join(
            lake.ledger.read().select("content_hash", "bronze_status"), "content_hash"
        )
        .select(
            "content_hash",
            "bytes_size",
            "deliveries",
            "first_fetched_at",
            "bronze_status",
            "registered_fetch_id",
        )
    )


def start_event_merge(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each event's most recently fetched values into the `live_events` table.

    Rejected pages are recorded in the `refused_pages` table. Content already in the ledger is skipped,
    since the tracked runs process it.
    """

    def process_batch(lake: Lake, batch_df: DataFrame, _: int) -> None:
        pages_df = batch_df.filter(col("endpoint") == EVENTS.endpoint)
        # Only a body's latest fetch matters. Deduplicate on metadata, so only those bodies are shuffled and parsed.
        latest_df = last_per_key(
            extract_fetch_metadata(pages_df).select("content_hash", *FETCH_ORDER),
            ["content_hash"],
            FETCH_ORDER,
        )
        unregistered_df = materialize(
            filter_new_rows(
                lake.ledger.known_hashes(), materialize(latest_df), ["content_hash"]
            )
        )
        parsed_df = materialize(
            EVENTS.parse(join_response_bodies(unregistered_df, pages_df))
        )
        rejected_df = parsed_df.filter("reason IS NOT NULL").withColumn(
            "error_msg", get_rejection_message("cause")
        )
        refused_pages(lake).patch(rejected_df.select(*REJECTED_PAGE_SCHEMA.names))
        upsert_if_newer(
            live_events(lake),
            parsed_df.filter("list_position IS NOT NULL"),
            [*FETCH_ORDER, "list_position"],
        )

    return start_stream(lake, "event_merge", responses, process_batch, every)


def start_staging_merge(
    lake: Lake, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each event's latest staged row into the `latest_staged_events` table."""

    def process_batch(lake: Lake, batch_df: DataFrame, _: int) -> None:
        upsert_if_newer(
            latest_staged_events(lake),
            batch_df.filter("event_id IS NOT NULL"),
            STAGING_ORDER,
        )

    return start_stream(lake, "staging_merge", staged, process_batch, every)


def upsert_if_newer(table: Table, df: DataFrame, order_by: Sequence[str]) -> None:
    """Upsert the latest row per key, unless the existing row is at least as recent by the `order_by` columns."""
    latest_df = last_per_key(
        select_by_name(df, table.schema.names), table.key, order_by
    )
    table.patch(
        lambda current_df: filter_newer_rows(current_df, latest_df, table.key, order_by)
    )
