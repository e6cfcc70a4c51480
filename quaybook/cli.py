"""Command-line interface. Run with `python -m quaybook LAKE COMMAND ...` or through spark-submit."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from quaybook.operators import jobs
from quaybook.operators.loads import WRITE_MODES
from quaybook.plans import recovery
from quaybook.plans.backfill import backfill
from quaybook.plans.datasets import (
    ENDPOINTS,
    EVENTS,
    PAGE_ENDPOINTS,
    STRICT_EVENTS,
    Dataset,
    get_endpoint_datasets,
    include_datasets_sharing_tables,
)
from quaybook.plans.download import download_batches, download_paths, save_downloads
from quaybook.plans.housekeeping import export_clean_events
from quaybook.plans.ingest import ingest, ingest_folder
from quaybook.plans.inspection import REPORTS
from quaybook.plans.lake import Lake
from quaybook.plans.ledger import STALE_CLAIM_TIMEOUT
from quaybook.plans.silver import (
    diagnose_pages,
    rebuild_silver,
    run_silver,
    validate_pages,
)
from quaybook.plans.writer import PrimaryKeyViolationError, write
from quaybook.reports.ledger import summarize_statuses
from quaybook.reports.store import summarize_clean_folders, listing
from quaybook.runtime.scratch import scratch_scope
from quaybook.schemas import FEED_SCHEMA, RESPONSE_SCHEMA
from quaybook.session import build_session
from quaybook.sources.formats import READER_OPTIONS, load_files
from quaybook.sources.landing import LandingFolder
from quaybook.sources.web_feeds import MAX_CONNECTIONS, fetch_feeds, http_get
from quaybook.storage.table import Table
from quaybook.streaming.ingest import start_folder_ingest, start_landing

Command = Callable[[Lake, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it as Parquet."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quaybook").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    lake = Lake(build_session(options.master), options.lake, worker=options.worker)
    try:
        with scratch_scope(lake.spark):
            write_or_show(options.command(lake, options), options)
    except (
        recovery.RetryRejectedError,
        PrimaryKeyViolationError,
        FileExistsError,
    ) as error:
        raise SystemExit(str(error)) from None


def add_common_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show when there is no --output",
    )


def write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="quaybook", description="Tracked ingestion of fetched files on Spark."
    )
    add_common_options(parser)
    parser.add_argument(
        "--worker",
        default="main",
        help="a name of its own for each run that may overlap with others",
    )
    parser.add_argument(
        "lake", help="the folder that holds the ledger, the raw store and the tables"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    ingest_parser = add_command("ingest", _ingest)
    follow_parser = add_command("follow", _follow)
    for subparser in (ingest_parser, follow_parser):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--responses", help="a Parquet table of fetched responses"
        )
        source_group.add_argument(
            "--landing", help="a folder of files, as SOURCE/ENDPOINT/NAME.TYPE"
        )
        if subparser is ingest_parser:
            source_group.add_argument(
                "--feeds", help="a Parquet table of feeds to fetch now"
            )
        subparser.add_argument(
            "--silver",
            nargs="*",
            choices=ENDPOINTS,
            default=[EVENTS.endpoint],
            dest="endpoints",
        )
        subparser.add_argument(
            "--stamped-names",
            action="store_true",
            help="files are named MICROSECONDS_FETCHID.TYPE",
        )
    ingest_parser.add_argument(
        "--since", type=instant, help="skip landing files modified before this time"
    )
    ingest_parser.add_argument(
        "--api-keys", type=Path, help="a JSON file that maps sources to their API keys"
    )
    ingest_parser.add_argument(
        "--connections",
        type=int,
        default=MAX_CONNECTIONS,
        help="how many feeds to fetch at once",
    )
    ingest_parser.add_argument(
        "--canonical",
        action="store_true",
        help="hash and store JSON with uniform spacing",
    )
    follow_parser.add_argument(
        "--every", help="such as '1 minute'; without it, stop on catching up"
    )
    add_command("backfill", _backfill).add_argument(
        "responses", help="a Parquet table of fetched responses"
    )

    silver_parsers = [
        add_command("silver", _silver),
        add_command("rebuild", _rebuild),
        add_command("restart", _restart),
    ]
    for subparser in silver_parsers:
        subparser.add_argument("endpoints", nargs="+", choices=ENDPOINTS)
    for subparser in (ingest_parser, follow_parser, *silver_parsers):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail pages that lack a structure in all their events",
        )
    add_command("validate", _validate).add_argument("endpoint")
    add_command("diagnose", _diagnose).add_argument("endpoint", choices=PAGE_ENDPOINTS)

    retry_parser = add_command("retry", _retry)
    retry_parser.add_argument("--batch-id")
    retry_parser.add_argument("--endpoint")
    add_command("retry-in-order", _retry_in_order)
    retry_bronze_parser = add_command("retry-bronze", _retry_bronze)
    retry_bronze_parser.add_argument("endpoint")
    retry_bronze_parser.add_argument(
        "--responses", help="a Parquet table of fresh responses to take bytes from"
    )
    add_command("reset", _reset).add_argument("ingestion_ids", nargs="+")
    add_command("release", _release).add_argument(
        "--patience", type=minutes, default=STALE_CLAIM_TIMEOUT, metavar="MINUTES"
    )
    add_command("repair", _repair).add_argument(
        "responses", help="a Parquet table of responses to take bytes from"
    )
    add_command("adopt", _adopt)

    add_command("status", _status)
    add_command("report", _report).add_argument("name", choices=REPORTS)
    add_command("pending", _pending)
    add_command("failed", _failed).add_argument("endpoint")
    add_command("job", _job).add_argument("batch_ids", nargs="+")
    add_command("files", _files).add_argument(
        "folder", nargs="?", help="such as SOURCE/ENDPOINT/raw"
    )
    download_parser = add_command("download", _download)
    selector_group = download_parser.add_mutually_exclusive_group(required=True)
    selector_group.add_argument("--batch-ids", nargs="+")
    selector_group.add_argument("--paths", nargs="+")
    download_parser.add_argument(
        "--to", help="a new folder for the files; without it, their bytes are a column"
    )
    add_command("export", _export)
    add_command("table", _table).add_argument("table")
    add_command("compact", _compact).add_argument("table")

    write_parser = add_command("write", _write)
    write_parser.add_argument("table")
    write_parser.add_argument("staged", help="the files that hold the rows")
    write_parser.add_argument("--format", choices=READER_OPTIONS, default="parquet")
    write_parser.add_argument("--mode", choices=WRITE_MODES, required=True)
    write_parser.add_argument(
        "--key", nargs="+", default=[], help="the primary key, if the table is new"
    )
    write_parser.add_argument(
        "--order",
        nargs="+",
        default=[],
        help="the columns that order rows with one key",
    )
    write_parser.add_argument("--columns", nargs="+", help="write only these")
    return parser


def _ingest(lake: Lake, options: Namespace) -> DataFrame:
    """Register and land new files, then process pending silver jobs."""
    datasets = _resolve_datasets(options)
    if options.landing:
        ingest_kwargs = {
            "canonical": options.canonical,
            "stamped_names": options.stamped_names,
        }
        ingest_folder(lake, options.landing, datasets, options.since, **ingest_kwargs)
    elif options.feeds:
        api_keys = json.loads(options.api_keys.read_text()) if options.api_keys else {}
        feeds = load_files(lake.spark, options.feeds, "parquet", FEED_SCHEMA)
        ingest(
            lake,
            fetch_feeds(
                feeds, partial(http_get, api_keys=api_keys), options.connections
            ),
            datasets,
        )
    else:
        ingest(
            lake, _read_responses(lake, options), datasets, canonical=options.canonical
        )
    return _status(lake, options)


def _backfill(lake: Lake, options: Namespace) -> DataFrame:
    """Backfill a new lake from historical responses in weekly batches."""
    return backfill(lake, _read_responses(lake, options)).orderBy("week_start")


def _follow(lake: Lake, options: Namespace) -> DataFrame:
    """Ingest responses or files as they arrive, using a streaming query."""
    if options.landing:
        landing = LandingFolder(lake.spark, options.landing, options.stamped_names)
        query = start_folder_ingest(
            lake, landing, options.every, _resolve_datasets(options)
        )
    else:
        response_stream = lake.spark.readStream.schema(RESPONSE_SCHEMA).parquet(
            options.responses
        )
        query = start_landing(
            lake, response_stream, options.every, _resolve_datasets(options)
        )
    query.awaitTermination()
    return _status(lake, options)


def _silver(lake: Lake, options: Namespace) -> DataFrame:
    """Process pending silver jobs for the given endpoints."""
    return _select_job_statuses(run_silver(lake, _resolve_datasets(options)))


def _rebuild(lake: Lake, options: Namespace) -> DataFrame:
    """Rebuild the given endpoints' silver tables from the landed files of every endpoint that writes to them."""
    return _select_job_statuses(
        rebuild_silver(
            lake, include_datasets_sharing_tables(_resolve_datasets(options))
        )
    )


def _validate(lake: Lake, options: Namespace) -> DataFrame:
    """Validate an endpoint's pending pages and mark invalid ones as failed."""
    return validate_pages(lake, options.endpoint)


def _diagnose(lake: Lake, options: Namespace) -> DataFrame:
    """Report and record validation errors in an endpoint's failed and pending pages, and which a retry would fix."""
    return diagnose_pages(lake, options.endpoint)


def _retry(lake: Lake, options: Namespace) -> DataFrame:
    """Requeue and process the failed silver jobs of a batch or an endpoint."""
    return recovery.retry_silver(
        lake, options.batch_id, options.endpoint
    ).requeued.select(*jobs.WORK_ITEM_COLUMNS)


def _retry_in_order(lake: Lake, _: Namespace) -> DataFrame:
    """Retry all failed event pages and replay the newer pages whose rows they would overwrite."""
    return _select_job_statuses(recovery.retry_in_order(lake).silver)


def _retry_bronze(lake: Lake, options: Namespace) -> DataFrame:
    """Retry an endpoint's failed bronze jobs."""
    responses = _read_responses(lake, options) if options.responses else None
    return _select_job_statuses(
        recovery.retry_bronze(lake, options.endpoint, responses)
    )


def _reset(lake: Lake, options: Namespace) -> DataFrame:
    """Reset the bronze and silver stages of the given jobs to pending."""
    return _select_job_statuses(
        recovery.reset_jobs(
            lake, _values_to_df(lake, "ingestion_id", options.ingestion_ids)
        )
    )


def _release(lake: Lake, options: Namespace) -> DataFrame:
    """Reset stages that have exceeded the processing timeout to pending."""
    return _select_job_statuses(lake.ledger.release_stuck(options.patience).rows)


def _repair(lake: Lake, options: Namespace) -> DataFrame:
    """Restore missing and corrupt raw files from responses with the same hash."""
    return recovery.repair_store(lake, _read_responses(lake, options))


def _adopt(lake: Lake, _: Namespace) -> DataFrame:
    """Register intact raw files that are missing from the ledger."""
    return _select_job_statuses(recovery.adopt_stored_files(lake))


def _restart(lake: Lake, options: Namespace) -> DataFrame:
    """Release and finish the given endpoints' jobs that an interrupted run left in processing status."""
    return _select_job_statuses(recovery.restart(lake, _resolve_datasets(options)))


def _status(lake: Lake, _: Namespace) -> DataFrame:
    """Count jobs by status."""
    return summarize_statuses(lake.ledger.read()).orderBy("source_system", "endpoint")


def _report(lake: Lake, options: Namespace) -> DataFrame:
    """Run a report or check on the ledger, the raw store or the silver table."""
    return REPORTS[options.name](lake)


def _pending(lake: Lake, _: Namespace) -> DataFrame:
    """List jobs with a pending stage."""
    return jobs.get_pending_jobs(lake.ledger.read())


def _failed(lake: Lake, options: Namespace) -> DataFrame:
    """List an endpoint's failed silver jobs with their error messages."""
    return jobs.get_failed_silver_jobs(lake.ledger.read(), options.endpoint)


def _job(lake: Lake, options: Namespace) -> DataFrame:
    """Look up jobs by batch id."""
    return jobs.by_batch(
        lake.ledger.read(), _values_to_df(lake, "batch_id", options.batch_ids)
    )


def _files(lake: Lake, options: Namespace) -> DataFrame:
    """List the stored files."""
    return listing(lake.store.objects(), options.folder)


def _download(lake: Lake, options: Namespace) -> DataFrame:
    """Download stored files by batch id or path."""
    if options.paths:
        downloads = download_paths(
            lake, _values_to_df(lake, "file_path", options.paths).distinct()
        )
    else:
        downloads = download_batches(
            lake, _values_to_df(lake, "batch_id", options.batch_ids)
        )
    return save_downloads(downloads, options.to) if options.to else downloads


def _export(lake: Lake, _: Namespace) -> DataFrame:
    """Export the rows of processed event pages to each source's clean folder."""
    return summarize_clean_folders(
        export_clean_events(lake, lake.ledger.read(), lake.store.objects()).read()
    )


def _table(lake: Lake, options: Namespace) -> DataFrame:
    """Read a table's rows."""
    return _get_existing_table(lake, options.table).read()


def _compact(lake: Lake, options: Namespace) -> DataFrame:
    """Compact a table into one folder and list the folders it no longer uses."""
    table = _get_existing_table(lake, options.table)
    table.compact()
    return _values_to_df(lake, "unused_folder", table.unused_folders())


def _write(lake: Lake, options: Namespace) -> DataFrame:
    """Append, upsert or replace rows in a table, creating it if it does not exist."""
    staged_df = load_files(lake.spark, options.staged, options.format)
    target = lake.existing_table(options.table) or lake.table(
        options.table, staged_df.schema, options.key
    )
    columns = options.columns or [
        name for name in target.schema.names if name in staged_df.columns
    ]
    write(lake, target, staged_df, options.mode, order=options.order, columns=columns)
    return target.read()


def _resolve_datasets(options: Namespace) -> list[Dataset]:
    events_dataset = STRICT_EVENTS if options.strict else EVENTS
    return [
        events_dataset if dataset is EVENTS else dataset
        for dataset in get_endpoint_datasets(*options.endpoints)
    ]


def _read_responses(lake: Lake, options: Namespace) -> DataFrame:
    return load_files(lake.spark, options.responses, "parquet", RESPONSE_SCHEMA)


def _values_to_df(lake: Lake, column: str, values: Sequence[str]) -> DataFrame:
    return lake.spark.createDataFrame(values, "string").toDF(column)


def _select_job_statuses(changed_jobs: DataFrame) -> DataFrame:
    return changed_jobs.select(
        "ingestion_id", "batch_id", "bronze_status", "silver_status", "error_msg"
    )


def _get_existing_table(lake: Lake, name: str) -> Table:
    table = lake.existing_table(name)
    if table is None:
        raise SystemExit(f"{lake.root} has no table {name!r}")
    return table
