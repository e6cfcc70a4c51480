"""Silver stage: parse all pending files in one batch and upsert their rows into a keyed table.

Each run claims jobs, merges their rows, then finalizes the jobs in the ledger. The merge is idempotent: if a run
stops after it, the next run writes the same rows again, so no data is lost or duplicated.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from quaybook.functions.naming import content_hash
from quaybook.functions.values import map_lookup
from quaybook.operators.jobs import (
    FAILED_SILVER,
    LANDED,
    PENDING_SILVER,
    filter_by_endpoint,
)
from quaybook.operators.keyed import last_per_key, upsert_rows
from quaybook.operators.transitions import FAIL, START, move, reset_stages
from quaybook.plans.datasets import EVENTS, Dataset, filter_jobs_by_datasets
from quaybook.plans.lake import Lake
from quaybook.plans.ledger import Claim
from quaybook.runtime.errors import format_error_message, run_all_steps
from quaybook.runtime.scratch import materialize, create_empty_df, scratch_scope
from quaybook.schemas import (
    FAILED,
    INT,
    JOB_ORDER,
    LEDGER_SCHEMA,
    LONG,
    PENDING,
    RECORD_ORDER,
    SILVER,
    STRING,
    build_struct,
)
from quaybook.sources.json_pages import VALIDATION_COLUMNS, parse_page_ids
from quaybook.storage.table import Table

log = logging.getLogger(__name__)

SILVER_RESULT_SCHEMA = build_struct(LEDGER_SCHEMA, reason=STRING, row_count=LONG)
_FILE_VALIDATION_SCHEMA = build_struct(
    ingestion_id=STRING, reason=STRING, cause=STRING, row_count=INT
)
_FIRST_ROW_PER_FILE = "list_position IS NULL OR list_position = 0"

# File rejection codes, mapped to the error messages recorded in the ledger.
REJECTION_MESSAGES = {
    "missing_object": "the raw store has no object at this path",
    "empty_file": "the file has no bytes",
    "not_utf8": "the file is not valid UTF-8",
    "not_an_object": "the file does not begin like a JSON object",
    "malformed_json": "the file is not exactly one JSON object, as when it is cut off",
    "unreadable": "the file is damaged or not in the expected format",
    "no_events": "the page has no list under _embedded",
    "null_key": "a record has no id",
    "header_clash": "two headers name the same column",
    "missing_structure": "a structure that the transform reads is absent from every event",
}


def run_silver(lake: Lake, datasets: Sequence[Dataset] = (EVENTS,)) -> DataFrame:
    """Process the datasets' pending jobs and return the finalized jobs with `reason` and `row_count`.

    Each file is loaded in full or not at all. Rows are deduplicated by key, keeping the entire latest row by job
    order and list position. If reading a table's files or writing its rows fails, its jobs are marked failed with the
    original error message and the other tables continue. The error is re-raised once no job is left processing.
    """
    claim = lake.ledger.claim(
        SILVER,
        lambda jobs: filter_jobs_by_datasets(datasets, jobs).filter(PENDING_SILVER),
    )
    if claim.size:
        return _process_claimed_files(lake, datasets, claim, Table.upsert)
    for dataset in datasets:
        dataset.table(lake)
    return create_empty_df(lake.spark, SILVER_RESULT_SCHEMA)


def rebuild_silver(lake: Lake, datasets: Sequence[Dataset] = (EVENTS,)) -> DataFrame:
    """Reprocess all of the datasets' landed files. Readers see the old table until its replacement is complete.

    Jobs are reset and claimed in a single commit, so no concurrent run can claim them. Existing rows are kept only
    if they were written by a job outside the claim: one from another dataset, or one processed by a concurrent run.
    """
    claim = lake.ledger.claim(
        SILVER,
        lambda jobs: reset_stages(
            filter_jobs_by_datasets(datasets, jobs).filter(LANDED), SILVER
        ),
    )

    def replace_table(table: Table, rebuilt_rows: DataFrame) -> None:
        def merge_retained_rows(current: DataFrame) -> DataFrame:
            retained_rows = current.filter("ingestion_id IS NOT NULL").join(
                claim.jobs, "ingestion_id", "left_anti"
            )
            return upsert_rows(
                rebuilt_rows.select(*table.schema.names),
                materialize(retained_rows),
                table.key,
            )

        table.replace(merge_retained_rows)

    return _process_claimed_files(lake, datasets, claim, replace_table)


def validate_pages(lake: Lake, endpoint: str) -> DataFrame:
    """Validate an endpoint's pending pages without loading rows. Invalid pages are failed; valid ones stay pending.

    The endpoint name is case-insensitive.
    """
    endpoint = endpoint.lower()
    return _fail_invalid_pages(lake, endpoint, [PENDING]).selectExpr(
        "ingestion_id",
        "batch_id",
        "IF(reason IS NULL, 'passed', 'failed') AS verdict",
        "reason",
        "row_count",
        "distinct_events",
        "problem AS error_msg",
    )


def diagnose_pages(lake: Lake, endpoint: str) -> DataFrame:
    """Find the rejection `cause` for an endpoint's failed or pending pages and record it in the ledger.

    A failed job with a valid page hit a transient error, so it is reported as `retryable` and left unchanged. Pending
    jobs with valid pages are excluded. `object_intact` distinguishes bad source data from corruption in the store.
    """
    validated_jobs = _fail_invalid_pages(lake, endpoint, [PENDING, FAILED])
    return validated_jobs.filter(isnotnull("cause") | expr(FAILED_SILVER)).selectExpr(
        "ingestion_id",
        "batch_id",
        "coalesce(cause, 'retryable') AS cause",
        "stored_hash = content_hash AS object_intact",
        "error_msg AS previous_error",
        "coalesce(problem, error_msg) AS error_msg",
    )


def get_rejection_message(cause: Column | str) -> Column:
    """Return the error message for a rejection cause, or null if the cause is null."""
    return when(
        isnotnull(cause), concat_ws(": ", cause, map_lookup(cause, REJECTION_MESSAGES))
    )


def _process_claimed_files(
    lake: Lake,
    datasets: Sequence[Dataset],
    claim: Claim,
    write: Callable[[Table, DataFrame], None],
) -> DataFrame:
    """Parse the claimed files, `write` the latest row per key to each table, and finalize the claimed jobs."""
    validation_results, error_exprs = [], []

    def load_table(table_name: str) -> None:
        table_datasets = [
            dataset for dataset in datasets if dataset.table_name == table_name
        ]
        try:
            table = table_datasets[0].table(lake)
            records = reduce(
                DataFrame.union,
                (
                    _parse_claimed_files(lake, dataset, claim.jobs)
                    for dataset in table_datasets
                ),
            )
            valid_records = records.filter("list_position IS NOT NULL").drop(
                *VALIDATION_COLUMNS, "row_count"
            )
            write(table, last_per_key(valid_records, table.key, RECORD_ORDER))
        except Exception as error:
            message = f"{table_name} could not be filled: {format_error_message(error)}"
            error_exprs.extend(
                when(dataset.owns_job(), message) for dataset in table_datasets
            )
            raise
        validation_results.append(
            records.filter(_FIRST_ROW_PER_FILE).select(*_FILE_VALIDATION_SCHEMA.names)
        )

    def add_job_results(jobs: DataFrame) -> DataFrame:
        validated_jobs = _join_validation_results(
            jobs,
            reduce(
                DataFrame.union,
                validation_results
                or [create_empty_df(lake.spark, _FILE_VALIDATION_SCHEMA)],
            ),
        )
        return validated_jobs.withColumn("problem", coalesce(*error_exprs, "problem"))

    load_steps = (
        partial(load_table, name)
        for name in dict.fromkeys(dataset.table_name for dataset in datasets)
    )
    with scratch_scope(lake.spark):
        *_, finalized_jobs = run_all_steps(
            *load_steps, lambda: lake.ledger.settle(claim, add_job_results)
        )
    return finalized_jobs.select(*SILVER_RESULT_SCHEMA.names)


def _fail_invalid_pages(
    lake: Lake, endpoint: str, statuses: Sequence[str]
) -> DataFrame:
    """Validate the endpoint's landed jobs in the given silver statuses and fail those with invalid pages.

    Return all checked jobs in their pre-update state, with their validation results.
    """
    is_eligible = expr(LANDED) & col("silver_status").isin(*statuses)
    jobs = filter_by_endpoint(lake.ledger.read(), endpoint).filter(is_eligible)

    def parse_pages(files: DataFrame) -> DataFrame:
        pages = parse_page_ids(
            files.withColumn("stored_hash", content_hash("content")), endpoint
        )
        valid_ids = when(isnull("reason"), col("ids"))
        distinct_events = array_size(array_distinct(valid_ids)).cast("long")
        return pages.withColumns(
            {"row_count": array_size(valid_ids), "distinct_events": distinct_events}
        )

    pages = lake.store.fetch(jobs.select("file_path", "ingestion_id"), parse_pages)
    original_jobs = jobs.select(
        "ingestion_id", "batch_id", "content_hash", "silver_status", "error_msg"
    )
    validated_jobs = materialize(
        _join_validation_results(
            original_jobs,
            pages.select(
                *_FILE_VALIDATION_SCHEMA.names, "distinct_events", "stored_hash"
            ),
        )
    )
    rejected_jobs = validated_jobs.filter("reason IS NOT NULL").select(
        "ingestion_id", "problem"
    )

    def fail_rejected_jobs(ledger: DataFrame) -> DataFrame:
        started_jobs = move(
            ledger.filter(is_eligible).join(rejected_jobs, "ingestion_id"),
            SILVER,
            START,
            at=lit(lake.clock()),
        )
        return move(started_jobs, SILVER, FAIL).withColumn("error_msg", col("problem"))

    lake.ledger.update(fail_rejected_jobs)
    return validated_jobs


def _parse_claimed_files(
    lake: Lake, dataset: Dataset, claimed_jobs: DataFrame
) -> DataFrame:
    """Parse the dataset's claimed files once, materializing the records for both the table write and the ledger update."""
    dataset_files = filter_jobs_by_datasets([dataset], claimed_jobs).select(
        "file_path", "ingestion_id", *JOB_ORDER
    )
    parsed = lake.store.fetch(dataset_files, dataset.parse)
    if "cause" not in parsed.columns:
        parsed = parsed.withColumn("cause", col("reason"))
    columns = [*_FILE_VALIDATION_SCHEMA.names, *RECORD_ORDER, *dataset.schema.names]
    if "absent_columns" not in parsed.columns:
        return materialize(parsed.select(*columns))
    records = materialize(parsed.select(*columns, "absent_columns"))
    _warn_missing_columns(records.filter(_FIRST_ROW_PER_FILE))
    return records.select(*columns)


def _join_validation_results(
    jobs: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Left-join jobs to their validation results and add a `problem` message. No match means the file is missing."""
    is_rejected = isnull("row_count")
    default_reason = lit("missing_object")
    rejection_columns = {
        name: when(is_rejected, coalesce(name, "reason", default_reason))
        for name in VALIDATION_COLUMNS
    }
    return jobs.join(validation_results, "ingestion_id", "left").withColumns(
        {
            **rejection_columns,
            "row_count": col("row_count").cast("long"),
            "problem": get_rejection_message(rejection_columns["cause"]),
        }
    )


def _warn_missing_columns(files: DataFrame) -> None:
    # Collects at most one row per table column to the driver.
    missing_counts = (
        files.select(explode("absent_columns").alias("name"))
        .groupBy("name")
        .count()
        .collect()
    )
    if missing_counts:
        summary = ", ".join(
            f"{name} ({count})" for name, count in sorted(missing_counts)
        )
        log.warning(
            "columns left null because files lack them, with the number of files: %s",
            summary,
        )
