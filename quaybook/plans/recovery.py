"""Job recovery: retries, resets, store repairs, duplicate deliveries and restarts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from quaybook.operators.jobs import (
    FAILED_SILVER,
    IN_PROGRESS,
    LANDED,
    WORK_ITEM_COLUMNS,
    get_distinct_batch_ids,
    filter_by_endpoint,
)
from quaybook.operators.payloads import (
    count_fetches_by_hash,
    get_earliest_fetches,
    build_new_jobs,
    extract_fetch_metadata,
    infer_fetch_metadata,
    join_response_bodies,
)
from quaybook.operators.transitions import COMPLETE, START, move
from quaybook.plans.bronze import ResponseBatch, retry_landing, requeue_refetched
from quaybook.plans.datasets import (
    EVENTS,
    Dataset,
    get_endpoint_datasets,
    filter_jobs_by_datasets,
)
from quaybook.plans.lake import Lake
from quaybook.plans.ledger import JobSelector
from quaybook.plans.silver import run_silver
from quaybook.reports.provenance import find_pages_to_reprocess
from quaybook.reports.store import INTEGRITY_ERRORS, reconcile_store
from quaybook.runtime.scratch import materialize, scratch_scope
from quaybook.schemas import BRONZE, COMPLETED, FAILED, PENDING, SILVER, STAGES


class RetryRejectedError(ValueError):
    """Raised when a retry request has no batch or endpoint, or its batch has no failed silver job."""


@dataclass(frozen=True)
class RetryResult:
    """The requeued jobs and the jobs that silver then finalized. Silver is skipped if nothing was requeued."""

    requeued: DataFrame
    silver: DataFrame


def retry_silver(
    lake: Lake, batch_id: str | None = None, endpoint: str | None = None
) -> RetryResult:
    """Handle an operator's request to retry a batch, or a whole endpoint if no batch is given."""
    if batch_id:
        job = (
            lake.ledger.read()
            .filter(FAILED_SILVER)
            .filter(col("batch_id") == batch_id)
            .first()
        )
        if job is None:
            raise RetryRejectedError(f"the batch {batch_id} has no failed silver job")
        return retry_batches(lake, [batch_id], get_endpoint_datasets(job.endpoint))
    if endpoint:
        return retry_endpoint(lake, endpoint)
    raise RetryRejectedError("a retry needs a batch id or an endpoint")


def retry_batches(
    lake: Lake,
    batches: DataFrame | Sequence[str],
    datasets: Sequence[Dataset] = (EVENTS,),
) -> RetryResult:
    """Requeue the failed silver jobs with the given `batch_id` values, and run silver for the datasets.

    Batch IDs with no failed silver job are reported.
    """
    if not isinstance(batches, DataFrame):
        batches = lake.spark.createDataFrame(
            [(batch_id,) for batch_id in batches], "batch_id string"
        )
    batch_ids = get_distinct_batch_ids(batches)
    result = _requeue_and_run_silver(
        lake, lambda jobs: jobs.join(batch_ids, "batch_id", "left_semi"), datasets
    )
    lake.report(
        "batches_without_failed_job",
        batch_ids.join(result.requeued, "batch_id", "left_anti"),
    )
    return result


def retry_endpoint(lake: Lake, endpoint: str) -> RetryResult:
    """Requeue and report all failed silver jobs of an endpoint, and run that endpoint's silver stage."""
    result = _requeue_and_run_silver(
        lake,
        lambda jobs: filter_by_endpoint(jobs, endpoint),
        get_endpoint_datasets(endpoint),
    )
    lake.report("requeued_jobs", result.requeued.select(*WORK_ITEM_COLUMNS))
    return result


def retry_in_order(lake: Lake) -> RetryResult:
    """Retry failed event pages and process pending ones without overwriting any event with stale values.

    Newer processed pages that share an event with one of these pages are also reprocessed, transitively.
    All pages are requeued in a single commit, so an interrupted run cannot miss the newer ones.
    """
    lake.ledger.release(SILVER)
    with scratch_scope(lake.spark):
        affected_pages = find_pages_to_reprocess(
            lake.ledger.read(), lake.store.objects(), [FAILED, PENDING]
        )

        def select_jobs_to_reprocess(jobs: DataFrame) -> DataFrame:
            finished_jobs = filter_jobs_by_datasets([EVENTS], jobs).filter(
                col("silver_status").isin(FAILED, COMPLETED)
            )
            jobs_with_depth = finished_jobs.join(
                affected_pages.select("ingestion_id", "depth"), "ingestion_id", "left"
            )
            return jobs_with_depth.filter(expr(FAILED_SILVER) | isnotnull("depth"))

        requeued = lake.ledger.reset(select_jobs_to_reprocess, [SILVER])
    return RetryResult(requeued.rows, run_silver(lake, [EVENTS]))


def retry_bronze(
    lake: Lake, endpoint: str, responses: DataFrame | None = None
) -> DataFrame:
    """Retry an endpoint's failed bronze jobs, using content from `responses` where available."""
    with scratch_scope(lake.spark):
        batch = None if responses is None else ResponseBatch.of(responses)
        return retry_landing(
            lake,
            lambda jobs: filter_by_endpoint(jobs, endpoint).filter(
                "bronze_status = 'failed'"
            ),
            batch,
        )


def repair_store(lake: Lake, responses: DataFrame) -> DataFrame:
    """Restore missing or corrupt landed files from responses that match the ledger's content hash.

    Return each affected file with its `finding`, whether it was `repaired`, and whether its failed silver stage
    was requeued. Files with no matching response are reported so that they can be refetched or restored.
    """
    landed_jobs = lake.ledger.read().filter(LANDED)
    findings = reconcile_store(landed_jobs, lake.store.objects()).filter(
        col("finding").isin(*INTEGRITY_ERRORS)
    )
    fetches = get_earliest_fetches(extract_fetch_metadata(responses)).select(
        "content_hash", "fetch_id"
    )
    damaged_files = materialize(
        landed_jobs.select("ingestion_id", "file_path", "file_type", "content_hash")
        .join(findings.select("ingestion_id", "finding"), "ingestion_id")
        .join(fetches, "content_hash", "left")
        .withColumn("repaired", isnotnull("fetch_id"))
    )
    # Requeue first: once a file is rewritten, there is no record that it was damaged.
    requeued = requeue_refetched(lake, damaged_files.filter("repaired")).rows.select(
        "ingestion_id", "silver_requeued"
    )
    lake.store.put(
        join_response_bodies(damaged_files.filter("repaired"), responses), lake.clock()
    )
    lake.report(
        "unrepaired_files",
        damaged_files.filter("NOT repaired").select(
            "ingestion_id", "file_path", "finding"
        ),
    )
    outcomes = damaged_files.join(requeued, "ingestion_id", "left").fillna(
        False, "silver_requeued"
    )
    return outcomes.select(
        "ingestion_id", "file_path", "finding", "repaired", "silver_requeued"
    )


def adopt_stored_files(lake: Lake) -> DataFrame:
    """Register and return a pending silver job for each intact raw file whose content hash is not in the ledger.

    This rebuilds a lost ledger, or backfills one that was restored from an older backup.
    The files are already stored, so one commit both registers the jobs and completes their bronze stage.
    """
    with scratch_scope(lake.spark):
        inferred_fetches = infer_fetch_metadata(lake.store.objects())
        now = lit(lake.clock())

        def build_landed_jobs(_: DataFrame) -> DataFrame:
            started = move(
                build_new_jobs(inferred_fetches, lake.ledger.known_hashes()),
                BRONZE,
                START,
                at=now,
            )
            return move(started, BRONZE, COMPLETE, at=now)

        return lake.ledger.update(build_landed_jobs).rows


def reset_jobs(lake: Lake, requests: DataFrame) -> DataFrame:
    """Reset both stages to pending for the jobs with the given `ingestion_id` values. Unknown IDs are reported."""
    ingestion_ids = requests.select("ingestion_id").distinct()
    updated_jobs = lake.ledger.reset(
        lambda jobs: jobs.join(ingestion_ids, "ingestion_id", "left_semi")
    ).rows
    lake.report(
        "ids_without_job", ingestion_ids.join(updated_jobs, "ingestion_id", "left_anti")
    )
    return updated_jobs


def recover_duplicates(
    lake: Lake, responses: DataFrame, datasets: Sequence[Dataset] = (EVENTS,)
) -> DataFrame:
    """Requeue refetched jobs that failed silver and run silver, without registering jobs or storing raw files.

    Return one row per refetched job, with its silver status before and after.
    """
    refetched = materialize(
        lake.ledger.read()
        .join(count_fetches_by_hash(extract_fetch_metadata(responses)), "content_hash")
        .selectExpr(
            "ingestion_id",
            "content_hash",
            "deliveries AS refetches",
            "silver_status = 'failed' AS requeued",
            "bronze_status = 'completed' AND silver_status <> 'completed' AS triggers_silver",
            "silver_status AS silver_before",
        )
    )
    requeue_refetched(lake, refetched)
    finalized_jobs = run_silver(lake, datasets).select("ingestion_id", "silver_status")
    status_after = coalesce(
        "silver_status", when(col("requeued"), PENDING), "silver_before"
    )
    return refetched.join(finalized_jobs, "ingestion_id", "left").select(
        *refetched.columns, status_after.alias("silver_after")
    )


def restart(lake: Lake, datasets: Sequence[Dataset] = (EVENTS,)) -> DataFrame:
    """Reset all of the datasets' in-progress jobs, regardless of worker, then finish bronze and silver.

    Use only when no other run is active. Return the jobs finalized by silver.
    """
    # Release claims left by an interrupted restart first. Resetting those jobs would also reset their other stage.
    for stage in STAGES:
        lake.ledger.release(stage)
    lake.ledger.reset(
        lambda jobs: filter_jobs_by_datasets(datasets, jobs).filter(IN_PROGRESS)
    )
    retry_landing(
        lake,
        lambda jobs: filter_jobs_by_datasets(datasets, jobs).filter(
            "bronze_status = 'pending'"
        ),
    )
    return run_silver(lake, datasets)


def _requeue_and_run_silver(
    lake: Lake, selector: JobSelector, datasets: Sequence[Dataset]
) -> RetryResult:
    requeued = lake.ledger.requeue(selector, [SILVER])
    return RetryResult(
        requeued.rows, run_silver(lake, datasets if requeued.count else [])
    )
