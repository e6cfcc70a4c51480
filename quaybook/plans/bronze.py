"""Bronze stage: register each distinct file once and store its raw bytes unchanged.

The order is always claim the job, write the file, record the result. A job therefore exists before its file
is stored, and is marked completed only afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, isnotnull, lit, when

from quaybook.functions.naming import content_hash, content_type
from quaybook.operators.jobs import NOT_LANDED
from quaybook.operators.joins import prefilter_by_batch_keys
from quaybook.operators.keyed import last_per_key
from quaybook.operators.payloads import (
    get_earliest_fetches,
    build_new_jobs,
    extract_fetch_metadata,
    join_response_bodies,
)
from quaybook.operators.transitions import RETRY, move
from quaybook.plans.lake import Lake
from quaybook.plans.ledger import Claim, JobSelector
from quaybook.runtime.errors import format_error_message, run_all_steps
from quaybook.runtime.scratch import MaterializedResult, materialize, scratch_scope
from quaybook.schemas import BRONZE, SILVER

MISSING_CONTENT_MESSAGE = "neither a response nor the store has the bytes of this file"


@dataclass(frozen=True)
class ResponseBatch:
    """A batch of responses and the earliest fetch of each content hash in it."""

    responses: DataFrame
    firsts: DataFrame

    @classmethod
    def of(cls, responses: DataFrame) -> ResponseBatch:
        return cls(
            responses,
            materialize(get_earliest_fetches(extract_fetch_metadata(responses))),
        )


@dataclass(frozen=True)
class BronzeRun:
    """The jobs retried and the jobs added by a bronze run."""

    retried: DataFrame
    added: DataFrame


def run_bronze(lake: Lake, responses: DataFrame, *, requeue: bool = True) -> BronzeRun:
    """Retry unfinished bronze jobs, then land the new files.

    With `requeue`, known files that failed silver are requeued if they were fetched again. If a write to the
    store fails, the affected jobs fail, the remaining steps still run, and the error is raised at the end.
    """
    with scratch_scope(lake.spark):
        batch = ResponseBatch.of(responses)
        retried, _, added = run_all_steps(
            lambda: retry_landing(lake, lambda jobs: jobs, batch),
            lambda: requeue and requeue_refetched(lake, batch.firsts),
            lambda: land_new_files(lake, batch),
        )
    return BronzeRun(retried, added)


def land_new_files(lake: Lake, batch: ResponseBatch) -> DataFrame:
    """Register and land the batch's files that are not yet in the ledger, and return their jobs."""
    claim = lake.ledger.claim(
        BRONZE, lambda _: build_new_jobs(batch.firsts, lake.ledger.known_hashes())
    )
    return _land_claimed_files(
        lake,
        claim,
        lambda claimed_files: join_response_bodies(claimed_files, batch.responses),
    )


def retry_landing(
    lake: Lake, selector: JobSelector, batch: ResponseBatch | None = None
) -> DataFrame:
    """Land the selected jobs whose bronze stage is pending or failed.

    Content comes from a response in the batch with the job's hash, in which case the returned job has its
    `fetch_id`, or otherwise from the store. A job with neither source fails without affecting the others.
    """

    def select_unfinished_jobs(jobs: DataFrame) -> DataFrame:
        requeued = move(selector(jobs.filter(NOT_LANDED)), BRONZE, RETRY)
        if batch is None:
            return requeued.withColumn("fetch_id", lit(None).cast("long"))
        return requeued.join(
            batch.firsts.select("content_hash", "fetch_id"), "content_hash", "left"
        )

    def load_files(claimed_files: DataFrame) -> DataFrame:
        copies = lake.store.fetch(claimed_files)
        if batch is not None:
            # Deduplicate by path: prefer a copy whose hash matches, and the stored copy if both do.
            candidates = copies.unionByName(
                join_response_bodies(claimed_files, batch.responses),
                allowMissingColumns=True,
            )
            checked = candidates.withColumn(
                "intact", content_hash("content") == col("content_hash")
            )
            copies = last_per_key(checked, ["file_path"], ["intact", "stored_at"])
        is_already_stored = isnotnull("stored_at") & equal_null(
            "content_type", content_type("file_type")
        )
        return copies.filter(~is_already_stored)

    return _land_claimed_files(
        lake, lake.ledger.claim(BRONZE, select_unfinished_jobs), load_files
    )


def requeue_refetched(lake: Lake, fetches: DataFrame) -> MaterializedResult:
    """Requeue failed silver jobs whose `content_hash` was fetched again, regardless of fetch date."""
    return lake.ledger.requeue(
        lambda jobs: jobs.join(fetches, "content_hash", "left_semi"), [SILVER]
    )


def _land_claimed_files(
    lake: Lake, claim: Claim, load_files: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Store the files from `load_files`, then complete the claimed jobs whose path is stored and fail the rest."""

    def finalize_claim(error_message: str | None) -> DataFrame:
        def verify_stored(jobs: DataFrame) -> DataFrame:
            if error_message is None:
                return jobs.withColumn("problem", lit(None).cast("string"))
            is_stored = col("file_path").isin(
                prefilter_by_batch_keys(
                    jobs, lake.store.paths(near=jobs), ["file_path"]
                )
            )
            return jobs.withColumn(
                "problem", when(is_stored, None).otherwise(error_message)
            )

        return lake.ledger.settle(claim, verify_stored)

    claimed_files = claim.jobs.select("file_path", "file_type", "content_hash")
    try:
        written_count = (
            lake.store.put(load_files(claimed_files), lake.clock()).count
            if claim.size
            else 0
        )
    except Exception as error:
        finalize_claim(
            f"the raw store could not be written: {format_error_message(error)}"
        )
        raise
    return finalize_claim(
        None if written_count == claim.size else MISSING_CONTENT_MESSAGE
    )
