"""Main entry points: run bronze and then silver on fetched responses or a landing folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quaybook.plans.bronze import BronzeRun, run_bronze
from quaybook.plans.datasets import EVENTS, Dataset
from quaybook.plans.lake import Lake
from quaybook.plans.silver import run_silver
from quaybook.runtime.errors import run_all_steps
from quaybook.runtime.scratch import materialize, scratch_scope
from quaybook.sources.json_text import canonicalize_bodies
from quaybook.sources.landing import LandingFolder

Result = TypeVar("Result")


@dataclass(frozen=True)
class IngestRun:
    """The bronze run's result and the jobs finalized by silver."""

    bronze: BronzeRun
    silver: DataFrame


def ingest(
    lake: Lake,
    responses: DataFrame,
    datasets: Sequence[Dataset] = (EVENTS,),
    *,
    requeue: bool = True,
    canonical: bool = False,
) -> IngestRun:
    """Land the responses, then process all pending silver jobs, even if there were no new files.

    With `requeue`, this includes refetched files that previously failed silver. With `canonical`, JSON is
    canonicalized before it is hashed and stored, so files differing only in whitespace or escapes are deduplicated.
    Always use the same `canonical` setting for a given lake. Bronze errors are raised only after silver has run.
    """

    def run_bronze_step() -> BronzeRun:
        with scratch_scope(lake.spark):
            prepared_responses = (
                materialize(canonicalize_bodies(responses)) if canonical else responses
            )
            return run_bronze(lake, prepared_responses, requeue=requeue)

    return IngestRun(
        *run_all_steps(run_bronze_step, lambda: run_silver(lake, datasets))
    )


def ingest_folder(
    lake: Lake,
    landing_folder: str,
    datasets: Sequence[Dataset] = (EVENTS,),
    since: datetime | None = None,
    *,
    canonical: bool = False,
    stamped_names: bool = False,
) -> IngestRun:
    """Ingest the files in a landing folder, optionally only those modified at or after `since`.

    Files are left in place and deduplicated by content on later runs, so listing a failed file again does not
    requeue it. See `LandingFolder` for the layout and `stamped_names`.
    """
    landing = LandingFolder(lake.spark, landing_folder, stamped_names)
    with scratch_scope(lake.spark):
        entries = landing.entries()
        recent_entries = (
            entries
            if since is None
            else entries.filter(col("modified_at") >= lit(since))
        )
        return ingest_entries(
            lake, landing, recent_entries, datasets, canonical=canonical
        )


def ingest_entries(
    lake: Lake,
    landing: LandingFolder,
    entries: DataFrame,
    datasets: Sequence[Dataset],
    *,
    canonical: bool = False,
) -> IngestRun:
    """Ingest the given landing folder entries and report the skipped paths."""
    lake.report("skipped_landing_paths", entries.filter("skipped IS NOT NULL"))
    return ingest(
        lake, landing.read(entries), datasets, requeue=False, canonical=canonical
    )


def run_concurrently(
    lake: Lake, runs: Mapping[str, Callable[[Lake], Result]]
) -> dict[str, Result]:
    """Execute `runs` concurrently on one lake, using each key as the worker name, and wait for all results."""
    with ThreadPoolExecutor(len(runs)) as pool:
        futures = {
            worker: pool.submit(
                inheritable_thread_target(lake.spark)(run), replace(lake, worker=worker)
            )
            for worker, run in runs.items()
        }
        return {worker: future.result() for worker, future in futures.items()}
