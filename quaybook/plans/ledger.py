"""The persistent job ledger: one job per distinct file, updated in bulk and only through guarded state transitions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from quaybook.operators.jobs import is_stale
from quaybook.operators.payloads import build_new_jobs
from quaybook.operators.replay import get_replayed_jobs
from quaybook.operators.transitions import (
    COMPLETE,
    FAIL,
    RETRY,
    START,
    apply_first_calls,
    is_transition_allowed,
    release_stage,
    move,
    reset_stages,
)
from quaybook.runtime.scratch import MaterializedResult
from quaybook.schemas import PROCESSING, STAGES
from quaybook.storage.table import Table

log = logging.getLogger(__name__)

# A stage that has been processing for longer than this is considered stale.
STALE_CLAIM_TIMEOUT = timedelta(hours=1)

# Selects jobs from the ledger's current rows. It is called again if a concurrent run commits first.
JobSelector = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Claim:
    """The jobs that one run has marked as processing for a stage. Their shared start time identifies the claim."""

    stage: str
    started_at: datetime
    saved: MaterializedResult

    @property
    def jobs(self) -> DataFrame:
        return self.saved.rows

    @property
    def size(self) -> int:
        return self.saved.count


class Ledger:
    """Tracks job state. Each update is one atomic commit that writes and returns only the affected rows.

    Concurrent runs must use different `worker` names. A worker's next run takes over any jobs that
    its previous run claimed but did not finalize.
    """

    def __init__(
        self, table: Table, worker: str, clock: Callable[[], datetime]
    ) -> None:
        self.table = table
        self._worker = worker
        self._clock = clock

    def read(self) -> DataFrame:
        return self.table.read()

    def known_hashes(self) -> DataFrame:
        """Return every job's `content_hash`. The result may contain duplicates."""
        return self.table.read_unmerged().select("content_hash")

    def update(self, build_updates: JobSelector) -> MaterializedResult:
        """Upsert the rows that `build_updates` derives from the current rows."""
        return self.table.patch(build_updates)

    def register(self, earliest_fetches: DataFrame) -> MaterializedResult:
        """Add a pending job for each earliest fetch whose content hash is not yet in the ledger."""
        return self.update(
            lambda _: build_new_jobs(earliest_fetches, self.known_hashes())
        )

    def apply(self, calls: DataFrame, transition: str) -> MaterializedResult:
        """Apply the calls for one transition type. Return the updated jobs with the call count in `applied`."""
        return self.update(lambda jobs: apply_first_calls(jobs, calls, transition))

    def replay(self, calls: DataFrame) -> MaterializedResult:
        """Apply all calls in chronological order."""
        return self.update(lambda jobs: get_replayed_jobs(jobs, calls))

    def requeue(
        self, selector: JobSelector, stages: Sequence[str] = STAGES
    ) -> MaterializedResult:
        """Set the selected jobs' failed stages back to pending, flagging each in `{stage}_requeued`."""
        requeue_flags = {
            f"{stage}_requeued": is_transition_allowed(stage, RETRY) for stage in stages
        }

        def build_updates(jobs: DataFrame) -> DataFrame:
            jobs = selector(
                jobs.filter(reduce(or_, requeue_flags.values()))
            ).withColumns(requeue_flags)
            for stage in stages:
                jobs = move(jobs, stage, RETRY)
            return jobs

        return self.update(build_updates)

    def reset(
        self, selector: JobSelector, stages: Sequence[str] = STAGES
    ) -> MaterializedResult:
        """Reset the given stages of the selected jobs to pending, regardless of status."""
        return self.update(lambda jobs: reset_stages(selector(jobs), *stages))

    def claim(self, stage: str, selector: JobSelector) -> Claim:
        """Start the stage for the selected jobs where it is pending. No other run can claim the same jobs."""
        self.release(stage)
        now = self._clock()
        started = self.table.patch(
            lambda jobs: move(
                selector(jobs).filter(is_transition_allowed(stage, START)),
                stage,
                START,
                at=lit(now),
            ),
            notes={self._note(stage): now.isoformat()},
        )
        log.info("%s claimed %d jobs for %s", self._worker, started.count, stage)
        return Claim(stage, now, started)

    def settle(self, claim: Claim, validate: JobSelector) -> DataFrame:
        """Finalize a claim. `validate` adds a `problem` column: null completes the stage, an error message fails it.

        Jobs that were reset since the claim are skipped. The rest are returned with the columns added by `validate`.
        """
        stage = claim.stage
        error_message = col("problem")

        def build_updates(jobs: DataFrame) -> DataFrame:
            claimed_jobs = (
                claim.jobs
                if self.table.ends_with(claim.saved)
                else jobs.filter(_is_claimed(stage, claim.started_at))
            )
            completed = move(
                validate(claimed_jobs),
                stage,
                COMPLETE,
                when=error_message.isNull(),
                at=lit(self._clock()),
            )
            return move(completed, stage, FAIL, message=error_message)

        if not claim.size:
            return validate(claim.jobs)
        return self.table.patch(build_updates, notes={self._note(stage): None}).rows

    def release(self, stage: str) -> None:
        """Release the jobs that an interrupted run of this worker left in processing."""
        note_key = self._note(stage)
        claimed_at = self.table.snapshot().notes.get(note_key)
        if claimed_at is not None:
            is_claimed = _is_claimed(stage, datetime.fromisoformat(claimed_at))
            self.table.patch(
                lambda jobs: release_stage(jobs.filter(is_claimed), stage, is_claimed),
                notes={note_key: None},
            )

    def release_stuck(
        self, timeout: timedelta = STALE_CLAIM_TIMEOUT
    ) -> MaterializedResult:
        """Release the stages that have been processing for longer than `timeout`, regardless of worker.

        Each is flagged in `{stage}_released`. Newer claims are kept, so other runs can continue concurrently.
        """
        cutoff = self._clock() - timeout
        release_flags = {
            f"{stage}_released": is_stale(stage, cutoff) for stage in STAGES
        }

        def build_updates(jobs: DataFrame) -> DataFrame:
            jobs = jobs.filter(reduce(or_, release_flags.values())).withColumns(
                release_flags
            )
            for stage in STAGES:
                jobs = release_stage(jobs, stage, col(f"{stage}_released"))
            return jobs

        return self.update(build_updates)

    def _note(self, stage: str) -> str:
        return f"{stage} claim of {self._worker}"


def _is_claimed(stage: str, started_at: datetime) -> Column:
    return (col(f"{stage}_status") == PROCESSING) & (
        col(f"{stage}_started_at") == lit(started_at)
    )
