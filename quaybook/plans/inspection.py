"""Registry of the reports whose only input is a lake, keyed by the name operators use to request them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from quaybook.plans.datasets import EVENTS
from quaybook.plans.lake import Lake
from quaybook.plans.ledger import STALE_CLAIM_TIMEOUT
from quaybook.reports import estimates, ledger, provenance, silver, store


def _read_jobs(lake: Lake) -> DataFrame:
    return lake.ledger.read()


def _read_jobs_and_objects(lake: Lake) -> tuple[DataFrame, DataFrame]:
    return lake.ledger.read(), lake.store.objects()


REPORTS: dict[str, Callable[[Lake], DataFrame]] = {
    "stuck": lambda lake: ledger.find_stuck_stages(
        _read_jobs(lake), lake.store.paths(), lake.clock(), STALE_CLAIM_TIMEOUT
    ),
    "errors": lambda lake: ledger.categorize_errors(_read_jobs(lake)),
    "backlog": lambda lake: ledger.compute_daily_backlog(_read_jobs(lake)),
    "durations": lambda lake: ledger.summarize_stage_durations(_read_jobs(lake)),
    "peaks": lambda lake: ledger.compute_peak_concurrency(_read_jobs(lake)),
    "quantiles": lambda lake: estimates.estimate_ledger_quantiles(_read_jobs(lake)),
    "ledger-check": lambda lake: ledger.find_rule_violations(_read_jobs(lake)),
    "store-check": lambda lake: store.reconcile_store(*_read_jobs_and_objects(lake)),
    "silver-check": lambda lake: provenance.reconcile_silver(
        *_read_jobs_and_objects(lake), EVENTS.rows(lake)
    ),
    "schema-drift": lambda lake: store.profile_schema_drift(
        *_read_jobs_and_objects(lake)
    ),
    "lineage": lambda lake: provenance.build_event_lineage(
        *_read_jobs_and_objects(lake)
    ),
    "history": lambda lake: provenance.build_event_history(
        *_read_jobs_and_objects(lake)
    ),
    "rollback-risk": lambda lake: provenance.find_stale_overwrites(
        *_read_jobs_and_objects(lake)
    ),
    "reprocessing": lambda lake: provenance.find_pages_to_reprocess(
        *_read_jobs_and_objects(lake)
    ),
    "repairs": lambda lake: provenance.rank_files_for_repair(
        *_read_jobs_and_objects(lake), EVENTS.rows(lake)
    ),
    "relisted": lambda lake: silver.relisted_groups(EVENTS.rows(lake)),
    "unresolved": lambda lake: silver.unresolved_links(
        EVENTS.rows(lake), *_read_jobs_and_objects(lake)
    ),
    "venue-months": lambda lake: silver.venue_months(
        EVENTS.rows(lake), *_read_jobs_and_objects(lake)
    ),
}
