"""Every ready-made job that SQL can state gives what that SQL gives, by a plan that can scale."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from quaybook.queries import (
    events,
    events_sql,
    files,
    files_sql,
    ledger,
    ledger_sql,
    monitoring,
    monitoring_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
    writes,
    writes_sql,
)
from quaybook.runtime.scratch import materialize
from quaybook.sources.tables import TABLE_SCHEMAS
from tests.building import append_input_rows
from tests.comparing import (
    assert_matches_sql,
    data_dir,
    get_query_plan,
    find_plan_nodes,
)
from tests.odd_tables import write_edge_case_tables

UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
EXPECTED_SQL = {
    runs.ingest_end_to_end: runs_sql.SILVER_AFTER_INGEST,
    runs.register_payloads: runs_sql.REGISTRATION_DECISIONS,
    runs.bronze_run: runs_sql.LEDGER_AFTER_BRONZE,
    runs.bronze_retry_run: runs_sql.RETRIED_LANDINGS,
    runs.duplicate_recovery_run: runs_sql.RECOVERED_DUPLICATES,
    runs.silver_run: runs_sql.SILVER_AFTER_PENDING_PAGES,
    runs.silver_file_verdicts: runs_sql.PAGE_VALIDATION_RESULTS,
    runs.silver_failure_causes: runs_sql.FAILURE_CAUSES,
    runs.csv_exports_run: runs_sql.SILVER_AFTER_CSV_EXPORTS,
    runs.other_endpoints_run: runs_sql.ATTRACTIONS_AND_VENUES,
    runs.retry_batches_run: runs_sql.JOBS_AFTER_BATCH_RETRIES,
    runs.retry_endpoint_run: runs_sql.SILVER_AFTER_ENDPOINT_RETRY,
    runs.restart_after_crash: runs_sql.SILVER_AFTER_RESTART,
    runs.silver_rebuild: runs_sql.REBUILT_SILVER,
    runs.backfill_by_week: runs_sql.WEEKLY_RUNS,
    runs.concurrent_runs: runs_sql.LEDGER_AFTER_OVERLAPPING_RUNS,
    runs.strict_silver_run: runs_sql.SILVER_AFTER_COMPLETE_PAGES,
    runs.retry_in_order_run: runs_sql.SILVER_AFTER_ORDERED_RETRY,
    runs.store_repair_run: runs_sql.STORE_REPAIRS,
    runs.adopt_orphans_run: runs_sql.ADOPTED_JOBS,
    files.waiting_silver_files: files_sql.PENDING_EVENT_FILES,
    files.download_stored_files: files_sql.REQUESTED_FILES,
    files.load_csv_files: files_sql.CSV_CELLS,
    files.snake_case_headers: files_sql.CSV_HEADER_NAMES,
    files.list_stored_files: files_sql.STORE_LISTING,
    files.store_reconciliation: files_sql.STORE_RECONCILIATION,
    files.payload_schema_drift: files_sql.JSON_PATH_COUNTS,
    files.compact_raw_store: files_sql.COMPACTED_FILES,
    files.export_clean_zone: files_sql.CLEAN_FOLDERS,
    events.flatten_stored_events: events_sql.STORED_EVENT_ROWS,
    events.flatten_loaded_pages: events_sql.LOADED_EVENT_ROWS,
    events.event_links: events_sql.LATEST_LINKS,
    events.event_schedules: events_sql.LATEST_SCHEDULES,
    events.cast_loss_report: events_sql.CAST_FAILURE_COUNTS,
    events.strict_page_check: events_sql.STRICT_PAGE_VALIDATION_RESULTS,
    events.event_history: events_sql.EVENT_VERSIONS,
    events.event_lineage: events_sql.EVENT_LINEAGE,
    events.stale_overwrite_risk: events_sql.STALE_OVERWRITES,
    events.reprocess_closure: events_sql.FILES_TO_REPROCESS,
    events.silver_reconciliation: events_sql.SILVER_RECONCILIATION,
    events.failed_file_impact: events_sql.REPAIR_RANKING,
    events.relisted_event_groups: events_sql.SHOW_GROUPS,
    events.unresolved_references: events_sql.ORPHANED_LINKS,
    events.gold_venue_months: events_sql.VENUE_MONTHS,
    events.silver_column_profile: events_sql.COLUMN_PROFILES,
    writes.write_append: writes_sql.SILVER_AFTER_APPEND,
    writes.write_upsert: writes_sql.SILVER_AFTER_UPSERT,
    writes.write_upsert_strict: writes_sql.SILVER_AFTER_STRICT_UPSERTS,
    writes.write_upsert_columns: writes_sql.SILVER_AFTER_SCHEDULE_UPSERT,
    writes.write_replace: writes_sql.TARGET_AFTER_REPLACE,
    writes.write_by_mode: writes_sql.TARGETS_AFTER_QUEUE,
    writes.staging_load_checks: writes_sql.LOAD_VALIDATION_RESULTS,
    writes.upsert_change_feed: writes_sql.UPSERT_CHANGES,
    ledger.pending_work: ledger_sql.PENDING_JOBS,
    ledger.failed_silver_list: ledger_sql.FAILED_EVENT_JOBS,
    ledger.lookup_jobs_by_batch: ledger_sql.REQUESTED_BATCHES,
    ledger.retry_request_answers: ledger_sql.RETRY_REQUEST_OUTCOMES,
    ledger.start_jobs: ledger_sql.STATES_AFTER_STARTS,
    ledger.complete_jobs: ledger_sql.STATES_AFTER_COMPLETIONS,
    ledger.fail_jobs: ledger_sql.STATES_AFTER_FAILURES,
    ledger.requeue_failed_jobs: ledger_sql.STATES_AFTER_REQUEUE,
    ledger.reset_jobs: ledger_sql.STATES_AFTER_RESETS,
    ledger.release_stuck_jobs: ledger_sql.STATES_AFTER_RELEASE,
    ledger.ledger_replay: ledger_sql.STATES_AFTER_ALL_CALLS,
    ledger.call_outcomes: ledger_sql.CALL_AUDIT_TRAIL,
    monitoring.ledger_status_summary: monitoring_sql.STATUS_COUNTS,
    monitoring.stage_duration_report: monitoring_sql.STAGE_DURATIONS,
    monitoring.stuck_jobs: monitoring_sql.STUCK_STAGES,
    monitoring.daily_backlog: monitoring_sql.BACKLOG_BY_DAY,
    monitoring.peak_parallel_jobs: monitoring_sql.DAILY_PEAK_CONCURRENCY,
    monitoring.error_patterns: monitoring_sql.ERROR_CATEGORIES,
    monitoring.ledger_consistency_check: monitoring_sql.RULE_VIOLATIONS,
    monitoring.duplicate_fetch_report: monitoring_sql.DUPLICATE_RATES,
    monitoring.feed_freshness: monitoring_sql.FEED_FRESHNESS,
    monitoring.fetch_outages: monitoring_sql.OUTAGES,
    monitoring.silver_duration_model: monitoring_sql.PREDICTED_DURATIONS,
    streams.stream_bronze_register: streams_sql.NEW_CONTENTS,
    streams.stream_ingest_to_silver: streams_sql.SILVER_AFTER_FETCHED_PAGES,
    streams.stream_staging_upsert: streams_sql.LATEST_STAGED_ROWS,
    streams.stream_ledger_state: streams_sql.CALLED_JOB_STATUSES,
    streams.stream_fetch_windows: streams_sql.HOURLY_FETCHES,
    streams.stream_feed_status: streams_sql.LATEST_FEED_RESPONSES,
    streams.stream_stage_timeouts: streams_sql.START_OUTCOMES,
}


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(folder, seed=4)
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def unscalable_steps(plans):
    return [step for name in UNSCALABLE_STEPS for step in find_plan_nodes(plans, name)]


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_its_sql(spark, odd_tables, written_plans, query):
    def check(folder):
        result = query(spark, folder)
        assert not unscalable_steps([get_query_plan(result), *written_plans])
        assert_matches_sql(result, EXPECTED_SQL[query], folder)

    with ThreadPoolExecutor() as pool:
        list(pool.map(check, [data_dir("sf0.01"), odd_tables]))


def test_a_cross_join_behind_a_write_would_be_noticed(spark, written_plans):
    read_back = materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))
    assert not unscalable_steps([get_query_plan(read_back)])
    assert unscalable_steps(written_plans)


def find_sql_mismatches(spark, folder):
    """The errors of the jobs that do not give what their SQL gives, by name."""

    def check(query):
        assert_matches_sql(query(spark, folder), EXPECTED_SQL[query], folder)

    with ThreadPoolExecutor(6) as pool:
        checks = {query.__name__: pool.submit(check, query) for query in EXPECTED_SQL}
    return {name: done.exception() for name, done in checks.items() if done.exception()}


def test_the_plans_for_large_data_give_the_same_rows(spark, odd_tables, as_if_large):
    assert not find_sql_mismatches(spark, odd_tables)


def test_tables_may_be_empty(spark, tmp_path):
    for table in TABLE_SCHEMAS:
        append_input_rows(tmp_path, table, [])
    assert not find_sql_mismatches(spark, str(tmp_path))


def test_ledger_filters_reach_the_scan(spark):
    plan = get_query_plan(ledger.failed_silver_list(spark, data_dir("sf0.001")))
    assert "EqualTo(endpoint,events)" in plan
    assert "EqualTo(silver_status,failed)" in plan
    assert "source_url" not in plan


def test_each_page_is_parsed_once_and_in_the_jvm(spark):
    plan = get_query_plan(events.flatten_stored_events(spark, data_dir("sf0.001")))
    assert plan.count("from_json(") == 1
    (in_python,) = find_plan_nodes([plan], "ArrowEvalPython")
    assert "without_limits(CASE WHEN" in in_python


def test_checking_for_objects_reads_no_content(spark):
    assert "content:binary" not in get_query_plan(
        monitoring.stuck_jobs(spark, data_dir("sf0.001"))
    )


def test_loading_by_format_reads_the_store_once(spark):
    assert (
        get_query_plan(files.load_files_by_format(spark, data_dir("sf0.001"))).count(
            "content:binary"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [monitoring.duplicate_fetch_report, files.store_reconciliation]
)
def test_files_are_hashed_before_any_shuffle(spark, query):
    exchanges = [
        step
        for step in get_query_plan(query(spark, data_dir("sf0.001"))).split("\n\n")[1:]
        if "Exchange" in step
    ]
    assert exchanges
    assert not [step for step in exchanges if "body#" in step or "content#" in step]
