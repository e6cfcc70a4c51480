"""DuckDB reference queries for ledger lookups and state transitions."""

from quaybook.queries.shared_sql import seconds_between
from quaybook.schemas import JOB_STATE_SCHEMA, STAGES

_STATE_COLUMNS = ", ".join(JOB_STATE_SCHEMA.names)


def _build_state_columns_sql(cases: dict[str, str]) -> str:
    """Build the state SELECT list from each column's `WHEN ... THEN ...` clauses, expanding `{stage}` per stage."""
    cases = {
        name.format(stage=stage): case.format(stage=stage)
        for name, case in cases.items()
        for stage in STAGES
    }
    return ", ".join(
        f"CASE {cases[name]} ELSE {name} END AS {name}" if name in cases else name
        for name in JOB_STATE_SCHEMA.names
    )


def _build_first_calls_sql(
    verb: str, required_status: str, cases: dict[str, str]
) -> str:
    return f"""
WITH firsts AS (
    SELECT ingestion_id AS job, stage, call_id, called_at, error_msg AS message FROM job_calls WHERE verb = '{verb}'
    QUALIFY row_number() OVER (PARTITION BY ingestion_id, stage ORDER BY called_at, call_id) = 1)
SELECT ingestion_id, {_build_state_columns_sql(cases)},
       CAST(bronze.job IS NOT NULL AS INTEGER) + CAST(silver.job IS NOT NULL AS INTEGER) AS applied
FROM job_ledger
     LEFT JOIN firsts bronze ON bronze.job = ingestion_id AND bronze.stage = 'bronze' AND bronze_status = '{required_status}'
     LEFT JOIN firsts silver ON silver.job = ingestion_id AND silver.stage = 'silver' AND silver_status = '{required_status}'"""


PENDING_JOBS = """
SELECT ingestion_id, CASE bronze_status WHEN 'pending' THEN 'bronze' ELSE 'silver' END AS stage, batch_id, file_path,
       endpoint
FROM job_ledger WHERE silver_status = 'pending' AND bronze_status IN ('pending', 'completed')"""

FAILED_EVENT_JOBS = """
SELECT ingestion_id, batch_id, file_path, endpoint, error_msg FROM job_ledger
WHERE endpoint = 'events' AND silver_status = 'failed'"""

REQUESTED_BATCHES = """
SELECT DISTINCT batch_id, ingestion_id IS NOT NULL AS job_found, ingestion_id, file_path, job_ledger.endpoint,
       bronze_status, silver_status
FROM retry_requests LEFT JOIN job_ledger USING (batch_id) WHERE batch_id <> ''"""

RETRY_REQUEST_OUTCOMES = """
WITH failed AS (FROM job_ledger WHERE silver_status = 'failed'),
answers AS (
    SELECT DISTINCT request_id,
           CASE WHEN batch_id <> '' THEN 'batch' WHEN endpoint <> '' THEN 'endpoint' END AS retry_scope,
           CASE retry_scope WHEN 'batch' THEN (SELECT count(*) FROM failed WHERE failed.batch_id = r.batch_id)
                            WHEN 'endpoint' THEN (SELECT count(*) FROM failed WHERE failed.endpoint = r.endpoint)
                            ELSE 0 END AS requeued
    FROM retry_requests r)
SELECT request_id, retry_scope,
       CASE WHEN retry_scope IS NULL THEN 400 WHEN retry_scope = 'batch' AND requeued = 0 THEN 404 ELSE 200 END
           AS http_status,
       requeued
FROM answers"""

_WHEN_CALLED = "WHEN {stage}.job IS NOT NULL THEN"

STATES_AFTER_STARTS = _build_first_calls_sql(
    "start",
    "pending",
    {
        "{stage}_status": f"{_WHEN_CALLED} 'processing'",
        "{stage}_started_at": _WHEN_CALLED + " {stage}.called_at",
    },
)

STATES_AFTER_COMPLETIONS = _build_first_calls_sql(
    "complete",
    "processing",
    {
        "{stage}_status": f"{_WHEN_CALLED} 'completed'",
        "{stage}_finished_at": _WHEN_CALLED + " {stage}.called_at",
        "{stage}_run_duration_seconds": f"{_WHEN_CALLED} {seconds_between('{stage}_started_at', '{stage}.called_at')}",
    },
)

STATES_AFTER_FAILURES = _build_first_calls_sql(
    "fail",
    "processing",
    {
        "{stage}_status": f"{_WHEN_CALLED} 'failed'",
        "error_msg": """WHEN bronze.called_at > silver.called_at
                             OR (bronze.called_at = silver.called_at AND bronze.call_id > silver.call_id)
                            THEN bronze.message
                        WHEN silver.job IS NOT NULL THEN silver.message
                        WHEN bronze.job IS NOT NULL THEN bronze.message""",
    },
)


def _build_reset_columns_sql(stage_condition: str, message_condition: str) -> str:
    timing_columns = (
        "{stage}_started_at",
        "{stage}_finished_at",
        "{stage}_run_duration_seconds",
    )
    return _build_state_columns_sql(
        {
            "{stage}_status": f"WHEN {stage_condition} THEN 'pending'",
            **dict.fromkeys(timing_columns, f"WHEN {stage_condition} THEN NULL"),
            "error_msg": f"WHEN {message_condition} THEN NULL",
        }
    )


STATES_AFTER_REQUEUE = f"""
SELECT ingestion_id, {_build_reset_columns_sql("{stage}_requeued", "bronze_requeued OR silver_requeued")},
       bronze_requeued, silver_requeued
FROM (SELECT *, endpoint = 'events' AND bronze_status = 'failed' AS bronze_requeued,
             endpoint = 'events' AND silver_status = 'failed' AS silver_requeued
      FROM job_ledger)"""

STATES_AFTER_RESETS = f"""
SELECT ingestion_id, {_build_reset_columns_sql("was_reset", "was_reset")}, was_reset
FROM (SELECT *, EXISTS (FROM job_calls c WHERE c.ingestion_id = j.ingestion_id AND verb = 'reset') AS was_reset
      FROM job_ledger j)"""

_RELEASE_CASES = {
    "{stage}_status": "WHEN {stage}_released THEN 'pending'",
    "{stage}_started_at": "WHEN {stage}_released THEN NULL",
}

STATES_AFTER_RELEASE = f"""
SELECT ingestion_id, {_build_state_columns_sql(_RELEASE_CASES)}, bronze_released, silver_released
FROM (SELECT *, TIMESTAMPTZ '2026-05-31 23:00:00Z' AS cutoff,
             bronze_status = 'processing' AND coalesce(bronze_started_at < cutoff, true) AS bronze_released,
             silver_status = 'processing' AND coalesce(silver_started_at < cutoff, true) AS silver_released
      FROM job_ledger)"""

_WHEN_RESET_OR_RETRY = "WHEN verb = 'reset' OR done = '{stage} retry' THEN"
_TRANSITION_CASES = {
    "{stage}_status": _WHEN_RESET_OR_RETRY
    + """ 'pending' WHEN done = '{stage} start' THEN 'processing' WHEN done = '{stage} complete' THEN 'completed'
          WHEN done = '{stage} fail' THEN 'failed'""",
    "{stage}_started_at": _WHEN_RESET_OR_RETRY
    + " NULL WHEN done = '{stage} start' THEN called_at",
    "{stage}_finished_at": _WHEN_RESET_OR_RETRY
    + " NULL WHEN done = '{stage} complete' THEN called_at",
    "{stage}_run_duration_seconds": _WHEN_RESET_OR_RETRY
    + " NULL WHEN done = '{stage} complete' THEN "
    + seconds_between("{stage}_started_at", "called_at"),
    "error_msg": "WHEN verb = 'reset' OR done LIKE '% retry' THEN NULL WHEN done LIKE '% fail' THEN message",
}

# Recursively apply one call at a time to compute each job's state after every call.
REPLAY_CTES = f"""
calls AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ingestion_id ORDER BY called_at, call_id) AS step
    FROM (SELECT DISTINCT call_id, ingestion_id, stage, verb, called_at, error_msg AS message FROM job_calls)),
steps AS (
    SELECT ingestion_id, CAST(0 AS BIGINT) AS step, false AS applied, {_STATE_COLUMNS} FROM job_ledger
    UNION ALL
    SELECT ingestion_id, step, verb = 'reset' OR done IS NOT NULL, {_build_state_columns_sql(_TRANSITION_CASES)}
    FROM (SELECT c.*, {_STATE_COLUMNS},
                 CASE WHEN verb || ' '
                           || CASE stage WHEN 'bronze' THEN bronze_status WHEN 'silver' THEN silver_status END
                           IN ('start pending', 'complete processing', 'fail processing', 'retry failed')
                      THEN stage || ' ' || verb END AS done
          FROM steps s JOIN calls c ON c.ingestion_id = s.ingestion_id AND c.step = s.step + 1))"""

STATES_AFTER_ALL_CALLS = f"""
WITH RECURSIVE {REPLAY_CTES}
SELECT ingestion_id, {_STATE_COLUMNS} FROM steps QUALIFY step = max(step) OVER (PARTITION BY ingestion_id)"""

CALL_AUDIT_TRAIL = f"""
WITH RECURSIVE {REPLAY_CTES}
SELECT call_id, c.ingestion_id,
       CASE WHEN later.step IS NULL THEN 'unknown_job' WHEN later.applied THEN 'applied'
            WHEN stage IN ('bronze', 'silver') AND verb IN ('start', 'complete', 'fail', 'retry') THEN 'refused'
            ELSE 'invalid' END AS outcome,
       earlier.bronze_status AS bronze_before, earlier.silver_status AS silver_before,
       later.bronze_status AS bronze_after, later.silver_status AS silver_after
FROM calls c LEFT JOIN steps later ON later.ingestion_id = c.ingestion_id AND later.step = c.step
             LEFT JOIN steps earlier ON earlier.ingestion_id = c.ingestion_id AND earlier.step = c.step - 1"""
