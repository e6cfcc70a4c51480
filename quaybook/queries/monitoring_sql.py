"""DuckDB reference queries for the exact reports. Estimates are tested against their error bounds instead."""

from quaybook.queries.shared_sql import RESPONSES_CTE, to_utc_date, seconds_between
from quaybook.schemas import STAGES, STATUSES

_STAGES_CTE = """
stages AS (
    SELECT *, 'bronze' AS stage, bronze_status AS status, bronze_started_at AS started_at,
           bronze_finished_at AS finished_at, bronze_run_duration_seconds AS duration FROM job_ledger
    UNION ALL
    SELECT *, 'silver', silver_status, silver_started_at, silver_finished_at, silver_run_duration_seconds
    FROM job_ledger)"""

_STATUS_COUNTS = ", ".join(
    f"count(*) FILTER ({stage}_status = '{status}') AS {stage}_{status}"
    for stage in STAGES
    for status in STATUSES
)

STATUS_COUNTS = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, {source} AS source_system, {endpoint} AS endpoint, count(*) AS jobs,
               CAST(sum(bytes_size) AS BIGINT) AS total_bytes, {_STATUS_COUNTS},
               count(*) FILTER (bronze_status = 'completed' AND silver_status = 'completed') / count(*) AS done_share
        FROM job_ledger GROUP BY 1, 2, 3"""
    for grain, source, endpoint in [
        ("endpoint", "source_system", "endpoint"),
        ("source", "source_system", "'*'"),
        ("all", "'*'", "'*'"),
    ]
)

STAGE_DURATIONS = f"""
WITH {_STAGES_CTE},
runs AS (
    SELECT *, CAST(date_trunc('month', {to_utc_date("finished_at")}) AS DATE) AS month_start FROM stages
    WHERE status = 'completed' AND finished_at IS NOT NULL AND duration >= 0)
SELECT stage, source_system, month_start, count(*) AS jobs, CAST(sum(duration) AS BIGINT) AS total_seconds,
       max(duration) AS max_seconds, list(duration ORDER BY duration)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(duration ORDER BY duration)[(95 * count(*) + 99) // 100] AS p95_seconds,
       sum(bytes_size) / nullif(sum(duration), 0) AS bytes_per_second
FROM runs GROUP BY stage, source_system, month_start"""

STUCK_STAGES = f"""
WITH {_STAGES_CTE},
aged AS (SELECT *, epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(started_at) AS age FROM stages)
SELECT ingestion_id, stage, batch_id, endpoint, started_at, age // 1000000 AS stuck_seconds,
       file_path IN (SELECT file_path FROM raw_objects) AS object_stored
FROM aged WHERE status = 'processing' AND (started_at IS NULL OR age > 3600000000)"""

BACKLOG_BY_DAY = f"""
WITH stays AS (
    SELECT endpoint, bytes_size, {to_utc_date("bronze_finished_at")} AS came,
           CASE WHEN silver_status <> 'completed' THEN NULL
                WHEN silver_finished_at >= bronze_finished_at THEN {to_utc_date("silver_finished_at")} ELSE came END AS went
    FROM job_ledger WHERE bronze_status = 'completed' AND bronze_finished_at IS NOT NULL),
spans AS (SELECT endpoint, min(came) AS first_day, greatest(max(came), max(went)) AS last_day FROM stays GROUP BY 1),
days AS (
    SELECT endpoint, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS backlog_day
    FROM spans),
paired AS (
    SELECT *, came <= backlog_day AND (went IS NULL OR went > backlog_day) AS waits
    FROM days JOIN stays USING (endpoint))
SELECT endpoint, backlog_day, count(*) FILTER (came = backlog_day) AS entered,
       count(*) FILTER (went = backlog_day) AS cleared, count(*) FILTER (waits) AS backlog_jobs,
       CAST(coalesce(sum(bytes_size) FILTER (waits), 0) AS BIGINT) AS backlog_bytes
FROM paired GROUP BY ALL"""

DAILY_PEAK_CONCURRENCY = f"""
WITH {_STAGES_CTE}, runs AS (FROM stages WHERE status = 'completed' AND started_at < finished_at),
starts AS (
    SELECT a.stage, a.ingestion_id, a.started_at, count(*) AS active
    FROM runs a JOIN runs b ON a.stage = b.stage AND b.started_at <= a.started_at AND a.started_at < b.finished_at
    GROUP BY ALL)
SELECT stage, {to_utc_date("started_at")} AS run_day, count(*) AS runs, max(active) AS peak_jobs,
       first(started_at ORDER BY active DESC, started_at) AS peak_at
FROM starts GROUP BY ALL"""

ERROR_CATEGORIES = """
SELECT CASE WHEN bronze_status = 'failed' THEN 'bronze' ELSE 'silver' END AS stage,
       trim(regexp_replace(regexp_replace(split_part(coalesce(error_msg, ''), chr(10), 1),
                                          '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g'), ' +', ' ', 'g'), ' ')
                                          AS error_pattern,
       count(*) AS jobs, count(DISTINCT source_system) AS sources, min(created_at) AS first_created_at,
       max(created_at) AS last_created_at, min(batch_id) AS example_batch_id
FROM job_ledger WHERE bronze_status = 'failed' OR silver_status = 'failed' GROUP BY ALL"""

RULE_VIOLATIONS = f"""
WITH {_STAGES_CTE}
SELECT ingestion_id, stage, 'no_start' AS rule_name FROM stages WHERE status <> 'pending' AND started_at IS NULL
UNION ALL SELECT ingestion_id, stage, 'no_finish' FROM stages WHERE status = 'completed' AND finished_at IS NULL
UNION ALL SELECT ingestion_id, stage, 'ends_before_start' FROM stages WHERE finished_at < started_at
UNION ALL SELECT ingestion_id, stage, 'wrong_duration' FROM stages
    WHERE started_at IS NOT NULL AND finished_at IS NOT NULL
          AND duration IS DISTINCT FROM {seconds_between("started_at", "finished_at")}
UNION ALL SELECT ingestion_id, 'job', 'silver_before_bronze' FROM job_ledger
    WHERE silver_status <> 'pending' AND bronze_status <> 'completed'
UNION ALL SELECT ingestion_id, 'job', 'no_message' FROM job_ledger
    WHERE (bronze_status = 'failed' OR silver_status = 'failed') AND error_msg IS NULL
UNION ALL SELECT ingestion_id, 'job', 'stale_message' FROM job_ledger
    WHERE bronze_status <> 'failed' AND silver_status <> 'failed' AND error_msg IS NOT NULL"""

DUPLICATE_RATES = f"""
WITH {RESPONSES_CTE},
classed AS (
    SELECT *, CASE WHEN content_hash IN (SELECT content_hash FROM job_ledger) THEN 'known'
                   WHEN row_number() OVER (PARTITION BY content_hash ORDER BY fetched_at, fetch_id) = 1 THEN 'new'
                   ELSE 'repeat' END AS kind
    FROM responses WHERE body IS NOT NULL)
SELECT source_system, endpoint, count(*) AS responses, count(*) FILTER (kind = 'new') AS new_files,
       count(*) FILTER (kind = 'known') AS known_files, count(*) FILTER (kind = 'repeat') AS repeat_files,
       CAST(coalesce(sum(bytes_size) FILTER (kind <> 'new'), 0) AS BIGINT) AS saved_bytes,
       count(*) FILTER (kind <> 'new') / count(*) AS duplicate_share
FROM classed GROUP BY source_system, endpoint"""

FEED_FRESHNESS = f"""
WITH {RESPONSES_CTE},
numbered AS (SELECT *, row_number() OVER (ORDER BY fetched_at, fetch_id) AS fetch_no FROM responses),
changes AS (
    SELECT feed_id, fetch_no, fetched_at FROM numbered WHERE body IS NOT NULL
    QUALIFY body IS DISTINCT FROM lag(body) OVER (PARTITION BY feed_id ORDER BY fetch_no)),
changed AS (
    SELECT feed_id, count(*) AS change_count, max(fetch_no) AS last_no, max(fetched_at) AS changed_at
    FROM changes GROUP BY 1)
SELECT feed_id, f.source_system, f.endpoint, city, count(fetch_id) AS fetches,
       coalesce(max(change_count), 0) AS changes, count(body) FILTER (fetch_no > last_no) AS unchanged_fetches,
       max(fetched_at) AS last_fetched_at, max(fetched_at) FILTER (body IS NOT NULL) AS last_success_at,
       max(changed_at) AS last_change_at
FROM feeds f LEFT JOIN numbered USING (feed_id) LEFT JOIN changed USING (feed_id) GROUP BY ALL"""

OUTAGES = f"""
WITH {RESPONSES_CTE},
numbered AS (
    SELECT *, row_number() OVER in_order AS fetch_no, lead(fetched_at) OVER in_order AS next_at FROM responses
    WINDOW in_order AS (PARTITION BY source_system ORDER BY fetched_at, fetch_id)),
failures AS (
    SELECT *, fetch_no - row_number() OVER (PARTITION BY source_system ORDER BY fetch_no) AS stretch
    FROM numbered WHERE body IS NULL)
SELECT source_system, first(fetch_id ORDER BY fetch_no) AS first_fetch_id, min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at, last(next_at ORDER BY fetch_no) AS recovered_at, count(*) AS failed_fetches,
       CAST(sum(attempts) AS BIGINT) AS attempts_spent, count(DISTINCT feed_id) AS feeds_hit
FROM failures GROUP BY source_system, stretch"""

PREDICTED_DURATIONS = """
WITH training AS (
    SELECT source_system, bytes_size AS x, silver_run_duration_seconds AS y FROM job_ledger
    WHERE silver_status = 'completed' AND silver_run_duration_seconds >= 0),
lines AS (
    SELECT source_system, count(*) AS n,
           coalesce((n * sum(x * y) - sum(x) * sum(y)) / nullif(n * sum(x * x) - sum(x) * sum(x), 0), 0) AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM training GROUP BY source_system)
SELECT ingestion_id, source_system, coalesce(n, 0) AS training_jobs, intercept, slope,
       intercept + slope * bytes_size AS predicted_seconds
FROM job_ledger LEFT JOIN lines USING (source_system) WHERE bronze_status = 'completed' AND silver_status = 'pending'"""
