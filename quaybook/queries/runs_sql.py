"""DuckDB reference queries for the expected results of the pipeline runs."""

from quaybook.plans.bronze import MISSING_CONTENT_MESSAGE
from quaybook.queries.shared_sql import (
    EVENT_COLUMNS_SQL,
    FILES_CTE,
    FIRST_RESPONSES_CTES,
    LATEST_RECORD_FIRST,
    RESPONSES_CTE,
    as_date,
    as_time,
    as_timestamp,
    build_csv_ctes,
    to_utc_date,
    events,
    build_landed_event_ctes,
    build_page_ctes,
    build_affected_page_ctes,
    extract_json_text,
    build_upsert_sql,
)
from quaybook.schemas import BOOLEAN, EVENT_SCHEMA

# Ledger state after the bronze stage, with each job joined to its raw object.
_AFTER_BRONZE_CTES = f"""{FILES_CTE}, {FIRST_RESPONSES_CTES},
after_bronze AS (
    SELECT *, row_number() OVER (ORDER BY created_at NULLS FIRST, content_hash) AS job_no FROM (
        SELECT content_hash, f.ingestion_id, f.source_system, f.endpoint, f.file_type, f.source_url, f.bytes_size,
               f.batch_id, f.file_path, created_at,
               CASE WHEN bronze_status NOT IN ('pending', 'failed') THEN 'kept'
                    WHEN coalesce(body, content) IS NULL THEN 'lost' ELSE 'relanded' END AS outcome,
               CASE outcome WHEN 'kept' THEN bronze_status WHEN 'lost' THEN 'failed' ELSE 'completed' END
                   AS bronze_status,
               CASE WHEN silver_status = 'failed' AND body IS NOT NULL THEN 'pending' ELSE silver_status END
                   AS silver_status,
               CASE outcome WHEN 'kept' THEN content ELSE coalesce(body, content) END AS content
        FROM files f LEFT JOIN first_responses USING (content_hash)
        UNION ALL
        SELECT content_hash, ingestion_id, source_system, endpoint, file_type, source_url, bytes_size,
               batch_id, file_path, fetched_at, 'new', 'completed', 'pending', body
        FROM first_responses ANTI JOIN job_ledger USING (content_hash)))"""

_PENDING_EVENTS_FILTER = (
    "endpoint = 'events' AND bronze_status = 'completed' AND silver_status = 'pending'"
)

SILVER_AFTER_INGEST = f"""
WITH {_AFTER_BRONZE_CTES}, {events(f"after_bronze WHERE {_PENDING_EVENTS_FILTER}")}, {build_upsert_sql("listed_events", LATEST_RECORD_FIRST)}"""

LEDGER_AFTER_BRONZE = f"""
WITH {_AFTER_BRONZE_CTES}
SELECT content_hash, ingestion_id, source_system, endpoint, file_type, source_url, bytes_size, batch_id, file_path,
       created_at, bronze_status, silver_status, outcome
FROM after_bronze"""

LEDGER_AFTER_OVERLAPPING_RUNS = f"""
WITH {_AFTER_BRONZE_CTES}, {build_page_ctes("after_bronze")},
judged AS (
    SELECT *, endpoint = 'events' AND silver_status IN ('pending', 'failed') AS queued,
           queued AND bronze_status = 'completed' AS processed
    FROM pages)
SELECT content_hash, batch_id, bronze_status,
       CASE WHEN processed AND reason IS NULL THEN 'completed' WHEN processed THEN 'failed'
            WHEN queued THEN 'pending' ELSE silver_status END AS silver_status,
       CAST(outcome = 'new' AS BIGINT) AS registrations,
       CAST(outcome IN ('new', 'relanded') AS BIGINT) AS bronze_completions,
       CAST(processed AND reason IS NULL AS BIGINT) AS silver_completions
FROM judged"""

REGISTRATION_DECISIONS = f"""
WITH {RESPONSES_CTE}
SELECT fetch_id, content_hash, r.bytes_size, r.batch_id, r.file_path,
       CASE r.file_type WHEN 'json' THEN 'application/json' WHEN 'csv' THEN 'text/csv'
                        WHEN 'parquet' THEN 'application/octet-stream' END AS content_type,
       CASE WHEN ingestion_id IS NOT NULL THEN 'known'
            WHEN row_number() OVER (PARTITION BY content_hash ORDER BY fetched_at, fetch_id) = 1 THEN 'inserted'
            ELSE 'repeat' END AS decision,
       ingestion_id AS known_ingestion_id
FROM responses r LEFT JOIN job_ledger USING (content_hash) WHERE body IS NOT NULL"""

RETRIED_LANDINGS = f"""
WITH {FILES_CTE}, bodies AS (SELECT DISTINCT sha256(body) AS content_hash, body FROM api_responses)
SELECT ingestion_id, batch_id, file_path,
       CASE WHEN coalesce(body, content) IS NULL THEN 'failed' ELSE 'completed' END AS bronze_status, silver_status,
       CASE WHEN body IS NOT NULL THEN 'response' WHEN content IS NOT NULL THEN 'store' END AS bytes_from,
       octet_length(coalesce(body, content)) AS landed_bytes, sha256(coalesce(body, content)) AS landed_hash,
       CASE WHEN coalesce(body, content) IS NULL THEN '{MISSING_CONTENT_MESSAGE}' END AS error_msg
FROM files LEFT JOIN bodies USING (content_hash) WHERE endpoint = 'events' AND files.bronze_status = 'failed'"""

RECOVERED_DUPLICATES = f"""
WITH {FILES_CTE}, {build_page_ctes("files")},
refetched AS (SELECT sha256(body) AS content_hash, count(DISTINCT fetch_id) AS refetches FROM api_responses GROUP BY 1)
SELECT ingestion_id, content_hash, refetches, silver_status = 'failed' AS requeued,
       bronze_status = 'completed' AND silver_status <> 'completed' AS triggers_silver, silver_status AS silver_before,
       CASE WHEN silver_status NOT IN ('pending', 'failed') THEN silver_status
            WHEN endpoint <> 'events' OR bronze_status <> 'completed' THEN 'pending'
            WHEN reason IS NULL THEN 'completed' ELSE 'failed' END AS silver_after
FROM pages JOIN refetched USING (content_hash)"""

SILVER_AFTER_PENDING_PAGES = f"""
WITH {build_landed_event_ctes("silver_status = 'pending'")}, {build_upsert_sql("listed_events", LATEST_RECORD_FIRST)}"""

SILVER_AFTER_COMPLETE_PAGES = f"""
WITH {build_landed_event_ctes("silver_status = 'pending'")},
complete AS (
    SELECT job_no FROM elements GROUP BY job_no
    HAVING bool_or(json_type(item, '$._embedded.venues') = 'ARRAY')
       AND bool_or(json_type(item, '$._embedded.attractions') = 'ARRAY')
       AND bool_or(json_type(item, '$.promoter') = 'OBJECT')
       AND bool_or(json_type(item, '$.classifications') = 'ARRAY')
       AND bool_or(json_type(item, '$.dates.start') = 'OBJECT')
       AND bool_or(json_type(item, '$.dates.status') = 'OBJECT')),
{build_upsert_sql("listed_events SEMI JOIN complete USING (job_no)", LATEST_RECORD_FIRST)}"""

PAGE_VALIDATION_RESULTS = f"""
WITH {build_landed_event_ctes("silver_status = 'pending'")}
SELECT ingestion_id, batch_id, CASE WHEN reason IS NULL THEN 'passed' ELSE 'failed' END AS verdict, reason,
       CASE WHEN reason IS NULL THEN len(items) END AS row_count,
       CASE WHEN reason IS NULL
            THEN (SELECT count(DISTINCT event_id) FROM listed_events e WHERE e.ingestion_id = pages.ingestion_id) END
           AS distinct_events,
       problem AS error_msg
FROM pages"""

FAILURE_CAUSES = f"""
WITH {FILES_CTE},
examined AS (
    SELECT *, sha256(content) = content_hash AS object_intact FROM files
    WHERE endpoint = 'events' AND bronze_status = 'completed' AND silver_status IN ('failed', 'pending')),
{build_page_ctes("examined")}
SELECT ingestion_id, batch_id, coalesce(cause, 'retryable') AS cause, object_intact, error_msg AS previous_error,
       coalesce(problem, error_msg) AS error_msg
FROM pages WHERE reason IS NOT NULL OR silver_status = 'failed'"""

_CELL_PARSERS = {
    "local_date": as_date,
    "local_time": as_time,
    "event_datetime": as_timestamp,
} | {
    column.name: "CASE lower({}) WHEN 'true' THEN true WHEN 'false' THEN false END".format
    for column in EVENT_SCHEMA
    if column.dataType == BOOLEAN
}
_EVENT_CELLS = ", ".join(
    _CELL_PARSERS.get(name, str)(f"max(cell) FILTER (snake_name = '{name}')")
    + f" AS {name}"
    for name in EVENT_SCHEMA.names
)

SILVER_AFTER_CSV_EXPORTS = f"""
WITH {FILES_CTE},
waiting AS (
    SELECT * FROM files
    WHERE endpoint = 'exports' AND file_type = 'csv' AND bronze_status = 'completed' AND silver_status = 'pending'),
{build_csv_ctes("waiting")},
records AS (SELECT job_no, record_no AS list_position, {_EVENT_CELLS} FROM cells GROUP BY 1, 2),
refused AS (
    SELECT job_no FROM headers GROUP BY job_no, snake_name HAVING count(*) > 1
    UNION SELECT job_no FROM records WHERE event_id IS NULL),
{build_upsert_sql("records ANTI JOIN refused USING (job_no)", LATEST_RECORD_FIRST)}"""

ATTRACTIONS_AND_VENUES = f"""
WITH {FILES_CTE},
waiting AS (
    SELECT * FROM files
    WHERE endpoint IN ('attractions', 'venues') AND bronze_status = 'completed' AND silver_status = 'pending'),
{build_page_ctes("waiting", "endpoint")}
SELECT endpoint, {extract_json_text("id")} AS entity_id, {extract_json_text("name")} AS entity_name, {extract_json_text("type")} AS entity_type,
       {extract_json_text("url")} AS entity_url, {extract_json_text("locale")} AS locale, ingestion_id
FROM elements QUALIFY row_number() OVER (PARTITION BY endpoint, entity_id ORDER BY {LATEST_RECORD_FIRST}) = 1"""

JOBS_AFTER_BATCH_RETRIES = f"""
WITH {FILES_CTE}, {build_page_ctes("files")},
asked AS (
    SELECT *, silver_status = 'failed' AND EXISTS (FROM retry_requests r WHERE r.batch_id = pages.batch_id) AS requeued
    FROM pages),
judged AS (
    SELECT *, bool_or(requeued) OVER () AND endpoint = 'events' AND bronze_status = 'completed'
              AND (requeued OR silver_status = 'pending') AS processed
    FROM asked)
SELECT ingestion_id, batch_id, requeued,
       CASE WHEN processed AND reason IS NULL THEN 'completed' WHEN processed THEN 'failed'
            WHEN requeued THEN 'pending' ELSE silver_status END AS silver_status,
       CASE WHEN processed AND reason IS NULL THEN len(items) END AS rows_written,
       (processed AND reason IS NOT NULL) OR (error_msg IS NOT NULL AND NOT requeued) AS has_error
FROM judged"""

SILVER_AFTER_ENDPOINT_RETRY = f"""
WITH failures AS (FROM job_ledger WHERE endpoint = 'events' AND silver_status = 'failed'),
{build_landed_event_ctes("silver_status IN ('pending', 'failed') AND EXISTS (FROM failures)")},
{build_upsert_sql("listed_events", LATEST_RECORD_FIRST)}"""

SILVER_AFTER_ORDERED_RETRY = f"""
WITH RECURSIVE {build_affected_page_ctes("'failed', 'pending'")},
{build_upsert_sql("listed_events SEMI JOIN reached USING (job_no)", LATEST_RECORD_FIRST)}"""

STORE_REPAIRS = f"""
WITH {FILES_CTE}
SELECT ingestion_id, file_path,
       CASE WHEN content IS NULL THEN 'missing' WHEN octet_length(content) <> bytes_size THEN 'size_mismatch'
            WHEN sha256(content) <> content_hash THEN 'hash_mismatch' END AS finding,
       content_hash IN (SELECT sha256(body) FROM api_responses WHERE body IS NOT NULL) AS repaired,
       silver_status = 'failed' AND EXISTS (FROM api_responses WHERE sha256(body) = content_hash) AS silver_requeued
FROM files WHERE bronze_status = 'completed' AND finding IS NOT NULL"""

ADOPTED_JOBS = f"""
WITH placed AS (
    SELECT *, sha256(content) AS content_hash, split_part(file_path, '/', 1) AS source_system,
           split_part(file_path, '/', 2) AS endpoint,
           source_system || '/' || endpoint || '/raw/' || source_system || '_' || endpoint || '_' AS prefix,
           substr(file_path, length(prefix) + 1, 10) AS day_text
    FROM raw_objects),
dated AS (SELECT *, {as_date("day_text")} AS named_day FROM placed)
SELECT content_hash, source_system, endpoint, file_path,
       CASE WHEN {to_utc_date("stored_at")} = named_day THEN stored_at
            ELSE timezone('UTC', CAST(named_day AS TIMESTAMP)) END AS created_at,
       'completed' AS bronze_status, 'pending' AS silver_status
FROM dated ANTI JOIN job_ledger USING (content_hash)
WHERE named_day IS NOT NULL AND starts_with(file_path, prefix || day_text || '_' || content_hash || '.')
      AND len(string_split(file_path, '/')) = 4
QUALIFY row_number() OVER (PARTITION BY content_hash ORDER BY created_at, file_path) = 1"""

SILVER_AFTER_RESTART = f"""
WITH {FILES_CTE},
resumed AS (
    SELECT * FROM files WHERE endpoint = 'events' AND (
        'processing' IN (bronze_status, silver_status)
        OR (bronze_status IN ('pending', 'completed') AND silver_status = 'pending'))),
{events("resumed")}, {build_upsert_sql("listed_events", LATEST_RECORD_FIRST)}"""

REBUILT_SILVER = f"""
WITH {build_landed_event_ctes()}
SELECT {EVENT_COLUMNS_SQL} FROM listed_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {LATEST_RECORD_FIRST}) = 1"""

_WEEK = f"CAST(date_trunc('week', {to_utc_date('fetched_at')}) AS DATE)"

WEEKLY_RUNS = f"""
WITH {FIRST_RESPONSES_CTES},
{events("(SELECT *, body AS content FROM first_responses WHERE endpoint = 'events')")},
written AS (
    SELECT DISTINCT {_WEEK} AS week, event_id, min({_WEEK}) OVER (PARTITION BY event_id) AS first_week
    FROM listed_events),
weeks AS (
    SELECT {_WEEK} AS week_start, count(*) AS responses, count(*) - count(body) AS failed_fetches,
           count(*) FILTER (fetch_id IN (SELECT fetch_id FROM first_responses)) AS new_files
    FROM responses GROUP BY 1)
SELECT *, responses - failed_fetches - new_files AS duplicates,
       (SELECT count(*) FROM pages WHERE {_WEEK} = week_start AND reason IS NULL) AS silver_completed,
       (SELECT count(*) FROM pages WHERE {_WEEK} = week_start AND reason IS NOT NULL) AS silver_failed,
       (SELECT count(*) FROM written WHERE week = week_start AND week = first_week) AS events_inserted,
       (SELECT count(*) FROM written WHERE week = week_start AND week > first_week) AS events_updated,
       (SELECT count(DISTINCT event_id) FROM written WHERE week <= week_start) AS table_rows
FROM weeks"""
