"""DuckDB reference queries for the output of the streaming jobs after all input is processed."""

from quaybook.queries.ledger_sql import REPLAY_CTES
from quaybook.queries.shared_sql import (
    EVENT_COLUMNS_SQL,
    RESPONSES_CTE,
    events,
    build_upsert_sql,
)

# Arrival order determines which fetch registers a content hash. This query assumes a single micro-batch.
NEW_CONTENTS = f"""
WITH {RESPONSES_CTE}
SELECT content_hash, bytes_size, count(*) AS deliveries, min(fetched_at) AS first_fetched_at,
       'completed' AS bronze_status, first(fetch_id ORDER BY fetched_at, fetch_id) AS registered_fetch_id
FROM responses ANTI JOIN job_ledger USING (content_hash) WHERE body IS NOT NULL GROUP BY ALL"""

SILVER_AFTER_FETCHED_PAGES = f"""
WITH {RESPONSES_CTE},
fresh AS (SELECT *, body AS content FROM responses ANTI JOIN job_ledger USING (content_hash) WHERE endpoint = 'events'),
{events("fresh")}, {build_upsert_sql("listed_events", "fetched_at DESC, fetch_id DESC, list_position DESC")}"""

LATEST_STAGED_ROWS = f"""
SELECT {EVENT_COLUMNS_SQL}, row_id, staged_at FROM staged_events WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY staged_at DESC, row_id DESC) = 1"""

CALLED_JOB_STATUSES = f"""
WITH RECURSIVE {REPLAY_CTES}
SELECT ingestion_id, last(bronze_status ORDER BY step) AS bronze_status,
       last(silver_status ORDER BY step) AS silver_status, count(*) FILTER (applied) AS applied_calls,
       count(*) FILTER (NOT applied) AS ignored_calls, max(called_at) AS last_called_at
FROM steps JOIN calls USING (ingestion_id, step) GROUP BY ingestion_id"""

HOURLY_FETCHES = f"""
WITH {RESPONSES_CTE}
SELECT source_system, timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS window_start,
       count(*) AS responses, count(*) - count(body) AS failed_fetches,
       count(*) FILTER (attempts > 1) AS retried_fetches,
       count(*) FILTER (received_at > fetched_at + INTERVAL 10 MINUTE) AS late_responses,
       CAST(coalesce(sum(bytes_size), 0) AS BIGINT) AS body_bytes
FROM responses GROUP BY ALL"""

START_OUTCOMES = """
WITH calls AS (SELECT DISTINCT * FROM job_calls WHERE stage IN ('bronze', 'silver') AND ingestion_id IS NOT NULL)
SELECT s.call_id, s.ingestion_id, s.stage,
       CASE e.verb WHEN 'complete' THEN 'completed' WHEN 'fail' THEN 'failed' ELSE 'timed_out' END AS outcome,
       e.call_id AS end_call_id, epoch_us(e.called_at) - epoch_us(s.called_at) AS elapsed_micros
FROM calls s LEFT JOIN calls e
     ON e.ingestion_id = s.ingestion_id AND e.stage = s.stage AND e.verb IN ('complete', 'fail')
        AND e.called_at BETWEEN s.called_at AND s.called_at + INTERVAL 15 MINUTE
WHERE s.verb = 'start' QUALIFY row_number() OVER (PARTITION BY s.call_id ORDER BY e.called_at, e.call_id) = 1"""

LATEST_FEED_RESPONSES = """
WITH attempts AS (SELECT DISTINCT ON (feed_id) * FROM api_responses ORDER BY fetched_at DESC, fetch_id DESC),
successes AS (
    SELECT DISTINCT ON (feed_id) * FROM api_responses WHERE body IS NOT NULL ORDER BY fetched_at DESC, fetch_id DESC)
SELECT feed_id, a.fetched_at AS last_fetched_at, a.http_status AS last_http_status, a.body IS NULL AS is_failing,
       s.fetched_at AS last_success_at, sha256(s.body) AS last_content_hash
FROM attempts a LEFT JOIN successes s USING (feed_id) WHERE feed_id IS NOT NULL"""
