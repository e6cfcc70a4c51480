"""DuckDB reference queries for the expected results of writing staged events."""

from quaybook.queries.shared_sql import (
    EVENT_COLUMNS_SQL,
    diff_event_columns,
    build_upsert_sql,
)

_STAGED_WITH_KEY = "staged_events WHERE event_id IS NOT NULL"
_LATEST_FIRST = "staged_at DESC, row_id DESC"
_LATEST_CTE = f"latest AS (FROM {_STAGED_WITH_KEY} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_LATEST_FIRST}) = 1)"

_VALIDATION_CTES = """
staged AS (SELECT *, count(*) OVER (PARTITION BY load_id, event_id) AS uses
           FROM (SELECT DISTINCT * FROM staged_events)),
checks AS (
    SELECT load_id, write_mode, target_table, submitted_at, count(row_id) AS staged_rows,
           count(row_id) - count(event_id) AS null_keys, count(DISTINCT event_id) AS distinct_keys,
           count(DISTINCT event_id) FILTER (uses > 1) AS repeated_keys,
           CASE WHEN target_table IS NULL THEN 'unknown_load'
                WHEN coalesce(write_mode, '') NOT IN ('append', 'upsert', 'replace') THEN 'bad_mode'
                WHEN null_keys > 0 THEN 'null_key'
                WHEN repeated_keys > 0 AND write_mode IN ('upsert', 'replace') THEN 'repeated_key'
                ELSE 'ok' END AS verdict
    FROM stage_loads FULL JOIN staged USING (load_id) GROUP BY load_id, write_mode, target_table, submitted_at),
accepted AS (SELECT *, row_number() OVER (ORDER BY submitted_at, load_id) AS load_no
             FROM checks WHERE verdict = 'ok')"""

SILVER_AFTER_APPEND = f"""
SELECT {EVENT_COLUMNS_SQL} FROM silver_events
UNION ALL
SELECT {EVENT_COLUMNS_SQL} FROM (FROM {_STAGED_WITH_KEY}) ANTI JOIN silver_events USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY staged_at, row_id) = 1"""

SILVER_AFTER_UPSERT = f"WITH {build_upsert_sql(_STAGED_WITH_KEY, _LATEST_FIRST)}"

SILVER_AFTER_STRICT_UPSERTS = f"""
WITH {_VALIDATION_CTES}, {build_upsert_sql("staged JOIN accepted USING (load_id) WHERE write_mode = 'upsert'", "load_no DESC")}"""

SILVER_AFTER_SCHEDULE_UPSERT = f"""
WITH {_LATEST_CTE}
SELECT s.* REPLACE (l.event_id AS event_id, l.local_date AS local_date, l.local_time AS local_time,
                    l.event_datetime AS event_datetime, l.status_code AS status_code)
FROM latest l LEFT JOIN silver_events s ON l.event_id = s.event_id
UNION ALL SELECT * FROM silver_events ANTI JOIN latest USING (event_id)"""

TARGET_AFTER_REPLACE = f"SELECT {EVENT_COLUMNS_SQL} FROM staged_events"

TARGETS_AFTER_QUEUE = f"""
WITH {_VALIDATION_CTES},
kept AS (
    FROM accepted a WHERE NOT EXISTS (
        FROM accepted r WHERE r.target_table = a.target_table AND r.write_mode = 'replace' AND r.load_no > a.load_no)),
written AS (
    FROM staged JOIN kept USING (load_id)
    QUALIFY write_mode <> 'append'
            OR row_number() OVER (PARTITION BY target_table, event_id ORDER BY load_no, staged_at, row_id) = 1)
SELECT target_table, load_id, {EVENT_COLUMNS_SQL} FROM written
QUALIFY row_number() OVER (PARTITION BY target_table, event_id ORDER BY load_no DESC) = 1"""

LOAD_VALIDATION_RESULTS = (
    f"WITH {_VALIDATION_CTES} SELECT * EXCLUDE (target_table, submitted_at) FROM checks"
)

UPSERT_CHANGES = f"""
WITH {_LATEST_CTE}
SELECT event_id, row_id,
       CASE WHEN s.event_id IS NULL THEN 'insert' WHEN len({diff_event_columns("l", "s")}) > 0 THEN 'update'
            ELSE 'unchanged' END AS change_type,
       CASE WHEN change_type = 'update' THEN array_to_string({diff_event_columns("l", "s")}, ',') END AS changed_columns,
       s.status_code AS old_status_code, l.status_code AS new_status_code, staged_rows - 1 AS superseded_rows
FROM latest l LEFT JOIN silver_events s USING (event_id)
     JOIN (SELECT event_id, count(DISTINCT row_id) AS staged_rows FROM staged_events GROUP BY 1) USING (event_id)"""
