"""DuckDB reference queries for the expected results of the file jobs. DuckDB cannot read Parquet from binary columns."""

from quaybook.queries.shared_sql import (
    FILES_CTE,
    build_csv_ctes,
    to_utc_date,
    build_landed_event_ctes,
    build_page_ctes,
)

_STORED_CSV_CTES = build_csv_ctes("raw_objects WHERE ends_with(file_path, '.csv')")

PENDING_EVENT_FILES = """
SELECT ingestion_id, batch_id, file_path, endpoint, content_type, content
FROM job_ledger LEFT JOIN raw_objects USING (file_path)
WHERE endpoint = 'events' AND bronze_status = 'completed' AND silver_status = 'pending'"""

REQUESTED_FILES = """
SELECT batch_id, file_path,
       CASE WHEN ingestion_id IS NULL THEN 'unknown_batch' WHEN content IS NULL THEN 'missing' ELSE 'found' END
           AS outcome,
       content, octet_length(content) AS size_bytes, sha256(content) AS stored_hash,
       stored_hash = content_hash AS object_intact
FROM (SELECT DISTINCT batch_id FROM retry_requests WHERE batch_id <> '')
LEFT JOIN job_ledger USING (batch_id) LEFT JOIN raw_objects USING (file_path)"""

CSV_CELLS = f"""
WITH {_STORED_CSV_CTES}
SELECT file_path, record_no, CAST(column_no AS INTEGER) AS column_no, column_name, cell FROM cells"""

CSV_HEADER_NAMES = f"""
WITH {_STORED_CSV_CTES}
SELECT file_path, CAST(column_no AS INTEGER) AS column_no, column_name, snake_name,
       count(*) OVER (PARTITION BY file_path, snake_name) > 1 AS collides
FROM headers"""

STORE_LISTING = """
SELECT file_path, piece[1] AS source_system, piece[2] AS endpoint, piece[3] AS layer, piece[4] AS file_name,
       octet_length(content) AS size_bytes, content_type, stored_at
FROM (SELECT *, string_split(file_path, '/') AS piece FROM raw_objects)
WHERE len(piece) = 4 AND NOT list_contains(piece, '') AND piece[3] IN ('raw', 'clean')"""

STORE_RECONCILIATION = """
SELECT file_path, coalesce(ingestion_id, '') AS ingestion_id, bronze_status,
       CASE WHEN job_ledger.ingestion_id IS NULL THEN 'orphan'
            WHEN content IS NULL AND bronze_status = 'completed' THEN 'missing'
            WHEN content IS NULL THEN 'not_landed'
            WHEN octet_length(content) <> bytes_size THEN 'size_mismatch'
            WHEN sha256(content) <> content_hash THEN 'hash_mismatch'
            WHEN bronze_status <> 'completed' THEN 'unconfirmed' ELSE 'ok' END AS finding,
       octet_length(content) AS stored_size, sha256(content) AS stored_hash
FROM job_ledger FULL JOIN raw_objects USING (file_path)"""

JSON_PATH_COUNTS = f"""
WITH RECURSIVE {FILES_CTE}, {build_page_ctes("files WHERE bronze_status = 'completed' AND file_type = 'json'")},
nodes AS MATERIALIZED (
    SELECT job_no, endpoint, created_at, node.id, node.parent, node.key, node.type
    FROM (FROM documents WHERE json_type(document) = 'OBJECT'), json_tree(document) AS node),
walked AS (
    SELECT job_no, endpoint, created_at, id, type, CAST(NULL AS VARCHAR) AS json_path FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT n.job_no, n.endpoint, n.created_at, n.id, n.type,
           CASE WHEN w.type = 'ARRAY' THEN w.json_path || '[]' ELSE concat_ws('.', w.json_path, n.key) END
    FROM walked w JOIN nodes n ON n.job_no = w.job_no AND n.parent = w.id)
SELECT endpoint, json_path,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT job_no) AS files, min(created_at) AS first_seen,
       max(created_at) AS last_seen
FROM walked WHERE json_path IS NOT NULL GROUP BY ALL"""

COMPACTED_FILES = f"""
SELECT ingestion_id, source_system, endpoint, file_path, content_type, {to_utc_date("stored_at")} AS stored_day,
       octet_length(content) AS size_bytes, sha256(content) AS stored_hash
FROM job_ledger JOIN raw_objects USING (file_path) WHERE bronze_status = 'completed'"""

CLEAN_FOLDERS = f"""
WITH {build_landed_event_ctes("silver_status = 'completed'")}
SELECT source_system || '/events/clean' AS folder, count(DISTINCT ingestion_id) AS source_files,
       count(*) AS event_rows, count(DISTINCT event_id) AS distinct_events, min(local_date) AS first_date,
       max(local_date) AS last_date
FROM listed_events GROUP BY 1"""
