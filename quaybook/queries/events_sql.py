"""DuckDB reference queries for the expected results of the event jobs."""

from quaybook.queries.shared_sql import (
    EVENT_COLUMNS_SQL,
    FILES_CTE,
    LATEST_RECORD_FIRST,
    as_date,
    as_time,
    as_timestamp,
    diff_event_columns,
    build_landed_event_ctes,
    build_page_ctes,
    build_affected_page_ctes,
    extract_json_text,
)
from quaybook.schemas import EVENT_COLUMNS

_LOADED_CTES = """
loaded AS (SELECT DISTINCT ON (page_id) *, payload._embedded.events AS items FROM event_pages),
loaded_events AS (
    SELECT page_id, feed_id, fetched_at, unnest(items) AS e, CAST(unnest(range(len(items))) AS INTEGER) AS list_position
    FROM loaded)"""
_PROCESSED_CTES = build_landed_event_ctes("silver_status = 'completed'")
_IS_LATEST_EVENT_ROW = (
    f"row_number() OVER (PARTITION BY event_id ORDER BY {LATEST_RECORD_FIRST}) = 1"
)

STORED_EVENT_ROWS = f"WITH {build_landed_event_ctes()} SELECT ingestion_id, list_position, {EVENT_COLUMNS_SQL} FROM listed_events"

LOADED_EVENT_ROWS = f"""
WITH {_LOADED_CTES}
SELECT page_id, list_position, e.id AS event_id, e.name AS event_name, e.type AS event_type, e.url AS event_url,
       e.locale AS locale, e._embedded.venues[1].id AS venue_id, e._embedded.attractions[1].id AS attraction_id,
       e.promoter.id AS promoter_id, e.classifications[1].segment.id AS segment_id,
       e.classifications[1].genre.id AS genre_id, e.classifications[1].subGenre.id AS subgenre_id,
       e.classifications[1].type.id AS type_id, e.classifications[1].subType.id AS subtype_id,
       {as_date("e.dates.start.localDate")} AS local_date, {as_time("e.dates.start.localTime")} AS local_time,
       {as_timestamp("e.dates.start.dateTime")} AS event_datetime,
       coalesce(e.dates.start.timezone, e.dates.timezone) AS timezone, e.dates.start.dateTBD AS date_tbd,
       e.dates.start.dateTBA AS date_tba, e.dates.start.timeTBA AS time_tba,
       e.dates.start.noSpecificTime AS no_specific_time, e.dates.status.code AS status_code,
       e.dates.spanMultipleDays AS span_multiple_days
FROM loaded_events"""

_LATEST_CTES = f"""{_LOADED_CTES},
latest AS (
    SELECT * FROM loaded_events WHERE e.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY fetched_at DESC, page_id DESC, list_position DESC) = 1)"""

LATEST_SCHEDULES = f"""
WITH {_LATEST_CTES}
SELECT e.id AS event_id, page_id, {as_date("e.dates.start.localDate")} AS local_date,
       {as_time("e.dates.start.localTime")} AS local_time, {as_timestamp("e.dates.start.dateTime")} AS date_time,
       e.dates.start.timezone AS timezone, e.dates.start.dateTBD AS date_tbd, e.dates.start.dateTBA AS date_tba,
       e.dates.start.timeTBA AS time_tba, e.dates.start.noSpecificTime AS no_specific_time,
       e.dates.status.code AS status_code, e.dates.timezone AS listing_timezone,
       e.dates.spanMultipleDays AS span_multiple_days
FROM latest"""

LATEST_LINKS = f"""
WITH {_LATEST_CTES},
lists AS (
    SELECT e.id AS event_id, page_id, 'venue' AS link_type, e._embedded.venues AS links FROM latest
    UNION ALL SELECT e.id, page_id, 'attraction', e._embedded.attractions FROM latest)
SELECT event_id, link_type, CAST(place - 1 AS INTEGER) AS link_position, link.id AS linked_id, page_id
FROM lists, unnest(links) WITH ORDINALITY AS linked(link, place) WHERE link.id IS NOT NULL"""

CAST_FAILURE_COUNTS = f"""
WITH {_LOADED_CTES},
starts AS (
    SELECT coalesce(source_system, 'unknown') AS source_system, e.dates.start AS s
    FROM loaded_events LEFT JOIN feeds USING (feed_id) WHERE e IS NOT NULL),
texts AS (
    SELECT source_system, 'local_date' AS column_name, s.localDate AS text, {as_date("s.localDate")} IS NOT NULL AS ok
    FROM starts
    UNION ALL SELECT source_system, 'local_time', s.localTime, {as_time("s.localTime")} IS NOT NULL FROM starts
    UNION ALL SELECT source_system, 'event_datetime', s.dateTime, {as_timestamp("s.dateTime")} IS NOT NULL FROM starts),
counted AS (SELECT *, count(*) OVER (PARTITION BY source_system, column_name, text) AS uses FROM texts)
SELECT source_system, column_name, count(*) - count(text) AS absent_values, count(*) FILTER (ok) AS parsed_values,
       count(text) FILTER (NOT ok) AS lost_values,
       first(text ORDER BY uses DESC, text) FILTER (NOT ok AND text IS NOT NULL) AS top_lost_value
FROM counted GROUP BY ALL"""

STRICT_PAGE_VALIDATION_RESULTS = f"""
WITH {_LOADED_CTES}
SELECT page_id, CAST(count(list_position) AS INTEGER) AS event_count,
       concat_ws(',', CASE WHEN count(e._embedded.venues) = 0 THEN 'venues' END,
                      CASE WHEN count(e._embedded.attractions) = 0 THEN 'attractions' END,
                      CASE WHEN count(e.promoter) = 0 THEN 'promoter' END,
                      CASE WHEN count(e.classifications) = 0 THEN 'classifications' END,
                      CASE WHEN count(e.dates.start) = 0 THEN 'start' END,
                      CASE WHEN count(e.dates.status) = 0 THEN 'status' END) AS missing_structures,
       CAST(count(list_position) - count(e.id) AS INTEGER) AS null_ids,
       missing_structures = '' AND null_ids = 0 AS accepted
FROM loaded LEFT JOIN loaded_events USING (page_id) GROUP BY page_id"""

EVENT_VERSIONS = f"""
WITH {build_landed_event_ctes()},
sightings AS (
    SELECT *, struct_pack({EVENT_COLUMNS_SQL}) AS seen FROM listed_events
    QUALIFY row_number() OVER (PARTITION BY event_id, job_no ORDER BY list_position DESC) = 1),
flagged AS (
    SELECT *, seen IS DISTINCT FROM lag(seen) OVER (PARTITION BY event_id ORDER BY job_no) AS opens FROM sightings),
numbered AS (
    SELECT *, CAST(count(*) FILTER (opens) OVER (PARTITION BY event_id ORDER BY job_no) AS INTEGER) AS version_no
    FROM flagged),
versions AS (SELECT *, count(*) OVER (PARTITION BY event_id, version_no) AS sightings FROM numbered QUALIFY opens)
SELECT {EVENT_COLUMNS_SQL}, version_no, created_at AS valid_from, lead(created_at) OVER later AS valid_to,
       lead(version_no) OVER later IS NULL AS is_current, sightings
FROM versions WINDOW later AS (PARTITION BY event_id ORDER BY version_no)"""

EVENT_LINEAGE = f"""
WITH {_PROCESSED_CTES}
SELECT event_id, count(*) AS occurrences, count(DISTINCT ingestion_id) AS files,
       count(DISTINCT source_system) AS sources, first(batch_id ORDER BY job_no) AS first_batch_id,
       last(batch_id ORDER BY job_no) AS last_batch_id, last(file_path ORDER BY job_no) AS last_file_path,
       last(list_position ORDER BY job_no, list_position) AS last_position
FROM listed_events GROUP BY event_id"""

STALE_OVERWRITES = f"""
WITH {build_landed_event_ctes()},
waiting AS (FROM listed_events WHERE silver_status IN ('pending', 'failed') QUALIFY {_IS_LATEST_EVENT_ROW}),
applied AS (FROM listed_events WHERE silver_status = 'completed' QUALIFY {_IS_LATEST_EVENT_ROW})
SELECT event_id, w.ingestion_id AS waiting_ingestion_id, a.ingestion_id AS applied_ingestion_id,
       w.status_code AS waiting_status_code, a.status_code AS applied_status_code,
       CAST(len({diff_event_columns("w", "a")}) AS INTEGER) AS differing_columns
FROM waiting w JOIN applied a USING (event_id) WHERE w.job_no < a.job_no AND len({diff_event_columns("w", "a")}) > 0"""

FILES_TO_REPROCESS = f"""
WITH RECURSIVE {build_affected_page_ctes("'failed'")}
SELECT ingestion_id, batch_id, depth FROM reached JOIN pages USING (job_no)"""

SILVER_RECONCILIATION = f"""
WITH {_PROCESSED_CTES}, expected AS (FROM listed_events QUALIFY {_IS_LATEST_EVENT_ROW})
SELECT event_id,
       CASE WHEN s.event_id IS NULL THEN 'missing' WHEN e.event_id IS NULL THEN 'unexplained'
            WHEN len({diff_event_columns("e", "s")}) > 0 THEN 'different' ELSE 'equal' END AS finding,
       CASE WHEN finding = 'different' THEN array_to_string({diff_event_columns("e", "s")}, ',') END AS differing_columns,
       ingestion_id
FROM expected e FULL JOIN silver_events s USING (event_id)"""

REPAIR_RANKING = f"""
WITH {FILES_CTE}, {build_page_ctes("files WHERE endpoint = 'events' AND silver_status = 'failed'")},
listed AS (SELECT DISTINCT ingestion_id, {extract_json_text("id")} AS id FROM (SELECT *, unnest(items) AS item FROM pages)),
impact AS (
    SELECT ingestion_id, batch_id, bronze_status = 'completed' AND reason IS NULL AS retry_would_pass,
           count(id) AS listed_events, count(id) - count(event_id) AS absent_events
    FROM pages LEFT JOIN listed USING (ingestion_id) LEFT JOIN silver_events ON id = event_id GROUP BY ALL)
SELECT *, rank() OVER (ORDER BY absent_events DESC) AS repair_rank FROM impact"""

SHOW_GROUPS = """
WITH RECURSIVE links AS (
    SELECT a.event_id AS one, b.event_id AS other FROM silver_events a JOIN silver_events b USING (event_url)
    WHERE event_url <> ''
    UNION
    SELECT a.event_id, b.event_id
    FROM silver_events a JOIN silver_events b USING (venue_id, attraction_id, event_datetime)),
connected AS (
    SELECT event_id, event_id AS member FROM silver_events
    UNION SELECT event_id, other FROM connected JOIN links ON member = one)
SELECT event_id, min(member) AS group_id, count(*) AS group_size FROM connected GROUP BY event_id"""

ORPHANED_LINKS = f"""
WITH {FILES_CTE}, {build_page_ctes("files WHERE endpoint IN ('venues', 'attractions') AND bronze_status = 'completed'", "endpoint")},
described AS (SELECT rtrim(endpoint, 's') AS link_type, {extract_json_text("id")} AS linked_id FROM elements),
links AS (
    SELECT 'venue' AS link_type, venue_id AS linked_id, local_date FROM silver_events
    UNION ALL SELECT 'attraction', attraction_id, local_date FROM silver_events)
SELECT link_type, linked_id, count(*) AS event_count, min(local_date) AS first_date
FROM links ANTI JOIN described USING (link_type, linked_id) WHERE linked_id IS NOT NULL GROUP BY ALL"""

VENUE_MONTHS = f"""
WITH {FILES_CTE}, {build_page_ctes("files WHERE endpoint = 'venues' AND bronze_status = 'completed'", "'venues'")},
venues AS (
    SELECT {extract_json_text("id")} AS venue_id, {extract_json_text("name")} AS venue_name FROM elements
    QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY {LATEST_RECORD_FIRST}) = 1)
SELECT venue_id, CAST(date_trunc('month', local_date) AS DATE) AS month_start, venue_name, count(*) AS event_count,
       count(DISTINCT local_date) AS event_days, count(DISTINCT attraction_id) AS attractions,
       count(*) FILTER (status_code = 'cancelled') AS cancelled_events
FROM silver_events LEFT JOIN venues USING (venue_id)
WHERE venue_id IS NOT NULL AND local_date IS NOT NULL GROUP BY ALL"""

COLUMN_PROFILES = """
WITH profiled_silver_events AS MATERIALIZED (FROM silver_events),
     profiled_staged_events AS MATERIALIZED (SELECT DISTINCT * FROM staged_events)
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_values, count(*) FILTER (CAST({name} AS VARCHAR) = '') AS empty_values,
               count(DISTINCT {name}) AS distinct_values
        FROM profiled_{table}"""
    for table in ("silver_events", "staged_events")
    for name in EVENT_COLUMNS
)
