"""DuckDB SQL fragments shared by the `*_sql` modules.

Those modules define each job's expected output as simply as possible, using windows, self-joins and recursion
that would not scale. They follow the same interpretation of the rules as the Spark code and share its CSV grammar
and error messages, so the tests also check the jobs against hand-computed expected rows.
"""

from __future__ import annotations

from quaybook.plans.silver import REJECTION_MESSAGES
from quaybook.schemas import EVENT_COLUMNS

EVENT_COLUMNS_SQL = ", ".join(EVENT_COLUMNS)
LATEST_RECORD_FIRST = "job_no DESC, list_position DESC"

# All jobs, numbered in creation order and left-joined to their raw objects.
FILES_CTE = """
files AS (
    SELECT *, row_number() OVER (ORDER BY created_at NULLS FIRST, content_hash) AS job_no
    FROM job_ledger LEFT JOIN raw_objects USING (file_path))"""

RESPONSES_CTE = """
responses AS (
    SELECT DISTINCT *, sha256(body) AS content_hash, octet_length(body) AS bytes_size,
           source_system || '_' || endpoint || '_' || strftime(timezone('UTC', fetched_at), '%Y-%m-%d') || '_'
               || sha256(body) || '.' || file_type AS batch_id,
           source_system || '/' || endpoint || '/raw/' || batch_id AS file_path
    FROM api_responses)"""

FIRST_RESPONSES_CTES = f"""{RESPONSES_CTE},
first_responses AS (
    SELECT *, concat_ws('-', content_hash[1:8], content_hash[9:12], '8' || content_hash[13:15],
                        '8' || content_hash[16:18], content_hash[19:30]) AS ingestion_id
    FROM responses WHERE body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content_hash ORDER BY fetched_at, fetch_id) = 1)"""


def to_utc_date(timestamp: str) -> str:
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def seconds_between(start: str, end: str) -> str:
    return f"CAST(round((epoch_us({end}) - epoch_us({start})) / 1000000.0) AS BIGINT)"


def diff_event_columns(left: str, right: str) -> str:
    """Build an expression that lists the event columns that differ between two rows."""
    comparisons = (
        f"CASE WHEN {left}.{name} IS DISTINCT FROM {right}.{name} THEN '{name}' END"
        for name in EVENT_COLUMNS
    )
    return f"list_filter([{', '.join(comparisons)}], lambda name: name IS NOT NULL)"


def as_date(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} NOT LIKE '0000%'
                     THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END"""


def as_time(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '([01]\d|2[0-3]):[0-5]\d') THEN {text} || ':00'
                     WHEN regexp_full_match({text}, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN {text} END"""


def as_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
                    THEN TRY_CAST({text} AS TIMESTAMPTZ) END"""


def extract_json_text(path: str, json_column: str = "item") -> str:
    return f"CASE WHEN json_type({json_column}, '$.{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN {json_column} ->> '$.{path}' END"


def _extract_json_boolean(path: str) -> str:
    return f"CASE WHEN json_type(item, '$.{path}') = 'BOOLEAN' THEN (item ->> '$.{path}') = 'true' END"


def build_page_ctes(source: str, array_key_expr: str = "'events'") -> str:
    """Build the CTEs `pages` (files with `items` and a rejection `reason`) and `elements` (items of valid pages)."""
    message_cases = " ".join(
        f"WHEN '{reason}' THEN '{reason}: {message}'"
        for reason, message in REJECTION_MESSAGES.items()
    )
    return f"""
documents AS MATERIALIZED (
    SELECT *, TRY_CAST(try(decode(content)) AS JSON) AS document
    FROM {source}),
lists AS (SELECT *, json_extract(document, '$._embedded.' || {array_key_expr}) AS listed FROM documents),
pages AS MATERIALIZED (
    SELECT * EXCLUDE (content, document, listed), json_extract(listed, '$[*]') AS items,
           CASE WHEN content IS NULL THEN 'missing_object'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN json_type(listed) IS DISTINCT FROM 'ARRAY' THEN 'no_events'
                WHEN len(list_filter(items, lambda element: ({extract_json_text("id", "element")}) IS NULL)) > 0 THEN 'null_key'
           END AS reason,
           CASE WHEN reason IS DISTINCT FROM 'unreadable' THEN reason
                WHEN octet_length(content) = 0 THEN 'empty_file'
                WHEN try(decode(content)) IS NULL THEN 'not_utf8'
                WHEN starts_with(ltrim(try(decode(content)), E' \\t\\r\\n'), '{{') THEN 'malformed_json'
                ELSE 'not_an_object'
           END AS cause,
           CASE cause {message_cases} END AS problem
    FROM lists),
elements AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, CAST(unnest(range(len(items))) AS INTEGER) AS list_position
    FROM pages WHERE reason IS NULL)"""


def events(source: str) -> str:
    """Build the page CTEs plus `listed_events`, which flattens each element into event columns."""
    return f"""{build_page_ctes(source)},
listed_events AS MATERIALIZED (
    SELECT * EXCLUDE (item),
           {extract_json_text("id")} AS event_id, {extract_json_text("name")} AS event_name, {extract_json_text("type")} AS event_type,
           {extract_json_text("url")} AS event_url, {extract_json_text("locale")} AS locale,
           {extract_json_text("_embedded.venues[0].id")} AS venue_id, {extract_json_text("_embedded.attractions[0].id")} AS attraction_id,
           {extract_json_text("promoter.id")} AS promoter_id, {extract_json_text("classifications[0].segment.id")} AS segment_id,
           {extract_json_text("classifications[0].genre.id")} AS genre_id,
           {extract_json_text("classifications[0].subGenre.id")} AS subgenre_id,
           {extract_json_text("classifications[0].type.id")} AS type_id, {extract_json_text("classifications[0].subType.id")} AS subtype_id,
           {as_date(extract_json_text("dates.start.localDate"))} AS local_date,
           {as_time(extract_json_text("dates.start.localTime"))} AS local_time,
           {as_timestamp(extract_json_text("dates.start.dateTime"))} AS event_datetime,
           coalesce({extract_json_text("dates.start.timezone")}, {extract_json_text("dates.timezone")}) AS timezone,
           {_extract_json_boolean("dates.start.dateTBD")} AS date_tbd, {_extract_json_boolean("dates.start.dateTBA")} AS date_tba,
           {_extract_json_boolean("dates.start.timeTBA")} AS time_tba, {_extract_json_boolean("dates.start.noSpecificTime")} AS no_specific_time,
           {extract_json_text("dates.status.code")} AS status_code, {_extract_json_boolean("dates.spanMultipleDays")} AS span_multiple_days
    FROM elements)"""


def build_landed_event_ctes(condition: str = "true") -> str:
    """Build the event CTEs for landed jobs of the events endpoint that match `condition`."""
    landed_files = f"files WHERE endpoint = 'events' AND bronze_status = 'completed' AND ({condition})"
    return f"{FILES_CTE}, {events(landed_files)}"


def build_affected_page_ctes(statuses: str) -> str:
    """Build the event CTEs plus the recursive `reached`: valid pages in `statuses` and the later pages they affect."""
    return f"""{build_landed_event_ctes(f"silver_status IN ({statuses}, 'completed')")},
sightings AS MATERIALIZED (SELECT DISTINCT job_no, event_id FROM listed_events),
reached(job_no, depth) USING KEY (job_no) AS (
    SELECT job_no, 0 FROM pages WHERE reason IS NULL AND silver_status IN ({statuses})
    UNION ALL
    SELECT DISTINCT later.job_no, depth + 1
    FROM reached JOIN sightings earlier USING (job_no)
         JOIN sightings later ON later.event_id = earlier.event_id AND later.job_no > earlier.job_no
    WHERE later.job_no NOT IN (SELECT job_no FROM recurring.reached))"""


def build_upsert_sql(source: str, order_by: str) -> str:
    """Build the final CTE and SELECT for silver_events after upserting `source`. `order_by` must sort latest first."""
    return f"""
winners AS (SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {order_by}) = 1)
SELECT {EVENT_COLUMNS_SQL} FROM winners
UNION ALL SELECT {EVENT_COLUMNS_SQL} FROM silver_events ANTI JOIN winners USING (event_id)"""


def to_snake_case(text: str) -> str:
    camel_case_split = rf"regexp_replace({text}, '([a-z0-9])([A-Z])', '\1 \2', 'g')"
    return f"coalesce(array_to_string(regexp_extract_all({camel_case_split}, '[A-Za-z0-9]+'), '_'), '').lower()"


def build_csv_ctes(source: str) -> str:
    """Build the CTEs `csv_files` (valid files parsed into `lines` of fields), `headers` and `cells`."""
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
    return rf"""
csv_texts AS MATERIALIZED (SELECT *, regexp_replace(try(decode(content)), '^\x{{FEFF}}', '') AS text FROM {source}),
csv_lines AS MATERIALIZED (
    SELECT * EXCLUDE (content, text), list_transform(
        regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+'),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '({field_pattern}),', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END)) AS lines
    FROM csv_texts WHERE regexp_full_match(text, '{field_pattern}(?:(?:,|\r?\n){field_pattern})*')),
csv_files AS (SELECT * FROM csv_lines WHERE list_max(list_transform(lines, lambda line: len(line))) = len(lines[1])),
headers AS (
    SELECT *, {to_snake_case("column_name")} AS snake_name
    FROM csv_files, unnest(lines[1]) WITH ORDINALITY AS header(column_name, column_no)),
cells AS (
    SELECT * EXCLUDE (lines), nullif(lines[record_no + 1][column_no], '') AS cell
    FROM (SELECT *, unnest(range(1, len(lines))) AS record_no FROM headers))"""
