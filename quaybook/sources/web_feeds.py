"""Fetch the first page of each configured feed over HTTP, running the requests on the executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from functools import partial
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quaybook.functions.times import utc_now
from quaybook.runtime.in_tasks import Batches, register_module_by_value
from quaybook.runtime.scratch import materialize
from quaybook.schemas import RESPONSE_SCHEMA, STRING, build_struct
from quaybook.sources.json_text import canonicalize_json

register_module_by_value(__name__)

# Delay before each of the three attempts.
RETRY_DELAYS_SECONDS = (0, 1, 3)
TIMEOUT_SECONDS = 30
MAX_CONNECTIONS = 8
# Maps each query parameter to the feed column that supplies its value.
QUERY_PARAM_COLUMNS = {
    "city": "city",
    "countryCode": "country_code",
    "size": "page_size",
}

FETCHED_RESPONSE_SCHEMA = build_struct(RESPONSE_SCHEMA, request_url=STRING)

# A transport takes a feed's columns plus its `request_url` and `attempt` number. It returns the HTTP status and
# body, or raises OSError if no response is received.
Transport = Callable[[Mapping[str, Any]], tuple[int, bytes]]


def http_get(
    request: Mapping[str, Any], api_keys: Mapping[str, str] | None = None
) -> tuple[int, bytes]:
    """Send a GET request (the default transport). The source's API key is added only here, so it is never written to a table."""
    url = request["request_url"]
    if urlsplit(url).scheme not in ("http", "https"):
        raise OSError(f"not a web address: {url}")
    api_key = (api_keys or {}).get(request["source_system"])
    try:
        with urlopen(
            f"{url}&apikey={quote(api_key, safe='')}" if api_key else url,
            timeout=TIMEOUT_SECONDS,
        ) as response:
            return response.status, response.read()
    except HTTPError as http_error:
        return http_error.code, b""
    except (HTTPException, ValueError) as error:
        raise OSError(f"no valid answer from {url}") from error


def request_url() -> Column:
    """Build the URL of a feed's first page."""
    query_params = (
        concat(lit(f"{name}="), url_encode(column))
        for name, column in QUERY_PARAM_COLUMNS.items()
    )
    separator = when(col("source_url").contains("?"), "&").otherwise("?")
    return concat("source_url", separator, concat_ws("&", *query_params))


def fetch_feeds(
    feeds: DataFrame,
    transport: Transport = http_get,
    connections: int = MAX_CONNECTIONS,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetch one response per feed, with a null body if all attempts fail. JSON bodies are canonicalized.

    `connections` limits the number of concurrent requests. Responses are materialized to scratch storage, so
    reusing the DataFrame does not repeat the requests.
    """
    requests = feeds.withColumns(
        {"fetch_id": xxhash64("feed_id", lit(utc_now())), "request_url": request_url()}
    )
    fetch = partial(_fetch_with_retries, transport, sleep)
    arrow_schema = to_arrow_schema(FETCHED_RESPONSE_SCHEMA)

    def fetch_batches(batches: Batches) -> Batches:
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([fetch(request)], arrow_schema)

    return materialize(
        requests.repartition(connections, "feed_id").mapInArrow(
            fetch_batches, FETCHED_RESPONSE_SCHEMA
        )
    )


def _fetch_with_retries(
    transport: Transport, sleep: Callable[[float], None], request: Mapping[str, Any]
) -> dict[str, Any]:
    start_micros, body = time.time_ns() // 1000, None
    for attempt, delay in enumerate(RETRY_DELAYS_SECONDS, start=1):
        sleep(delay)
        try:
            status, content = transport({**request, "attempt": attempt})
        except OSError:
            status = None
        if status is not None and 200 <= status < 300:
            body = (
                canonicalize_json(content) if request["file_type"] == "json" else None
            ) or content
            break
    timestamps = {"fetched_at": start_micros, "received_at": time.time_ns() // 1000}
    return {
        **request,
        **timestamps,
        "attempts": attempt,
        "http_status": status,
        "body": body,
    }
