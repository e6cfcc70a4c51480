"""Convert logged polls to responses by selecting each poll's first successful attempt, or its last if all failed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from quaybook.operators.joins import join_lookup
from quaybook.sources.web_feeds import (
    RETRY_DELAYS_SECONDS,
    TIMEOUT_SECONDS,
    request_url,
)


def build_poll_responses(polls: DataFrame, feeds: DataFrame) -> DataFrame:
    """Build a response, with its `request_url`, for each poll that matches a feed. The poll's id becomes the `fetch_id`.

    The body comes from the first of three attempts with a 2xx status, treating a null body as empty. If none succeeds,
    the body is null and the status is that of the last attempt. An attempt without a status is a timeout. `received_at`
    is the poll time plus retry delays and timeouts. Duplicate polls produce duplicate responses.
    """

    def get_status(attempt: int | Column) -> Column:
        return get("replies", attempt)["http_status"]

    attempts = range(len(RETRY_DELAYS_SECONDS))
    first_success = coalesce(
        *(when(get_status(attempt).between(200, 299), attempt) for attempt in attempts)
    )
    last_attempt = coalesce(first_success, lit(attempts[-1]))
    delays = (
        RETRY_DELAYS_SECONDS[attempt]
        + TIMEOUT_SECONDS * get_status(attempt).isNull().cast("int")
        for attempt in attempts
    )
    elapsed_seconds = sum(
        when(last_attempt >= attempt, delay).otherwise(0)
        for attempt, delay in enumerate(delays)
    )

    feed_columns = ["feed_id", "source_system", "endpoint", "file_type", "source_url"]
    requests = feeds.select(*feed_columns, request_url().alias("request_url"))
    return join_lookup(
        polls, requests, ["feed_id"], "inner", salt_by=["poll_id"]
    ).select(
        col("poll_id").alias("fetch_id"),
        *feed_columns,
        col("polled_at").alias("fetched_at"),
        timestamp_micros(unix_micros("polled_at") + elapsed_seconds * 1_000_000).alias(
            "received_at"
        ),
        (last_attempt + 1).alias("attempts"),
        get_status(last_attempt).alias("http_status"),
        when(
            first_success.isNotNull(),
            coalesce(get("replies", first_success)["body"], lit(b"")),
        ).alias("body"),
        "request_url",
    )
