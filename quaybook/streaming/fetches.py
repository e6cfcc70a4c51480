"""Streaming monitors over fetch responses: hourly metrics per source and the latest status of each feed.

For the metrics, incoming responses are appended to a narrow log table, and only the affected hours are
recomputed. A late response therefore corrects earlier results, and a duplicate has no effect.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from quaybook.functions.naming import byte_count, content_hash
from quaybook.functions.times import to_micros, micros_between, period_number
from quaybook.operators.joins import join_lookup
from quaybook.plans.lake import Lake
from quaybook.schemas import (
    BOOLEAN,
    FETCH_ORDER,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_struct,
)
from quaybook.storage.table import Table
from quaybook.streaming.runner import start_stream

HOUR = timedelta(hours=1)
LATENESS_THRESHOLD = timedelta(minutes=10)

LOGGED_FETCH_SCHEMA = build_struct(
    fetch_id=LONG,
    source_system=STRING,
    hour=LONG,
    failed=BOOLEAN,
    retried=BOOLEAN,
    late=BOOLEAN,
    body_bytes=LONG,
)
FETCH_HOUR_SCHEMA = build_struct(
    source_system=STRING,
    window_start=TIMESTAMP,
    responses=LONG,
    failed_fetches=LONG,
    retried_fetches=LONG,
    late_responses=LONG,
    body_bytes=LONG,
)
FEED_STATUS_SCHEMA = build_struct(
    feed_id=LONG,
    last_fetched_at=TIMESTAMP,
    last_http_status=INT,
    is_failing=BOOLEAN,
    last_success_at=TIMESTAMP,
    last_content_hash=STRING,
)


def feed_statuses(lake: Lake) -> Table:
    return lake.table("feed_statuses", FEED_STATUS_SCHEMA, ["feed_id"])


def fetch_hours(lake: Lake) -> Table:
    return lake.table(
        "fetch_hours", FETCH_HOUR_SCHEMA, ["source_system", "window_start"]
    )


def start_fetch_monitor(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks volume, failures, retries and lateness per source and fetch hour in `fetch_hours`."""
    enriched_df = responses.withColumns(
        {
            "hour": period_number("fetched_at", HOUR),
            "failed": isnull("body"),
            "retried": col("attempts") > 1,
            "late": micros_between("fetched_at", "received_at")
            > to_micros(LATENESS_THRESHOLD),
            "body_bytes": zeroifnull(byte_count("body")),
        }
    )
    return start_stream(
        lake,
        "fetch_monitor",
        enriched_df.select(*LOGGED_FETCH_SCHEMA.names),
        _update_hourly_counts,
        every,
    )


def start_feed_monitor(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks each feed's latest fetch and latest successful fetch in `feed_statuses`.

    A late or duplicate response cannot lower a maximum, so Spark's state store needs only one row per feed.
    """
    fetches = responses.filter("feed_id IS NOT NULL").withColumn(
        "content_hash", content_hash("body")
    )
    fetch_struct = struct(*FETCH_ORDER, "http_status", "content_hash")
    latest_df = fetches.groupBy("feed_id").agg(
        F.max(fetch_struct).alias("attempt"),
        F.max(when(isnotnull("content_hash"), fetch_struct)).alias("success"),
    )
    statuses_df = latest_df.select(
        "feed_id",
        col("attempt.fetched_at").alias("last_fetched_at"),
        col("attempt.http_status").alias("last_http_status"),
        isnull("attempt.content_hash").alias("is_failing"),
        col("success.fetched_at").alias("last_success_at"),
        col("success.content_hash").alias("last_content_hash"),
    )
    return start_stream(lake, "feed_monitor", statuses_df, _upsert_feed_statuses, every)


def _upsert_feed_statuses(lake: Lake, changed: DataFrame, _: int) -> None:
    feed_statuses(lake).patch(changed)


def _update_hourly_counts(lake: Lake, fetches: DataFrame, _: int) -> None:
    log_table = lake.table("fetch_log", LOGGED_FETCH_SCHEMA)
    new_fetches = log_table.append(fetches, first=F.min("hour"), last=F.max("hour"))
    if not new_fetches.count:
        return
    join_keys = ["source_system", "hour"]
    # The range filter lets Parquet min/max statistics skip the rest of the log.
    recent_df = log_table.read().filter(
        col("hour").between(new_fetches.metrics["first"], new_fetches.metrics["last"])
    )
    hourly_metrics_df = (
        join_lookup(
            recent_df,
            new_fetches.rows.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
            salt_by=["fetch_id"],
        )
        .distinct()
        .groupBy(
            "source_system",
            timestamp_micros(col("hour") * to_micros(HOUR)).alias("window_start"),
        )
        .agg(
            count("*").alias("responses"),
            count_if("failed").alias("failed_fetches"),
            count_if("retried").alias("retried_fetches"),
            count_if("late").alias("late_responses"),
            F.sum("body_bytes").alias("body_bytes"),
        )
    )
    fetch_hours(lake).patch(hourly_metrics_df)
