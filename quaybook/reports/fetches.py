"""Reports on duplicates, feed freshness and outages, computed from API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    expr,
    isnotnull,
    min_by,
    struct,
    when,
)

from quaybook.functions.naming import content_hash
from quaybook.operators.joins import join_lookup
from quaybook.operators.ordered import PartitionedTimelines
from quaybook.operators.payloads import extract_fetch_metadata
from quaybook.runtime.scratch import materialize
from quaybook.schemas import FETCH_ORDER
from quaybook.sources.json_text import compute_canonical_digests


def compute_duplicate_rates(responses: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count new, already registered and repeated responses and bytes saved by deduplication per source and endpoint."""
    group_keys = ["source_system", "endpoint"]
    # Aggregate to one row per content hash, source and endpoint, regardless of the number of fetches.
    content_stats = (
        extract_fetch_metadata(responses)
        .drop("file_type", "source_url")
        .distinct()
        .groupBy("content_hash", "bytes_size", *group_keys)
        .agg(count("*").alias("fetches"), F.min(struct(*FETCH_ORDER)).alias("earliest"))
        .withColumn("known", col("content_hash").isin(jobs.select("content_hash")))
    )
    is_earliest = col("earliest") == F.min("earliest").over(
        Window.partitionBy("content_hash")
    )
    fetch_count = col("fetches")
    new_count = col("new")
    known_count = expr("IF(known, fetches, 0)")
    return (
        content_stats.withColumn("new", (~col("known") & is_earliest).cast("int"))
        .groupBy(*group_keys)
        .agg(
            F.sum(fetch_count).alias("responses"),
            F.sum(new_count).alias("new_files"),
            F.sum(known_count).alias("known_files"),
            F.sum(fetch_count - known_count - new_count).alias("repeat_files"),
            F.sum((fetch_count - new_count) * col("bytes_size")).alias("saved_bytes"),
            (F.sum(fetch_count - new_count) / F.sum(fetch_count)).alias(
                "duplicate_share"
            ),
        )
    )


def compute_canonical_hashes(responses: DataFrame) -> DataFrame:
    """Return each JSON response's canonical hash and size, and the ID of the earliest fetch with the same hash."""
    bodies = responses.filter("file_type = 'json' AND body IS NOT NULL").selectExpr(
        *FETCH_ORDER, "body AS content"
    )
    digests = materialize(compute_canonical_digests(bodies).distinct())
    first_fetches = digests.groupBy("canonical_hash").agg(
        min_by("fetch_id", struct(*FETCH_ORDER)).alias("first_fetch_id")
    )
    return join_lookup(
        digests, first_fetches, ["canonical_hash"], "left", salt_by=["fetch_id"]
    ).select("fetch_id", "canonical_hash", "canonical_size", "first_fetch_id")


def compute_feed_freshness(feeds: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the times of each feed's latest fetch, latest success and latest content change."""
    fetches = responses.filter("feed_id IS NOT NULL").select(
        "feed_id", *FETCH_ORDER, content_hash("body").alias("hash")
    )
    succeeded = isnotnull("hash")
    changed = succeeded & ~equal_null("hash", "previous_hash")
    history = (
        PartitionedTimelines.of(fetches.distinct(), ["feed_id"], FETCH_ORDER)
        .with_total("successes", succeeded.cast("int"))
        .with_previous("previous_hash", col("hash"))
    )
    feed_stats = history.rows.groupBy("feed_id").agg(
        count("*").alias("fetches"),
        count_if(changed).alias("changes"),
        (F.max("successes") - F.max(when(changed, col("successes")))).alias(
            "unchanged_fetches"
        ),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(when(succeeded, col("fetched_at"))).alias("last_success_at"),
        F.max(when(changed, col("fetched_at"))).alias("last_change_at"),
    )
    feeds_with_stats = feeds.select(
        "feed_id", "source_system", "endpoint", "city"
    ).join(feed_stats, "feed_id", "left")
    return feeds_with_stats.fillna(0, ["fetches", "changes", "unchanged_fetches"])


def find_outages(responses: DataFrame) -> DataFrame:
    """Group each source's consecutive failed fetches into outages, with the next success as the recovery time."""
    fetches = responses.selectExpr(
        "source_system", *FETCH_ORDER, "feed_id", "attempts", "body IS NULL AS failed"
    )
    failed = col("failed")
    fetched_at = col("fetched_at")
    success_flag = (~failed).cast("int")
    history = (
        PartitionedTimelines.of(fetches.distinct(), ["source_system"], FETCH_ORDER)
        .with_total("successes", success_flag)
        .with_previous("follows_failure", failed)
    )
    # Gaps and islands: an outage's failures and the success that ends it share the same count of prior successes.
    return (
        history.rows.filter("failed OR follows_failure")
        .groupBy("source_system", (col("successes") - success_flag).alias("outage"))
        .agg(
            min_by("fetch_id", struct(*FETCH_ORDER)).alias("first_fetch_id"),
            F.min(fetched_at).alias("started_at"),
            F.max(when(failed, fetched_at)).alias("last_failed_at"),
            F.max(when(~failed, fetched_at)).alias("recovered_at"),
            count_if(failed).alias("failed_fetches"),
            F.sum(when(failed, col("attempts"))).alias("attempts_spent"),
            count_distinct(when(failed, col("feed_id"))).alias("feeds_hit"),
        )
        .drop("outage")
    )
