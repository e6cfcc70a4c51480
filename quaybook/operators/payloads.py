"""Turn fetched responses into ledger jobs: hash bodies, assign storage paths and deduplicate content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    get,
    isnotnull,
    lit,
    min_by,
    regexp_extract,
    split,
    struct,
    when,
)

from quaybook.functions import naming
from quaybook.functions.times import utc_day
from quaybook.operators.joins import join_lookup, prefilter_by_batch_keys
from quaybook.operators.keyed import filter_new_rows, first_per_key
from quaybook.operators.transitions import reset_stages
from quaybook.runtime.scratch import materialize
from quaybook.schemas import FETCH_ORDER, STAGES


def extract_fetch_metadata(responses: DataFrame) -> DataFrame:
    """Return metadata for each response with a body, replacing the body with its hash and size.

    All decisions about a file use these narrow rows, so bodies are only moved when they are written.
    """
    return responses.filter("body IS NOT NULL").select(
        *FETCH_ORDER,
        "source_system",
        "endpoint",
        "file_type",
        "source_url",
        _body_hash(),
        naming.byte_count("body").alias("bytes_size"),
    )


def get_earliest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the earliest fetch for each content hash, across all sources and endpoints."""
    return first_per_key(fetches, ["content_hash"], FETCH_ORDER)


def with_storage_paths(fetches: DataFrame) -> DataFrame:
    """Add the `batch_id` and `file_path` under which each fetched body would be stored."""
    batch_id = naming.batch_id(
        "source_system", "endpoint", utc_day("fetched_at"), "content_hash", "file_type"
    )
    file_path = naming.object_path("source_system", "endpoint", naming.RAW, batch_id)
    return fetches.withColumns({"batch_id": batch_id, "file_path": file_path})


def infer_fetch_metadata(objects: DataFrame) -> DataFrame:
    """Infer the earliest fetch for each content hash from object paths, using the path in place of the unknown URL.

    As an integrity check, an object is included only if its path matches the one bronze would derive from its bytes.
    """
    day, file_type = (
        regexp_extract("file_path", naming.BATCH_ID_SUFFIX_PATTERN, group)
        for group in (1, 2)
    )
    midnight = concat(day, lit("T00:00:00Z")).try_cast("timestamp")
    responses = objects.select(
        when(utc_day("stored_at") == utc_day(midnight), col("stored_at"))
        .otherwise(midnight)
        .alias("fetched_at"),
        lit(None).cast("long").alias("fetch_id"),
        get(split("file_path", "/"), 0).alias("source_system"),
        get(split("file_path", "/"), 1).alias("endpoint"),
        file_type.alias("file_type"),
        col("file_path").alias("source_url"),
        col("content").alias("body"),
    )
    valid_fetches = with_storage_paths(
        materialize(extract_fetch_metadata(responses))
    ).filter("file_path = source_url")
    return first_per_key(valid_fetches, ["content_hash"], ["fetched_at", "file_path"])


def build_new_jobs(first_fetches: DataFrame, known_hashes: DataFrame) -> DataFrame:
    """Build a pending job for each first fetch with a new `content_hash`, keeping the originating `fetch_id`."""
    new_jobs = with_storage_paths(
        filter_new_rows(known_hashes, first_fetches, ["content_hash"])
    ).withColumnRenamed("fetched_at", "created_at")
    return reset_stages(
        new_jobs.withColumn("ingestion_id", naming.job_id("content_hash")), *STAGES
    )


def decisions(fetches: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add the deduplication `decision` (`known`, `inserted` or `repeat`). Expects one row per fetch."""
    key = ["content_hash"]
    first_fetches = fetches.groupBy(*key).agg(
        min_by("fetch_id", struct(*FETCH_ORDER)).alias("first_fetch_id")
    )
    known_hashes = jobs.select(*key, col("ingestion_id").alias("known_ingestion_id"))
    hash_lookup = first_fetches.join(
        prefilter_by_batch_keys(first_fetches, known_hashes, key), key, "left"
    )
    decision = (
        when(isnotnull("known_ingestion_id"), "known")
        .when(col("fetch_id") == col("first_fetch_id"), "inserted")
        .otherwise("repeat")
    )
    return join_lookup(
        fetches, hash_lookup, key, "inner", salt_by=["fetch_id"]
    ).withColumn("decision", decision)


def count_fetches_by_hash(fetches: DataFrame) -> DataFrame:
    """Count the distinct fetches for each content hash."""
    return fetches.groupBy("content_hash").agg(
        count_distinct("fetch_id").alias("deliveries")
    )


def join_response_bodies(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Inner join `rows` to the responses on `content_hash`, adding the matching body as `content`.

    Bodies are matched by their own hash, so the wrong bytes cannot be attached. They are shuffled once, for
    deduplication, and the joins reuse that partitioning. If Spark can broadcast the requested hashes, it pushes
    the semi join below the shuffle.
    """
    bodies = responses.filter("body IS NOT NULL").select(
        _body_hash(), col("body").alias("content")
    )
    return prefilter_by_batch_keys(
        rows, bodies.dropDuplicates(["content_hash"]), ["content_hash"]
    ).join(rows, "content_hash")


def _body_hash() -> Column:
    """Return the body's hash as a non-nullable column, so joins do not recompute it for a null check."""
    return coalesce(naming.content_hash("body"), lit("")).alias("content_hash")
