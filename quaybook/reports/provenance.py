"""Event provenance reports built from raw pages: lineage, version history and reprocessing impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    explode,
    expr,
    first,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from quaybook.functions.values import differing_fields
from quaybook.operators.graphs import find_forward_reachable
from quaybook.operators.jobs import FAILED_SILVER, LANDED, PROCESSED, filter_by_endpoint
from quaybook.operators.joins import join_lookup
from quaybook.operators.keyed import last_per_key
from quaybook.operators.ordered import PartitionedTimelines
from quaybook.runtime.scratch import materialize
from quaybook.schemas import (
    COMPLETED,
    EVENT_COLUMNS,
    FAILED,
    JOB_ORDER,
    PENDING,
    RECORD_ORDER,
)
from quaybook.sources.json_pages import parse_page_ids
from quaybook.sources.stored import (
    read_stored_events,
    read_stored_files,
    read_stored_ids,
)

VALUE_COLUMNS = tuple(name for name in EVENT_COLUMNS if name != "event_id")


def build_event_lineage(jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """Return occurrence, file and source counts, and the first and last batch, for each event on a processed page."""
    job_cols = ["source_system", "batch_id", "file_path", *JOB_ORDER]
    pages = read_stored_ids(
        filter_by_endpoint(jobs, "events").filter(PROCESSED),
        objects,
        "events",
        *job_cols,
    )
    # After sorting a page's elements, an id's last occurrence is the one where the next id differs.
    indexed_ids = transform(
        "ids",
        lambda event_id, index: struct(event_id.alias("id"), index.alias("position")),
    )
    elements = (
        pages.select(*job_cols, sort_array(indexed_ids).alias("ranked"))
        .select("*", posexplode("ranked").alias("rank", "element"))
        .selectExpr(
            *job_cols,
            "element.*",
            "NOT element.id <=> get(ranked, rank + 1).id AS last_on_page",
        )
    )
    source_stats = elements.groupBy("id", "source_system").agg(
        count("*").alias("occurrences"),
        count_if("last_on_page").alias("files"),
        F.min(struct(*JOB_ORDER, "batch_id")).alias("first"),
        F.max(struct(*JOB_ORDER, "position", "batch_id", "file_path")).alias("last"),
    )
    return source_stats.groupBy(col("id").alias("event_id")).agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("files").alias("files"),
        count("*").alias("sources"),
        F.min("first")["batch_id"].alias("first_batch_id"),
        *(
            F.max("last")[name].alias(f"last_{name}")
            for name in ("batch_id", "file_path", "position")
        ),
    )


def build_event_history(jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the events on landed pages. A new version starts when any value changes."""
    events = read_stored_events(_filter_landed_pages(jobs), objects, *JOB_ORDER)
    event_structs = events.select(
        "event_id", *RECORD_ORDER, _value_struct().alias("seen")
    )
    snapshots = last_per_key(
        event_structs, ["event_id", *JOB_ORDER], ["list_position"]
    ).drop("list_position")
    opens_version = col("opens")
    closes_version = col("closes")
    has_changed = ~equal_null("seen", "seen_before")
    versioned_snapshots = (
        PartitionedTimelines.of(snapshots, ["event_id"], JOB_ORDER)
        .with_previous("seen_before", col("seen"))
        .with_total("number", has_changed.cast("int"))
        .rows.withColumn("opens", has_changed)
    )
    # A snapshot that opens a version also closes the previous one, so emit a row for each of the two versions.
    closing_flags = when(
        opens_version & (col("number") > 1), lit([False, True])
    ).otherwise(lit([False]))
    versions = (
        versioned_snapshots.withColumn("closes", explode(closing_flags))
        .groupBy(
            "event_id",
            (col("number") - closes_version.cast("int"))
            .cast("int")
            .alias("version_no"),
        )
        .agg(
            first(
                when(opens_version & ~closes_version, col("seen")), ignorenulls=True
            ).alias("seen"),
            F.max(when(opens_version & ~closes_version, col("created_at"))).alias(
                "valid_from"
            ),
            F.max(when(closes_version, col("created_at"))).alias("valid_to"),
            (~bool_or(closes_version)).alias("is_current"),
            count_if(~closes_version).alias("sightings"),
        )
    )
    return versions.select(
        "event_id",
        "seen.*",
        "version_no",
        "valid_from",
        "valid_to",
        "is_current",
        "sightings",
    )


def reconcile_silver(
    jobs: DataFrame, objects: DataFrame, silver: DataFrame
) -> DataFrame:
    """Compare the silver table with the latest version of each event on the pages marked as processed."""
    events = read_stored_events(
        filter_by_endpoint(jobs, "events").filter(PROCESSED),
        objects,
        "ingestion_id",
        *JOB_ORDER,
    )
    finding = (
        when(isnull("held"), "missing")
        .when(isnull("expected"), "unexplained")
        .when(equal_null("expected", "held"), "equal")
        .otherwise("different")
    )
    differing_cols = when(
        col("finding") == "different",
        differing_fields("expected", "held", VALUE_COLUMNS),
    )
    return (
        last_per_key(events, ["event_id"], RECORD_ORDER)
        .select("event_id", "ingestion_id", _value_struct().alias("expected"))
        .join(
            silver.select("event_id", _value_struct().alias("held")), "event_id", "full"
        )
        .withColumn("finding", finding)
        .select(
            "event_id",
            "finding",
            differing_cols.alias("differing_columns"),
            "ingestion_id",
        )
    )


def find_stale_overwrites(jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """Find events where a pending or failed file would overwrite newer, already applied values with stale ones."""
    candidates = _filter_landed_pages(jobs).filter(
        col("silver_status").isin(PENDING, FAILED, COMPLETED)
    )
    record = struct(
        struct(*JOB_ORDER).alias("job"),
        "list_position",
        "ingestion_id",
        _value_struct().alias("event"),
    )
    is_applied = col("silver_status") == COMPLETED
    differing_cols = split(
        differing_fields("waiting.event", "applied.event", VALUE_COLUMNS), ","
    )
    return (
        read_stored_events(
            candidates, objects, "ingestion_id", "silver_status", *JOB_ORDER
        )
        .groupBy("event_id")
        .agg(
            F.max(when(~is_applied, record)).alias("waiting"),
            F.max(when(is_applied, record)).alias("applied"),
        )
        .filter("waiting.job < applied.job AND NOT waiting.event <=> applied.event")
        .select(
            "event_id",
            col("waiting.ingestion_id").alias("waiting_ingestion_id"),
            col("applied.ingestion_id").alias("applied_ingestion_id"),
            col("waiting.event.status_code").alias("waiting_status_code"),
            col("applied.event.status_code").alias("applied_status_code"),
            size(differing_cols).alias("differing_columns"),
        )
    )


def find_pages_to_reprocess(
    jobs: DataFrame, objects: DataFrame, seed_statuses: Sequence[str] = (FAILED,)
) -> DataFrame:
    """Find valid pages with a silver status in `seed_statuses` (depth 0) and completed pages to replay after them."""
    candidates = _filter_landed_pages(jobs).filter(
        col("silver_status").isin(*seed_statuses, COMPLETED)
    )
    nodes = read_stored_ids(
        candidates,
        objects,
        "events",
        "ingestion_id",
        "batch_id",
        "silver_status",
        *JOB_ORDER,
    ).select(
        col("ingestion_id").alias("node"),
        "batch_id",
        struct(*JOB_ORDER).alias("position"),
        array_distinct("ids").alias("keys"),
        (col("silver_status") != COMPLETED).alias("is_seed"),
    )
    return find_forward_reachable(nodes).selectExpr(
        "node AS ingestion_id", "batch_id", "depth"
    )


def rank_files_for_repair(
    jobs: DataFrame, objects: DataFrame, silver: DataFrame
) -> DataFrame:
    """Rank failed event files by how many of their events are missing from the silver table."""
    failed_jobs = filter_by_endpoint(jobs, "events").filter(FAILED_SILVER)
    pages = materialize(
        parse_page_ids(
            read_stored_files(failed_jobs, objects, "ingestion_id"), "events"
        ).select(
            "ingestion_id",
            array_distinct(array_compact("ids")).alias("ids"),
            isnull("reason").alias("is_good"),
        )
    )
    listed_events = pages.select("ingestion_id", explode("ids").alias("event_id"))
    missing_events = join_lookup(
        listed_events,
        silver.select("event_id"),
        ["event_id"],
        "left_anti",
        salt_by=["ingestion_id"],
    )
    impact = materialize(
        failed_jobs.join(pages, "ingestion_id", "left")
        .join(missing_events.groupBy("ingestion_id").count(), "ingestion_id", "left")
        .select(
            "ingestion_id",
            "batch_id",
            (expr(LANDED) & coalesce("is_good", lit(False))).alias("retry_would_pass"),
            zeroifnull(array_size("ids")).cast("long").alias("listed_events"),
            zeroifnull("count").alias("absent_events"),
        )
    )
    # Rank over a histogram, so the unpartitioned window's size is bounded by the largest page's event count.
    higher_ranked_count = F.sum("count").over(
        Window.orderBy(desc("absent_events"))
    ) - col("count")
    ranks = (
        impact.groupBy("absent_events")
        .count()
        .select("absent_events", (higher_ranked_count + 1).alias("repair_rank"))
    )
    ranked = join_lookup(
        impact, ranks, ["absent_events"], "inner", salt_by=["ingestion_id"]
    )
    return ranked.select(*impact.columns, "repair_rank")


def _filter_landed_pages(jobs: DataFrame) -> DataFrame:
    return filter_by_endpoint(jobs, "events").filter(LANDED)


def _value_struct() -> Column:
    return struct(*VALUE_COLUMNS)
