"""Flattening, lineage and data quality jobs for event pages and the silver events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quaybook.operators.jobs import LANDED, filter_by_endpoint
from quaybook.plans.lake import Lake
from quaybook.reports import loaded_pages, provenance, silver
from quaybook.schemas import EVENT_COLUMNS
from quaybook.sources.stored import read_stored_events
from quaybook.sources.tables import read_table, read_tables


def flatten_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the silver transform: return a typed row for each event on each landed page, without merging."""
    jobs, objects = read_tables(spark, data_dir, "job_ledger", "raw_objects")
    return read_stored_events(
        filter_by_endpoint(jobs, "events").filter(LANDED), objects, "ingestion_id"
    )


def flatten_loaded_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the loaded nested pages into one typed row per array element."""
    return loaded_pages.flatten_page_events(read_table(spark, data_dir, "event_pages"))


def event_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all venues and attractions for each event. The flattened table keeps only the first of each."""
    return loaded_pages.links(read_table(spark, data_dir, "event_pages"))


def event_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event's latest dates into typed snake_case columns, including both time zones."""
    return loaded_pages.get_latest_schedules(read_table(spark, data_dir, "event_pages"))


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates and times that the lenient cast silently converts to null, per source."""
    return loaded_pages.count_cast_failures(
        *read_tables(spark, data_dir, "event_pages", "feeds")
    )


def strict_page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each loaded page for null event IDs and for required structures missing from all of its events."""
    return loaded_pages.validate_pages_strictly(
        read_table(spark, data_dir, "event_pages")
    )


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild event history from the raw pages, including versions overwritten by upserts, and save it as a table."""
    versions = provenance.build_event_history(
        *read_tables(spark, data_dir, "job_ledger", "raw_objects")
    )
    return Lake.working_copy(spark, data_dir).publish("event_history", versions)


def event_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the processed files and sources that each event came from."""
    return provenance.build_event_lineage(
        *read_tables(spark, data_dir, "job_ledger", "raw_objects")
    )


def stale_overwrite_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that would be overwritten with stale values by processing older pending or failed files."""
    return provenance.find_stale_overwrites(
        *read_tables(spark, data_dir, "job_ledger", "raw_objects")
    )


def reprocess_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all files to reprocess in job order so that retrying the failed ones leaves no event with stale values."""
    return provenance.find_pages_to_reprocess(
        *read_tables(spark, data_dir, "job_ledger", "raw_objects")
    )


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the silver table against the rows expected from files marked as processed."""
    return provenance.reconcile_silver(
        *read_tables(spark, data_dir, "job_ledger", "raw_objects", "silver_events")
    )


def failed_file_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank failed files by the number of events that repairing them would add to the silver table."""
    return provenance.rank_files_for_repair(
        *read_tables(spark, data_dir, "job_ledger", "raw_objects", "silver_events")
    )


def relisted_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group silver rows by show, since upserts cannot deduplicate a show listed under multiple event IDs."""
    return silver.relisted_groups(read_table(spark, data_dir, "silver_events"))


def unresolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find venues and attractions to fetch: those referenced by events but missing from the landed files."""
    return silver.unresolved_links(
        *read_tables(spark, data_dir, "silver_events", "job_ledger", "raw_objects")
    )


def gold_venue_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite and return the gold table of event counts by venue and month, including venue names."""
    venue_months = silver.venue_months(
        *read_tables(spark, data_dir, "silver_events", "job_ledger", "raw_objects")
    )
    return Lake.working_copy(spark, data_dir).publish("gold_venue_months", venue_months)


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and distinct values per event column in silver and staging, for comparison before a write."""

    def profile_table(table_name: str, row_id_column: str | None) -> DataFrame:
        column_stats = silver.column_profile(
            read_table(spark, data_dir, table_name), EVENT_COLUMNS, row_id_column
        )
        return column_stats.select(lit(table_name).alias("table_name"), "*")

    return profile_table("silver_events", None).union(
        profile_table("staged_events", "row_id")
    )
