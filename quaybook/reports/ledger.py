"""Ledger reports on job progress, performance and failures."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_from_unix_date,
    equal_null,
    explode,
    expr,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    lead,
    lit,
    min_by,
    regexp_replace,
    sequence,
    struct,
    substring_index,
    trim,
    trunc,
    try_divide,
    unix_date,
    when,
)

from quaybook.functions.times import (
    micros_between,
    rounded_seconds_between,
    utc_day,
    micros_to_seconds,
)
from quaybook.operators.jobs import (
    FAILED_ANY_STAGE,
    LANDED,
    PROCESSED,
    unpivot_stages,
    is_stale,
)
from quaybook.operators.joins import prefilter_by_batch_keys
from quaybook.operators.ordered import PartitionedTimelines
from quaybook.schemas import (
    BRONZE,
    COMPLETED,
    FAILED,
    PENDING,
    SILVER,
    STAGES,
    STATUSES,
)

# Matches a whole ASCII alphanumeric token that contains a digit, such as a count, a hash or part of an id.
_VARIABLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def summarize_statuses(jobs: DataFrame) -> DataFrame:
    """Aggregate job, byte and status counts by source and endpoint, with source subtotals and a grand total."""
    counts = {"jobs": F.count("*"), "total_bytes": F.sum("bytes_size")}
    for stage in STAGES:
        counts |= {
            f"{stage}_{status}": count_if(col(f"{stage}_status") == status)
            for status in STATUSES
        }
    endpoint_counts = jobs.groupBy("source_system", "endpoint").agg(
        count_if(expr(PROCESSED)).alias("done"),
        *(count.alias(name) for name, count in counts.items()),
    )
    # The rollup triples its input rows, so run it on the pre-aggregated groups rather than on every job.
    rolled_up = endpoint_counts.rollup("source_system", "endpoint").agg(
        when(grouping_id() == 0, "endpoint")
        .when(grouping_id() == 1, "source")
        .otherwise("all")
        .alias("grain"),
        (F.sum("done") / F.sum("jobs")).alias("done_share"),
        *(F.sum(name).alias(name) for name in counts),
    )
    return rolled_up.select(
        "grain", "source_system", "endpoint", *counts, "done_share"
    ).fillna("*")


def summarize_stage_durations(jobs: DataFrame) -> DataFrame:
    """Summarize run times and throughput of completed stages by source and completion month.

    Percentiles are exact, computed from a histogram with one row per distinct duration in whole seconds.
    """
    group_cols = ["stage", "source_system", "month_start"]
    seconds = col("run_duration_seconds")
    group_window = Window.partitionBy(*group_cols)
    histogram = (
        unpivot_stages(jobs)
        .filter(
            "status = 'completed' AND finished_at IS NOT NULL AND run_duration_seconds >= 0"
        )
        .withColumn("month_start", trunc(utc_day("finished_at"), "month"))
        .groupBy(*group_cols, seconds)
        .agg(F.count("*").alias("runs"), F.sum("bytes_size").alias("bytes"))
        .withColumns(
            {
                "up_to": F.sum("runs").over(group_window.orderBy(seconds)),
                "in_all": F.sum("runs").over(group_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("in_all") * percent, seconds))

    total_seconds = F.sum(col("runs") * seconds)
    return histogram.groupBy(*group_cols).agg(
        F.sum("runs").alias("jobs"),
        total_seconds.alias("total_seconds"),
        F.max(seconds).alias("max_seconds"),
        percentile(50).alias("p50_seconds"),
        percentile(95).alias("p95_seconds"),
        try_divide(F.sum("bytes"), total_seconds).alias("bytes_per_second"),
    )


def find_stuck_stages(
    jobs: DataFrame, objects: DataFrame, as_of: datetime, timeout: timedelta
) -> DataFrame:
    """Find processing stages that have exceeded `timeout` or have no start time."""
    is_bronze_stale, is_silver_stale = (
        is_stale(stage, as_of - timeout) for stage in STAGES
    )
    is_stage_stale = when(col("stage") == BRONZE, is_bronze_stale).otherwise(
        is_silver_stale
    )
    stuck_stages = unpivot_stages(
        jobs.filter(is_bronze_stale | is_silver_stale)
    ).filter(is_stage_stale)
    return stuck_stages.select(
        "ingestion_id",
        "stage",
        "batch_id",
        "endpoint",
        "started_at",
        micros_to_seconds(micros_between("started_at", lit(as_of))).alias(
            "stuck_seconds"
        ),
        col("file_path")
        .isin(
            prefilter_by_batch_keys(
                stuck_stages, objects.select("file_path"), ["file_path"]
            )
        )
        .alias("object_stored"),
    )


def compute_daily_backlog(jobs: DataFrame) -> DataFrame:
    """Count landed jobs entering, leaving and remaining in the silver backlog per endpoint and day, filling gaps."""
    cleared_at = when(
        col("silver_status") == COMPLETED,
        greatest("silver_finished_at", "bronze_finished_at"),
    )
    day, change = col("day"), col("change")
    daily_changes = (
        jobs.filter(LANDED)
        .filter("bronze_finished_at IS NOT NULL")
        .withColumn("left_at", cleared_at)
        .selectExpr(
            "endpoint",
            "bytes_size",
            "stack(2, 1, bronze_finished_at, -1, left_at) AS (change, moved_at)",
        )
        .filter("moved_at IS NOT NULL")
        .groupBy("endpoint", unix_date(utc_day("moved_at")).alias("day"))
        .agg(
            count_if(change > 0).alias("entered"),
            count_if(change < 0).alias("cleared"),
            F.sum(change * col("bytes_size")).alias("bytes"),
        )
    )
    # Each window partition has at most one row per calendar day.
    running_window = Window.partitionBy("endpoint").orderBy(day)
    running_totals = daily_changes.withColumns(
        {
            "backlog_jobs": F.sum(col("entered") - col("cleared")).over(running_window),
            "backlog_bytes": F.sum("bytes").over(running_window),
            "holds_until": coalesce(lead(day).over(running_window) - 1, day),
        }
    )
    return running_totals.withColumn(
        "each_day", explode(sequence(day, "holds_until"))
    ).select(
        "endpoint",
        date_from_unix_date("each_day").alias("backlog_day"),
        *(
            when(col("each_day") == day, col(name)).otherwise(0).alias(name)
            for name in ("entered", "cleared")
        ),
        "backlog_jobs",
        "backlog_bytes",
    )


def compute_peak_concurrency(jobs: DataFrame) -> DataFrame:
    """Compute the peak concurrency of completed runs per stage and day, measured at that day's run start times."""
    deltas = (
        unpivot_stages(jobs)
        .filter("status = 'completed' AND started_at < finished_at")
        .selectExpr(
            "stage", "stack(2, started_at, 1, finished_at, -1) AS (moment, change)"
        )
        .groupBy("stage", "moment")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
    )
    concurrency = (
        PartitionedTimelines.of(deltas, ["stage"], ["moment"])
        .with_total("active", col("change"))
        .rows
    )
    return (
        concurrency.filter("starts > 0")
        .groupBy("stage", utc_day("moment").alias("run_day"))
        .agg(
            F.sum("starts").alias("runs"),
            F.max("active").alias("peak_jobs"),
            min_by("moment", struct(-col("active"), "moment")).alias("peak_at"),
        )
    )


def categorize_errors(jobs: DataFrame) -> DataFrame:
    """Group failed jobs by stage and the first line of their error message, with numbers and ids masked."""
    first_line = substring_index(coalesce("error_msg", lit("")), "\n", 1)
    pattern = trim(
        regexp_replace(
            regexp_replace(first_line, _VARIABLE_TOKEN_PATTERN, "#"), " +", " "
        )
    )
    stage = when(col("bronze_status") == FAILED, BRONZE).otherwise(SILVER)
    return (
        jobs.filter(FAILED_ANY_STAGE)
        .groupBy(stage.alias("stage"), pattern.alias("error_pattern"))
        .agg(
            F.count("*").alias("jobs"),
            count_distinct("source_system").alias("sources"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            F.min("batch_id").alias("example_batch_id"),
        )
    )


def find_rule_violations(jobs: DataFrame) -> DataFrame:
    """Return one row per job, stage and violated state machine rule."""
    is_failed = expr(FAILED_ANY_STAGE)
    rules = {
        ("job", "silver_before_bronze"): (col("silver_status") != PENDING)
        & ~expr(LANDED),
        ("job", "no_message"): is_failed & isnull("error_msg"),
        ("job", "stale_message"): ~is_failed & isnotnull("error_msg"),
    }
    for stage in STAGES:
        status, started_at, finished_at = (
            col(f"{stage}_{name}") for name in ("status", "started_at", "finished_at")
        )
        elapsed = rounded_seconds_between(started_at, finished_at)
        rules[stage, "no_start"] = (status != PENDING) & started_at.isNull()
        rules[stage, "no_finish"] = (status == COMPLETED) & finished_at.isNull()
        rules[stage, "ends_before_start"] = finished_at < started_at
        rules[stage, "wrong_duration"] = elapsed.isNotNull() & ~equal_null(
            elapsed, f"{stage}_run_duration_seconds"
        )
    violations = array(
        *(when(is_violated, lit(list(rule))) for rule, is_violated in rules.items())
    )
    return (
        jobs.select("ingestion_id", explode(violations).alias("rule"))
        .filter("rule IS NOT NULL")
        .selectExpr("ingestion_id", "rule[0] AS stage", "rule[1] AS rule_name")
    )
