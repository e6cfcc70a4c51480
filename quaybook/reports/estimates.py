"""Approximate aggregations using mergeable sketches, whose size does not grow with the input row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from quaybook.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from quaybook.schemas import COMPLETED

# 2^14 registers: about 8 kB per day, and a standard error of 0.8%.
HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The error in an estimated count is less than 3.5 / MAX_TRACKED_VALUES times the total row count.
MAX_TRACKED_VALUES = 4096
HOT_KEY_THRESHOLD = 0.0075
# Pre-aggregate per-task sketches into this many groups so that no single task has to merge them all.
NUM_MERGE_GROUPS = 256


def build_daily_event_sketches(staged_events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of staged event IDs per day."""
    # Hash the IDs first because the sketch ignores empty strings.
    hashed_ids = staged_events.filter("event_id IS NOT NULL").select(
        utc_day("staged_at").alias("staged_day"),
        _merge_group(),
        xxhash64("event_id").alias("id"),
    )
    partial_sketches = hashed_ids.groupBy("staged_day", "merge_group").agg(
        hll_sketch_agg("id", HLL_PRECISION).alias("sketch")
    )
    return partial_sketches.groupBy("staged_day").agg(
        hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct event counts. The windows read only one sketch per day."""

    def estimate_over_window(start_offset: int) -> Column:
        window = Window.orderBy(unix_date("staged_day")).rangeBetween(
            start_offset, Window.currentRow
        )
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return sketches.select(
        "staged_day",
        hll_sketch_estimate("sketch").alias("day_events"),
        estimate_over_window(-6).alias("week_events"),
        estimate_over_window(Window.unboundedPreceding).alias("total_events"),
    )


def estimate_ledger_quantiles(jobs: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of file size and registration-to-silver latency for each source."""
    latency_seconds = (
        micros_between("created_at", "silver_finished_at") / MICROS_PER_SECOND
    )
    measures = [
        col("bytes_size").cast("double").alias("bytes_size"),
        when(col("silver_status") == COMPLETED, latency_seconds).alias(
            "latency_seconds"
        ),
    ]
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        jobs.unpivot("source_system", measures, "measure_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("source_system", "measure_name")
        .agg(
            count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find string column values that occur in about 1% of rows or more. Only sketches are shuffled."""
    max_tracked = lit(MAX_TRACKED_VALUES)
    sketches = (
        call_function("approx_top_k_accumulate", col(name), max_tracked).alias(name)
        for name in columns
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    # At most 1 / HOT_KEY_THRESHOLD values can reach the threshold; k is twice that bound.
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * int(1 / HOT_KEY_THRESHOLD))
    )
    return (
        df.select(*columns, _merge_group())
        .groupBy("merge_group")
        .agg(count("*").alias("total_rows"), *sketches)
        .unpivot("total_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("total_rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(
            "column_name",
            inline(top_k).alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") >= HOT_KEY_THRESHOLD * col("total_rows"))
        )
    )


def _merge_group() -> Column:
    return pmod(spark_partition_id(), NUM_MERGE_GROUPS).alias("merge_group")
