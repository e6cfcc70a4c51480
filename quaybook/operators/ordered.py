"""Skew-tolerant running totals and previous values per key.

A window partitioned by key sorts all of a key's rows in one task. Here the rows are first range-partitioned
into evenly sized segments, so a hot key spans many of them. Windows run per key and segment, and a key's
aggregate from earlier segments is carried forward through a table with at most two rows per segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from quaybook.runtime.scratch import save

SEGMENT = "_segment"
# Up to this total row count, any key fits in a single task.
MAX_ROWS_UNCUT = 100_000


def range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows by `order` and add the partition id as the segment column.

    Range boundaries are sampled and vary between evaluations, so materialize the result before reusing it.
    """
    return rows.repartitionByRange(*order).withColumn(SEGMENT, spark_partition_id())


@dataclass(frozen=True)
class PartitionedTimelines:
    """Rows totally ordered within each key and range-partitioned into segments. Keys must not be null."""

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    # Rows of each segment's last key, the only key that can span into the next segment. None for a single segment.
    crossing: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> PartitionedTimelines:
        partitioned = save(range_partition(rows, [*key, *order]))
        if partitioned.count <= MAX_ROWS_UNCUT:
            return cls(partitioned.rows.withColumn(SEGMENT, lit(0)), key, order, None)
        last_keys = (
            partitioned.rows.groupBy(SEGMENT)
            .agg(F.max(struct(*key)).alias("last"))
            .select("last.*")
        )
        return cls(
            partitioned.rows,
            key,
            order,
            partitioned.rows.join(broadcast(last_keys), list(key), "left_semi"),
        )

    def with_total(self, name: str, value: Column) -> PartitionedTimelines:
        """Add the running total of `value` per key, including the current row."""
        local_sum = F.sum(value).over(
            self._in_segment().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return self._with_column(
            name, local_sum + zeroifnull("_carry"), F.sum(value), F.sum("_carry")
        )

    def with_previous(self, name: str, value: Column) -> PartitionedTimelines:
        """Add the last non-null `value` among the key's preceding rows."""
        local_prev = last(value, ignorenulls=True).over(
            self._in_segment().rowsBetween(Window.unboundedPreceding, -1)
        )
        last_non_null = max_by(value, when(value.isNotNull(), struct(*self.order)))
        return self._with_column(
            name,
            coalesce(local_prev, "_carry"),
            last_non_null,
            last("_carry", ignorenulls=True),
        )

    def _in_segment(self) -> WindowSpec:
        return Window.partitionBy(*self.key, SEGMENT).orderBy(*self.order)

    def _with_column(
        self, name: str, value: Column, segment_agg: Column, carry_agg: Column
    ) -> PartitionedTimelines:
        """Add `value`, with `_carry` set to `carry_agg` over the `segment_agg` of the key's preceding segments."""
        if self.crossing is None:
            with_null_carry = self.rows.withColumn("_carry", lit(None))
            return replace(
                self, rows=with_null_carry.withColumn(name, value).drop("_carry")
            )
        preceding_window = (
            Window.partitionBy(*self.key)
            .orderBy(SEGMENT)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        segment_values = self.crossing.groupBy(*self.key, SEGMENT).agg(
            segment_agg.alias("_carry")
        )
        carry_values = broadcast(
            segment_values.withColumn("_carry", carry_agg.over(preceding_window))
        )

        def add_column(rows: DataFrame) -> DataFrame:
            return (
                rows.join(carry_values, [*self.key, SEGMENT], "left")
                .withColumn(name, value)
                .drop("_carry")
            )

        return replace(
            self, rows=add_column(self.rows), crossing=add_column(self.crossing)
        )
