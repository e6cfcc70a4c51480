"""The bronze layer: the raw bytes of every file, retrievable by path.

Payloads are a few kilobytes each, so they are stored as rows in large Parquet files rather than as individual
objects. The Parquet files are partitioned by source, endpoint and month, and sorted by day. The partition and day
are derived from the path, so a read only scans the Parquet files that could contain the requested paths.

The store is append-only. Writing to an existing path adds a new version, and reads return the latest version.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    regexp_extract,
    split_part,
    struct,
)

from quaybook.functions.naming import (
    BATCH_ID_SUFFIX_PATTERN,
    byte_count,
    content_hash,
    content_type,
    folder_name,
)
from quaybook.runtime.scratch import MaterializedResult, materialize
from quaybook.schemas import LONG, RAW_OBJECT_SCHEMA, STRING, build_struct
from quaybook.sources.stored import Parser, join_and_parse, unparsed
from quaybook.storage.table import FIRST_VERSION, Table

PARTITION_COLUMNS = ("source", "endpoint", "month")
STORED_OBJECT_SCHEMA = build_struct(
    RAW_OBJECT_SCHEMA,
    size_bytes=LONG,
    stored_hash=STRING,
    generation=LONG,
    write_id=STRING,
    day=STRING,
    **dict.fromkeys(PARTITION_COLUMNS, STRING),
)
# Concurrent writers can get the same generation. Ties are broken by timestamp, then by the unique write ID.
VERSION_ORDER_COLUMNS = ("generation", "stored_at", "write_id")


@dataclass(frozen=True)
class RawStore:
    """Raw objects in `table`. They override any `inherited` ones, which are read in place and have unique paths."""

    table: Table
    inherited: DataFrame | None = None

    def put(self, files_df: DataFrame, stored_at: datetime) -> MaterializedResult:
        """Store `content` at `file_path`, with the content type of `file_type`. Input paths must be unique."""
        objects_df = files_df.select(
            "file_path", "content", content_type("file_type").alias("content_type")
        )
        version_columns = {
            "stored_at": lit(stored_at),
            "generation": lit(self.table.snapshot().version).cast("long"),
            "write_id": lit(uuid4().hex),
        }
        partitioned_df = (
            objects_df.withColumns(_derive_partition_columns())
            .hint("rebalance", *PARTITION_COLUMNS)
            .sortWithinPartitions(*PARTITION_COLUMNS, "file_path")
        )
        return self.table.append(
            add_size_and_hash(partitioned_df).withColumns(version_columns)
        )

    def paths(self, near: DataFrame | None = None) -> DataFrame:
        """Return the `file_path` of every stored version, optionally pruned to the partitions and days of `near`."""
        return (self._copies() if near is None else self._copies_near(near)[0]).select(
            "file_path"
        )

    def objects(self) -> DataFrame:
        """Return the latest object at each path, with its recorded `size_bytes` and `stored_hash`."""
        versions_df = self._copies()
        if self._may_repeat_paths():
            # Few paths have multiple versions. Find those first, so deduplication does not have to sort the content.
            overwritten_df = materialize(
                _get_latest_versions(versions_df)
                .filter("copies > 1")
                .withColumnRenamed("copy", "last")
            )
            versions_df = versions_df.join(overwritten_df, "file_path", "left").filter(
                "last IS NULL OR copy = last"
            )
        return versions_df.select(*RAW_OBJECT_SCHEMA.names, "size_bytes", "stored_hash")

    def fetch(self, requested_df: DataFrame, parse: Parser = unparsed) -> DataFrame:
        """Join each requested row to the latest object at its `file_path` and apply `parse`. Drop missing paths."""
        (versions_df, path_count), join_keys = self._copies_near(requested_df), [
            "file_path"
        ]
        if self._may_repeat_paths():
            requested_df = requested_df.join(
                _get_latest_versions(versions_df).drop("copies"), "file_path"
            )
            join_keys = ["file_path", "copy"]
        objects_df = versions_df.select(
            *dict.fromkeys([*RAW_OBJECT_SCHEMA.names, *join_keys])
        )
        return join_and_parse(
            requested_df, path_count, objects_df, parse, join_keys
        ).drop("copy")

    def _copies(self) -> DataFrame:
        versions_df = self.table.read()
        if self.inherited is not None:
            versions_df = versions_df.unionByName(
                add_size_and_hash(self.inherited).withColumns(
                    _derive_partition_columns()
                ),
                allowMissingColumns=True,
            )
        return versions_df.withColumn("copy", struct(*VERSION_ORDER_COLUMNS))

    def _copies_near(self, requested_df: DataFrame) -> tuple[DataFrame, int]:
        """Return the versions in the requested paths' partitions and days, and the number of requested paths."""
        partition_key = concat_ws("/", *PARTITION_COLUMNS)
        # Both sets are safe to collect: they have at most one entry per partition and per calendar day.
        agg_exprs = count("*"), collect_set(partition_key), collect_set("day")
        ((path_count, partitions, days),) = (
            requested_df.select("file_path")
            .withColumns(_derive_partition_columns())
            .agg(*agg_exprs)
            .collect()
        )
        return (
            self._copies().filter(
                partition_key.isin(partitions) & col("day").isin(days)
            ),
            path_count,
        )

    def _may_repeat_paths(self) -> bool:
        """Return whether a path could have multiple versions, given that paths are unique within a write.

        Call this after reading, so that a concurrent commit can only cause a false positive.
        """
        write_count = self.table.snapshot().version - FIRST_VERSION
        return write_count + (self.inherited is not None) > 1


def add_size_and_hash(objects_df: DataFrame) -> DataFrame:
    """Add `size_bytes` and `stored_hash` columns computed from each object's current content."""
    return objects_df.withColumns(
        {"size_bytes": byte_count("content"), "stored_hash": content_hash("content")}
    )


def _derive_partition_columns() -> dict[str, Column]:
    """Derive the partition columns and `day` from any `file_path`, even one outside the bronze naming convention."""
    day = regexp_extract("file_path", BATCH_ID_SUFFIX_PATTERN, 1)
    source, endpoint = (
        split_part("file_path", lit("/"), lit(position)) for position in (1, 2)
    )
    partition_values = map(
        folder_name, (source, endpoint, day.substr(1, len("yyyy-MM")))
    )
    return {**dict(zip(PARTITION_COLUMNS, partition_values, strict=True)), "day": day}


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    return versions_df.groupBy("file_path").agg(
        F.max("copy").alias("copy"), count("*").alias("copies")
    )
