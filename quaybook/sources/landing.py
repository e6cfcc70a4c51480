"""Read the files delivered to a landing folder as responses.

Spark's `binaryFile` source skips empty files and holds the whole listing in one process. Listing is therefore distributed
across tasks too, folder by folder, using Arrow's file systems (local, HDFS, S3, GCS, Azure).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    regexp_extract,
    size,
    split,
    substr,
    timestamp_micros,
    when,
    xxhash64,
)

from quaybook.functions.naming import folder_text
from quaybook.runtime.filesystem import FileSystem
from quaybook.runtime.in_tasks import Batches, register_module_by_value
from quaybook.runtime.scratch import materialize, save

register_module_by_value(__name__)

FILES_PER_TASK = 10_000
FILES_PER_BATCH = 256

_LISTING_SCHEMA = "path string, is_folder boolean, modified_at timestamp"
_HIDDEN_NAME_PATTERN = r"/[._][^/]*\z"
_TIMESTAMPED_NAME_PATTERN = r"/(-?\d{1,18})_(-?\d{1,19})\.[^./]*\z"
_EXTENSION_PATTERN = r"\.([^./]*)\z"


def resolve_filesystem(
    spark: SparkSession, folder: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Spark folder path to an Arrow file system and the path within it."""
    uri = FileSystem(spark, folder).absolute(folder)
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


@dataclass(frozen=True)
class LandingFolder:
    """A folder with the layout `{source_system}/{endpoint}/[any subfolders/]{name}.{file_type}`.

    By default, a file's `fetched_at` is its modification time and its `fetch_id` is a hash of its full path. If
    `stamped_names` is set, both are parsed from file names of the form `{microseconds}_{number}`.
    """

    spark: SparkSession
    folder: str
    stamped_names: bool = False

    def entries(self) -> DataFrame:
        """Return the `path` and `modified_at` of every file, listing each level of folders in parallel.

        `skipped` is null for files to ingest. It is `hidden` for a file or entire folder whose name starts with a dot or
        an underscore, such as an incomplete upload, and `outside_layout` for a file that is not under an endpoint folder.
        """
        fs, root = resolve_filesystem(self.spark, self.folder)
        skip_reason = when(col("path").rlike(_HIDDEN_NAME_PATTERN), "hidden").when(
            ~col("is_folder") & (size(_split_relative_path(root)) < 3), "outside_layout"
        )
        should_recurse = col("is_folder") & skip_reason.isNull()
        folders = self.spark.range(1).select(lit(root).alias("path"))
        folder_count = 1
        listings = []
        while folder_count:
            partitioned = folders.repartition(
                min(folder_count, self.spark.sparkContext.defaultParallelism), "path"
            )
            listing = save(
                partitioned.mapInArrow(partial(_list_folders, fs), _LISTING_SCHEMA),
                folders=count_if(should_recurse),
            )
            folders = listing.rows.filter(should_recurse).select("path")
            folder_count = listing.metrics["folders"]
            listings.append(listing.rows.filter(~should_recurse))
        return reduce(DataFrame.union, listings).select(
            "path", "modified_at", skip_reason.alias("skipped")
        )

    def read(self, entries: DataFrame) -> DataFrame:
        """Read the non-skipped entries as responses, materialized to scratch storage so each file is opened only once."""
        fs, root = resolve_filesystem(self.spark, self.folder)
        files_to_read = entries.filter("skipped IS NULL").select("path", "modified_at")
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            files_to_read.count() // FILES_PER_TASK,
        )
        schema = "path string, modified_at timestamp, content binary"
        files = files_to_read.repartition(num_partitions, "path").mapInArrow(
            partial(_read_files, fs), schema
        )
        path_to_parse = when(lit(self.stamped_names), col("path"))
        micros, fetch_id = (
            regexp_extract(path_to_parse, _TIMESTAMPED_NAME_PATTERN, group).try_cast(
                "long"
            )
            for group in (1, 2)
        )
        return materialize(
            files.select(
                coalesce(fetch_id, xxhash64("path")).alias("fetch_id"),
                folder_text(_split_relative_path(root)[0]).alias("source_system"),
                folder_text(_split_relative_path(root)[1]).alias("endpoint"),
                folder_text(regexp_extract("path", _EXTENSION_PATTERN, 1)).alias(
                    "file_type"
                ),
                col("path").alias("source_url"),
                coalesce(timestamp_micros(micros), "modified_at").alias("fetched_at"),
                col("content").alias("body"),
            )
        )


def _split_relative_path(root: str) -> Column:
    return split(substr("path", lit(len(root) + 2)), "/")


def _list_folders(fs: arrow_fs.FileSystem, batches: Batches) -> Batches:
    folders = (folder for batch in batches for folder in batch["path"].to_pylist())
    for entries in batched(
        (entry for folder in folders for entry in _list_entries(fs, folder)),
        FILES_PER_TASK,
    ):
        mtime_micros = [(entry.mtime_ns or 0) // 1000 for entry in entries]
        yield pa.record_batch(
            {
                "path": [entry.path for entry in entries],
                "is_folder": [
                    entry.type == arrow_fs.FileType.Directory for entry in entries
                ],
                "modified_at": pa.array(mtime_micros, pa.timestamp("us", "UTC")),
            }
        )


def _list_entries(fs: arrow_fs.FileSystem, folder: str) -> Iterable[arrow_fs.FileInfo]:
    """List a folder's entries. Local folders of any size are streamed; for others, Arrow returns the full listing at once."""
    if isinstance(fs, arrow_fs.LocalFileSystem):
        return (fs.get_file_info(entry.path) for entry in os.scandir(folder))
    return fs.get_file_info(arrow_fs.FileSelector(folder))


def _read_files(fs: arrow_fs.FileSystem, batches: Batches) -> Batches:
    def read_bytes(path: str) -> bytes:
        with fs.open_input_file(path) as stream:
            return stream.read()

    for batch in batches:
        for start in range(0, len(batch), FILES_PER_BATCH):
            files = batch.slice(start, FILES_PER_BATCH)
            yield files.append_column(
                "content",
                pa.array(map(read_bytes, files["path"].to_pylist()), pa.binary()),
            )
