"""Download stored raw files by path or batch ID so that operators can inspect them after a failure."""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from quaybook.operators.jobs import get_distinct_batch_ids
from quaybook.operators.joins import prefilter_by_batch_keys
from quaybook.plans.lake import Lake
from quaybook.runtime.filesystem import FileSystem
from quaybook.runtime.in_tasks import Batches, register_module_by_value
from quaybook.runtime.scratch import materialize
from quaybook.schemas import STRING, build_struct
from quaybook.sources.landing import resolve_filesystem
from quaybook.storage.raw_store import add_size_and_hash

register_module_by_value(__name__)

# File systems limit file names to 255 bytes.
_MAX_NAME_LENGTH = 200


def download_paths(lake: Lake, requests: DataFrame) -> DataFrame:
    """Add the stored `content`, `size_bytes` and `stored_hash` for each `file_path`, or nulls if the file is missing."""
    stored_files = lake.store.fetch(
        requests.select("file_path").dropna().distinct()
    ).select("file_path", "content")
    outcome = when(isnull("content"), "missing").otherwise("found")
    return add_size_and_hash(
        requests.join(stored_files, "file_path", "left")
    ).withColumn("outcome", outcome)


def download_batches(lake: Lake, requests: DataFrame) -> DataFrame:
    """Return one row per requested `batch_id` with its job's stored content, even if it is corrupt.

    `outcome` is `found`, `missing` or `unknown_batch`. `object_intact` is true if the content matches the job's hash.
    """
    batch_ids = get_distinct_batch_ids(requests)
    jobs = prefilter_by_batch_keys(
        batch_ids,
        lake.ledger.read().select("batch_id", "file_path", "content_hash"),
        ["batch_id"],
    )
    return download_paths(
        lake, materialize(batch_ids.join(jobs, "batch_id", "left"))
    ).selectExpr(
        "batch_id",
        "file_path",
        "IF(file_path IS NULL, 'unknown_batch', outcome) AS outcome",
        "content",
        "size_bytes",
        "stored_hash",
        "stored_hash = content_hash AS object_intact",
    )


def save_downloads(downloads: DataFrame, output_dir: str) -> DataFrame:
    """Write the found files to a new directory and return the rows with the file name `saved_as` replacing `content`."""
    spark = downloads.sparkSession
    if FileSystem(spark, output_dir).exists(output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    fs, root = resolve_filesystem(spark, output_dir)
    fs.create_dir(root)
    schema = build_struct(downloads.drop("content").schema, saved_as=STRING)
    return materialize(downloads.mapInArrow(partial(_write_files, fs, root), schema))


def _write_files(fs: arrow_fs.FileSystem, root: str, batches: Batches) -> Batches:
    def write_file(file_path: str, content: bytes) -> str:
        # Paths come from data, so encode each as a single unique file name to prevent path traversal.
        file_name = f"{sha256(file_path.encode()).hexdigest()[:16]}-{quote(file_path.split('/')[-1])[-_MAX_NAME_LENGTH:]}"
        with fs.open_output_stream(f"{root}/{file_name}", compression=None) as stream:
            stream.write(content)
        return file_name

    for batch in batches:
        files = batch.select(["file_path", "content"]).to_pylist()
        file_names = [
            None if file["content"] is None else write_file(**file) for file in files
        ]
        yield batch.drop_columns(["content"]).append_column(
            "saved_as", pa.array(file_names, pa.string())
        )
