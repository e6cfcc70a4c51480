"""Intermediate results, written to the shared folder that `spark.checkpoint.dir` names.

Writing a result cuts its lineage, survives the loss of any executor, and tells the optimizer its size.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaybook.runtime.filesystem import FileSystem

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Local sessions fall back to a temporary folder deleted on exit."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="quaybook-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str = "rows") -> str:
    """Generate a unique path that is deleted when the current scratch scope exits. Outside a scope, it persists."""
    return (
        f"{_scope_folder.get() or get_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write results materialized inside the block to a new folder, and delete that folder on exit.

    Outside a scope, intermediate results are retained because the DataFrames returned to the caller read from them.
    """
    folder = new_checkpoint_path(spark, "scratch")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        FileSystem(spark, folder).discard(folder)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` tells the optimizer that it is empty, so joins to it can be pruned."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class MaterializedResult:
    """A DataFrame written to a folder, with the metrics collected during the write."""

    spark: SparkSession
    folder: str
    schema: StructType
    metrics: Mapping[str, Any]

    @property
    def count(self) -> int:
        return self.metrics["count"]

    @cached_property
    def rows(self) -> DataFrame:
        if not self.count:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder)


def save(
    rows: DataFrame,
    folder: str | None = None,
    partition_by: Sequence[str] = (),
    **metrics: Column,
) -> MaterializedResult:
    """Write rows to a new folder, by default a scratch path. `metrics` are aggregates computed during the write."""
    spark = rows.sparkSession
    folder = folder or scratch_path(spark)
    observation = Observation()
    aggregates = [
        value.alias(name) for name, value in {"count": F.count("*"), **metrics}.items()
    ]
    writer = rows.observe(observation, *aggregates).write
    # No reader knows about the folder until the write returns, so the _SUCCESS marker is unnecessary.
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(folder, partitionBy=list(partition_by) or None)
    return MaterializedResult(spark, folder, rows.schema, observation.get)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once."""
    return save(rows).rows
