"""Helpers for running Python over Arrow batches, for the few steps that have no built-in Spark function."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quaybook.schemas import build_struct

Batches = Iterator[pa.RecordBatch]

# Number of file results in each task's LRU cache, which avoids converting duplicate content repeatedly.
FILE_CACHE_SIZE = 64
# Results held as Python objects are many times larger than their input files. To limit memory use, a task flushes
# its results after converting this many bytes, and files above this size bypass the cache.
BYTES_PER_SLICE = 2**20


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_content(
    files: DataFrame,
    output_col: str,
    output_type: DataType,
    convert: Callable[[bytes], Any],
) -> DataFrame:
    """Replace the binary `content` column with `output_col` by applying `convert` to each file. Nulls pass through."""
    arrow_type = to_arrow_type(output_type)

    def convert_batches(batches: Batches) -> Batches:
        cached_convert = lru_cache(FILE_CACHE_SIZE)(convert)
        for batch in batches:
            passthrough = batch.drop_columns(["content"])
            values = []
            buffered_bytes = 0
            for end, cell in enumerate(batch["content"], 1):
                if (content := cell.as_py()) is None:
                    values.append(None)
                else:
                    values.append(
                        convert(content)
                        if len(content) > BYTES_PER_SLICE
                        else cached_convert(content)
                    )
                    buffered_bytes += len(content)
                if buffered_bytes >= BYTES_PER_SLICE or end == len(batch):
                    yield passthrough[end - len(values) : end].append_column(
                        output_col, pa.array(values, arrow_type)
                    )
                    values, buffered_bytes = [], 0

    return files.mapInArrow(
        convert_batches,
        build_struct(files.drop("content").schema, **{output_col: output_type}),
    )


register_module_by_value(__name__)
