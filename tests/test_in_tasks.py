"""Tests for converting file content in Python tasks. The contents are synthetic: numbers padded to a given size."""

from __future__ import annotations

import pytest
from pyspark.sql.types import ArrayType

from quaybook.runtime.in_tasks import map_content
from quaybook.schemas import LONG
from tests.building import make_files_df
from tests.comparing import values


@pytest.mark.parametrize(
    ("count", "size"),
    [(4000, 4000), (12, 1_500_000)],
    ids=["small files", "large files"],
)
def test_map_content_bounds_buffered_results_by_input_bytes(spark, count, size):
    class TrackedResult(list):
        """A file ID and the number of live result instances when the file was converted."""

        alive = 0

        def __init__(self, content):
            TrackedResult.alive += 1
            super().__init__([int(content), TrackedResult.alive])

        def __del__(self):
            TrackedResult.alive -= 1

    files_df = spark.range(count, numPartitions=1).selectExpr(
        "id", f"binary(rpad(string(id), {size})) AS content"
    )
    rows = values(
        map_content(files_df, "result", ArrayType(LONG), TrackedResult).selectExpr(
            "id", "result[0]", "result[1]"
        )
    )
    assert [row[:2] for row in rows] == [(file_id, file_id) for file_id in range(count)]
    assert max(live_count for _, _, live_count in rows) * size < 4_000_000


def test_map_content_keeps_results_aligned_across_mixed_file_sizes(spark):
    sizes = [
        None,
        0,
        3_000_000,
        None,
        5,
        700_000,
        700_000,
        0,
        3_000_000,
        3_000_001,
        5,
        0,
        None,
    ]
    files_df = make_files_df(
        spark, [None if size is None else b"7" * size for size in sizes]
    ).coalesce(1)
    named_files_df = files_df.selectExpr("*", "concat('file-', file) AS name")
    assert values(map_content(named_files_df, "size", LONG, len)) == [
        (file_id, f"file-{file_id}", size) for file_id, size in enumerate(sizes)
    ]
