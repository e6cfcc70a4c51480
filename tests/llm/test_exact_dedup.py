from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import length, xxhash64

from quaybook.llm import queries
from quaybook.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.building import make_df
from tests.comparing import data_dir, values
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_clashing_columns,
)

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
# A third of the rows are duplicates of one text, differing only in whitespace.
SKEWED_ROWS = [
    (
        id_,
        (
            generate_text(id_ % 250, 12)
            if id_ % 3
            else "one hot" + " " * (id_ % 7) + "text"
        ),
    )
    for id_ in range(600)
]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    return sort_rows(
        (
            member[3],
            min(group)[3],
            len(group),
            rank == 0,
            sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in groups.items()
        for rank, member in enumerate(sorted(group))
    )


def test_job_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir('sf0.01')}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert values(queries.exact_duplicate_groups(spark, data_dir("sf0.01"))) == sorted(
        expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    assert values(
        find_exact_duplicates(with_clashing_columns(make_documents_df(spark, rows))),
        *DECISION_COLUMNS,
    ) == reference_exact_dedup(rows)


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    rows = [(1, "a🙂"), (3, "a\n 🙂"), (2, "a🙂\t\t"), (4, "A🙂"), (5, "a\xa0🙂")]
    decisions = find_exact_duplicates(make_documents_df(spark, rows))
    assert values(decisions, "doc_id", "keep_id") == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 4),
        (5, 5),
    ]


def test_oversized_buckets_split_and_hot_key_uses_overflow_pages(spark, tmp_path):
    index = build_index(
        make_documents_df(spark, SKEWED_ROWS),
        str(tmp_path / "index"),
        bucket_bytes=3000,
    )
    assert values(index.decisions(), *DECISION_COLUMNS) == reference_exact_dedup(
        SKEWED_ROWS
    )

    slots = values(index.directory, "slot", "bucket", "depth")
    global_depth = max(depth for _, _, depth in slots)
    assert [slot for slot, _, _ in slots] == list(range(2**global_depth))
    assert min(depth for _, _, depth in slots) < global_depth
    assert all(
        bucket == slot >> global_depth - depth << 63 - depth
        for slot, bucket, depth in slots
    )
    assert all(
        slots[key >> 63 - global_depth][1] == bucket
        for key, bucket in values(index.records, "key", "bucket")
    )
    assert max(values(index.records.groupBy("bucket", "page").count(), "count")) <= 45


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    def hash_by_length(data):
        return xxhash64(length(data))

    index = build_index(
        make_documents_df(spark, SKEWED_ROWS),
        str(tmp_path / "index"),
        bucket_bytes=3000,
        hash_of=hash_by_length,
    )
    assert values(
        index.records.filter("link > 1").selectExpr("page > 0").distinct()
    ) == [False, True]
    assert values(index.decisions(), *DECISION_COLUMNS) == reference_exact_dedup(
        SKEWED_ROWS
    )


def test_deduplicates_incremental_batch_against_previous_batches(spark, tmp_path):
    first = build_index(
        make_documents_df(spark, SKEWED_ROWS[:30]),
        str(tmp_path / "first"),
        bucket_bytes=3000,
    )
    second = build_index(
        make_documents_df(spark, SKEWED_ROWS[30:]),
        str(tmp_path / "second"),
        earlier=first,
        bucket_bytes=3000,
    )
    assert second.directory.count() > first.directory.count()
    assert (
        values(second.decisions(), *DECISION_COLUMNS)
        == reference_exact_dedup(SKEWED_ROWS)[30:]
    )

    longer_duplicate = make_documents_df(spark, [(-1, "one hot text" + " " * 50)])
    third = build_index(
        longer_duplicate, str(tmp_path / "third"), earlier=second, bucket_bytes=3000
    )
    assert values(third.decisions(), "keep_id", "group_size", "kept") == [
        (6, 201, False)
    ]


def test_keeps_one_complete_row_per_duplicate_group(spark):
    rows = [
        (1, "a b", "y"),
        (1, "a b", "x"),
        (2, "ab", "w"),
        (2, "c", None),
        (None, "d", "z"),
        (None, "d", "z"),
    ]
    deduplicated = drop_exact_duplicates(
        make_df(spark, "doc_id long, text string, source string", rows)
    )
    assert values(deduplicated) == [(None, "d", "z"), (1, "a b", "x"), (2, "c", None)]
