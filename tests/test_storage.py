from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import concat, lit

from quaybook.plans.housekeeping import export_clean_events, compact_raw_files
from quaybook.reports.store import listing
from quaybook.runtime.filesystem import FileSystem
from quaybook.runtime.scratch import save, scratch_scope, get_checkpoint_folder
from quaybook.schemas import INT, LEDGER_SCHEMA, RAW_OBJECT_SCHEMA, STRING, build_struct
from quaybook.storage import table as tables
from quaybook.storage.commits import CommitLog
from tests.building import (
    NOON,
    at,
    digest,
    make_df,
    job,
    make_page,
    seed_lake,
    make_raw_object,
)
from tests.comparing import get_query_plan, find_plan_nodes, values

FILE_SCHEMA = "file_path string, file_type string, content binary"
KEY_VALUE_SCHEMA = build_struct(key=INT, value=STRING)
EDGE_CASE_SOURCES = ["hall", "Hall", "007", "", "../up", "_x", "a b=c%2F", "día*"]


def to_local_path(folder):
    return Path(urlsplit(folder).path)


@pytest.fixture
def table(spark, lake):
    pairs_table = lake.table("pairs", KEY_VALUE_SCHEMA, ["key"])
    pairs_table.append(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))
    return pairs_table


def test_failed_write_preserves_existing_rows(spark, table):
    failing_df = spark.range(4).selectExpr(
        "int(id) AS key", "IF(id = 3, raise_error('made to fail'), 'x') AS value"
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="made to fail"):
            write(failing_df)
    assert values(table.read()) == [(1, "a"), (2, "b")]


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, []))
    assert values(snapshot_df) == [(1, "a"), (2, "b")]
    assert values(table.read()) == []


def test_rejects_schema_or_key_mismatch(spark, lake, table):
    with pytest.raises(ValueError, match="exists with other columns"):
        lake.table("pairs", KEY_VALUE_SCHEMA, ["value"])
    with pytest.raises(ValueError, match="other types"):
        table.append(make_df(spark, "key string, value string", []))


def test_patch_is_recomputed_after_commit_conflict(spark, lake, table):
    attempts = []

    def append_suffix(df):
        if not attempts:
            lake.existing_table("pairs").upsert(
                make_df(spark, KEY_VALUE_SCHEMA, [(2, "c")])
            )
        attempts.append(df)
        return df.withColumn("value", concat("value", lit("!")))

    table.patch(append_suffix)
    assert len(attempts) == 2
    assert values(table.read()) == [(1, "a!"), (2, "c!")]


def test_only_one_concurrent_commit_per_version_succeeds(spark, tmp_path):
    def commit(writer):
        return CommitLog(FileSystem(spark, str(tmp_path)), str(tmp_path)).try_commit(
            1, {"writer": writer}
        )

    with ThreadPoolExecutor(8) as pool:
        committed = list(pool.map(commit, range(8)))
    assert committed.count(True) == 1
    assert CommitLog(FileSystem(spark, str(tmp_path)), str(tmp_path)).latest()[1][
        "writer"
    ] == committed.index(True)


@pytest.mark.parametrize("patch_share", [0, 1000])
def test_compacting_small_writes_preserves_rows(spark, table, monkeypatch, patch_share):
    for name, limit in {
        "MAX_SMALL_PARTS": 4,
        "MAX_PATCHES": 2,
        "MAX_PATCH_SHARE": patch_share,
    }.items():
        monkeypatch.setattr(tables, name, limit)
    expected = {1: "a", 2: "b"}
    for key in range(3, 8):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [(key, "added")]))
        table.patch(make_df(spark, KEY_VALUE_SCHEMA, [(1, str(key)), (key - 1, None)]))
        expected |= {key: "added", 1: str(key), key - 1: None}
    snapshot = table.snapshot()
    assert len(snapshot.parts) <= 4
    assert len(snapshot.patches) <= 2
    assert values(table.read()) == sorted(expected.items())
    table.compact()
    assert values(table.read()) == sorted(expected.items())
    assert {Path(folder).name for folder in table.unused_folders()} >= {
        *snapshot.parts,
        *snapshot.patches,
    }


def test_upsert_does_not_rewrite_large_table(spark, table, as_if_large):
    parts = table.snapshot().parts
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(2, None), (3, "c")]))
    assert table.snapshot().parts == parts
    assert values(table.read()) == [(1, "a"), (2, None), (3, "c")]


def test_pre_1900_placeholder_dates_round_trip(spark, lake):
    row = (date(1, 1, 1), datetime(1899, 12, 30, tzinfo=UTC))
    assert values(
        lake.publish("old", make_df(spark, "day date, instant timestamp", [row]))
    ) == [row]


def test_table_names_cannot_cause_path_traversal(lake):
    paths = {
        Path(lake.table(name, KEY_VALUE_SCHEMA).path).resolve()
        for name in ("..", "../x", "", "a/b", "a%2Fb")
    }
    assert len(paths) == 5
    assert {path.parent for path in paths} == {Path(lake.root, "tables")}


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outside = save(spark.range(3))
    with scratch_scope(spark):
        inside = save(spark.range(3))
        assert inside.folder.startswith(get_checkpoint_folder(spark))
    assert not to_local_path(inside.folder).exists()
    assert values(outside.rows) == [0, 1, 2]


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=cluster_context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_store_returns_latest_content_per_path(spark, lake, as_if_large):
    def put(*files):
        lake.store.put(make_df(spark, FILE_SCHEMA, files), NOON)

    put(
        ("s/e/raw/a_1", "json", b"old"),
        ("s/e/raw/b_2", "csv", b""),
        ("s/x/raw/c", "xml", b"\xff\x00"),
    )
    put(("s/e/raw/a_1", "json", b"new"))
    paths_df = make_df(
        spark, "file_path string", [("s/e/raw/a_1",), ("s/x/raw/c",), ("nowhere",)]
    )
    fetched = values(lake.store.fetch(paths_df), "content", "content_type")
    assert fetched == [(b"new", "application/json"), (b"\xff\x00", None)]
    assert values(
        listing(lake.store.objects(), "s/e/raw"), "file_name", "size_bytes"
    ) == [("a_1", 3), ("b_2", 0)]


@pytest.mark.parametrize("large", [False, True])
def test_store_deduplicates_concurrent_writes_to_same_path(
    spark, lake, request, monkeypatch, large
):
    if large:
        request.getfixturevalue("as_if_large")
    append = tables.Table.append
    same_generation = {"generation": lit(4).cast("long")}
    monkeypatch.setattr(
        tables.Table,
        "append",
        lambda table, df: append(table, df.withColumns(same_generation)),
    )
    lake = seed_lake(
        lake,
        raw_objects=[{"file_path": "p", "stored_at": at(9), "content": b"inherited"}],
    )
    for seconds, content in [(2, b"later"), (2, b"as late"), (1, b"earlier")]:
        lake.store.put(
            make_df(spark, FILE_SCHEMA, [("p", "csv", content)]), at(seconds)
        )
    (current_content,) = values(lake.store.objects(), "content")
    assert current_content in (b"later", b"as late")
    assert values(
        lake.store.fetch(make_df(spark, "file_path string", [("p",)])), "content"
    ) == [current_content]


def test_fetch_prunes_partitions_and_listing_prunes_content_column(spark, lake):
    days = ["2026-05-31", "2026-06-01"]
    paths = [
        f"{source}/events/raw/x_{day}_{digest(b'')}.json"
        for source in ("hall", "_a b=%")
        for day in days
    ]
    lake.store.put(
        make_df(spark, FILE_SCHEMA, [(path, "json", path.encode()) for path in paths]),
        NOON,
    )
    for parquet_file in Path(lake.root).glob(
        "tables/raw_objects/data/*/source=hall/*/*/*.parquet"
    ):
        parquet_file.write_bytes(b"corrupted on purpose")

    fetched_df = lake.store.fetch(make_df(spark, "file_path string", [(paths[-1],)]))
    (scan,) = find_plan_nodes([get_query_plan(fetched_df)], "Scan parquet")
    assert "2026-06" in scan.partition("PartitionFilters")[2]
    assert "EqualTo(day,2026-06-01)" in scan
    assert values(fetched_df, "content") == [paths[-1].encode()]
    assert "content:binary" not in get_query_plan(listing(lake.store.objects()))


def test_fetch_returns_object_for_each_job_sharing_a_path(spark, lake):
    lake.store.put(make_df(spark, FILE_SCHEMA, [("p", "csv", b"a")]), NOON)
    jobs_df = make_df(spark, "job int, file_path string", [(1, "p"), (2, "p")])
    assert values(lake.store.fetch(jobs_df), "job", "content") == [(1, b"a"), (2, b"a")]


@pytest.fixture
def processed(spark):
    jobs = [
        job(f"j{n}", silver="completed", source_system=source)
        for n, source in enumerate(EDGE_CASE_SOURCES)
    ]
    objects = [
        make_raw_object(f"j{n}", make_page("a", "a", f"own{n}"))
        for n in range(len(jobs))
    ]
    return make_df(spark, LEDGER_SCHEMA, jobs), make_df(
        spark, RAW_OBJECT_SCHEMA, objects
    )


def test_repeated_compaction_does_not_duplicate_files(lake, processed):
    jobs_df, objects_df = processed
    compact_raw_files(lake, jobs_df.filter("source_system = '007'"), objects_df)
    compacted_df = compact_raw_files(lake, jobs_df, objects_df)
    columns = ("ingestion_id", "source_system", "content")
    assert values(compacted_df, *columns) == values(
        jobs_df.join(objects_df, "file_path"), *columns
    )
    assert list(
        Path(lake.root).glob(
            "tables/bronze_files/data/*/source_system=hall/endpoint=events/*.parquet"
        )
    )


def test_export_overwrites_previous_export(lake, processed):
    jobs_df, objects_df = processed
    zone = export_clean_events(lake, jobs_df, objects_df)
    assert values(zone.read(), "folder") == sorted(
        f"{source}/events/clean" for source in EDGE_CASE_SOURCES * 3
    )
    export_clean_events(lake, jobs_df.filter("source_system = 'hall'"), objects_df)
    assert values(zone.read(), "event_id") == ["a", "a", "own0"]
    assert [to_local_path(folder).parts[-3:] for folder in zone.folders()] == [
        ("hall", "events", "clean")
    ]
    assert export_clean_events(lake, jobs_df.limit(0), objects_df).read().isEmpty()
