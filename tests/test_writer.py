from __future__ import annotations

import random

import pytest

from quaybook.plans.writer import PrimaryKeyViolationError, apply_load_queue, write
from quaybook.schemas import (
    INT,
    STAGE_LOAD_SCHEMA,
    STAGED_EVENT_SCHEMA,
    STRING,
    build_struct,
)
from tests.building import at, make_df, staged
from tests.comparing import values

TARGET_SCHEMA = build_struct(key=INT, name=STRING, note=STRING)
EXISTING_ROWS = [(1, "a", "kept"), (2, "b", "kept")]
STAGED_ROWS = [
    (2, "d", None, 2),
    (2, "c", "x", 1),
    (3, "f", "z", 2),
    (3, "e", "y", 1),
    (None, "keyless", None, 1),
]


@pytest.fixture
def target(spark, lake):
    table = lake.table("target", TARGET_SCHEMA, ["key"])
    table.append(make_df(spark, TARGET_SCHEMA, EXISTING_ROWS))
    return table


@pytest.mark.parametrize(
    ("mode", "columns", "expected"),
    [
        ("append", None, [*EXISTING_ROWS, (3, "e", "y")]),
        ("upsert", None, [EXISTING_ROWS[0], (2, "d", None), (3, "f", "z")]),
        (
            "upsert",
            ["key", "name"],
            [EXISTING_ROWS[0], (2, "d", "kept"), (3, "f", None)],
        ),
        ("upsert", ["key"], [*EXISTING_ROWS, (3, None, None)]),
        ("replace", None, [(2, "d", None), (3, "f", "z")]),
    ],
)
def test_write_modes_are_idempotent(spark, lake, target, mode, columns, expected):
    staged_df = make_df(spark, build_struct(TARGET_SCHEMA, turn=INT), STAGED_ROWS)
    for _ in range(2):
        write(lake, target, staged_df, mode, order=["turn"], columns=columns)
        assert values(target.read()) == expected
    assert (
        values(spark.read.parquet(f"{lake.root}/reports/rows_without_key"), "name")
        == ["keyless"] * 2
    )


@pytest.mark.parametrize(
    "rows", [[(3, "c", None), (3, "c", None)], [(3, "c", None), (None, "d", None)]]
)
def test_unordered_write_rejects_null_or_duplicate_keys(spark, lake, target, rows):
    with pytest.raises(PrimaryKeyViolationError):
        write(lake, target, make_df(spark, TARGET_SCHEMA, rows), "upsert")
    assert values(target.read()) == EXISTING_ROWS


def test_write_rejects_invalid_arguments(spark, lake, target):
    empty_df = make_df(spark, TARGET_SCHEMA, [])
    with pytest.raises(ValueError, match="unknown write mode"):
        write(lake, target, empty_df, "UPSERT")
    with pytest.raises(ValueError, match="must include the key"):
        write(lake, target, empty_df, "upsert", columns=["name"])
    with pytest.raises(ValueError, match="needs a target with a key"):
        write(lake, lake.table("keyless", TARGET_SCHEMA), empty_df, "upsert")


def reference_apply_load(table, load, rows):
    """Apply one load to a dict of event names keyed by event ID. Return whether the load was accepted."""
    mode = load["write_mode"]
    keys = [row["event_id"] for row in rows]
    if (
        mode not in ("append", "upsert", "replace")
        or None in keys
        or (mode != "append" and len(set(keys)) < len(keys))
    ):
        return False
    if mode == "replace":
        table.clear()
    for row in rows:
        if mode != "append" or row["event_id"] not in table:
            table[row["event_id"]] = row["event_name"]
    return True


def test_load_queue_matches_applying_loads_sequentially(spark, lake):
    rng, rejected_load_ids = random.Random(7), []
    modes_by_table = {
        "kept": ["append", "append", "upsert", None],
        "a/b": ["append", "upsert", "replace", "APPEND"],
    }
    expected = {name: {} for name in modes_by_table}
    for queue_index in range(2):
        loads, rows = [], []
        for load_id in range(40 * queue_index, 40 * queue_index + 40):
            name = rng.choice(list(modes_by_table))
            mode = rng.choice(modes_by_table[name])
            submitted_at = at(rng.randrange(9))
            loads.append(
                {
                    "load_id": load_id,
                    "target_table": name,
                    "write_mode": mode,
                    "submitted_at": submitted_at,
                }
            )
            for row_id in range(4 * load_id, 4 * load_id + rng.randrange(4)):
                key = rng.choice([None, *"abcdefghijklmnopqrst"])
                rows.append(staged(row_id, key, load_id, event_name=str(row_id)))
        tables = apply_load_queue(
            lake,
            make_df(spark, STAGE_LOAD_SCHEMA, loads),
            make_df(spark, STAGED_EVENT_SCHEMA, rows * 2),
        )
        for load in sorted(
            loads, key=lambda load: (load["submitted_at"], load["load_id"])
        ):
            load_rows = [row for row in rows if row["load_id"] == load["load_id"]]
            if not reference_apply_load(
                expected[load["target_table"]], load, load_rows
            ):
                rejected_load_ids.append(load["load_id"])
        for name, expected_events in expected.items():
            assert values(tables[name].read(), "event_id", "event_name") == sorted(
                expected_events.items()
            )
    assert values(
        spark.read.parquet(f"{lake.root}/reports/refused_loads"), "load_id"
    ) == sorted(rejected_load_ids)
