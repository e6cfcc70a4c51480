from __future__ import annotations

from datetime import date

import pytest

from quaybook.operators.columns import cast_leniently, snake_case_columns, unnest
from tests.building import make_df
from tests.comparing import collect_dicts


def test_structs_are_unnested_in_place(spark):
    schema = (
        "id int, dates struct<start: struct<localDate: string>, `a.b`: int>, last int"
    )
    df = make_df(
        spark,
        schema,
        [(1, {"start": {"localDate": "soon"}, "a.b": 2}, 3), (4, None, 5)],
    )
    flattened_df = snake_case_columns(unnest(df, "dates", "start"))
    assert flattened_df.columns == ["id", "local_date", "a_b", "last"]
    assert sorted(flattened_df.collect()) == [(1, "soon", 2, 3), (4, None, None, 5)]


def test_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="timezone"):
        unnest(
            make_df(spark, "timezone string, start struct<timeZone: string>", []),
            "start",
        )
    with pytest.raises(ValueError, match="event_id"):
        snake_case_columns(make_df(spark, "eventId string, `Event ID` string", []))


def test_only_structs_can_be_unnested(spark):
    with pytest.raises(TypeError, match="not a struct"):
        unnest(make_df(spark, "id int", []), "id")


def test_lenient_cast_nulls_invalid_values_and_warns_on_missing_columns(spark, caplog):
    df = make_df(
        spark,
        "day string, seats string, id long, other string",
        [("2026-08-14", "many", 7, " x ")],
    )
    result_df = cast_leniently(
        df, {"day": "date", "seats": "int", "id": "string", "price": "double"}
    )
    assert collect_dicts(result_df) == [
        {"day": date(2026, 8, 14), "seats": None, "id": "7", "other": " x "}
    ]
    assert "price" in caplog.text
