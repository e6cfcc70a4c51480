"""Test feed polling with synthetic polls and replies."""

from __future__ import annotations

from quaybook.queries import runs
from quaybook.sources.json_text import canonicalize_json
from tests.building import append_input_rows, at, digest
from tests.comparing import data_dir, run_sql, values

FEED = {
    "feed_id": 1,
    "source_system": "hall",
    "endpoint": "events",
    "file_type": "json",
    "source_url": "https://hall.example/events",
    "city": "São Paulo",
    "page_size": 5,
}


def test_ingests_first_success_within_three_attempts(spark, tmp_path):
    reply_sequences = [
        [(200, b'{"a":1}'), (200, b"unused")],
        [(503, b"busy"), None, (201, b'{ "a": 1 }')],
        [(204, None)],
        [(301, b"moved"), (500, b""), (429, b""), (200, b"too late")],
        None,
    ]
    polls = [
        {"poll_id": n, "feed_id": 1, "polled_at": at(0), "replies": replies}
        for n, replies in enumerate(reply_sequences)
    ]
    append_input_rows(
        tmp_path,
        "feed_polls",
        [*polls, polls[0], {**polls[0], "poll_id": 9, "feed_id": None}],
    )
    for table, rows in {"feeds": [FEED], "job_ledger": [], "raw_objects": []}.items():
        append_input_rows(tmp_path, table, rows)

    result_df = runs.polled_feeds_run(spark, str(tmp_path))
    assert set(values(result_df, "request_url")) == {
        "https://hall.example/events?city=S%C3%A3o+Paulo&size=5"
    }
    assert values(
        result_df,
        "poll_id",
        "attempts",
        "http_status",
        "received_at",
        "content_hash",
        "bronze_status",
    ) == [
        (0, 1, 200, at(0), digest(b'{"a": 1}'), "completed"),
        (1, 3, 201, at(1 + 30 + 3), digest(b'{"a": 1}'), "completed"),
        (2, 1, 204, at(0), digest(b""), "completed"),
        (3, 3, 429, at(1 + 3), None, None),
        (4, 3, None, at(3 * 30 + 1 + 3), None, None),
    ]


def test_polling_matches_sequential_reference(spark):
    expected = set()
    for poll in run_sql(
        "FROM feed_polls JOIN feeds USING (feed_id)", data_dir("sf0.01")
    ).to_pylist():
        numbered_replies = enumerate((poll["replies"] or [])[:3], 1)
        successes = [
            (n, reply["body"] or b"")
            for n, reply in numbered_replies
            if reply and (reply["http_status"] or 0) // 100 == 2
        ]
        attempts, body = successes[0] if successes else (3, None)
        if successes and poll["file_type"] == "json":
            body = canonicalize_json(body) or body
        expected.add((poll["poll_id"], attempts, digest(body) if successes else None))
    result_df = runs.polled_feeds_run(spark, data_dir("sf0.01"))
    assert values(result_df, "poll_id", "attempts", "content_hash") == sorted(expected)
    assert result_df.filter("isnull(content_hash) <> isnull(batch_id)").isEmpty()
