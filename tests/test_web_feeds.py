"""Tests for fetching feeds with stubbed network calls. The URLs and API key are fake."""

from __future__ import annotations

from contextlib import nullcontext
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from quaybook.schemas import FEED_SCHEMA
from quaybook.sources import web_feeds
from tests.building import make_df
from tests.comparing import values


def make_feed(feed_id, **overrides):
    url = "https://hall.example/e"
    source_fields = {
        "source_system": "hall",
        "endpoint": "events",
        "file_type": "json",
        "source_url": url,
    }
    return {"feed_id": feed_id, "page_size": 10, **source_fields, **overrides}


def test_fetch_makes_up_to_three_attempts_with_backoff(spark, tmp_path):
    def fake_http_get(request):
        feed_id = request["feed_id"]
        attempt = request["attempt"]
        if feed_id == 4 or (feed_id, attempt) == (2, 1):
            raise TimeoutError
        return {
            1: (200, b'{"a":1}'),
            2: (200 if attempt == 3 else 429, b"a,b"),
            3: (500, b"busy"),
        }[feed_id]

    def record_sleep(seconds):
        with (tmp_path / "pauses").open("a") as sleep_log:
            sleep_log.write(f"{seconds}")

    feeds = [
        make_feed(1, city="São Paulo", country_code="BR", classification_name="music"),
        make_feed(2, file_type="csv", source_url="https://hall.example/x?format=csv"),
        make_feed(3),
        make_feed(4),
    ]
    responses_df = web_feeds.fetch_feeds(
        make_df(spark, FEED_SCHEMA, feeds),
        fake_http_get,
        connections=1,
        sleep=record_sleep,
    )
    assert values(responses_df, "feed_id", "attempts", "http_status", "body") == [
        (1, 1, 200, b'{"a": 1}'),
        (2, 3, 200, b"a,b"),
        (3, 3, 500, None),
        (4, 3, None, None),
    ]
    assert values(responses_df.filter("feed_id < 3"), "request_url") == [
        "https://hall.example/e?city=S%C3%A3o+Paulo&countryCode=BR&size=10",
        "https://hall.example/x?format=csv&size=10",
    ]
    assert len(set(values(responses_df, "fetch_id"))) == 4
    assert sorted((tmp_path / "pauses").read_text().split("0")[1:]) == [
        "",
        "13",
        "13",
        "13",
    ]


def test_api_key_is_added_only_to_outgoing_request(monkeypatch):
    def fake_urlopen(url, timeout):
        if "apikey" not in url:
            raise HTTPError(url, 401, "Unauthorized", None, None)
        return nullcontext(SimpleNamespace(status=200, read=url.encode))

    monkeypatch.setattr(web_feeds, "urlopen", fake_urlopen)
    request = {"source_system": "hall", "request_url": "https://hall.example/e?size=10"}
    assert web_feeds.http_get(request, {"hall": "made up"}) == (
        200,
        b"https://hall.example/e?size=10&apikey=made%20up",
    )
    assert web_feeds.http_get(request, {"other": "made up"}) == (401, b"")


def test_rejects_non_http_urls():
    with pytest.raises(OSError, match="not a web address"):
        web_feeds.http_get(
            {"source_system": "hall", "request_url": "file:///listings.json"}
        )
