from __future__ import annotations

from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from quaybook.operators import joins, ordered
from quaybook.plans.lake import Lake
from quaybook.session import build_session
from quaybook.storage import table
from quaybook.storage.commits import CommitLog
from tests.building import NOON, SimulatedCrash
from tests.comparing import get_query_plan


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC that observes DST, since results must not depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    """Return an empty lake whose clock advances one second per call."""
    ticks = count()
    return Lake(
        spark,
        str(tmp_path / "lake"),
        clock=lambda: NOON + timedelta(seconds=next(ticks)),
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths on small inputs: shuffle joins, salted joins, segments and patches."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
    monkeypatch.setattr(ordered, "MAX_ROWS_UNCUT", 0)
    monkeypatch.setattr(table, "REWRITE_BYTES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every Parquet write in the test, since writes trigger a run's computation."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_then_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_then_write)
    return plans


@pytest.fixture
def stop_after(monkeypatch):
    """Simulate a crash: `stop_after(n)` allows n more commits, after which every commit raises `SimulatedCrash`."""
    original_commit = CommitLog.try_commit
    remaining = [-1]

    def commit_or_crash(log, version, manifest):
        if remaining[0] == 0:
            raise SimulatedCrash("stopped by the test")
        remaining[0] -= 1
        return original_commit(log, version, manifest)

    def set_commit_limit(commits):
        remaining[0] = commits

    monkeypatch.setattr(CommitLog, "try_commit", commit_or_crash)
    return set_commit_limit
