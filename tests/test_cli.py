from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest

from quaybook import cli
from quaybook.plans.inspection import REPORTS
from quaybook.queries import __main__ as ready_made
from tests.building import append_input_rows, at, job, make_page, make_response
from tests.comparing import data_dir, values


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command with the test lake and session and returns its full output."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    output_counter = count()

    def run_command(*arguments):
        output_path = str(tmp_path / f"output-{next(output_counter)}")
        cli.main(["--output", output_path, str(tmp_path / "lake"), *arguments])
        return spark.read.parquet(output_path)

    return run_command


def test_ingest_inspect_retry_and_reset_workflow(run, tmp_path):
    # The second response body simulates an error page.
    responses_path = append_input_rows(
        tmp_path,
        "api_responses",
        [make_response(1, make_page("a")), make_response(2, b"<html>")],
    )
    totals_df = run("ingest", "--responses", responses_path).filter("grain = 'all'")
    assert values(totals_df, "jobs", "silver_completed", "silver_failed") == [(2, 1, 1)]
    assert values(run("table", "silver_events"), "event_id") == ["a"]
    assert run("files", "hall/events/raw").count() == 2

    ((ingestion_id, batch_id),) = values(
        run("failed", "events"), "ingestion_id", "batch_id"
    )
    assert values(run("retry", "--batch-id", batch_id), "ingestion_id") == [
        ingestion_id
    ]
    assert values(run("job", batch_id, "other"), "job_found", "silver_status") == [
        (False, None),
        (True, "failed"),
    ]
    run("reset", ingestion_id)
    assert not run("compact", "job_ledger").isEmpty()
    assert values(run("pending"), "ingestion_id", "stage") == [(ingestion_id, "bronze")]


def test_diagnose_and_download_failed_file(run, tmp_path):
    run(
        "ingest",
        "--responses",
        append_input_rows(
            tmp_path,
            "api_responses",
            [make_response(1, b"caf\xe9", source_system="../up")],
        ),
    )
    ((batch_id, cause, is_intact),) = values(
        run("diagnose", "events"), "batch_id", "cause", "object_intact"
    )
    assert (cause, is_intact) == ("not_utf8", True)

    by_batch_df = run(
        "download", "--batch-ids", batch_id, "other", "--to", str(tmp_path / "files")
    )
    (_, file_path, file_name), unknown_batch_row = values(
        by_batch_df, "outcome", "file_path", "saved_as"
    )
    assert unknown_batch_row == ("unknown_batch", None, None)
    assert [
        (file.name, file.read_bytes()) for file in (tmp_path / "files").iterdir()
    ] == [(file_name, b"caf\xe9")]
    by_path_df = run("download", "--paths", file_path, "nowhere")
    assert values(by_path_df, "outcome", "content") == [
        ("found", b"caf\xe9"),
        ("missing", None),
    ]
    with pytest.raises(SystemExit, match="exists"):
        run("download", "--paths", file_path, "--to", str(tmp_path / "files"))


def test_rebuild_exports_preserves_rows_from_event_pages(run, tmp_path):
    export_response = make_response(
        2, b"event_id\nb\n", endpoint="exports", file_type="csv"
    )
    responses_path = append_input_rows(
        tmp_path, "api_responses", [make_response(1, make_page("a")), export_response]
    )
    run("ingest", "--responses", responses_path, "--silver", "events", "exports")
    assert values(run("rebuild", "exports"), "silver_status") == ["completed"] * 2
    assert values(run("table", "silver_events"), "event_id") == ["a", "b"]


def test_follow_ingests_and_processes_responses(run, tmp_path):
    responses_path = append_input_rows(
        tmp_path,
        "api_responses",
        [make_response(1, make_page("v", endpoint="venues"), endpoint="venues")],
    )
    run("follow", "--responses", responses_path, "--silver", "venues")
    assert values(run("table", "silver_venues"), "entity_id") == ["v"]
    assert run("silver", "events", "venues").isEmpty()


def test_follow_ingests_new_files_from_landing_directory(run, tmp_path):
    events_dir = tmp_path / "in box" / "the hall" / "events"
    events_dir.mkdir(parents=True)
    for name in "ab":
        (events_dir / f"{name}.json").write_bytes(make_page(name))
        status_df = run("follow", "--landing", str(tmp_path / "in box"))
    assert values(
        status_df.filter("grain = 'source'"), "source_system", "silver_completed"
    ) == [("the hall", 2)]


def test_all_reports_run_against_lake(run, tmp_path):
    responses_path = append_input_rows(
        tmp_path,
        "api_responses",
        [make_response(1, make_page("a")), make_response(2, make_page("a:x"))],
    )
    run("ingest", "--responses", responses_path)
    with ThreadPoolExecutor() as pool:
        reports = dict(
            zip(
                REPORTS,
                pool.map(lambda name: run("report", name), REPORTS),
                strict=True,
            )
        )
    assert values(reports["store-check"], "finding") == ["ok", "ok"]
    assert values(reports["silver-check"], "finding") == ["equal"]
    assert values(reports["history"], "version_no", "event_name") == [
        (1, None),
        (2, "x"),
    ]
    assert values(run("export"), "folder", "event_rows") == [("hall/events/clean", 2)]


def test_builtin_job_runs_by_name(spark, monkeypatch, capsys):
    monkeypatch.setattr(ready_made, "build_session", lambda master: spark)
    ready_made.main(["--rows", "1", "pending_work", data_dir("sf0.001")])
    assert "ingestion_id" in capsys.readouterr().out


def test_all_builtin_jobs_are_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert not [
        name for name in ready_made.get_all_jobs() if f"| `{name}` |" not in job_docs
    ]


def test_builtin_job_accepts_parameters_as_cli_options(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(ready_made, "build_session", lambda master: spark)
    running_jobs = [
        job(str(age_seconds), "processing", bronze_started_at=at(-age_seconds))
        for age_seconds in (300, 301)
    ]
    append_input_rows(tmp_path, "job_ledger", running_jobs)
    append_input_rows(tmp_path, "raw_objects", [])
    output_path = str(tmp_path / "output")
    ready_made.main(
        [
            "--output",
            output_path,
            "stuck_jobs",
            str(tmp_path),
            "--as-of",
            "2026-06-01T12:00",
            "--patience",
            "5",
        ]
    )
    assert values(spark.read.parquet(output_path), "ingestion_id") == ["301"]


def test_strict_ingest_and_recovery_workflow(run, tmp_path):
    responses_path = append_input_rows(
        tmp_path,
        "api_responses",
        [make_response(1, make_page("a")), make_response(2, make_page("a") + b" ")],
    )
    totals_df = run(
        "ingest", "--responses", responses_path, "--canonical", "--strict"
    ).filter("grain = 'all'")
    assert values(totals_df, "jobs", "silver_failed") == [(1, 1)]
    assert values(run("retry-in-order"), "silver_status") == ["completed"]
    for noop_command in (
        ["release", "--patience", "0"],
        ["repair", responses_path],
        ["adopt"],
    ):
        assert run(*noop_command).isEmpty()


def test_write_creates_keyed_table_and_upserts_from_files(run, tmp_path):
    (tmp_path / "first.csv").write_text("id,name,seats\n1,a,10\n2,b,20\n")
    (tmp_path / "second.csv").write_text("id,name\n2,c\n")
    run(
        "write",
        "halls",
        str(tmp_path / "first.csv"),
        "--format",
        "csv",
        "--mode",
        "append",
        "--key",
        "id",
    )
    merged_df = run(
        "write",
        "halls",
        str(tmp_path / "second.csv"),
        "--format",
        "csv",
        "--mode",
        "upsert",
    )
    assert values(merged_df) == [("1", "a", "10"), ("2", "c", "20")]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [(["retry"], "needs a batch id"), (["table", "gold"], "no table")],
)
def test_invalid_command_exits_with_error_message(run, arguments, message):
    with pytest.raises(SystemExit, match=message):
        run(*arguments)
