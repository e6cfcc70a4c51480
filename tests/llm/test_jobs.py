"""Cross-operator tests for query plans and tolerance of task failures."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from quaybook.llm import __main__ as text_jobs
from quaybook.llm import queries
from quaybook.queries import __main__ as ready_made
from tests.comparing import data_dir, get_query_plan, find_plan_nodes, values

JVM_ONLY_JOBS = (
    queries.exact_duplicate_groups,
    queries.benchmark_contamination,
    queries.document_licences,
)


@pytest.mark.parametrize("job", text_jobs.JOBS, ids=lambda job: job.__name__)
def test_job_returns_one_row_per_document_with_scalable_plan(spark, written_plans, job):
    result = job(spark, data_dir("sf0.001"))
    assert values(result, "doc_id") == values(
        queries.read_documents(spark, data_dir("sf0.001")), "doc_id"
    )
    plans = [get_query_plan(result), *written_plans]
    assert not find_plan_nodes(
        plans, "(CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython)"
    )
    assert bool(find_plan_nodes(plans, r"\w*(Python|Arrow|Pandas)\w*")) == (
        job not in JVM_ONLY_JOBS
    )


@pytest.mark.parametrize(
    "job", [queries.token_file_contents, queries.near_duplicate_classes]
)
def test_results_are_unchanged_when_tasks_fail_after_emitting_rows(
    spark, monkeypatch, job
):
    expected = values(job(spark, data_dir("sf0.001")))
    map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("stopped by the test")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)
    assert values(job(spark, data_dir("sf0.001"))) == expected


def test_cli_runs_job_by_name(spark, monkeypatch, capsys):
    monkeypatch.setattr(ready_made, "build_session", lambda master: spark)
    text_jobs.main(["--rows", "1", "byte_bpe_round_trip", data_dir("sf0.001")])
    assert "n_tokens" in capsys.readouterr().out
