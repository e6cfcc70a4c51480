"""Tests that compare sketches with exact results and evaluate models on held-out jobs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, sha2

from quaybook.operators.hash_filter import build_filter, probe_filter
from quaybook.queries import monitoring
from quaybook.reports import forecasts
from quaybook.schemas import LEDGER_SCHEMA
from tests.building import (
    append_input_rows,
    at,
    digest,
    make_df,
    job,
    make_response,
    staged,
)
from tests.comparing import data_dir, values

SECONDS_PER_DAY = 24 * 3600


def test_distinct_events_are_estimated_within_five_percent(spark, tmp_path):
    rng, rows = random.Random(8), [
        staged(0, "", staged_at=at(-SECONDS_PER_DAY)),
        staged(1, None, staged_at=at(-2 * SECONDS_PER_DAY)),
    ]
    for day in (0, 1, 6, 7, 8, 30):
        rows += [
            staged(
                len(rows) + i,
                f"e{rng.randrange(40_000)}",
                staged_at=at(day * SECONDS_PER_DAY),
            )
            for i in range(6000)
        ]
    append_input_rows(tmp_path, "staged_events", rows + rows[:500])
    ids_by_day = defaultdict(set)
    for row in rows[:1] + rows[2:]:
        ids_by_day[row["staged_at"].date()].add(row["event_id"])

    estimates = values(monitoring.approx_distinct_events(spark, str(tmp_path)))
    assert [day for day, *_ in estimates] == sorted(ids_by_day)
    for day, *window_estimates in estimates:
        for estimate, window_days in zip(window_estimates, (1, 7, 1000), strict=True):
            exact_count = len(
                set().union(
                    *(
                        ids_by_day.get(day - timedelta(offset), ())
                        for offset in range(window_days)
                    )
                )
            )
            assert estimate == pytest.approx(exact_count, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, tmp_path):
    rng = random.Random(9)
    jobs = []
    samples_by_group = defaultdict(list)
    for i in range(20_000):
        source = "hall" if i else "tiny"
        size = int(rng.paretovariate(1) * 100)
        latency = rng.randint(-9, 999) / 4
        status = rng.choice(["completed", "failed"])
        created_at = rng.choice([at(0), at(0), None])
        timestamps = {"created_at": created_at, "silver_finished_at": at(latency)}
        jobs.append(
            job(
                str(i),
                silver=status,
                source_system=source,
                bytes_size=size,
                **timestamps,
            )
        )
        samples_by_group[source, "bytes_size"].append(size)
        if status == "completed" and created_at:
            samples_by_group[source, "latency_seconds"].append(latency)
    for part in range(4):
        append_input_rows(tmp_path, "job_ledger", jobs[part::4])

    estimates = values(monitoring.approx_ledger_quantiles(spark, str(tmp_path)))
    assert [row[:3] for row in estimates] == sorted(
        (*group, len(samples)) for group, samples in samples_by_group.items()
    )
    for source, metric, count, *quantiles in estimates:
        sorted_samples = sorted(samples_by_group[source, metric])
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = math.ceil((probability + 0.005) * count)
            assert (
                sorted_samples[min_rank - 1] <= estimate <= sorted_samples[max_rank - 1]
            )


def test_detects_all_hot_keys_without_false_positives(spark, tmp_path, as_if_large):
    ids = (
        ["hot"] * 20_000
        + [""] * 600
        + ["cool"] * 290
        + [None] * 5000
        + [f"e{i}" for i in range(34_110)]
    )
    random.Random(10).shuffle(ids)
    for part in range(3):
        append_input_rows(
            tmp_path,
            "staged_events",
            [staged(i, ids[i], venue_id="v") for i in range(part, len(ids), 3)],
        )
    hot_keys = values(monitoring.approx_hot_keys(spark, str(tmp_path)))
    assert [row[:2] for row in hot_keys] == [
        ("event_id", ""),
        ("event_id", "hot"),
        ("venue_id", "v"),
    ]
    exact_counts = Counter(ids, v=len(ids))
    for _, value, estimate, total in hot_keys:
        assert total == len(ids)
        assert estimate == pytest.approx(exact_counts[value], abs=0.002 * total)


def test_empty_table_has_no_hot_keys(spark, tmp_path):
    append_input_rows(tmp_path, "staged_events", [])
    assert values(monitoring.approx_hot_keys(spark, str(tmp_path))) == []


@pytest.mark.parametrize("known", [0, 1, 300, 50_000])
def test_hash_filter_is_compact_and_has_no_false_negatives(spark, lake, known):
    hashes_df = spark.range(known + 20_000).select(
        "id", sha2(col("id").cast("string"), 256).alias("content_hash")
    )
    filter_df = lake.publish(
        "known_hashes", build_filter(hashes_df.filter(col("id") < known))
    )
    assert lake.existing_table("known_hashes").snapshot().size <= 4 * known + 4096
    matched_ids = values(probe_filter(filter_df, hashes_df).filter("maybe_known"), "id")
    assert matched_ids[:known] == list(range(known))
    assert len(matched_ids) - known <= 0.01 * 20_000


def test_prefilter_counts_each_fetch_once(spark, tmp_path):
    append_input_rows(tmp_path, "job_ledger", [job("a", content=b"known")])
    responses = [
        make_response(fetch_id, body)
        for fetch_id, body in enumerate([b"known", b"known", b"", None])
    ]
    append_input_rows(tmp_path, "api_responses", responses * 2)
    expected = sorted([(digest(b"known"), 2, True), (digest(b""), 1, False)])
    assert values(monitoring.known_hash_prefilter(spark, str(tmp_path))) == expected


def test_duration_model_handles_exact_fit_constant_size_and_no_valid_samples(spark):
    def make_completed_job(source, size, duration_seconds):
        metrics = {"bytes_size": size, "silver_run_duration_seconds": duration_seconds}
        return job("done", silver="completed", source_system=source, **metrics)

    training_jobs = list(
        map(make_completed_job, "aabbcc", [10, 30, 5, 5, 9, 9], [7, 17, 1, 4, -1, None])
    )
    jobs_df = make_df(
        spark,
        LEDGER_SCHEMA,
        training_jobs
        + [job(name, source_system=name, bytes_size=100) for name in "abc"],
    )
    assert values(
        forecasts.predict_durations(jobs_df, forecasts.fit_duration_models(jobs_df))
    ) == [
        ("a", "a", 2, 2.0, 0.5, 52.0),
        ("b", "b", 2, 2.5, 0.0, 2.5),
        ("c", "c", 0, None, None, None),
    ]


@pytest.mark.parametrize(("scale", "least_share"), [("sf0.01", 0.60), ("sf0.1", 0.72)])
def test_failure_model_meets_minimum_auc_on_held_out_jobs(spark, scale, least_share):
    predictions = values(
        monitoring.silver_failure_model(spark, data_dir(scale)),
        "did_fail",
        "failure_risk",
    )
    assert all(0 <= risk <= 1 for _, risk in predictions)
    failed_risks, completed_risks = (
        [risk for did_fail, risk in predictions if did_fail is label]
        for label in (True, False)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in failed_risks
        for neg in completed_risks
    )
    assert concordant_pairs / (len(failed_risks) * len(completed_risks)) >= least_share


def test_failure_risk_depends_on_source_without_label_leakage(spark):
    training_jobs = [
        job(
            str(i), silver="failed" if i % 2 else "completed", source_system=f"s{i % 2}"
        )
        for i in range(40)
    ]
    holdout_df = make_df(
        spark,
        LEDGER_SCHEMA,
        [
            job("a", silver="failed", source_system="s0"),
            job("b", source_system="unseen"),
            job("c", source_system="s1"),
        ],
    )
    low, unseen, high = values(
        forecasts.predict_failure_risks(
            holdout_df,
            forecasts.fit_failure_model(make_df(spark, LEDGER_SCHEMA, training_jobs)),
        )
    )
    assert (low[1], unseen[1]) == (True, None)
    assert low[2] < unseen[2] == 0.5 < high[2]
    untrained_model = forecasts.fit_failure_model(make_df(spark, LEDGER_SCHEMA, []))
    assert (
        values(
            forecasts.predict_failure_risks(holdout_df, untrained_model), "failure_risk"
        )
        == [0.5] * 3
    )
