"""Simple duration and failure models for the silver stage, each fitted from the ledger in a single aggregation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    expr,
    length,
    lit,
    ln,
    pmod,
    regr_intercept,
    regr_slope,
    when,
    zeroifnull,
)

from quaybook.functions.times import period_number
from quaybook.operators.jobs import FAILED_SILVER, PENDING_SILVER
from quaybook.operators.joins import join_lookup

SILVER_FINISHED_FILTER = "silver_status IN ('completed', 'failed')"
# Pseudo-count of jobs used to smooth each category's failure rate towards the overall rate.
SMOOTHING_JOBS = 10


def fit_duration_models(jobs: DataFrame) -> DataFrame:
    """Fit a linear regression of silver run time on file size per source. The slope is 0 if all sizes are equal."""
    duration_col = "silver_run_duration_seconds"
    size_col = "bytes_size"
    is_constant_size = F.min(size_col) == F.max(size_col)
    return (
        jobs.filter("silver_status = 'completed' AND silver_run_duration_seconds >= 0")
        .groupBy("source_system")
        .agg(
            count("*").alias("training_jobs"),
            when(is_constant_size, avg(duration_col))
            .otherwise(regr_intercept(duration_col, size_col))
            .alias("intercept"),
            when(is_constant_size, 0.0)
            .otherwise(regr_slope(duration_col, size_col))
            .alias("slope"),
        )
    )


def predict_durations(jobs: DataFrame, models: DataFrame) -> DataFrame:
    """Predict the silver run time of each pending job. The prediction is null if its source has no model."""
    pending_jobs = jobs.filter(PENDING_SILVER).select(
        "ingestion_id", "source_system", "bytes_size"
    )
    return join_lookup(
        pending_jobs, models, ["source_system"], "left", salt_by=["ingestion_id"]
    ).selectExpr(
        "ingestion_id",
        "source_system",
        "coalesce(training_jobs, 0) AS training_jobs",
        "intercept",
        "slope",
        "intercept + slope * bytes_size AS predicted_seconds",
    )


def fit_failure_model(jobs: DataFrame) -> DataFrame:
    """Fit a naive Bayes model of silver failure on finished jobs, returning `feature`, `category` and `weight`.

    The weight of the `prior` feature is the baseline log odds of failure, and every other weight is its category's
    additive contribution. Weights are derived from integer counts, so training is deterministic across clusters.
    """
    features = [category.alias(name) for name, category in _risk_features().items()]
    counts = (
        jobs.filter(SILVER_FINISHED_FILTER)
        .unpivot("silver_status", features, "feature", "category")
        .groupBy("feature", "category")
        .agg(count("*").alias("jobs"), count_if(expr(FAILED_SILVER)).alias("failed"))
    )
    feature_window = Window.partitionBy("feature")
    overall_rate = (F.sum("failed").over(feature_window) + 1) / (
        F.sum("jobs").over(feature_window) + 2
    )
    category_rate = (col("failed") + SMOOTHING_JOBS * overall_rate) / (
        col("jobs") + SMOOTHING_JOBS
    )
    weight = when(col("feature") == "prior", _log_odds(overall_rate)).otherwise(
        _log_odds(category_rate) - _log_odds(overall_rate)
    )
    return counts.select("feature", "category", weight.alias("weight"))


def predict_failure_risks(jobs: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each job's silver failure probability and actual outcome. Unseen categories get a weight of 0."""
    features = _risk_features()
    scored = jobs.withColumns(features).select(
        "ingestion_id", "silver_status", *features
    )
    for name in features:
        lookup = (
            weights.filter(col("feature") == name)
            .drop("feature")
            .toDF(name, f"{name}_weight")
        )
        scored = join_lookup(scored, lookup, [name], "left", salt_by=["ingestion_id"])
    log_odds = sum(zeroifnull(f"{name}_weight") for name in features)
    return scored.select(
        "ingestion_id",
        when(expr(SILVER_FINISHED_FILTER), expr(FAILED_SILVER)).alias("did_fail"),
        (1 / (1 + exp(-log_odds))).alias("failure_risk"),
    )


def _risk_features() -> dict[str, Column]:
    """Return the categorical features available when a file is registered. `prior` is constant across files."""
    return {
        "prior": lit(""),
        "source": col("source_system"),
        "kind": concat_ws("/", "endpoint", "file_type"),
        "size_class": length(F.bin("bytes_size")).cast("string"),
        "hour": pmod(period_number("created_at", timedelta(hours=1)), 24).cast(
            "string"
        ),
    }


def _log_odds(rate: Column) -> Column:
    return ln(rate / (1 - rate))
