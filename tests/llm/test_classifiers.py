"""Tests for the quality and toxicity classifiers. All ratings and insults are synthetic."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from quaybook.llm import queries, toxicity
from quaybook.llm.arrays import RaggedArray
from quaybook.llm.fitting import (
    TrainingExamples,
    SparseFeatures,
    SampleLimits,
    collect_examples,
    sample_labelled_texts,
)
from quaybook.llm.quality import (
    QualityModel,
    fit_cumulative_logit,
    fit_quality,
    text_features,
)
from quaybook.llm.toxicity import (
    ToxicityModel,
    character_ngrams,
    fit_toxicity,
    log_count_ratios,
)
from tests.building import make_df
from tests.comparing import data_dir, values
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_clashing_columns,
)


def labels(spark, label_col, rows):
    return make_df(spark, f"doc_id long, {label_col} int", rows)


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(1)
    weights = [1.5, -2.0]
    thresholds = [-1.0, 0.5, 2.5]
    inputs = rng.normal(size=(20_000, 2))
    grades = np.searchsorted(
        thresholds, inputs @ weights + rng.logistic(size=len(inputs))
    )
    features = SparseFeatures(
        RaggedArray(np.tile([0, 1], len(inputs)), np.arange(0, inputs.size + 1, 2)),
        inputs.ravel(),
    )
    fitted = fit_cumulative_logit(
        TrainingExamples(features, grades, np.arange(2)), 4, penalty=0.01
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.07)


def test_expected_grades_approximate_held_out_ratings(spark):
    def make_graded_text(seed, grade):
        return " ".join(
            word + "###" * (i % 4 >= grade)
            for i, word in enumerate(generate_text(seed, 80).split())
        )

    docs = make_documents_df(
        spark, [(id_, make_graded_text(id_, id_ % 5)) for id_ in range(500)]
    )
    edge_ratings = [(None, 1), (1, None), (2, 9), (3, 3), (10**6, 0)]
    model = fit_quality(
        docs,
        labels(
            spark, "grade", [*((id_, id_ % 5) for id_ in range(400)), *edge_ratings]
        ),
        5,
    )
    assert list(model.thresholds) == sorted(model.thresholds)
    actual = values(
        model.grade(docs.filter("doc_id >= 400"), min_grade=3),
        "doc_id",
        "expected_grade",
        "kept",
    )
    assert np.mean([abs(grade - id_ % 5) for id_, grade, _ in actual]) < 0.25
    assert np.mean([is_kept == (id_ % 5 >= 3) for id_, _, is_kept in actual]) >= 0.95


def test_quality_model_is_accurate_on_held_out_documents(spark):
    docs, labels_df = (
        queries.read_table(spark, data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality(
        docs,
        labels_df.filter(~queries.in_fold(0)).selectExpr(
            "doc_id", "quality * (2 - toxic) grade"
        ),
        3,
    )
    predictions = model.grade(docs.filter(queries.in_fold(0))).join(labels_df, "doc_id")
    assert np.mean(values(predictions.selectExpr("kept = (quality = 1)"))) >= 0.97
    assert values(
        queries.quality_grades(spark, data_dir("sf0.01")), "doc_id"
    ) == values(docs, "doc_id")


@pytest.mark.parametrize(
    "ratings", [[(4, 2), (7, 1), (7, 2), (1, None)], []], ids=["odd", "none"]
)
def test_quality_model_handles_edge_case_rows(spark, ratings):
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    model = fit_quality(docs, labels(spark, "grade", ratings), 3)
    non_blank_rows = [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]
    assert values(model.select(docs), "doc_id", "text") == sort_rows(non_blank_rows)
    assert values(model.grade(docs).filter("NOT kept")) == [
        (id_, 0, 0, False) for id_ in (None, 1, 2, 3)
    ]
    assert values(model.grade(make_documents_df(spark, []))) == []


def test_sampling_respects_both_limits_and_is_independent_of_partitioning(spark):
    rows = [(id_, generate_text(id_, 50)) for id_ in range(100)]
    labels_df = labels(spark, "label", [(id_, id_) for id_, _ in rows])

    def sample(limits, num_partitions=3):
        texts = sample_labelled_texts(
            make_documents_df(spark, rows, num_partitions), labels_df, limits
        )
        return collect_examples(texts, text_features, limits)

    by_labels = sample(SampleLimits(labels=30))
    by_values = sample(SampleLimits(feature_values=1000), num_partitions=5)
    assert len(by_labels.labels) == 30
    assert 900 < len(by_values.features.values) <= 1000
    assert (
        by_values.labels.tolist() == by_labels.labels[: len(by_values.labels)].tolist()
    )


def test_ngrams_are_character_level_and_do_not_cross_text_boundaries():
    texts = ["", "é", "Abab\nabab", "abab abab", "東京🙂x"]
    actual = character_ngrams(pa.array(texts))
    padded = [f" {' '.join(text.lower().split())} " for text in texts]
    expected = [
        {text[i : i + n] for n in (3, 4, 5, 6) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    assert actual.sizes.tolist() == list(map(len, expected))
    assert (
        actual[2].tolist()
        == actual[3].tolist()
        == character_ngrams(pa.array(texts[3:4]))[0].tolist()
    )


def test_ngrams_are_preserved_across_chunk_boundaries(monkeypatch):
    texts = pa.array([generate_text(1, 40), "", "東京🙂x", generate_text(2, 25)])
    expected = character_ngrams(texts).to_lists()
    for chunk_size in (1, 7, 64):
        monkeypatch.setattr(toxicity, "_STRETCH_CHARACTERS", chunk_size)
        assert character_ngrams(texts).to_lists() == expected


def test_ngram_peak_memory_is_a_small_multiple_of_text_size():
    texts = pa.array([LONG_TEXT * 4])
    tracemalloc.start()
    try:
        character_ngrams(texts)
        assert tracemalloc.get_traced_memory()[1] / texts.nbytes < 20
    finally:
        tracemalloc.stop()


def test_log_count_ratios_match_naive_bayes_for_informative_features():
    columns, ratios = log_count_ratios(
        np.arange(3), np.array([0, 900, 2]), np.array([9, 90, 0]), 1, 10
    )
    assert columns.tolist() == [0]
    assert ratios == pytest.approx([np.log((10 / 102) / (1 / 905))])


def test_toxicity_model_is_accurate_on_held_out_documents(spark):
    scores = queries.toxicity_scores(spark, data_dir("sf0.1"))
    predictions = values(
        scores.filter("held_out").join(
            queries.read_table(spark, data_dir("sf0.1"), "labels"), "doc_id"
        )
    )
    assert np.mean([row[3] for row in predictions if row[-1]]) > 0.8
    assert np.mean([row[3] for row in predictions if not row[-1]]) < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    flipped = when(queries.in_fold(0), 1 - col("toxic")).otherwise(col("toxic"))
    queries.read_table(spark, input_dir, "labels").withColumn(
        "toxic", flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, input_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert values(queries.toxicity_scores(spark, str(tmp_path))) == values(
        queries.toxicity_scores(spark, input_dir)
    )


def test_toxicity_model_handles_edge_case_rows_and_detects_trailing_insult(spark):
    train_rows = [
        (id_, generate_text(id_, 40) + " you sqwarx" * (id_ % 4 == 0))
        for id_ in range(100, 400)
    ]
    label_rows = [
        *((id_, int(id_ % 4 == 0)) for id_, _ in train_rows),
        (None, 1),
        (1, None),
        (2, 0),
        (4, 7),
    ]
    docs = with_clashing_columns(
        make_documents_df(
            spark,
            [*EDGE_CASE_ROWS, (9, generate_text(9, 20_000) + " SQWARXES"), *train_rows],
        )
    )
    model = fit_toxicity(docs, labels(spark, "toxic", label_rows))
    scores = model.score(
        docs.filter("doc_id IS NULL OR doc_id NOT BETWEEN 100 AND 400")
    )
    assert values(scores, "doc_id", "predicted") == sort_rows(
        [*((id_, 0) for id_, _ in EDGE_CASE_ROWS), (9, 1)]
    )
    assert all(0 < score < 1 for score in values(scores, "score"))


def test_toxicity_score_is_neutral_without_labels(spark):
    model = fit_toxicity(make_documents_df(spark, []), labels(spark, "toxic", []))
    assert values(model.score(make_documents_df(spark, [(1, "a text")]))) == [
        (1, 0.5, 1)
    ]
    assert values(model.score(make_documents_df(spark, []))) == []


def test_models_score_identically_after_save_and_load(spark, tmp_path):
    docs, labels_df = (
        queries.read_table(spark, data_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    quality = queries.train_quality_model(spark, data_dir("sf0.001"))
    toxicity = fit_toxicity(docs, labels_df)
    quality.save(spark, f"{tmp_path}/quality")
    toxicity.save(spark, f"{tmp_path}/toxicity")
    assert values(
        QualityModel.load(spark, f"{tmp_path}/quality").grade(docs)
    ) == values(quality.grade(docs))
    assert values(
        ToxicityModel.load(spark, f"{tmp_path}/toxicity").score(docs)
    ) == values(toxicity.score(docs))
