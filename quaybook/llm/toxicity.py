"""Toxicity scoring with a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Each feature is a binary indicator for a hashed n-gram in the
lowercased text, multiplied by the log ratio of its probability in toxic versus clean texts. Logistic regression is
fitted on these features. N-grams with no statistically significant difference between classes get a ratio of 0, since
a long text has so many of them that their noise would outweigh its few toxic terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quaybook.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    iter_chunk_slices,
    iter_chunks,
)
from quaybook.llm.corpus import select_texts
from quaybook.llm.fitting import (
    TrainingExamples,
    SparseFeatures,
    SampleLimits,
    PersistableModel,
    collect_examples,
    sample_labelled_texts,
    minimize,
    sigmoid,
)
from quaybook.runtime.in_tasks import Batches

FEATURE_BITS = 22
NGRAM_LENGTHS = (3, 4, 5, 6)

_NUM_FEATURES = 2**FEATURE_BITS
# Keep chunks small, since each character produces four n-grams that are copied several times.
_HASH_CHUNK_BYTES = 2**17
# Texts longer than this are hashed in overlapping windows.
_STRETCH_CHARACTERS = 2**18
_COUNTS_PER_BATCH = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel(PersistableModel):
    """Toxicity classifier holding the selected n-gram features with their log-count ratios and regression weights."""

    columns: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, `score` (the toxicity probability) and `predicted` (1 if score >= 0.5, else 0) for each row.

        Scores depend only on the text, so duplicates get the same result. Null or empty text is scored like text with
        none of the selected n-grams. Empty input returns no rows. Does not shuffle.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.columns, self.ratios * self.weights, self.bias)
        )

        def score_batches(batches: Batches) -> Batches:
            columns, coefficients, bias = model_bc.value
            for chunk in iter_chunks(batches):
                features = _build_scaled_features(chunk["text"], columns, coefficients)
                scores = sigmoid(
                    features.columns.holding(features.values).sums() + bias
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

        scored_df = (
            select_texts(docs)
            .select("doc_id", "text")
            .mapInArrow(score_batches, "doc_id long, score double")
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    smoothing: float = 1.0,
    min_g_statistic: float = 10.83,
    penalty: float = 2.0,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit a toxicity model to `labels` with columns doc_id and `toxic` (0 or 1). Nulls and other values are ignored.

    `smoothing` is added to each count. An n-gram is selected if the G statistic of its class counts is at least
    `min_g_statistic`; 10.83 corresponds to p = 0.001. `penalty` is the L2 regularisation strength. With labels from
    only one class, all texts get the same score on that class's side of 0.5. With no labels, they all score 0.5.
    """
    texts = sample_labelled_texts(
        docs,
        labels.selectExpr("doc_id", "int(toxic) AS label").filter("label IN (0, 1)"),
        limits,
    )
    columns, ratios = log_count_ratios(
        *_count_ngrams_by_class(texts), smoothing, min_g_statistic
    )
    scaling_bc = docs.sparkSession.sparkContext.broadcast((columns, ratios))
    examples = collect_examples(
        texts, lambda chunk: _build_scaled_features(chunk, *scaling_bc.value), limits
    )
    weights, bias = _fit_logistic(examples, penalty)
    return ToxicityModel(
        examples.used, ratios[np.searchsorted(columns, examples.used)], weights, bias
    )


def character_ngrams(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> RaggedArray:
    """Return each text's distinct hashed n-grams in ascending order, optionally filtered by `feature_mask`.

    Each text is lowercased and padded with a space on both sides. Control characters are treated as spaces.
    """
    chunks = [
        _hash_ngrams(texts[rows], feature_mask)
        for rows in iter_chunk_slices(texts, _HASH_CHUNK_BYTES)
    ]
    sizes = np.concatenate([chunk.sizes for chunk in chunks])
    return RaggedArray(
        np.concatenate([chunk.values for chunk in chunks]), sizes_to_offsets(sizes)
    )


def _hash_ngrams(texts: pa.Array, feature_mask: np.ndarray | None) -> RaggedArray:
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    char_offsets = sizes_to_offsets(np.asarray(pc.utf8_length(padded)))
    codepoints = np.frombuffer(
        RaggedArray.of_bytes(padded).values.tobytes().decode().encode("utf-32-le"),
        "<u4",
    )
    row_offsets = np.arange(len(texts) + 1) * _NUM_FEATURES
    distinct = np.zeros(0, np.int64)
    for start in range(0, len(codepoints), _STRETCH_CHARACTERS):
        end = start + _STRETCH_CHARACTERS + max(NGRAM_LENGTHS) - 1
        row_starts = np.repeat(row_offsets[:-1], np.diff(char_offsets.clip(start, end)))
        indices = np.concatenate(
            [
                distinct,
                *_iter_ngram_indices(
                    np.maximum(codepoints[start:end], ord(" ")),
                    row_starts,
                    feature_mask,
                ),
            ]
        )
        indices.sort()
        distinct = indices[np.diff(indices, prepend=-1) > 0]
    return RaggedArray(
        distinct & _NUM_FEATURES - 1, np.searchsorted(distinct, row_offsets)
    )


def _iter_ngram_indices(
    codepoints: np.ndarray, row_starts: np.ndarray, feature_mask: np.ndarray | None
) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the flat indices (row start + column) of n-grams that lie within a single text."""
    hashes = codepoints * _HASH_MULTIPLIER
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + codepoints[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            columns = hashes >> 32 - FEATURE_BITS
            ngram_row_starts = row_starts[: len(hashes)]
            is_valid = ngram_row_starts == row_starts[length - 1 :]
            if feature_mask is not None:
                is_valid &= feature_mask.take(columns)
            yield ngram_row_starts[is_valid] + columns[is_valid]


def log_count_ratios(
    columns: np.ndarray,
    clean: np.ndarray,
    toxic: np.ndarray,
    smoothing: float,
    min_g_statistic: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature columns that pass the G-test, and their naive Bayes log-count ratios."""
    if not clean.any() or not toxic.any():
        return columns[:0], np.zeros(0)
    pooled = (clean + toxic) / (clean.sum() + toxic.sum())
    g_statistic = sum(
        2 * counts * np.log(np.maximum(counts, 1) / (pooled * counts.sum()))
        for counts in (clean, toxic)
    )
    clean_prob, toxic_prob = (
        (counts + smoothing) / (counts + smoothing).sum() for counts in (clean, toxic)
    )
    is_significant = g_statistic >= min_g_statistic
    return columns[is_significant], np.log(toxic_prob / clean_prob)[is_significant]


def _count_ngrams_by_class(texts: DataFrame) -> list[np.ndarray]:
    """Return the hashed n-grams in ascending order, with their document frequencies in the clean and toxic classes."""

    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros((2, _NUM_FEATURES), np.int32)
        for chunk in iter_chunks(batches):
            ngrams = character_ngrams(chunk["text"])
            label_offsets = np.repeat(
                np.asarray(chunk["label"]) * _NUM_FEATURES, ngrams.sizes
            )
            np.add.at(counts.reshape(-1), label_offsets + ngrams.values, np.int32(1))
        observed = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        counts_table = pa.table(
            {
                "column": observed,
                "clean": counts[0, observed],
                "toxic": counts[1, observed],
            }
        )
        yield from counts_table.to_batches(_COUNTS_PER_BATCH)

    counts_df = texts.select("label", "text").mapInArrow(
        count_ngrams, "column int, clean int, toxic int"
    )
    # Each task emits a column at most once, so partial aggregation before the shuffle would only waste memory.
    totals_df = (
        counts_df.repartition("column")
        .groupBy("column")
        .agg(F.sum("clean").cast("int"), F.sum("toxic").cast("int"))
    )
    totals = totals_df.toArrow().sort_by("column")
    return [np.asarray(column) for column in totals.columns]


def _build_scaled_features(
    texts: pa.Array, columns: np.ndarray, scales: np.ndarray
) -> SparseFeatures:
    feature_mask = np.zeros(_NUM_FEATURES, bool)
    feature_mask[columns] = True
    ngrams = character_ngrams(texts, feature_mask)
    return SparseFeatures(ngrams, scales[np.searchsorted(columns, ngrams.values)])


def _fit_logistic(
    examples: TrainingExamples, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit logistic regression weights and bias. One featureless pseudo-example per class keeps the bias finite."""
    n_features = len(examples.used)
    signs = np.concatenate([2.0 * examples.labels - 1, [-1, 1]])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        bias = params[n_features]
        margins = signs * (
            np.concatenate([examples.features.times(weights), [0, 0]]) + bias
        )
        errors = -signs * sigmoid(-margins)
        d_weights = (
            examples.features.transposed_times(errors[:-2], n_features)
            + penalty * weights
        )
        loss = np.logaddexp(0, -margins).sum() + penalty * np.square(weights).sum() / 2
        return loss, np.append(d_weights, errors.sum())

    best_params = minimize(objective, np.zeros(n_features + 1))
    return best_params[:n_features], float(best_params[n_features])
