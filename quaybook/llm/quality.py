"""Text quality scoring by ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed features scores each text. Ordered thresholds divide the score range into grades:

    P(grade >= g) = sigmoid(score - threshold[g - 1]),    g = 1 ... grades - 1

The tail probabilities are therefore monotonic and sum to the expected grade. The features are words, word shapes
(case, length and trailing punctuation) and repetitions, each encoded as the square root of its relative frequency.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, exp

from quaybook.llm.arrays import RaggedArray, iter_chunk_slices
from quaybook.llm.corpus import sanitize_text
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
from quaybook.llm.words import Words, mix64, hash_shingles

FEATURE_BITS = 18

# The first two features are not hashed: consecutive duplicate words (_STUTTER) and repeated n-grams (_ECHO).
_STUTTER, _ECHO, _FIRST_HASHED = range(3)
_REPETITION_NGRAM_SIZE = 4
# Word shapes map letters and digits to their character class and leave punctuation unchanged.
_CHAR_SHAPE_TABLE = np.frombuffer(
    "".join(
        "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c
        for c in map(chr, range(128))
    )
    .ljust(256, "\x80")
    .encode("latin-1"),
    np.uint8,
).astype(np.int64)


@dataclass(frozen=True)
class QualityModel(PersistableModel):
    """Ordinal regression model with feature weights and ascending grade thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def grade(
        self, docs: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Return doc_id, `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `kept` for each row.

        `kept` is true if that probability is at least `min_probability`. Null or blank text gets the lowest grade with
        probability 1. Grades depend only on the text, so duplicates get the same result. Empty input returns no rows.
        """
        scored_df = docs.select("doc_id", self._score(docs).alias("score"))
        tail_probs = [
            self._tail(col("score"), grade)
            for grade in range(1, len(self.thresholds) + 1)
        ]
        tail_prob = self._tail(col("score"), min_grade)
        return scored_df.select(
            "doc_id",
            sum(tail_probs).alias("expected_grade"),
            tail_prob.alias("tail_probability"),
            (tail_prob >= min_probability).alias("kept"),
        )

    def select(
        self, docs: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that `grade` marks as kept, preserving all columns. Does not shuffle."""
        return docs.where(self._tail(self._score(docs), min_grade) >= min_probability)

    def _tail(self, score: Column, grade: int) -> Column:
        if not 1 <= grade <= len(self.thresholds):
            raise ValueError(
                f"the least grade to ask for must be from 1 to {len(self.thresholds)}"
            )
        return 1 / (1 + exp(float(self.thresholds[grade - 1]) - score))

    def _score(self, docs: DataFrame) -> Column:
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for rows in iter_chunk_slices(texts):
                features = text_features(texts[rows])
                scores[rows] = np.where(
                    features.columns.sizes > 0,
                    features.times(weights_bc.value),
                    -np.inf,
                )
            return pa.array(scores)

        return score(sanitize_text())


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    *,
    penalty: float = 0.05,
    limits: SampleLimits = SampleLimits(labels=20_000),
) -> QualityModel:
    """Fit a quality model to `ratings` with columns doc_id and `grade`, from 0 (worst) to `grades - 1`.

    Null and out-of-range ratings are ignored. `penalty` is the L2 regularisation strength. One featureless
    pseudo-example is added per grade, so fitting succeeds even if some or all grades have no ratings.
    """
    if grades < 2:
        raise ValueError("a scale needs at least two grades")
    labels = ratings.where(col("grade").between(0, grades - 1)).selectExpr(
        "doc_id", "int(grade) AS label"
    )
    examples = collect_examples(
        sample_labelled_texts(docs, labels, limits), text_features, limits
    )
    weights = np.zeros(_FIRST_HASHED + 2**FEATURE_BITS)
    weights[examples.used], thresholds = fit_cumulative_logit(examples, grades, penalty)
    return QualityModel(weights, thresholds)


def fit_cumulative_logit(
    examples: TrainingExamples, grades: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood.

    Thresholds are parameterised as the first threshold and the logs of successive gaps, which keeps them ordered.
    """
    n_features = len(examples.used)
    labels = np.concatenate([examples.labels, np.arange(grades)])

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[n_features], *np.exp(params[n_features + 1 :])])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        cutpoints = np.concatenate([[-np.inf], unpack_thresholds(params), [np.inf]])
        scores = np.concatenate([examples.features.times(weights), np.zeros(grades)])
        lower = cutpoints[labels] - scores
        upper = cutpoints[labels + 1] - scores
        # P(label) = sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * gap_factor.
        gap_factor = -np.expm1(lower - upper)
        loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        d_lower = sigmoid(lower) + 1 / gap_factor - 1
        d_upper = sigmoid(upper) - 1 / gap_factor
        d_weights = (
            examples.features.transposed_times(
                -(d_lower + d_upper)[:-grades], n_features
            )
            + penalty * weights
        )
        d_thresholds = (
            np.bincount(labels, d_upper)[:-1] + np.bincount(labels, d_lower)[1:]
        )
        d_gaps = np.cumsum(d_thresholds[::-1])[::-1] * np.exp(
            [0, *params[n_features + 1 :]]
        )
        return loss.sum() + penalty * np.square(weights).sum() / 2, np.concatenate(
            [d_weights, d_gaps]
        )

    best_params = minimize(objective, np.zeros(n_features + grades - 1))
    return best_params[:n_features], unpack_thresholds(best_params)


def text_features(texts: pa.Array) -> SparseFeatures:
    words = Words.of(texts)
    hashes = words.hashes()
    first_pos = words.starts.values
    last_pos = words.ends - 1
    word_shapes = np.minimum(last_pos - first_pos, 24) // 3
    for pos in (
        first_pos,
        (first_pos + last_pos) // 2,
        np.maximum(last_pos - 1, first_pos),
        last_pos,
    ):
        word_shapes = word_shapes << 8 | _CHAR_SHAPE_TABLE[words.data[pos]]

    n_features = _FIRST_HASHED + 2**FEATURE_BITS
    ngrams = hash_shingles(hashes, _REPETITION_NGRAM_SIZE)
    row_starts = hashes.rows * n_features
    ngram_rows = ngrams.rows
    is_repeated_word = (hashes.values[1:] == hashes.values[:-1]) & (
        row_starts[1:] == row_starts[:-1]
    )
    is_repeated_ngram = pd.Index(
        ngrams.values + ngram_rows.view(np.uint64)
    ).duplicated()
    flat_indices = [
        row_starts[1:][is_repeated_word] + _STUTTER,
        ngram_rows[is_repeated_ngram] * n_features + _ECHO,
    ]
    for hashed in (hashes.values, mix64(word_shapes)):
        flat_indices.append(
            row_starts
            + _FIRST_HASHED
            + (hashed >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        )
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(unique_indices, n_features)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseFeatures(
        RaggedArray(columns, offsets), np.sqrt(counts / hashes.sizes[rows])
    )
