"""Training utilities for linear text models: bounded sampling of labelled rows and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size, xxhash64

from quaybook.llm.arrays import RaggedArray, iter_chunks, iter_run_slices
from quaybook.llm.corpus import save_step, select_texts
from quaybook.runtime.in_tasks import Batches
from quaybook.runtime.scratch import scratch_scope

_BLOCK_VALUES = 2**16


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample. Labels are sampled in order of their doc_id hash."""

    labels: int = 200_000
    # Total across all examples, so that long texts cannot exhaust memory. Each value takes eight bytes.
    feature_values: int = 5_000_000


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse feature matrix with one row per text."""

    columns: RaggedArray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = np.zeros(len(self.columns))
        for rows, columns, values in self._blocks():
            products[rows] = columns.holding(
                weights.take(columns.values) * values
            ).sums()
        return products

    def transposed_times(
        self, row_weights: np.ndarray, num_features: int
    ) -> np.ndarray:
        products = np.zeros(num_features)
        for rows, columns, values in self._blocks():
            np.add.at(
                products,
                columns.values,
                np.repeat(row_weights[rows], columns.sizes) * values,
            )
        return products

    def _blocks(self) -> Iterator[tuple[slice, RaggedArray, np.ndarray]]:
        """Yield blocks of rows to avoid intermediate arrays as large as the full matrix."""
        for rows in iter_run_slices(self.columns.bounds[:-1] // _BLOCK_VALUES):
            yield rows, self.columns.part(rows), self.columns.holding(self.values).part(
                rows
            ).values


@dataclass(frozen=True)
class TrainingExamples:
    """Labelled feature rows. Column i of `features` maps to column `used[i]` of the model."""

    features: SparseFeatures
    labels: np.ndarray
    used: np.ndarray


class PersistableModel:
    """Mixin that persists a dataclass of arrays and numbers as one Parquet row, so jobs can reuse a fitted model."""

    def save(self, spark: SparkSession, folder: str) -> None:
        spark.createDataFrame(
            pa.table({name: [value] for name, value in vars(self).items()})
        ).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        (row,) = spark.read.parquet(folder).toArrow().to_pandas().to_dict("records")
        return cls(**row)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return sampled texts with their `label` and sampling hash `draw`. The label limit allows a broadcast join.

    Null labels and labels with a null or unknown doc_id are ignored. Duplicate labels count once, and
    different labels for the same document become separate examples.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .withColumn("draw", xxhash64("doc_id"))
    )
    return select_texts(docs).join(
        broadcast(valid_labels.orderBy("draw", "label").limit(limits.labels)), "doc_id"
    )


def collect_examples(
    texts: DataFrame,
    extract_features: Callable[[pa.Array], SparseFeatures],
    limits: SampleLimits,
) -> TrainingExamples:
    """Featurize labelled texts on the executors, then collect as many rows as `limits.feature_values` allows."""

    def featurize(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            matrix = extract_features(chunk["text"])
            yield (
                chunk.drop_columns(["text"])
                .append_column(
                    "columns",
                    matrix.columns.holding(
                        matrix.columns.values.astype(np.int32)
                    ).to_lists(),
                )
                .append_column(
                    "values",
                    matrix.columns.holding(matrix.values.astype(np.float32)).to_lists(),
                )
            )

    sort_keys = ["draw", "label", "text_hash"]
    schema = (
        "draw long, label int, text_hash long, columns array<int>, values array<float>"
    )
    with scratch_scope(texts.sparkSession):
        featurized = save_step(
            texts.select(*sort_keys, "text").mapInArrow(featurize, schema)
        ).rows
        sizes = (
            featurized.groupBy("draw")
            .agg(F.sum(size("columns") + 1).alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        num_selected = np.count_nonzero(
            np.cumsum(sizes["size"]) <= limits.feature_values
        )
        within_limit = (
            col("draw") <= sizes["draw"][num_selected - 1].as_py()
            if num_selected
            else lit(False)
        )
        sample = (
            featurized.where(within_limit)
            .toArrow()
            .sort_by([(name, "ascending") for name in sort_keys])
        )
    columns = RaggedArray.of_lists(sample["columns"])
    is_used = np.bincount(columns.values) > 0
    reindexed = columns.holding(
        (np.cumsum(is_used, dtype=np.int32) - 1)[columns.values]
    )
    features = SparseFeatures(reindexed, RaggedArray.of_lists(sample["values"]).values)
    return TrainingExamples(
        features, np.asarray(sample["label"]), np.flatnonzero(is_used)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 100,
) -> np.ndarray:
    """Minimize a smooth objective returning (value, gradient), using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ) or np.isnan(trial[0]):
            step /= 2
            if _dot(step, step) < 1e-24:
                return params
        grad_diff = trial[1] - gradient
        improvement = loss - trial[0]
        if (curvature := _dot(step, grad_diff)) > 0:
            history.append((step, grad_diff, curvature))
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-6 * max(abs(loss), 1):
            break
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray, float]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(_dot(gradient, gradient) ** 0.5, 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / _dot(grad_diff, grad_diff)
    for (step, grad_diff, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        direction += (alpha - _dot(grad_diff, direction) / curvature) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product. Unlike `@`, this is single-threaded, so fits do not depend on the number of cores."""
    return float(np.einsum("i,i", left, right))
