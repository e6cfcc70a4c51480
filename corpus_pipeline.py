"""Turn raw documents into training tokens: quality filtering, deduplication, decontamination and tokenization.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

DATA_DIR contains the `documents`, `labels` and `benchmark` tables. Each stage takes the session, the previous stage's
output and that directory. Stages read only `doc_id` and `text`, and all but the last preserve every input column.
Empty input produces empty output. See `quaybook.llm.corpus` for how null and duplicate ids are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quaybook.llm.byte_bpe import encode_documents
from quaybook.llm.corpus import restoring_settings, save_step
from quaybook.llm.decontamination import drop_contaminated
from quaybook.llm.exact_dedup import drop_exact_duplicates
from quaybook.llm.near_dedup import drop_near_duplicates
from quaybook.llm.queries import (
    BYTE_TOKENIZER,
    train_quality_model,
    read_documents,
    read_table,
)
from quaybook.llm.tokenizing import resolve_tokenizer_path
from quaybook.runtime.scratch import scratch_path, scratch_scope
from quaybook.session import build_session

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on `labels` predicts are high quality. Drop null and blank texts."""
    return train_quality_model(spark, sf_dir).select(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by lowest doc_id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest doc_id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id, byte-level token ids, token offsets and `n_tokens` (0 for null text)."""
    # This stage uses the most Python worker memory, so limit Arrow batches to a few megabytes.
    spark.conf.set(ARROW_BATCH_BYTES_CONF, "4m")
    return encode_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER)).selectExpr(
        "*", "bigint(size(token_ids)) AS n_tokens"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages, write the tokens to `output_dir` or the shared scratch directory, and return them.

    Each stage's output is materialized as Parquet, so losing an executor only recomputes part of one stage.
    The session configuration is restored afterwards.
    """
    docs = read_documents(spark, sf_dir)
    output_path = output_dir or scratch_path(spark, "corpus")
    with scratch_scope(spark), restoring_settings(spark, ARROW_BATCH_BYTES_CONF):
        stage_paths = [
            *(scratch_path(spark, name) for name, _ in STAGES[:-1]),
            output_path,
        ]
        for (_, stage), stage_path in zip(STAGES, stage_paths, strict=True):
            with scratch_scope(spark):
                docs = save_step(stage(spark, docs, sf_dir), stage_path).rows
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
