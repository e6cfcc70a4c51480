"""Document keys, and helpers for joining per-document results back to the input rows.

These conventions apply to all operators in this package:

- Only `doc_id` and `text` are read, so other columns may have any names. Filters pass them through unchanged.
- Null text is treated as empty. Invalid UTF-8 bytes are treated as U+FFFD. Texts are never truncated.
- `doc_id` may be null or non-unique. The document key is (`doc_id`, `text_hash`), so rows with the same id but
  different text are evaluated separately.
- Per-document results have one row per input row, including duplicates. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from quaybook.runtime.scratch import MaterializedResult, save

DOCUMENT_KEY = ("doc_id", "text_hash")

# A step's shuffle files are no longer needed once its output is written to the shared folder.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def sanitize_text(text: Column | str = "text") -> Column:
    return coalesce(make_valid_utf8(text), lit(""))


def text_hash(text: Column | str = "text") -> Column:
    return xxhash64(coalesce(text, lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and sanitized text of each row."""
    return docs.select(
        col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        sanitize_text().alias("text"),
    )


def document_sort_keys() -> list[Column]:
    """Return sort keys for a total ordering of documents: doc_id with nulls last, then text hash."""
    return [col("doc_id").isNull().alias("unnamed"), col("doc_id"), col("text_hash")]


@contextmanager
def restoring_settings(spark: SparkSession, *names: str) -> Iterator[None]:
    """Restore the given session config keys to their original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in names}
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def save_step(
    df: DataFrame, folder: str | None = None, **metrics: Column
) -> MaterializedResult:
    """Materialize a corpus-sized step with `save`, enabling zstd compression and shuffle file cleanup."""
    with restoring_settings(df.sparkSession, *_STEP_SETTINGS):
        for name, value in _STEP_SETTINGS.items():
            df.sparkSession.conf.set(name, value)
        return save(df, folder, **metrics)


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join each input row's document key to `results`, which must have at most one row per document."""
    doc_keys = select_texts(docs).select(*DOCUMENT_KEY)
    saved_results = save_step(results).rows
    join_condition = [
        doc_keys[name].eqNullSafe(saved_results[name]) for name in DOCUMENT_KEY
    ]
    return doc_keys.join(saved_results, join_condition, "left").drop(
        *(saved_results[name] for name in DOCUMENT_KEY)
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows whose document key appears in `rejected`."""
    return _join_on_document_key(
        docs, save_step(rejected.select(*DOCUMENT_KEY).distinct()).rows, "left_anti"
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate `docs` using `decisions`, which has the document key and `kept` flag of every row.

    If a retained document has several rows, keep the one whose JSON serialization sorts first.
    """
    keep_flags = decisions.groupBy(*DOCUMENT_KEY).agg(
        bool_or("kept").alias("stays"), bool_and("kept").alias("untouched")
    )
    affected = save_step(keep_flags.filter("NOT untouched"), repeated=count_if("stays"))
    unaffected = _join_on_document_key(docs, affected.rows, "left_anti")
    if not affected.metrics["repeated"]:
        return unaffected
    duplicates = _join_on_document_key(
        docs, affected.rows.filter("stays"), "left_semi"
    ).select(struct("*").alias("row"))
    deduplicated = duplicates.groupBy("row.doc_id", text_hash("row.text")).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unaffected.union(deduplicated.select("row.*"))


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_condition = docs["doc_id"].cast("long").eqNullSafe(keys["doc_id"]) & (
        text_hash(docs["text"]) == keys["text_hash"]
    )
    return docs.join(keys, join_condition, how)
