"""Predefined jobs over a directory containing the `documents`, `labels` and `benchmark` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size, when

from quaybook.llm.byte_bpe import encode_documents
from quaybook.llm.decontamination import detect_contamination
from quaybook.llm.exact_dedup import find_exact_duplicates
from quaybook.llm.katz_training import train_katz
from quaybook.llm.licences import scan_licences
from quaybook.llm.near_dedup import find_near_duplicates
from quaybook.llm.quality import QualityModel, fit_quality
from quaybook.llm.token_files import read_token_files, write_token_files
from quaybook.llm.tokenizing import resolve_tokenizer_path
from quaybook.llm.toxicity import fit_toxicity
from quaybook.runtime.filesystem import FileSystem
from quaybook.runtime.scratch import scratch_path
from quaybook.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
FOLDS = 5

# A table up to this size is often one row group, which only one task can read.
_SMALL_TABLE_BYTES = 2**24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it to the default parallelism if it is small."""
    path = table_path(data_dir, "documents")
    docs = read_table(spark, data_dir, "documents")
    is_small = FileSystem(spark, path).size(path) <= _SMALL_TABLE_BYTES
    return docs.repartition(spark.sparkContext.defaultParallelism) if is_small else docs


def in_fold(fold: int) -> Column:
    """Return a predicate for one of five folds, assigned by the CRC-32 of doc_id. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train on three grades derived from the labels: 0 (low quality), 1 (good but toxic), 2 (good and non-toxic)."""
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return fit_quality(read_documents(spark, data_dir), ratings, grades=3)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different numbers, names and units."""
    return detect_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text_hash")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document kept from that group."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


EXACT_DUPLICATE_GROUPS_SQL = r"""
    SELECT doc_id, first(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
           row_number() OVER ranked = 1 AS kept, sha256(bare) AS text_sha256
    FROM (SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS bare
          FROM documents)
    WINDOW ranked AS (PARTITION BY bare ORDER BY length(whole) DESC, doc_id NULLS LAST)"""


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and CRC-32."""
    token_dir = scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        token_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, token_dir, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences declared in each document and their positions."""
    return scan_licences(read_documents(spark, data_dir)).drop("text_hash")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a similarity threshold of 0.8, and whether it is kept."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out fold."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(0)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of grade 1 or higher, and whether it is kept."""
    return train_quality_model(spark, data_dir).grade(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz bigram model trained on all but the held-out fold."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(1)
    model = train_katz(docs.filter(~is_held_out), scratch_path(spark, "language-model"))
    train_tokens = lit(model.summary.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
