"""Small document tables for tests. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.building import make_df
from tests.comparing import data_dir

Row = tuple[int | None, str | None]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
# Column names that the operators use internally.
CLASHING_NAMES = """text_hash key bucket page bytes batch row node label kept score tokens template position item_id
    digest licence scope block ids start stays draw token_ids count""".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 4096) -> str:
    rng = random.Random(seed)
    word_ids = (int(vocab_size * rng.random() ** 2) for _ in range(num_words))
    return " ".join(
        "".join(_SYLLABLES[int(digit, 16)] for digit in f"{word_id:x}")
        for word_id in word_ids
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).repartition(num_partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: create_map(lit(name), lit(1)) for name in [*CLASHING_NAMES, "a b"]}
    )


def read_input_rows(scale: str, table: str = "documents", *columns: str) -> list[tuple]:
    data = pq.read_table(
        Path(data_dir(scale)) / f"{table}.parquet",
        columns=list(columns or ["doc_id", "text"]),
    )
    return [tuple(row.values()) for row in data.to_pylist()]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order returned by `values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


LONG_TEXT = generate_text(99, 250_000)
EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, generate_text(4, 60)),
    (4, generate_text(4, 60)),
    (4, generate_text(5, 60)),
    (None, generate_text(6, 60)),
    (None, generate_text(6, 60)),
    (None, generate_text(4, 60)),
    (None, None),
    (-(2**63), "x"),
    (2**63 - 1, "Ünï\x00code\xa0東京 🙂 İß end\x85"),
    (7, LONG_TEXT),
    (8, "y" * 30_000),
]
