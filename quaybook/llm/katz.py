"""A word n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987), in partitioned tables.

    P(w | h) = discounted count of h w / total of h      if h w was seen
             = backoff weight of h * P(w | h without its first word)      otherwise

The backoff weight hands exactly the mass that the discounts freed to the words not seen after h, so every
distribution sums to 1. The mass freed from single words goes to one unknown word. Where discounts free nothing, the
total is raised by one, so that no text is impossible. Nothing is pruned, and the vocabulary has no limit.

A model is a folder: `words` has the count of every word, `ngrams` the counts of the longest n-grams by shard, and
`contexts/N` the total and backoff weight of each context of N words. Only the frequent words are ever broadcast.
To score, each block of documents asks the shards about its distinct n-grams, and then evaluates its own tokens.
Words and n-grams are told apart by hashes of at least 62 bits. `katz_training` makes the tables.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, monotonically_increasing_id, pmod

from quaybook.llm.arrays import RaggedArray, iter_chunks
from quaybook.llm.corpus import save_step, select_texts
from quaybook.llm.ngram_shards import (
    BLOCK_BYTES,
    MIN_HASHED_ID,
    SHARD_TOKENS,
    START,
    BlockNgrams,
    lookup_ngram_counts,
    frequent_words,
    encode_word_ids,
    lookup_values,
    message_schema,
    encode_messages,
    ngram_keys,
    pack_varints,
    select_by_frequency,
    unpack_varints,
    decode_messages,
)
from quaybook.runtime.filesystem import FileSystem
from quaybook.runtime.in_tasks import Batches
from quaybook.runtime.scratch import scratch_path, scratch_scope

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class KatzSummary:
    """The few numbers of a model that are not in its tables."""

    order: int
    shards: int
    tokens: int
    distinct_words: int
    min_frequent_count: int
    # For each length of n-gram from 1, the share that is left of a count of 0, 1, 2 and so on, and of any larger one.
    discounts: list[list[float]]
    # What the unknown word counts for, and the total of it and all discounted words.
    unknown_count: float
    word_total: int

    def discounted(self, length: int, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(self.discounts[length - 1], counts, mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """The model that `train_katz` wrote to a folder."""

    spark: SparkSession
    folder: str

    @property
    def summary(self) -> KatzSummary:
        return KatzSummary(
            **json.loads(
                FileSystem(self.spark, self.folder).read_text(
                    f"{self.folder}/summary.json"
                )
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """For each row: doc_id, `n_tokens`, `n_known`, `base_score` and `score`.

        Tokens are a text's words and one end mark, so a null or empty text has one. Known ones occurred in training.
        `score` is the log10 probability of the text. `base_score` is that under single words with 0.5 added to each
        count, as a yardstick. Each row is scored on its text alone, other columns are ignored, and an empty table
        gives no rows.
        """
        summary = self.summary
        read = self.spark.read.parquet
        result = scratch_path(self.spark)
        contexts = read(
            *(f"{self.folder}/contexts/{length}" for length in range(1, summary.order))
        )
        is_frequent = (col("length") == 1) & (col("context") < MIN_HASHED_ID)
        words = frequent_words(read(f"{self.folder}/words"), summary.min_frequent_count)
        weights = (
            contexts.where(is_frequent)
            .select("context", "total", "log_backoff")
            .toArrow()
            .to_pandas()
        )
        frequent = self.spark.sparkContext.broadcast(
            words.join(weights.set_index("context")).fillna(0)
        )
        tables = read(f"{self.folder}/ngrams").drop("spectra")
        tables = tables.unionByName(
            contexts.where(~is_frequent), allowMissingColumns=True
        )

        def ask(batches: Batches) -> Batches:
            for block in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                ngrams = BlockNgrams.of(
                    _unpack_block_ids(block), summary.order, summary.shards
                )
                yield pa.record_batch(
                    {
                        "block": np.repeat(block["block"], len(ngrams.shards)),
                        **encode_messages(ngrams),
                    }
                )

        with scratch_scope(self.spark):
            blocks = save_step(_blocks(docs, frequent), tokens=F.sum("tokens"))
            # If far more is scored than was learnt from, each shard is copied to several tasks.
            lanes = (blocks.metrics["tokens"] or 0) // (
                2 * SHARD_TOKENS * summary.shards
            ) + 1
            questions = blocks.rows.mapInArrow(
                ask, f"block long, {message_schema(summary.order)}"
            )
            answers = (
                questions.withColumn("lane", pmod(F.hash("block"), lanes))
                .groupBy("shard", "lane")
                .cogroup(
                    tables.withColumn("lane", explode(lit(list(range(lanes))))).groupBy(
                        "shard", "lane"
                    )
                )
                .applyInArrow(
                    lambda asked, table: _lookup_ngrams(asked, table, summary.order),
                    _lookup_result_schema(summary.order),
                )
            )
            answers = save_step(answers).rows
            scores = (
                blocks.rows.groupBy("block")
                .cogroup(answers.groupBy("block"))
                .applyInArrow(
                    lambda block, answered: _score_block(
                        block, answered, summary, frequent.value
                    ),
                    _SCORES_SCHEMA,
                )
            )
            return save_step(scores, result).rows


def _blocks(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """The documents as numbered blocks of packed word ids. The numbers are stable only once they are saved."""

    def encode(batches: Batches) -> Batches:
        ranks = pd.Index(frequent.value["word"])
        for chunk in iter_chunks(batches, size=BLOCK_BYTES):
            ids = encode_word_ids(chunk["text"], ranks)
            columns = {"doc_ids": chunk["doc_id"], "ids": pack_varints(ids)}
            lists = {
                name: pa.ListArray.from_arrays([0, len(chunk)], column)
                for name, column in columns.items()
            }
            yield pa.record_batch({**lists, "tokens": [len(ids.values)]})

    texts = select_texts(docs).select("doc_id", "text")
    blocks = texts.mapInArrow(
        encode, "doc_ids array<long>, ids array<binary>, tokens long"
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _unpack_block_ids(block: pa.Table | pa.RecordBatch) -> RaggedArray:
    return unpack_varints(block["ids"][0].values)


def _lookup_result_schema(order: int) -> str:
    counts = [f"count_{length}" for length in range(1, order + 1)]
    weights = [
        f"{name}_{length}"
        for length in range(1, order)
        for name in ("total", "log_backoff")
    ]
    return ", ".join(
        ["block long, shard long", *(f"{name} binary" for name in (*counts, *weights))]
    )


def _lookup_ngrams(questions: pa.Table, table: pa.Table, order: int) -> pa.Table:
    """What a shard knows of each ending of each n-gram that it is asked about: its count, and its context weights."""
    words = decode_messages(table, order)
    counts = unpack_varints(table["counts"].drop_null()).values
    asked = [unpack_varints(questions[f"word_{place}"]) for place in range(order)]
    layout = asked[0]
    wanted = [column.values for column in asked]
    answers = {name: questions[name] for name in ("block", "shard")}
    for length in range(1, order + 1):
        found = lookup_ngram_counts(wanted[-length:], words, counts)
        # A shard has only a part of a frequent word's count, and the block has all of it.
        answers[f"count_{length}"] = pack_varints(
            layout.holding(
                found * (wanted[-1] >= MIN_HASHED_ID) if length == 1 else found
            )
        )
    for length in range(1, order):
        contexts = table.select(["context", "total", "log_backoff"]).filter(
            np.asarray(table["length"]) == length
        )
        totals, backoffs = lookup_values(
            ngram_keys(wanted[-length:]), *map(np.asarray, contexts.columns)
        )
        known = np.flatnonzero(totals)
        answers[f"total_{length}"] = pack_varints(layout.holding(totals))
        answers[f"log_backoff_{length}"] = RaggedArray(
            backoffs[known], np.searchsorted(known, layout.bounds)
        ).to_binary()
    return pa.table(answers)


def _score_block(
    block: pa.Table, answers: pa.Table, summary: KatzSummary, frequent: pd.DataFrame
) -> pa.Table:
    """Score a block's documents, token by token, from the answers of the shards."""
    ids, answers = _unpack_block_ids(block), answers.sort_by("shard")
    of_token = BlockNgrams.of(ids, summary.order, summary.shards).of_token
    places = ids.places
    word_counts = select_by_frequency(
        ids.values,
        unpack_varints(answers["count_1"]).values[of_token],
        frequent["count"],
    )

    def context_weights(length: int) -> list[np.ndarray]:
        """The total and log backoff of the words before each token. They came with the answer for the token before."""
        totals = unpack_varints(answers[f"total_{length}"]).values
        backoffs = np.zeros(len(totals))
        backoffs[totals > 0] = RaggedArray.of_bytes(
            answers[f"log_backoff_{length}"], "f8"
        ).values
        before = np.roll(of_token, 1)
        weights = {"total": totals[before], "log_backoff": backoffs[before]}
        if length > 1:
            return [
                np.where(places + 1 >= length, column, 0) for column in weights.values()
            ]
        previous = np.where(places > 0, np.roll(ids.values, 1), START)
        return [
            select_by_frequency(previous, column, frequent[name])
            for name, column in weights.items()
        ]

    def log_probabilities(length: int) -> np.ndarray:
        if length == 1:
            kept = np.where(
                word_counts > 0,
                summary.discounted(1, word_counts),
                summary.unknown_count,
            )
            return np.log10(kept / summary.word_total)
        counts, (totals, backoffs) = unpack_varints(answers[f"count_{length}"]).values[
            of_token
        ], context_weights(length - 1)
        result = backoffs + log_probabilities(length - 1)
        seen = np.flatnonzero((counts > 0) & (totals > 0))
        result[seen] = np.log10(summary.discounted(length, counts[seen]) / totals[seen])
        return result

    base = np.log10(
        (word_counts + 0.5) / (summary.tokens + 0.5 * (summary.distinct_words + 1))
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": ids.sizes,
            "n_known": ids.holding(word_counts > 0).sums().astype(np.int64),
            "base_score": ids.holding(base).sums(),
            "score": ids.holding(log_probabilities(summary.order)).sums(),
        }
    )
