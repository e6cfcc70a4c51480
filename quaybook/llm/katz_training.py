"""Making the tables of a Katz model: count the words, count the n-grams by shard, and weigh each context."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode

from quaybook.llm.arrays import RaggedArray, sizes_to_offsets, iter_chunks
from quaybook.llm.corpus import save_step, select_texts
from quaybook.llm.katz import KatzModel, KatzSummary
from quaybook.llm.ngram_shards import (
    BLOCK_BYTES,
    SHARD_TOKENS,
    BlockNgrams,
    lookup_ngram_counts,
    distinct,
    frequent_words,
    argsort_by_shard,
    encode_word_ids,
    message_schema,
    encode_messages,
    ngram_keys,
    pack_varints,
    assign_shards,
    sum_ngram_counts,
    hash_tokens,
    select_by_frequency,
    unpack_varints,
    decode_messages,
)
from quaybook.runtime.filesystem import FileSystem
from quaybook.runtime.in_tasks import Batches

# Counts above this are taken as reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# A word is frequent if it makes up more than one in this many tokens, so there are fewer than this many.
MAX_FREQUENT_WORDS = 2**22

_CHUNKS_PER_COUNT = 16


def train_katz(docs: DataFrame, folder: str, order: int = 2) -> KatzModel:
    """Count all n-grams of up to `order` words in all rows, and write the model to a new folder.

    Words are parted by ASCII white space, with A to Z in lower case. A repeated row counts each time, and a null or
    empty text counts as one end mark. A model of an empty table knows only the unknown word, and scores all texts 0.
    """
    if order < 2:
        raise ValueError("backing off needs an order of at least 2")
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    by_block = texts.mapInArrow(_count_words, "word long, count long")
    spectrum = array(
        *(count_if(col("count") == count) for count in range(MAX_DISCOUNTED_COUNT + 2))
    )
    totals = by_block.groupBy("word").agg(F.sum("count").alias("count"))
    words = save_step(
        totals, f"{folder}/words", tokens=F.sum("count"), spectrum=spectrum
    )
    tokens = words.metrics["tokens"] or 0
    shards = max(-(-tokens // SHARD_TOKENS), spark.sparkContext.defaultParallelism)
    min_frequent_count = tokens // MAX_FREQUENT_WORDS + 1
    frequent = spark.sparkContext.broadcast(
        frequent_words(words.rows, min_frequent_count)
    )

    ngrams = save_step(
        _count_ngrams(texts, frequent, order, shards), f"{folder}/ngrams"
    ).rows
    cells = (
        ngrams.select(posexplode("spectra"))
        .groupBy("pos")
        .sum("col")
        .toArrow()
        .sort_by("pos")
    )
    spectra = [
        words.metrics["spectrum"],
        *np.resize(cells.column(1), (order - 1, MAX_DISCOUNTED_COUNT + 2)).tolist(),
    ]
    discounts = [good_turing_discounts(spectrum) for spectrum in spectra]
    freed = sum(
        count * kinds * (1 - discounts[0][count])
        for count, kinds in enumerate(spectra[0])
    )
    unknown_count, word_total = (freed, tokens) if freed else (1, tokens + 1)
    summary = KatzSummary(
        order,
        shards,
        tokens,
        words.count,
        min_frequent_count,
        discounts,
        unknown_count,
        word_total,
    )

    shorter = None
    for length in range(1, order):
        weights = _compute_context_weights(ngrams, shorter, length, summary, frequent)
        shorter = save_step(weights, f"{folder}/contexts/{length}").rows
    FileSystem(spark, folder).write_text(
        f"{folder}/summary.json", json.dumps(asdict(summary))
    )
    return KatzModel(spark, folder)


def good_turing_discounts(spectrum: Sequence[int]) -> list[float]:
    """The share that is left of each small count, given how many n-grams have a count of 0, 1, 2 and so on.

    Small or much copied corpora can give shares outside (0, 1]. Then fewer counts are discounted, and if no number
    of them works, a count of 1 is halved.
    """
    shares = [0.5]
    for largest in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if (
            not all(spectrum[1 : largest + 1])
            or (reliable := (largest + 1) * spectrum[largest + 1] / spectrum[1]) >= 1
        ):
            continue
        turing = [
            (count + 1) * spectrum[count + 1] / (count * spectrum[count])
            for count in range(1, largest + 1)
        ]
        if all(reliable < share <= 1 for share in turing):
            shares = [(share - reliable) / (1 - reliable) for share in turing]
            break
    return [1.0, *shares, *[1.0] * (MAX_DISCOUNTED_COUNT + 1 - len(shares))]


def _count_words(batches: Batches) -> Batches:
    for hashes in batched(
        (hash_tokens(chunk["text"]).values for chunk in iter_chunks(batches)),
        _CHUNKS_PER_COUNT,
    ):
        yield pa.record_batch(
            list(np.unique(np.concatenate(hashes), return_counts=True)),
            names=["word", "count"],
        )


def _count_ngrams(
    texts: DataFrame, frequent: Broadcast, order: int, shards: int
) -> DataFrame:
    """A row for each shard: its n-grams, their `counts`, and the `spectra` of small counts for each length from 2."""

    def count(batches: Batches) -> Batches:
        ranks = pd.Index(frequent.value["word"])
        for chunk in iter_chunks(batches, size=BLOCK_BYTES):
            ngrams = BlockNgrams.of(
                encode_word_ids(chunk["text"], ranks), order, shards
            )
            counts = ngrams.words[0].holding(np.bincount(ngrams.of_token))
            yield pa.record_batch(
                {**encode_messages(ngrams), "counts": pack_varints(counts)}
            )

    def merge(messages: pa.Table) -> pa.Table:
        words, counts = sum_ngram_counts(
            decode_messages(messages, order), unpack_varints(messages["counts"]).values
        )
        by_length = [
            *(
                sum_ngram_counts(words[-length:], counts)[1]
                for length in range(2, order)
            ),
            counts,
        ]
        spectra = [
            int(np.sum(totals == count))
            for totals in by_length
            for count in range(MAX_DISCOUNTED_COUNT + 2)
        ]
        in_order = argsort_by_shard(np.zeros_like(counts), words[0])
        whole = sizes_to_offsets([len(counts)])
        packed = [
            pack_varints(RaggedArray(column[in_order], whole))
            for column in (*words, counts)
        ]
        return pa.table(
            [messages["shard"][:1], *packed, pa.array([spectra])],
            [*messages.column_names, "spectra"],
        )

    schema = f"{message_schema(order)}, counts binary"
    return (
        texts.mapInArrow(count, schema)
        .groupBy("shard")
        .applyInArrow(merge, f"{schema}, spectra array<long>")
    )


def _compute_context_weights(
    ngrams: DataFrame,
    shorter: DataFrame | None,
    length: int,
    summary: KatzSummary,
    frequent: Broadcast,
) -> DataFrame:
    """The `total` and `log_backoff` of each context of `length` words, given those of the contexts one word shorter."""

    def partial_sums(batches: Batches) -> Batches:
        for shard in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            words, counts = sum_ngram_counts(
                decode_messages(shard, summary.order)[-length - 1 :],
                unpack_varints(shard["counts"]).values,
            )
            lower = lookup_ngram_counts(words[1:], words, counts)
            if length == 1:
                lower = select_by_frequency(words[1], lower, frequent.value["count"])
            numbers, examples = distinct(ngram_keys(words[:-1]))
            context = [column[examples] for column in words[:-1]]
            yield pa.record_batch(
                {
                    "shard": assign_shards(context, summary.shards),
                    "context": ngram_keys(context),
                    "parent": ngram_keys(context[1:] or [np.zeros_like(examples)]),
                    "count": np.bincount(numbers, counts).astype(np.int64),
                    "freed": np.bincount(
                        numbers, counts - summary.discounted(length + 1, counts)
                    ),
                    "covered": np.bincount(numbers, summary.discounted(length, lower)),
                }
            )

    schema = "shard long, context long, parent long, count long, freed double, covered double"
    parts = ngrams.mapInArrow(partial_sums, schema)
    if shorter is None:
        parts = parts.withColumn("parent_total", lit(summary.word_total))
    else:
        parts = parts.join(
            shorter.selectExpr("context AS parent", "total AS parent_total"), "parent"
        )
    sums = parts.groupBy("shard", "context", "parent_total").agg(
        *(F.sum(name).alias(name) for name in ("count", "freed", "covered"))
    )
    return sums.selectExpr(
        "shard",
        f"{length} AS length",
        "context",
        "IF(freed > 0, count, count + 1) AS total",
        "log10(IF(freed > 0, freed, 1) / total) - log10((parent_total - covered) / parent_total) AS log_backoff",
    )
