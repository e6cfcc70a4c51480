"""A Bloom filter over content hashes, stored as a DataFrame so it never has to fit on a single machine.

Each hash sets a few bits of one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007), so building is a `bit_or` aggregate and probing is an equi-join. At two bytes per hash,
the false positive rate is about 1 in 250, and there are no false negatives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    equal_null,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

HASHES_PER_WORD = 4
BITS_PER_HASH = 6
# Pack this many words into each row to keep the index storage overhead negligible.
WORDS_PER_BLOCK = 64


def build_filter(hashes: DataFrame) -> DataFrame:
    """Build a Bloom filter over `content_hash`, with columns `block`, `words` and the total `block_count`."""
    block_count = hashes.count() // (HASHES_PER_WORD * WORDS_PER_BLOCK) + 1
    word_indices = sequence(lit(0), lit(WORDS_PER_BLOCK - 1))
    return (
        _add_filter_positions(hashes, block_count)
        .groupBy("block", "place")
        .agg(bit_or("mask").alias("bits"))
        .groupBy("block")
        .agg(map_from_entries(collect_list(struct("place", "bits"))).alias("filled"))
        .select(
            "block",
            transform(
                word_indices, lambda i: coalesce(try_element_at("filled", i), lit(0))
            ).alias("words"),
            lit(block_count).cast("long").alias("block_count"),
        )
    )


def probe_filter(bloom_filter: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add `maybe_known` to the candidates (one per `content_hash`). False means definitely not in the filter."""
    size_row = bloom_filter.select("block_count").first()
    probes = _add_filter_positions(
        candidates, size_row.block_count if size_row else 1
    ).join(bloom_filter, "block", "left")
    all_bits_set = equal_null(get("words", "place").bitwiseAND(col("mask")), "mask")
    return probes.select(*candidates.columns, all_bits_set.alias("maybe_known"))


def _add_filter_positions(hashes: DataFrame, block_count: int) -> DataFrame:
    """Add each hash's `block`, word index within the block (`place`) and bit `mask` within the word."""

    def hash_bucket(seed: str, num_buckets: int) -> Column:
        return pmod(xxhash64(lit(seed), "content_hash"), num_buckets)

    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, hash_bucket(f"bit {bit}", 64).cast("int"))
        for bit in range(BITS_PER_HASH)
    )
    return hashes.withColumns(
        {
            "block": hash_bucket("block", block_count),
            "place": hash_bucket("place", WORDS_PER_BLOCK).cast("int"),
            "mask": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
        }
    )
