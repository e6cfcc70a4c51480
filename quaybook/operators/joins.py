"""Join helpers optimized for small batches and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quaybook.operators.columns import select_by_name
from quaybook.runtime.scratch import MaterializedResult, save

# Roughly tens of megabytes for narrow rows of keys and other short values.
MAX_BROADCAST_ROWS = 100_000
ROWS_PER_SLICE = 250_000
# Cap the number of salted keys to bound the broadcast size. Any other key has under 1/10,000 of the
# rows and is joined without salting.
MAX_SALTED_KEYS = 10_000


def can_broadcast(spark: SparkSession, rows: int) -> bool:
    """Check whether this many narrow rows fit the broadcast limit and the session has broadcast joins enabled."""
    return rows <= MAX_BROADCAST_ROWS and not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def prefilter_by_batch_keys(
    batch: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter the table to the batch's keys ahead of a left or anti join from the batch.

    Those joins cannot broadcast their left side, so they would shuffle a huge table for a small batch. This
    semi join lets Spark broadcast the batch's keys. If there are too many, the next join reuses its shuffle.
    """
    return table.join(select_by_name(batch, key), list(key), "left_semi")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | MaterializedResult,
    key: Sequence[str],
    how: str,
    *,
    salt_by: Sequence[str],
) -> DataFrame:
    """Join `rows` to a narrow lookup with one row per key, handling skew. Supports inner, left, semi and anti joins.

    The lookup is materialized and counted first, then broadcast if it is small enough. Otherwise, the rows of each
    hot key are salted by the `salt_by` columns, and its lookup row is replicated to every salt bucket. Unlike adaptive
    query execution, this also works when an aggregation on the key follows. Salting reads `rows` twice, so it should
    be cheap to compute or materialized.
    """
    materialized_lookup = (
        lookup if isinstance(lookup, MaterializedResult) else save(lookup)
    )
    if can_broadcast(rows.sparkSession, materialized_lookup.count):
        return rows.join(broadcast(materialized_lookup.rows), list(key), how)

    key_hash = xxhash64(*key)
    hot_keys = (
        rows.groupBy(key_hash.alias("_fingerprint"))
        .agg(ceil(count("*") / ROWS_PER_SLICE).alias("_slices"))
        .filter("_slices > 1")
        .orderBy(desc("_slices"), "_fingerprint")
        .limit(MAX_SALTED_KEYS)
    )
    num_buckets = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.withColumn("_fingerprint", key_hash).join(
            broadcast(hot_keys), "_fingerprint", "left"
        )
        return with_bucket_counts.withColumn("_salt", salt).drop(
            "_fingerprint", "_slices"
        )

    salted_rows = add_salt(rows, pmod(xxhash64(*salt_by), num_buckets))
    replicated_lookup = add_salt(
        materialized_lookup.rows, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_rows.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")
