"""Exact deduplication with an extendible hash index in a shared folder, using only DataFrame operations.

The index (Fagin et al., "Extendible Hashing", 1979) consists of two Parquet tables:

- `directory` has one slot per key prefix and maps each slot to a bucket, which covers a range of keys. An overflowing
  bucket is split on the next bit, and the directory doubles if that bucket is already at the global depth.
- `records` has one row per document, sorted by bucket and key. The task processing a bucket compares texts with the
  same key byte for byte and chains those that differ, so hash collisions never merge distinct texts. The head
  record of each text stores its bytes for comparison with later batches.

Splitting cannot separate duplicates of one text. A hot key that overflows a bucket on its own is salted across
overflow pages. Each page is processed independently, and only the pages' head records are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    first,
    least,
    length,
    lit,
    pmod,
    replace,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quaybook.llm.corpus import (
    document_sort_keys,
    apply_dedup_decisions,
    save_step,
    text_hash,
)
from quaybook.runtime.scratch import MaterializedResult, scratch_path, scratch_scope

ASCII_WHITESPACE = " \t\n\v\f\r"
BUCKET_BYTES = 2**20
# These two limits cap broadcast sizes. Beyond them, buckets exceed their target size but results are unaffected.
MAX_DEPTH = 22
MAX_OVERFLOWING_KEYS = 100_000

_KEY_BITS = 63
_RECORD_BYTES = 100


@dataclass(frozen=True)
class TextIndex:
    """Reader for an index written by `build_index`."""

    spark: SparkSession
    folder: str

    @property
    def directory(self) -> DataFrame:
        """One row per `slot`, with its `bucket` (minimum key), the local `depth` in bits, and the latest `batch`."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    @property
    def records(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/records")

    @property
    def latest_batch(self) -> int:
        return self.directory.first()["batch"]

    def decisions(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept, text_sha256 and text_hash for each row in the latest batch."""
        records = self.records
        heads = records.filter("page > 0 AND is_head")
        groups = heads.groupBy("key", "bytes").agg(
            F.sum("group_size").alias("total"),
            F.min(struct(*_dedup_sort_keys(), "page")).alias("best"),
        )
        page_groups = (
            heads.select("key", "bytes", "page", "link")
            .join(save_step(groups).rows, ["key", "bytes"])
            .drop("bytes")
        )

        latest = records.filter(col("batch") == self.latest_batch).withColumnRenamed(
            "is_head", "kept"
        )
        merge_exprs = {
            "keep_id": "best.doc_id",
            "group_size": "total",
            "kept": "kept AND page = best.page",
        }
        overflow_records = latest.filter("page > 0").join(
            page_groups, ["key", "page", "link"]
        )
        overflow_records = overflow_records.withColumns(
            {name: F.expr(expr) for name, expr in merge_exprs.items()}
        )
        columns = [
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
            "text_sha256",
            "text_hash",
        ]
        return (
            latest.filter("page = 0")
            .select(columns)
            .union(overflow_records.select(columns))
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows whose texts are equal after removing ASCII whitespace, and flag the row to keep in each group.

    Prefer the row with the most code points in its original text, then the lowest doc_id, with nulls last. Exactly
    one row per group is `kept`, even among identical rows. Null, empty and blank texts form one group. Other columns
    are ignored, and empty input produces empty output. See `TextIndex.decisions` for the output columns.
    """
    return build_index(docs, scratch_path(docs.sparkSession, "text-index")).decisions()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` flags as kept, preserving all columns."""
    return apply_dedup_decisions(docs, find_exact_duplicates(docs))


def build_index(
    docs: DataFrame,
    folder: str,
    *,
    earlier: TextIndex | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    hash_of: Callable[[Column], Column] = xxhash64,
) -> TextIndex:
    """Index a batch of documents in a new folder. Texts are read twice and shuffled once.

    If given, the `earlier` index is extended into the new folder without being modified. Documents it kept take
    precedence over new duplicates. `hash_of` maps text bytes to a 64-bit key and must be the same for all batches.
    """
    spark = docs.sparkSession
    batch_id = earlier.latest_batch + 1 if earlier else 0
    text = coalesce("text", lit(""))
    records = docs.select(
        lit(batch_id).alias("batch"),
        col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        length(text).alias("code_points"),
        lit(1).cast("long").alias("group_size"),
        reduce(replace, map(lit, ASCII_WHITESPACE), text).cast("binary").alias("bytes"),
    ).withColumn("key", shiftrightunsigned(hash_of(col("bytes")), 64 - _KEY_BITS))
    if earlier:
        records = records.union(
            earlier.records.filter("is_head").select(records.columns)
        )

    with scratch_scope(spark):
        # Cap each key's load at a quarter of a bucket, or the directory would keep doubling to isolate a hot key.
        key_loads = records.groupBy("key").agg(
            F.sum(length("bytes") + _RECORD_BYTES).alias("load")
        )
        key_stats = save_step(
            key_loads.withColumn("share", least("load", lit(bucket_bytes // 4))),
            total=F.sum("share"),
        )
        initial_directory = (
            earlier.directory
            if earlier
            else _build_uniform_directory(
                spark, (key_stats.metrics["total"] or 0) // bucket_bytes
            )
        )
        directory = _split_overflowing_buckets(
            save_step(initial_directory.select("slot", "bucket", "depth")),
            key_stats.rows,
            bucket_bytes,
        )
        hot_keys = (
            key_stats.rows.select(
                "key", ceil(col("load") / bucket_bytes).alias("pages")
            )
            .filter("pages > 1")
            .orderBy(desc("pages"), "key")
            .limit(MAX_OVERFLOWING_KEYS)
        )
        bucketed = (
            _assign_buckets(records, directory)
            .join(broadcast(hot_keys), "key", "left")
            .withColumn(
                "page",
                zeroifnull(1 + pmod(xxhash64("doc_id", spark_partition_id()), "pages")),
            )
        )
        save_step(
            _resolve_hash_collisions(
                bucketed.select("bucket", "page", *records.columns)
            ),
            f"{folder}/records",
        )
        save_step(
            directory.rows.withColumn("batch", lit(batch_id)), f"{folder}/directory"
        )
    return TextIndex(spark, folder)


def _dedup_sort_keys() -> list[Column]:
    return [col("batch"), (-col("code_points")).alias("brevity"), *document_sort_keys()]


def _resolve_hash_collisions(bucketed: DataFrame) -> DataFrame:
    """Repartition by bucket and page, number each key's distinct texts, and select each text's head record."""
    key_window = Window.partitionBy("bucket", "page", "key").orderBy("bytes")
    text_window = Window.partitionBy("bucket", "page", "key", "bytes").orderBy(
        *_dedup_sort_keys()
    )
    full_text_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = bucketed.repartition("bucket", "page").withColumns(
        {
            "is_head": row_number().over(text_window) == 1,
            "keep_id": first("doc_id").over(full_text_window),
            "group_size": F.sum("group_size").over(full_text_window),
        }
    )
    chained = ranked.withColumn("link", dense_rank().over(key_window))
    return chained.withColumns(
        {"text_sha256": sha2("bytes", 256), "bytes": when(col("is_head"), col("bytes"))}
    )


def _global_depth(directory: MaterializedResult) -> int:
    return directory.count.bit_length() - 1


def _assign_buckets(df: DataFrame, directory: MaterializedResult) -> DataFrame:
    with_slot = df.withColumn(
        "slot", shiftright("key", _KEY_BITS - _global_depth(directory))
    )
    return with_slot.join(broadcast(directory.rows), "slot", "left")


def _build_uniform_directory(spark: SparkSession, num_buckets: int) -> DataFrame:
    """Build a directory presized to a lower bound on the depth needed for `num_buckets` full buckets."""
    depth = min(max(num_buckets, 1).bit_length() - 1, MAX_DEPTH)
    slots = spark.range(2**depth, numPartitions=1).toDF("slot")
    return slots.withColumns(
        {"bucket": shiftleft("slot", _KEY_BITS - depth), "depth": lit(depth)}
    )


def _split_overflowing_buckets(
    directory: MaterializedResult, key_stats: DataFrame, bucket_bytes: int
) -> MaterializedResult:
    """Split buckets until each fits or reaches `MAX_DEPTH`. Key loads are pre-aggregated by their `MAX_DEPTH`-bit prefix."""
    suffix_bits = _KEY_BITS - MAX_DEPTH
    key_prefix = shiftleft(shiftright("key", suffix_bits), suffix_bits)
    prefix_loads = save_step(
        key_stats.groupBy(key_prefix.alias("key")).agg(F.sum("share").alias("share"))
    ).rows
    while True:
        bucket_loads = (
            _assign_buckets(prefix_loads, directory)
            .groupBy("bucket", "depth")
            .agg(F.sum("share").alias("load"))
        )
        overflowing = save_step(
            bucket_loads.filter(f"load > {bucket_bytes} AND depth < {MAX_DEPTH}"),
            deepest=F.max("depth"),
        )
        if not overflowing.count:
            return directory
        slots = directory.rows
        global_depth = _global_depth(directory)
        if overflowing.metrics["deepest"] == global_depth:
            slots = slots.withColumn(
                "slot", F.expr("explode(array(2 * slot, 2 * slot + 1))")
            )
            global_depth = global_depth + 1
        updated_slots = slots.join(
            overflowing.rows, ["bucket", "depth"], "left"
        ).selectExpr("slot", "IF(load IS NULL, depth, depth + 1) AS depth")
        min_key_expr = (
            f"shiftleft(shiftright(slot, {global_depth} - depth), {_KEY_BITS} - depth)"
        )
        directory = save_step(
            updated_slots.selectExpr("slot", f"{min_key_expr} AS bucket", "depth")
        )
