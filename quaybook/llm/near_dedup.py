"""Near-duplicate detection, with Order MinHash for candidate generation and banded alignment for verification.

Two texts match if both of these measures, computed over their lowercased words, reach the threshold: the Jaccard
similarity of their occurrence-labelled shingles, and their edit similarity, 1 - edits / word count of the longer text.
A duplicate class is a connected component of the match graph. No step enumerates all pairs in a bucket, and bucket
sizes are not capped:

1. Texts with identical word sequences are deduplicated into one node, and each node is sketched.
2. A candidate pair shares at least n buckets, so it shares one that is not among either node's n - 1 largest (prefix
   filtering). The remaining buckets connect the nodes into neighbourhoods. This prunes boilerplate-only buckets.
3. Texts are fetched only for the candidate nodes, and `verification` compares them.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from quaybook.llm.arrays import iter_chunks
from quaybook.llm.corpus import (
    DOCUMENT_KEY,
    document_sort_keys,
    apply_dedup_decisions,
    save_step,
    select_texts,
)
from quaybook.llm.order_minhash import OrderMinHash, hash_lowercase_words
from quaybook.llm.verification import NearDuplicateVerifier
from quaybook.operators.graphs import connected_components
from quaybook.operators.joins import join_lookup
from quaybook.runtime.in_tasks import Batches
from quaybook.runtime.scratch import scratch_path, scratch_scope

BLOCK_WORDS = 250_000

# Fixed per-text overhead, in words, which limits the number of short texts in a block.
_TEXT_WEIGHT = 100


def find_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Assign each row to a duplicate class, returning `doc_id`, `class_id`, `class_size`, `kept` and `text_hash`.

    `class_id` is the smallest `doc_id` in the class (nulls last). Exactly one row with that id is marked `kept`, even
    among identical rows. A text shorter than a shingle matches only texts with the same words, so null, empty and
    blank texts form one class. Other columns are ignored, and empty input returns no rows. `block_words` limits
    per-task memory and does not affect the result.
    """

    def compute_sketches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            words = hash_lowercase_words(chunk["text"])
            columns = {
                "node": pa.array(
                    [xxhash.xxh3_128_digest(word_hashes) for word_hashes in words],
                    pa.binary(),
                ),
                "weight": words.sizes + _TEXT_WEIGHT,
                "buckets": minhash.buckets(minhash.labelled_shingles(words)).to_lists(),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in DOCUMENT_KEY} | columns
            )

    texts = select_texts(docs)
    output_path = scratch_path(docs.sparkSession)
    sketches = texts.mapInArrow(
        compute_sketches,
        "doc_id long, text_hash long, node binary, weight long, buckets array<long>",
    )
    with scratch_scope(docs.sparkSession):
        rows = save_step(sketches.withColumn("row", monotonically_increasing_id())).rows
        nodes = save_step(rows.drop("row").dropDuplicates(["node"])).rows
        members = save_step(
            nodes.join(
                _find_candidate_neighbourhoods(nodes, minhash.min_shared_buckets),
                "node",
            )
        ).rows
        labels = NearDuplicateVerifier(
            _fetch_member_texts(members, texts), minhash, block_words
        ).labels(members)
        return save_step(_assign_duplicate_classes(rows, labels), output_path).rows


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row per duplicate class, as selected by `find_near_duplicates`, preserving all columns."""
    return apply_dedup_decisions(docs, find_near_duplicates(docs, minhash))


def _find_candidate_neighbourhoods(
    nodes: DataFrame, min_shared_buckets: int
) -> DataFrame:
    """Return each candidate node's `neighbourhood`, `links` (retained buckets) and `typical` (shared bucket size sum)."""
    node_buckets = nodes.select("node", explode("buckets").alias("link"))
    shared_buckets = save_step(
        node_buckets.groupBy("link").count().filter("count > 1")
    ).rows
    buckets_by_size = sort_array(collect_list(struct("count", "link")))["link"]
    # Both join sides come directly from a shuffle, so AQE can split a skewed bucket without counting it again.
    candidates = (
        node_buckets.join(shared_buckets, "link")
        .groupBy("node")
        .agg(buckets_by_size.alias("links"), F.sum("count").alias("typical"))
        .filter(size("links") >= min_shared_buckets)
    )
    candidates = save_step(
        candidates.withColumn(
            "links", F.slice("links", 1, size("links") - min_shared_buckets + 1)
        )
    ).rows
    components = connected_components(
        candidates.select("node", explode("links").alias("link"))
    )
    with_roots = components.union(
        components.select("group_id").distinct().select("group_id", "group_id")
    )
    return with_roots.toDF("node", "neighbourhood").join(candidates, "node")


def _fetch_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    member_texts = texts.join(
        members, [texts[name].eqNullSafe(members[name]) for name in DOCUMENT_KEY]
    )
    return save_step(
        member_texts.select("node", "buckets", "text").dropDuplicates(["node"])
    ).rows


def _assign_duplicate_classes(rows: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = join_lookup(rows, labels, ["node"], "left", salt_by=["row"])
    labelled = save_step(
        labelled.select(*DOCUMENT_KEY, "row", coalesce("label", "node").alias("label"))
    ).rows
    classes = labelled.groupBy("label").agg(
        F.min(struct(*document_sort_keys(), "row")).alias("best"),
        count("*").alias("size"),
    )
    return join_lookup(
        labelled, classes, ["label"], "inner", salt_by=["row"]
    ).selectExpr(
        "doc_id",
        "best.doc_id AS class_id",
        "size AS class_size",
        "row = best.row AS kept",
        "text_hash",
    )
