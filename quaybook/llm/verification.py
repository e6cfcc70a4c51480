"""Verify near-duplicate candidates in bounded-size tasks without materializing candidate pairs.

Every candidate pair shares a comparison group (the `arena` column), initially its whole neighbourhood. Each task
processes one tile of a group and aligns two texts only if they are not already in the same cluster.

1. Hash-partition each group into blocks and replicate its most representative text, the pivot, to every block. This
   resolves all single-block groups, and dense clusters of any size.
2. Regroup sparse neighbourhoods, such as a long chain or several large clusters, by LSH bucket and repeat step 1 on
   the new groups.
3. Probe every block of a group with the texts still outside its largest cluster, so that no link is missed. Only
   this step can be superlinear: it costs the number of those texts times the number of blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from quaybook.llm.alignment import banded_edit_distance
from quaybook.llm.arrays import RaggedArray
from quaybook.llm.corpus import save_step
from quaybook.llm.order_minhash import OrderMinHash, hash_lowercase_words
from quaybook.operators.graphs import connected_components
from quaybook.operators.joins import join_lookup
from quaybook.runtime.scratch import MaterializedResult

_TILE_KEY = ("arena", "block", "visit")
_ROUNDING_TOLERANCE = 1e-9

_join_on_arena = partial(join_lookup, key=["arena"], how="inner", salt_by=["node"])


@dataclass(frozen=True)
class NearDuplicateVerifier:
    """Verifies near-duplicate candidates and clusters the confirmed matches.

    `texts` holds the `buckets` and `text` of each `node`. `block_words` is the target total weight of a block.
    """

    texts: DataFrame
    method: OrderMinHash
    block_words: int

    def labels(self, members: DataFrame) -> DataFrame:
        """Return a cluster `label` for each `node`. Nodes share a label exactly when verified links connect them.

        `members` holds each node's `neighbourhood`, `weight`, representativeness (`typical`) and buckets (`links`).
        """
        assignments = members.selectExpr(
            "xxhash64(neighbourhood) AS arena",
            "node",
            "node AS label",
            "weight",
            "typical",
        )
        assignments = self._merged(assignments, self._around_pivots(assignments))
        unresolved = self._unsettled(assignments)
        # With more probe partitions than bands, it is cheaper to replicate each text once per bucket.
        if unresolved.count and unresolved.metrics["most_visits"] > self.method.bands:
            sparse_groups = save_step(
                unresolved.rows.filter(col("visits") > self.method.bands)
            )
            to_regroup = _join_on_arena(
                assignments, sparse_groups, how="left_semi"
            ).join(members.select("node", "links"), "node")
            by_bucket = save_step(
                to_regroup.withColumn("arena", explode("links")).drop("links")
            ).rows
            unchanged = _join_on_arena(assignments, sparse_groups, how="left_anti")
            assignments = self._merged(
                unchanged.unionByName(by_bucket), self._around_pivots(by_bucket)
            )
            unresolved = self._unsettled(assignments)
        if unresolved.count:
            assignments = self._merged(
                assignments, _build_probe_tiles(assignments, unresolved)
            )
        return assignments.select("node", "label").distinct()

    def _around_pivots(self, assignments: DataFrame) -> DataFrame:
        """Build tiles that compare the nodes of each block with each other and with their group's pivot."""
        pivot = F.max(struct("typical", "node"))["node"].alias("pivot")
        layout = assignments.groupBy("arena").agg(
            self._blocks_for(F.sum("weight")).alias("blocks"), pivot
        )
        block_ids = when(
            col("node") == col("pivot"), _all_partition_ids("blocks")
        ).otherwise(array(_hash_partition_id("blocks")))
        partitioned = _join_on_arena(assignments, layout).withColumn(
            "block", explode(block_ids)
        )
        return partitioned.withColumns(
            {"visit": lit(0), "asks": lit(True), "answers": lit(True)}
        )

    def _unsettled(self, assignments: DataFrame) -> MaterializedResult:
        """Find the multi-block groups that still contain more than one cluster.

        Returns each group's largest cluster (`main`) and its numbers of `blocks` and probe partitions (`visits`).
        """
        cluster_weights = assignments.groupBy("arena", "label").agg(
            F.sum("weight").alias("weight")
        )
        group_stats = cluster_weights.groupBy("arena").agg(
            F.max(struct("weight", "label"))["label"].alias("main"),
            self._blocks_for(F.sum("weight")).alias("blocks"),
            self._blocks_for(F.sum("weight") - F.max("weight")).alias("visits"),
        )
        return save_step(
            group_stats.filter("blocks > 1 AND visits > 0"), most_visits=F.max("visits")
        )

    def _merged(self, assignments: DataFrame, tiles: DataFrame) -> DataFrame:
        """Compare the texts in each tile and relabel the assignments so that linked clusters share one label."""
        tile_rows = tiles.select(*_TILE_KEY, "node", "label", "asks", "answers")
        method = self.method
        texts_by_tile = tile_rows.join(self.texts, "node").groupBy(*_TILE_KEY)
        merges = texts_by_tile.applyInArrow(
            lambda tile: _find_tile_merges(tile, method), "label binary, target binary"
        )
        links = save_step(
            merges.selectExpr("explode(array(label, target)) AS node", "target AS link")
        ).rows
        joined = join_lookup(
            assignments,
            connected_components(links).toDF("label", "least"),
            ["label"],
            "left",
            salt_by=["node"],
        )
        return save_step(
            joined.withColumn("label", coalesce("least", "label")).drop("least")
        ).rows

    def _blocks_for(self, weight: Column) -> Column:
        return ceil(weight / self.block_words)


def _build_probe_tiles(
    assignments: DataFrame, unresolved: MaterializedResult
) -> DataFrame:
    """Build tiles that probe every block of a group with the nodes outside its largest cluster."""
    assignments = _join_on_arena(assignments, unresolved)
    probe_side = assignments.filter("label != main").withColumn(
        "block", explode(_all_partition_ids("blocks"))
    )
    probe_side = probe_side.withColumns(
        {"visit": _hash_partition_id("visits"), "asks": lit(True)}
    )
    build_side = assignments.withColumn("visit", explode(_all_partition_ids("visits")))
    build_side = build_side.withColumns(
        {"block": _hash_partition_id("blocks"), "asks": lit(False)}
    )
    return probe_side.unionByName(build_side).withColumn("answers", ~col("asks"))


def _hash_partition_id(count_column: str) -> Column:
    return pmod(xxhash64("node"), count_column)


def _all_partition_ids(count_column: str) -> Column:
    return sequence(lit(0), col(count_column) - 1)


def _find_tile_merges(tile: pa.Table, method: OrderMinHash) -> pa.Table:
    """Compare probe rows (`asks`) with build rows (`answers`) and return each merged `label` with its `target`."""
    labels = tile["label"].combine_chunks().dictionary_encode()
    old_ids = np.asarray(labels.indices)
    new_ids = _merge_verified_classes(tile, old_ids.copy(), method)
    merged_ids, first_indices = np.unique(
        old_ids[old_ids != new_ids], return_index=True
    )
    target_ids = new_ids[old_ids != new_ids][first_indices]
    return pa.table(
        {
            "label": labels.dictionary.take(merged_ids),
            "target": labels.dictionary.take(target_ids),
        }
    )


def _merge_verified_classes(
    tile: pa.Table, cluster_ids: np.ndarray, method: OrderMinHash
) -> np.ndarray:
    """Merge a tile's clusters in place along verified links, keeping the lower cluster ID in each merge."""
    words = hash_lowercase_words(tile["text"])
    shingles = method.labelled_shingles(words)
    sizes = shingles.sizes
    bitsets = _build_shingle_bitsets(shingles)
    buckets = RaggedArray.of_lists(tile["buckets"]).values.reshape(len(tile), -1)
    is_candidate = np.array(tile["answers"])
    min_shared = method.min_shared_buckets
    for row in np.flatnonzero(tile["asks"]):
        is_candidate[row] = False
        candidates = np.flatnonzero(is_candidate & (cluster_ids != cluster_ids[row]))
        candidates = candidates[
            (buckets[candidates] == buckets[row]).sum(axis=1) >= min_shared
        ]
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        jaccard = overlap / (sizes[candidates] + sizes[row] - overlap)
        ranked = candidates[
            np.argsort(-jaccard)[
                : np.count_nonzero(jaccard >= method.threshold - _ROUNDING_TOLERANCE)
            ]
        ]
        for candidate in ranked:
            if cluster_ids[candidate] == cluster_ids[row]:
                continue
            max_edits = int(
                (1 - method.threshold) * max(len(words[row]), len(words[candidate]))
                + _ROUNDING_TOLERANCE
            )
            if (
                banded_edit_distance(words[row], words[candidate], max_edits)
                is not None
            ):
                low, high = sorted((cluster_ids[row], cluster_ids[candidate]))
                cluster_ids[cluster_ids == high] = low
    return cluster_ids


def _build_shingle_bitsets(shingles: RaggedArray) -> np.ndarray:
    """Build one bitset per text, with a bit for each labelled shingle that occurs in more than one text."""
    _, shingle_ids, doc_counts = np.unique(
        shingles.values, return_inverse=True, return_counts=True
    )
    is_shared = (doc_counts > 1)[shingle_ids]
    word_index, bit_index = np.divmod(
        np.cumsum(doc_counts > 1, dtype=np.uint64)[shingle_ids[is_shared]],
        np.uint64(64),
    )
    bitsets = np.zeros((len(shingles), int(word_index.max(initial=0)) + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (shingles.rows[is_shared], word_index), np.uint64(1) << bit_index
    )
    return bitsets
