"""Iterative graph algorithms: connected components and temporal reachability.

Nodes that share a key are never joined pairwise, so even a hot key covering a third of all rows adds no per-row
cost. Each iteration is materialized to scratch storage, which truncates lineage and tolerates executor loss.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit

from quaybook.operators.joins import join_lookup
from quaybook.runtime.in_tasks import Batches, register_module_by_value
from quaybook.runtime.scratch import MaterializedResult, materialize, save

register_module_by_value(__name__)

# Approximate limit on the nodes a task holds in memory, regardless of partition size.
NODES_IN_MEMORY = 1_000_000

Node = str | bytes | int


def connected_components(links: DataFrame) -> DataFrame:
    """Compute connected components from (`node`, `link`) rows, where nodes that share a link are connected.

    Returns `node` and `group_id`, the minimum node of its component. The minimum nodes themselves are omitted.
    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014): the edge count never grows, and a chain converges in logarithmic time.
    Between steps, each task also contracts the edges in its own partition, which reduces the iteration count.
    """
    link_bounds = links.groupBy("link").agg(
        F.min("node").alias("low"), F.max("node").alias("high")
    )
    shared_links = materialize(link_bounds.filter("low < high").drop("high"))
    edges = join_lookup(
        links, shared_links, ["link"], "inner", salt_by=["node"]
    ).selectExpr("node AS high", "low")
    while True:
        edges = materialize(
            edges.filter("high > low")
            .distinct()
            .mapInArrow(_contract_local_edges, edges.schema)
        )
        # At convergence, every node is either a root (no smaller neighbour) or a leaf (degree 1).
        inner_nodes = save(
            edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
            .groupBy("node")
            .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
            .filter("least < node AND degree > 1")
        )
        if not inner_nodes.count:
            return edges.toDF("node", "group_id")
        edges = _small_star(_large_star(edges, inner_nodes.rows))


def _large_star(edges: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = join_lookup(
        edges,
        inner_nodes.selectExpr("node AS low", "least"),
        ["low"],
        "left",
        salt_by=["high"],
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    edges = materialize(edges)
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = join_lookup(edges, min_neighbours, ["high"], "inner", salt_by=["low"])
    return joined.selectExpr("IF(low = least, high, low) AS high", "least AS low")


def _contract_local_edges(batches: Batches) -> Batches:
    """Contract a partition's edges with union-find, linking each node to the minimum node of its local component."""
    parent: dict[Node, Node] = {}

    def find_root(node: Node) -> Node:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    def build_star_edges(schema: pa.Schema) -> pa.RecordBatch:
        nodes = list(parent)
        return pa.record_batch(
            {"high": nodes, "low": list(map(find_root, nodes))}, schema
        )

    for batch in batches:
        for edge in zip(
            batch["high"].to_pylist(), batch["low"].to_pylist(), strict=True
        ):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parent[high] = low
        if len(parent) >= NODES_IN_MEMORY:
            yield build_star_edges(batch.schema)
            parent.clear()
    if parent:
        yield build_star_edges(batch.schema)


def find_forward_reachable(nodes: DataFrame) -> DataFrame:
    """Return the nodes reachable from the seeds by breadth-first search, with the minimum hop count as `depth`.

    Expects a unique `node`, an orderable `position`, an array of `keys` and `is_seed`; other columns are
    preserved. A hop goes from a visited node to any node at a later position that shares a key with it.

    Nodes are indexed by key once, in key order. Each iteration looks up the keys of the current frontier
    and writes only those keys and the newly visited nodes.
    """
    saved_nodes = save(nodes)
    node_keys = saved_nodes.rows.select(
        "node", "position", "is_seed", explode("keys").alias("key")
    )
    index = materialize(
        node_keys.filter("NOT is_seed")
        .repartitionByRange("key", "node")
        .sortWithinPartitions("key")
    )
    frontiers = [save(saved_nodes.rows.filter("is_seed").withColumn("depth", lit(0)))]
    key_frontiers = []
    while frontiers[-1].count:
        # Expand each key from its earliest frontier position, unless it was already expanded from there or earlier.
        key_positions = frontiers[-1].rows.select(
            "position", explode("keys").alias("key")
        )
        earliest = key_positions.groupBy("key").agg(F.min("position").alias("earliest"))
        if key_frontiers:
            visited_keys = _read_all_passes(key_frontiers).toDF("passed_key", "passed")
            earliest = earliest.join(
                visited_keys,
                expr("key = passed_key AND passed <= earliest"),
                "left_anti",
            )
        key_frontiers.append(
            key_frontier := save(earliest, low=F.min("key"), high=F.max("key"))
        )
        if not key_frontier.count:
            break
        candidates = index.filter(
            col("key").between(
                key_frontier.metrics["low"], key_frontier.metrics["high"]
            )
        )
        matches = join_lookup(
            candidates, key_frontier, ["key"], "inner", salt_by=["node"]
        ).filter("position > earliest")
        new_nodes = (
            matches.select("node")
            .distinct()
            .join(_read_all_passes(frontiers), "node", "left_anti")
        )
        frontiers.append(
            save(
                saved_nodes.rows.join(new_nodes, "node", "left_semi").withColumn(
                    "depth", lit(len(frontiers))
                )
            )
        )
    return _read_all_passes(frontiers).drop("is_seed")


def _read_all_passes(results: list[MaterializedResult]) -> DataFrame:
    """Read the results of all iterations in a single scan, so the query plan does not grow with the depth."""
    return (
        results[0]
        .spark.read.schema(results[0].schema)
        .parquet(*(result.folder for result in results))
    )
