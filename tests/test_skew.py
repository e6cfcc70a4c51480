"""Tests that skew-aware operators return the same results as their standard equivalents."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, spark_partition_id, when, zeroifnull

from quaybook.operators import graphs, joins
from quaybook.operators.ordered import SEGMENT, PartitionedTimelines
from tests.building import make_df
from tests.comparing import get_query_plan, values


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    keys = (
        ["hot"] * 300 + ["warm"] * 40 + [f"key{rng.randrange(40)}" for _ in range(100)]
    )
    rows = [
        (key, number, rng.choice([None, None, 1, 5])) for number, key in enumerate(keys)
    ]
    return make_df(spark, "key string, number int, value int", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    spark, skewed, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 2)
    df = skewed.replace("warm", None)
    lookup_df = make_df(
        spark,
        "key string, label int",
        [("hot", 1), ("key7", 2), ("unused", 3), (None, 4)],
    )
    salted_df = joins.join_lookup(df, lookup_df, ["key"], how, salt_by=["number"])
    assert values(salted_df) == values(df.join(lookup_df, "key", how))


def test_join_spreads_hot_key_across_partitions(skewed, as_if_large):
    joined_df = joins.join_lookup(
        skewed, skewed.groupBy("key").count(), ["key"], "inner", salt_by=["number"]
    )
    assert max(Counter(values(joined_df.select(spark_partition_id()))).values()) < 150


def test_small_lookup_of_known_size_is_broadcast(spark, skewed):
    lookup_df = make_df(spark, "key string", [("hot",)])
    plan = get_query_plan(
        joins.join_lookup(skewed, lookup_df, ["key"], "left", salt_by=["number"])
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_prefilter_by_small_batch_avoids_shuffling_large_table(spark):
    filtered_df = joins.prefilter_by_batch_keys(
        spark.range(1000), spark.range(20_000_000), ["id"]
    )
    assert "hashpartitioning" not in get_query_plan(filtered_df)
    assert filtered_df.count() == 1000


def test_segmented_timelines_match_standard_windows(skewed, as_if_large):
    # A long run of nulls forces the previous value to be carried across several segments.
    df = skewed.withColumn("value", when(~col("number").between(20, 200), col("value")))
    timelines = (
        PartitionedTimelines.of(df, ["key"], ["number"])
        .with_previous("previous", col("value"))
        .with_total("total", zeroifnull("previous"))
    )
    window = Window.partitionBy("key").orderBy("number")
    expected_df = df.withColumn(
        "previous",
        last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    expected_df = expected_df.withColumn(
        "total", F.sum(zeroifnull("previous")).over(window)
    )
    assert values(timelines.rows, *expected_df.columns) == values(expected_df)
    assert len(set(values(timelines.rows.filter("key = 'hot'"), SEGMENT))) > 4


def test_connected_components_handles_long_chains_and_skewed_links(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(graphs, "NODES_IN_MEMORY", 10)
    nodes = [f"n{number}" for number in random.Random(4).sample(range(1000), 300)]
    chain = nodes[:150]
    clique = nodes[150:290]
    ring = nodes[290:]
    links = [
        (node, f"chain{index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [(node, "hot") for node in clique]
    links += [
        (node, f"ring{(index + offset) % len(ring)}")
        for index, node in enumerate(ring)
        for offset in (0, 1)
    ]
    links += [("alone", "own"), ("alone", "own"), ("😀", "pair"), ("\uffff", "pair")]
    expected = [
        (node, min(component))
        for component in (chain, clique, ring, ["😀", "\uffff"])
        for node in component
    ]
    components_df = graphs.connected_components(
        make_df(spark, "node string, link string", links)
    )
    assert values(components_df) == sorted(
        (node, min_node) for node, min_node in expected if node != min_node
    )


def reference_node_depths(nodes):
    depths = {}
    for node, _, keys, is_seed in sorted(nodes, key=lambda row: row[1]):
        candidates = [
            depths[other] + 1
            for other, _, other_keys, _ in nodes
            if other in depths and set(keys) & set(other_keys)
        ]
        if is_seed or candidates:
            depths[node] = 0 if is_seed else min(candidates)
    return sorted(depths.items())


@pytest.mark.parametrize("large", [False, True])
def test_forward_traversal_reaches_only_later_nodes(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(5)
    nodes = [
        (f"n{n}", 2 * n, [f"k{rng.randrange(90)}" for _ in range(n % 3)], n % 25 == 9)
        for n in range(100)
    ]
    nodes += [
        (f"chain{n}", 2 * n + 1, [f"c{n}", f"c{n + 1}"], n == 2) for n in range(8)
    ]
    nodes += [(f"crowd{n}", 2 * n + 101, ["hot"], n == 20) for n in range(60)]
    reachable_df = graphs.find_forward_reachable(
        make_df(
            spark,
            "node string, position int, keys array<string>, is_seed boolean",
            nodes,
        )
    )
    assert values(reachable_df, "node", "depth") == reference_node_depths(nodes)


def test_each_iteration_writes_only_its_frontier(spark, monkeypatch):
    written, save = [], graphs.save
    monkeypatch.setattr(
        graphs,
        "save",
        lambda df, **metrics: written.append(save(df, **metrics)) or written[-1],
    )
    nodes = [(f"chain{n}", n, [f"c{n}", f"c{n + 1}"], n == 0) for n in range(6)]
    nodes += [(f"apart{n}", n, [f"k{n}"], False) for n in range(500)]
    reachable_df = graphs.find_forward_reachable(
        make_df(
            spark,
            "node string, position int, keys array<string>, is_seed boolean",
            nodes,
        )
    )
    assert values(reachable_df, "depth") == list(range(6))
    assert max(saved.count for saved in written[1:]) <= 2
