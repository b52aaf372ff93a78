from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bindledger.llm.frames import (
    bounded_sample,
    split_into_tiles,
    assign_tiles,
    with_stored_order,
    with_prefix_sums,
)
from bindledger.llm.groups import spanning_edges
from tests.llm.support import reference_connected_components
from tests.support import settings


def test_prefix_sums_accumulate_across_partitions(spark):
    df = spark.range(500).withColumn("value", F.col("id") % 7)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = (
            with_prefix_sums(df, [F.desc("id")], before=F.col("value"))
            .orderBy(F.desc("id"))
            .collect()
        )
    assert [row.before for row in totals] == [
        0,
        *accumulate(row.value for row in totals[:-1]),
    ]


def test_hot_bucket_is_split_into_bounded_tiles(spark):
    entries = spark.range(3000).selectExpr(
        "if(id < 2000, 0, id) AS bucket", "id AS member"
    )
    tiles = split_into_tiles(entries, 100).collect()
    assert sorted(member for tile in tiles for member in tile.members) == list(
        range(3000)
    )
    assert max(len(tile.members) for tile in tiles) < 150


def test_tile_assignment_is_the_same_with_and_without_broadcast(spark):
    entries = spark.range(3000).selectExpr(
        "if(id < 2000, id % 2, id) AS bucket", "id AS member"
    )
    shuffled, broadcast = (
        sorted(assign_tiles(entries, 100, broadcast_limit).collect())
        for broadcast_limit in (0, 2)
    )
    assert len(shuffled) == 3000 and shuffled == broadcast


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(5000).repartition(num_partitions), "id", 50, 1)
        for num_partitions in (1, 7)
    ]
    assert len(samples[0]) == 50 and samples[0] == samples[1]


@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15)), max_size=40))
def test_spanning_edges_connect_each_node_to_its_component_minimum(edges):
    roots, leaves = spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(zip(leaves, roots)) == {
        node: root for node, root in components.items() if node != root
    }


@pytest.mark.parametrize("max_broadcast_files", [0, 100])
def test_stored_order_distinguishes_same_named_files_across_directories(
    spark, out, max_broadcast_files
):
    spark.range(0, 30, 1, 1).selectExpr("id", "id div 10 AS shard").write.partitionBy(
        "shard"
    ).parquet(out)
    numbered = with_stored_order(spark.read.parquet(out), "step", max_broadcast_files)
    assert sorted(numbered.select("id", "step").collect()) == [
        (i, i) for i in range(30)
    ]
