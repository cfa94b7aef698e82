"""Tests for the data skew and graph traversal helpers, checked against brute-force results."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from fleetvitals.operators.alert_logs import alert_blocks
from fleetvitals.operators.graphs import connected_components, resolve_pointers
from fleetvitals.operators.skew import (
    chunk_number,
    running_max,
    running_sum,
    splittable_join,
    with_running_aggregates,
)
from tests.comparison import final_plan


@pytest.fixture
def large_data_session(spark):
    """Return a session with broadcast joins disabled and low AQE thresholds to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    return session


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(large_data_session):
    skewed_df = large_data_session.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    counts_df = skewed_df.groupBy("key").count()
    plans = []
    for joined_df in [
        skewed_df.join(counts_df, "key"),
        splittable_join(skewed_df, counts_df, ["key"]),
    ]:
        aggregated_df = joined_df.agg(F.sum("count"), F.max("payload"))
        assert aggregated_df.collect()[0][0] == 20_000**2 + 40_000
        plans.append(final_plan(aggregated_df))
    assert ["skew=true" in plan for plan in plans] == [False, True]


def test_large_log_is_processed_across_partitions(large_data_session):
    key_exprs = ["'s' AS site", "'1' AS snapshot", "'i' AS instance_name"]
    line_expr = "if(id % 5 = 0, '2025-03-01T00:00:00', md5(string(id))) AS line"
    blocks_df = alert_blocks(
        large_data_session.range(200_000).selectExpr(
            *key_exprs, "id AS line_no", line_expr
        )
    )
    rows = blocks_df.select(
        "block_no", "n_lines", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (block_no, 4) for block_no in range(1, 40_001)
    ]
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_running_aggregates_carry_across_chunks(spark):
    df = spark.range(-50, 150).selectExpr(
        "pmod(id, 2) AS key", "id", "pmod(id * id, 37) AS value"
    )
    aggregates = {"total": running_sum(col("value")), "peak": running_max(col("value"))}
    rows = (
        with_running_aggregates(
            df, ["key"], chunk_number(col("id"), 16), ["id"], **aggregates
        )
        .orderBy("id")
        .collect()
    )
    assert len(rows) == 200
    for key_rows in (rows[0::2], rows[1::2]):
        values = [row.value for row in key_rows]
        assert [row.total for row in key_rows] == list(accumulate(values))
        assert [row.peak for row in key_rows] == list(accumulate(values, max))


def test_long_chain_resolves_and_long_cycle_stays_unresolved(spark):
    pointers_df = spark.range(1, 601).selectExpr(
        "0 AS scope", "id AS node", "if(id = 301, 600, id - 1) AS target"
    )
    rows = resolve_pointers(pointers_df, ["scope"]).collect()
    assert len(rows) == 600
    assert {row.node: (row.target, row.depth) for row in rows if row.ended} == {
        n: (0, n) for n in range(1, 301)
    }


def test_connected_components_of_paths_with_random_node_ids(spark):
    nodes = random.Random(2).sample(range(1000), 130)
    paths = [nodes[:100], nodes[100:128], nodes[128:]]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    components = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    ).collect()
    assert sorted(components) == sorted(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )
