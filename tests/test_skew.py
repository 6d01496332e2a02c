"""Tests that Spark can apply skew join optimization when a single key holds a third of all rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyflow import MergeRule, Table, latest_per_key, upsert
from tallyflow.operators import graphs
from tallyflow.operators.clustering import range_partition_and_sort
from tallyflow.operators.peers import with_peer_aggregate, with_peer_rank
from tallyflow.storage import RollingCheckpoint, staged
from tests.comparing import get_query_plan

SPLIT_JOIN = "Join(skew=true)"


@pytest.fixture
def rows(spark, tmp_path, configure):
    """Return a DataFrame with a hot key, lowering the session thresholds so that AQE treats it as skewed."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    skewed_df = spark.range(1, 60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, -id) AS key", "id"
    )
    skewed_df.write.parquet(str(tmp_path / "rows"))
    return spark.read.parquet(str(tmp_path / "rows"))


def get_executed_plan(df):
    df.toArrow()
    return get_query_plan(df)


@pytest.fixture
def graph_plans(monkeypatch):
    plans = []
    original_store = RollingCheckpoint.store

    def capture_plan(checkpoint, df):
        plans.append(get_executed_plan(df))
        return original_store(checkpoint, df)

    monkeypatch.setattr(RollingCheckpoint, "store", capture_plan)
    return plans


def test_upsert_uses_skew_join_for_hot_target_key(rows):
    assert SPLIT_JOIN in get_executed_plan(
        upsert(rows, latest_per_key(rows, "key", "id"), MergeRule("key"))
    )


def test_merge_uses_skew_join_to_find_files_to_rewrite(
    spark, tmp_path, rows, monkeypatch
):
    table = Table(spark, str(tmp_path / "table"))
    plans = []

    def capture_plan(df, label):
        plans.append(get_executed_plan(df))
        return staged(df, label)

    table.append(
        rows.selectExpr("if(key = 0, repeat('hot', 900), string(key)) AS key", "id")
    )
    monkeypatch.setattr("tallyflow.sinks.table.staged", capture_plan)
    table.merge(latest_per_key(table.read(), "key", "id"), MergeRule("key"))
    (file_lookup_plan,) = (plan for plan in plans if "Join" in plan)
    assert SPLIT_JOIN in file_lookup_plan


def test_peer_aggregate_and_rank_use_skew_join_for_large_group(rows):
    assert SPLIT_JOIN in get_executed_plan(
        with_peer_aggregate(rows, "sum", F.sum("id"), ["key"])
    )
    assert SPLIT_JOIN in get_executed_plan(
        with_peer_rank(rows, "rank", F.abs("key"), ["key"])
    )


def test_follow_links_uses_skew_join_for_hub_node(rows, graph_plans):
    graphs.follow_links(latest_per_key(rows, "id", "key"), "id", "key")
    assert SPLIT_JOIN in graph_plans[0]


@pytest.mark.parametrize("hub", [0, 10**9])
def test_connected_components_uses_skew_join_regardless_of_hub_id(
    rows, graph_plans, hub
):
    graphs.connected_components(rows.replace(0, hub, "key"), "key", "id")
    assert SPLIT_JOIN in graph_plans[0]


def test_range_partitioning_splits_hot_key_across_partitions(rows):
    partition_sizes = [
        size
        for _, size in range_partition_and_sort(rows, ["key"], 16)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)
