"""Test generic operators against brute-force references on small random datasets with a hot key, nulls and ties."""

import math
import random
import statistics
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    levenshtein,
    lit,
    rank,
    spark_partition_id,
    when,
)

from tallyflow.operators.combinations import SIDE, VALUE, find_combinations
from tallyflow.operators.compare import diff_snapshots
from tallyflow.operators.graphs import connected_components, follow_links
from tallyflow.operators.joins import repeat_rows
from tallyflow.operators.latest import latest_per_key
from tallyflow.operators.medians import exact_median
from tallyflow.operators.peers import with_peer_rank
from tallyflow.operators.reconcile import Breakdown, find_mismatched_combinations
from tallyflow.operators.sampling import stratified_sample
from tallyflow.operators.spelling import fuzzy_join
from tests.comparing import to_multiset

KEYS = ["hot"] * 5 + [None, "", *"abcdefgh"]


@pytest.fixture
def draw():
    return random.Random(7)


def max_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_latest_per_key_deduplicates_and_treats_null_as_oldest(spark, draw):
    data = [
        (draw.choice(KEYS), draw.choice([None, 1, 2]), n, draw.choice([None, "x"]))
        for n in range(200)
    ]
    df = spark.createDataFrame(
        data * 2, "`a.key` string, time int, id int, row_number string"
    )
    latest_by_key = {
        row[0]: row for row in sorted(data, key=lambda row: (row[1] or 0, row[2]))
    }
    assert to_multiset(latest_per_key(df, "A.KEY", ["time", "id"])) == to_multiset(
        latest_by_key.values()
    )


@pytest.mark.parametrize("crowded_above", [1, 5, 500])
def test_combinations_match_per_key_cartesian_product(spark, draw, crowded_above):
    data = [
        (draw.choice(KEYS), draw.choice("abc"), draw.randrange(12)) for _ in range(110)
    ]
    data += [("no c", draw.choice("ab"), draw.randrange(9)) for _ in range(20)] + [
        ("only b", "b", 1)
    ]
    df = spark.createDataFrame(data, f"key string, {SIDE} string, {VALUE} int")

    def get_values(key, side):
        return [row[2] for row in data if row[:2] == (key, side)] or [None]

    all_combinations = (
        (key, *values)
        for key in {row[0] for row in data}
        for values in product(*(get_values(key, side) for side in "abc"))
    )
    result = find_combinations(
        df, ["key"], list("abc"), expr("a IS DISTINCT FROM b"), crowded_above
    )
    assert to_multiset(result.rows) == to_multiset(
        row for row in all_combinations if row[1] != row[2]
    )


def test_row_fanout_is_balanced_across_partitions(spark):
    df = spark.range(1200).selectExpr(
        "0 AS key", f"if(id < 600, 'a', 'b') AS {SIDE}", f"id AS {VALUE}"
    )
    pairs = find_combinations(df, ["key"], ["a", "b"], lit(True))
    partition_sizes = [
        size for _, size in pairs.rows.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600 * 600 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )
    repeated_df = repeat_rows(
        spark.sql("VALUES ('one', 1L), ('many', 5001L) AS t(key, times)"),
        "times",
        chunk=100,
    )
    assert to_multiset(repeated_df) == Counter({("one",): 1, ("many",): 5001})
    assert max_partition_share(repeated_df) < 0.3


def test_count_and_take_do_not_materialize_all_combinations(spark):
    before_df, after_df = (
        spark.range(100_000).selectExpr("'hot' AS key", f"'{value}' AS value")
        for value in "12"
    )
    diff = diff_snapshots(before_df, after_df, ["key"], col("value"), "0")
    assert diff.count() == 10**10
    assert [row.asDict() for row in diff.take(3)] == [
        {"key": "hot", "before": "1", "after": "2"}
    ] * 3


@pytest.mark.parametrize("size", [0, 12, 500])
def test_diff_snapshots_matches_full_outer_join(spark, draw, size):
    def make_snapshot(row_count):
        values = [None, "0", "0.0", *map(str, range(1, row_count // 3))]
        data = [
            (draw.choice([*KEYS, str(n)]), draw.choice(values))
            for n in range(row_count)
        ]
        return spark.createDataFrame(data, "key string, value string")

    before_df = make_snapshot(size)
    after_df = make_snapshot(size + 9)
    joined_df = (
        before_df.toDF("key", "a")
        .join(after_df.toDF("key", "b"), "key", "full_outer")
        .fillna("0", ["a", "b"])
    )
    assert to_multiset(
        diff_snapshots(before_df, after_df, ["key"], col("value"), "0").rows
    ) == to_multiset(joined_df.filter("a != b"))


@pytest.mark.parametrize(("size", "tolerance"), [(40, 0), (300, 0), (300, 1)])
def test_mismatched_combinations_equal_chained_joins(spark, draw, size, tolerance):
    data = [
        (
            draw.choice(KEYS),
            draw.choice("tmwx"),
            draw.choice([None, 0.1, 0.2, 0.3, 1.0, 2.0]),
        )
        for _ in range(size)
    ]
    data += [
        ("sound", "t", 3.0),
        ("off", "t", 9.0),
        *product(["sound", "off"], "mw", [1.5]),
    ]
    df = spark.createDataFrame(data, "key string, kind string, value double")
    total_df, men_df, women_df = (
        df.filter(col("kind") == kind).select("key", col("value").alias(kind))
        for kind in "tmw"
    )
    expected_df = (
        total_df.join(men_df, "key")
        .join(women_df, "key")
        .withColumn("sum", expr("m + w"))
    )
    breakdown = Breakdown("kind", "t", {"men": "m", "women": "w"})
    mismatches = find_mismatched_combinations(
        df, ["key"], breakdown, col("value"), tolerance
    )
    assert to_multiset(mismatches.rows) == to_multiset(
        expected_df.filter(f"abs(sum - t) > {tolerance}")
    )


def test_peer_rank_matches_window_rank(spark, draw):
    values = [
        None,
        0.0,
        -0.0,
        math.inf,
        -math.inf,
        1e300,
        *(draw.gauss(0, 3) for _ in range(150)),
    ]
    data = [(draw.choice(KEYS), draw.choice(values)) for _ in range(400)]
    df = spark.createDataFrame(data, "key string, x double")
    expected_rank = when(
        col("x").isNotNull(), rank().over(Window.partitionBy("key").orderBy(desc("x")))
    )
    assert to_multiset(with_peer_rank(df, "rank", col("x"), ["key"])) == to_multiset(
        df.withColumn("rank", expected_rank)
    )


@pytest.mark.parametrize("accuracy", [10, 50, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, draw, accuracy):
    data = [
        (draw.choice(KEYS), draw.choice([draw.expovariate(1), 0.5]))
        for _ in range(3000)
    ]
    data += [
        ("one", 4.0),
        ("two", 1.0),
        ("two", 2.0),
        *(("spread", draw.random()) for _ in range(1000)),
    ]
    df = spark.createDataFrame([*data, ("none", None)], "key string, x double")
    expected = {
        key: statistics.median(x for row_key, x in data if row_key == key)
        for key in {key for key, _ in data}
    }
    assert (
        dict(exact_median(df, ["key"], col("x"), "median", accuracy).collect())
        == expected
    )


def test_stratified_sample_has_exact_quotas_and_is_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id > 20000 THEN -1 WHEN id > 0 THEN int(sqrt(id)) END AS s"
    )
    sample = to_multiset(stratified_sample(df, ["s"], "id", 100))
    stratum_sizes = dict(df.groupBy("s").count().collect())
    assert Counter((s, size) for _, s, size in sample) == {
        (s, n): math.ceil(n / 100) for s, n in stratum_sizes.items()
    }
    assert sample == to_multiset(stratified_sample(df.repartition(7), ["s"], "id", 100))
    assert sample != to_multiset(stratified_sample(df, ["s"], "id", 100, seed=1))
    assert 30 < sum(20_000 < row_id < 25_000 for row_id, _, _ in sample) < 70


@pytest.mark.parametrize("crowded_above", [0, 32])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, draw, crowded_above):
    def make_words_df(column_name):
        words = {
            "".join(draw.choices("aañ😀", k=draw.randrange(12))) for _ in range(250)
        }
        return spark.createDataFrame(
            [(0, word, word) for word in words],
            f"area int, {column_name} string, text string",
        )

    query_df = make_words_df("asked")
    reference_df = make_words_df("known")
    all_pairs_df = query_df.join(reference_df, "area").select(
        "asked", "known", levenshtein("asked", "known").alias("distance")
    )
    matches_df = fuzzy_join(query_df, reference_df, ["area"], crowded_above).select(
        *all_pairs_df.columns
    )
    assert to_multiset(matches_df.distinct()) == to_multiset(
        all_pairs_df.filter("distance <= 2")
    )


def test_follow_links_handles_long_chains_and_cycles(spark, draw):
    links = {node: node + 1 for node in range(300)} | {
        node: draw.randrange(400, 520) for node in range(400, 500)
    }
    links |= {600: 601, 601: 602, 602: 601, 700: 700}

    def find_terminal_node(node):
        for hops in range(len(links) + 1):
            if node not in links:
                return node, hops
            node = links[node]
        return None, None

    result_df = follow_links(
        spark.createDataFrame(list(links.items()), "a int, b int"), "a", "b"
    )
    assert to_multiset(result_df) == to_multiset(
        (node, *find_terminal_node(node)) for node in links
    )


def test_connected_components_are_labelled_by_minimum_node_id(spark, draw):
    chain = draw.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(900, 960)),
        (5000, 5000),
    ]
    edges += [(draw.randrange(300, 500), draw.randrange(300, 500)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        spark.createDataFrame([*edges, (1, None)], "a int, b int"), "a", "b"
    )
    assert to_multiset(result_df) == to_multiset(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
