"""Tests for diffing consecutive periods when the input exceeds the target row count per task."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyflow.jobs.quality import sql, years
from tallyflow.operators import compare
from tests.comparing import assert_matches_sql, to_multiset


@pytest.mark.parametrize(
    ("key_count", "repeats"), [(3_000, 1), (12_000, 1), (3_000, 20_000)]
)
def test_aggregation_partition_sizes_are_bounded(
    spark, monkeypatch, key_count, repeats
):
    partition_sizes = []
    original_aggregate = compare.latest_by_category

    def record_partition_sizes(tagged_df, *args):
        partition_sizes.extend(
            size
            for _, size in tagged_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_aggregate(tagged_df, *args)

    monkeypatch.setattr(compare, "ROWS_PER_TASK", 1_000, raising=False)
    monkeypatch.setattr(compare, "latest_by_category", record_partition_sizes)
    unique_keys_df = spark.range(2 * key_count, numPartitions=1).selectExpr(
        "id % 2", "id div 2", "bigint(id = 15)", "id"
    )
    hot_key_df = spark.range(2 * repeats, numPartitions=1).selectExpr(
        "id % 2", "null", "id", "-id"
    )
    df = unique_keys_df.union(hot_key_df).toDF("year", "key", "people", "line")
    changes_df = compare.diff_consecutive_periods(
        df, "year", [0, 1], ["key"], col("people"), col("line")
    )
    assert to_multiset(changes_df) == to_multiset(
        [(1, 7, "changed", 0, 1, 1), (1, None, "changed", 0, 1, 1)]
    )
    assert max(partition_sizes) < 1_500


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (years.typed_year_changes, sql.TYPED_CHANGES),
        (years.change_breakdown, sql.CHANGE_BREAKDOWN),
    ],
    ids=["changes", "breakdown"],
)
def test_changes_match_reference_sql_with_many_partitions(
    spark, awkward_dir, monkeypatch, job, definition
):
    monkeypatch.setattr(compare, "ROWS_PER_TASK", 30)
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, definition)
