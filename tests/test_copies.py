"""Tests for counting missing and unexpected rows. All values, including the invalid UTF-8, are synthetic."""

import random
from collections import Counter
from datetime import date

import pytest

from tallyflow.operators.compare import count_differences
from tests.comparing import to_multiset


def get_shuffle_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_comparing_distinct_rows_keeps_shuffle_small(spark):
    df = spark.range(100_000, numPartitions=2).selectExpr(
        "concat('place ', id div 3) AS place",
        "string(id % 3) AS kind",
        "string(id * 7 % 1000) AS total",
    )
    bytes_before = get_shuffle_bytes(spark)
    assert to_multiset(
        count_differences(df, df.replace("place 5", "elsewhere"))
    ) == to_multiset([(100_000, 3, 3)])
    assert 0 < get_shuffle_bytes(spark) - bytes_before < 8 * 200_000


@pytest.mark.parametrize(
    ("expected_count", "found_count"), [(900, 700), (0, 50), (50, 0), (0, 0)]
)
def test_counts_duplicates_across_batches(
    spark, configure, monkeypatch, expected_count, found_count
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr("tallyflow.operators.copies.BUCKET_BYTES", 4_000)
    rng = random.Random(7)
    texts = [None, "", "a", "a ", "ñ"]
    choices = (
        texts,
        texts,
        [None, 0, 2**63 - 1],
        [None, date(1500, 1, 1)],
        [None, True, False],
    )
    expected, actual = (
        [tuple(map(rng.choice, choices)) for _ in range(n)]
        for n in (expected_count, found_count)
    )
    schema = "`a.text` string, found string, bucket long, day date, flag boolean"
    counts_df = count_differences(
        spark.createDataFrame(expected, schema), spark.createDataFrame(actual, schema)
    )
    missing = Counter(expected) - Counter(actual)
    unexpected = Counter(actual) - Counter(expected)
    assert to_multiset(counts_df) == to_multiset(
        [(expected_count, missing.total(), unexpected.total())]
    )


@pytest.mark.parametrize(
    ("expected", "found", "differing"),
    [
        ("string(x'ff')", "string(x'fe')", 1),
        ("1", "1L", 0),
        ("0d", "double('-0.0')", 0),
        ("double('nan')", "double('nan')", 0),
        ("array('a', null)", "array(null, 'a')", 1),
    ],
)
def test_comparison_follows_spark_equality_semantics(spark, expected, found, differing):
    counts_df = count_differences(
        spark.sql(f"SELECT {expected} AS value"),
        spark.sql(f"SELECT 1, {found} AS value"),
    )
    assert to_multiset(counts_df) == to_multiset([(1, differing, differing)])
