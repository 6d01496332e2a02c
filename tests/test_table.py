"""Tests for atomic appends, overwrites, merges and compaction on keyed tables."""

import random
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name, udf

from tallyflow import FileFamily, MergeRule, Table, WriteId
from tallyflow.errors import (
    AmbiguousMergeError,
    DeclarationError,
    MissingInputError,
    SchemaError,
)
from tests.comparing import to_multiset

BY_KEY = MergeRule("key")
COLUMNS = ("key", "value")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


@pytest.fixture
def rows(spark):
    def make_df(*values, schema="key string, value int"):
        return spark.createDataFrame(list(values), schema)

    return make_df


def test_missing_table_cannot_be_read(table):
    assert not table.exists()
    with pytest.raises(MissingInputError):
        table.read()


def test_append_creates_the_table_and_matches_columns_by_name(table, rows):
    table.append(rows(("a", 1)))
    table.append(rows((1, "a"), schema="VALUE int, key string"))
    assert table.read().columns == ["key", "value"]
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("a", 1)])


def test_upcasts_narrower_numeric_types_and_rejects_wider_types(table, rows):
    table.append(rows(("a", 1)))
    table.append(rows(("b", 2), schema="key string, value tinyint"))
    table.merge(rows(("a", 3), schema="key string, value smallint"), BY_KEY)
    with pytest.raises(SchemaError, match="value is bigint instead of int"):
        table.append(rows(("c", 4), schema="key string, value bigint"))
    assert to_multiset(table.read()) == to_multiset([("a", 3), ("b", 2)])


def test_empty_table_preserves_schema(table, rows):
    table.merge(rows(), BY_KEY)
    table.merge(rows(), BY_KEY)
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    table.merge(rows(("a", 1)), BY_KEY)
    assert to_multiset(table.read()) == to_multiset([("a", 1)])


@pytest.mark.parametrize(
    "schema",
    ["key string", "key string, value date", "key string, value int, note string"],
)
def test_rejects_incompatible_schema(table, rows, schema):
    table.append(rows(("a", 1)))
    with pytest.raises(SchemaError):
        table.append(rows(schema=schema))
    with pytest.raises(SchemaError):
        table.merge(rows(schema=schema), BY_KEY)
    assert to_multiset(table.read()) == to_multiset([("a", 1)])


@pytest.mark.parametrize(
    "change", [Table.append, Table.overwrite, lambda table, df: table.merge(df, BY_KEY)]
)
def test_task_failure_during_write_leaves_table_unchanged(spark, table, rows, change):
    table.append(rows(("1", 1)))
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "string(id) AS key", "if(id = 7, raise_error('x'), 0) AS value"
    )
    with pytest.raises(PySparkException):
        change(table, failing_df)
    assert to_multiset(table.read()) == to_multiset([("1", 1)])


def test_merge_succeeds_after_task_retries(spark, table, rows):
    @udf("int")
    def fail_on_first_attempt(value):
        if value % 10 == 9 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the machine went down")
        return value

    table.append(rows(("1", -1), ("kept", -1)))
    table.merge(
        spark.range(20, numPartitions=2)
        .select(expr("string(id)"), fail_on_first_attempt("id"))
        .toDF(*COLUMNS),
        BY_KEY,
    )
    assert to_multiset(table.read()) == to_multiset(
        [("kept", -1), *((str(i), i) for i in range(20))]
    )


def test_unused_files_lists_only_unreferenced_data_files(tmp_path, table, rows):
    table.append(rows(("a", 1), ("b", 2)).repartition(2))
    table.merge(rows(("a", 3)), BY_KEY)
    unused_files = {Path(path).name for path, _, _ in table.unused_files().collect()}
    active_files = {Path(path).name for path in table.data_files()}
    assert (
        unused_files
        and unused_files
        == {path.name for path in tmp_path.rglob("part-*")} - active_files
    )


def test_overwrite_can_read_from_target_and_preserves_reader_snapshots(table, rows):
    table.append(rows(("a", 1), (None, 2)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.dropna())
    assert (table.read().count(), snapshot_df.count()) == (1, 2)


@pytest.mark.parametrize(
    ("null_safe", "null_rows"), [(False, [(None, 4), (None, 7)]), (True, [(None, 7)])]
)
def test_merge_upserts_and_preserves_unmatched_target_rows(
    table, rows, null_safe, null_rows
):
    table.append(rows(("twice", 1), ("twice", 2), ("kept", 3), (None, 4)))
    table.merge(
        rows(("twice", None), ("new", 6), (None, 7)),
        MergeRule("key", null_safe=null_safe),
    )
    assert to_multiset(table.read()) == to_multiset(
        [("twice", None), ("twice", None), ("kept", 3), ("new", 6), *null_rows]
    )


def test_merge_requires_keys_and_rejects_multiple_source_matches(table, rows):
    with pytest.raises(DeclarationError):
        MergeRule([])
    table.append(rows(("a", 1)))
    with pytest.raises(AmbiguousMergeError):
        table.merge(rows(("a", 2), ("a", 3)), BY_KEY)
    assert to_multiset(table.read()) == to_multiset([("a", 1)])


def test_schema_evolution_adds_new_columns_and_preserves_omitted_columns(table, rows):
    table.append(rows(("a", 1)))
    table.append(rows(("b", 2)))
    table.merge(
        rows(("a", "x"), ("c", "y"), schema="key string, note string"),
        MergeRule("key", widen=True),
    )
    assert to_multiset(table.read()) == to_multiset(
        [("a", 1, "x"), ("b", 2, None), ("c", None, "y")]
    )


def test_versioned_merge_ignores_older_rows(table, rows):
    table.append(rows(("a", 5), ("b", 5), ("c", None)))
    table.merge(
        rows(("a", 4), ("b", 6), ("c", 0)), MergeRule("key", version_by="value")
    )
    assert to_multiset(table.read()) == to_multiset([("a", 5), ("b", 6), ("c", 0)])


def test_merge_applies_delete_condition(table, rows):
    rule = MergeRule("key", delete_when="value = 0")
    table.merge(rows(("a", 1), ("b", 1), ("c", 0)), rule)
    table.merge(rows(("a", 0), ("d", 0), ("e", None)), rule)
    assert to_multiset(table.read()) == to_multiset([("b", 1), ("e", None)])


def test_merge_rewrites_only_files_with_matching_keys(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), partition_by="key")
    table.append(rows(("a b%:", 1), ("c/ñ", 2), (None, 3)))
    files_before = set(table.data_files())
    table.merge(rows(("c/ñ", 4)), BY_KEY)
    assert len(files_before & set(table.data_files())) == 2
    assert to_multiset(table.read()) == to_multiset(
        [("a b%:", 1), ("c/ñ", 4), (None, 3)]
    )


def test_merge_prunes_partitions_outside_source_key_range(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), partition_by="key")
    table.append(rows(("a", 1), ("m", 2), (None, 3)))
    for path in tmp_path.glob("data/*/key=a/part-*"):
        path.write_text("made up: no longer a Parquet file")
    table.merge(rows(("m", 4), ("z", 5), (None, 6)), MergeRule("key", null_safe=True))
    assert to_multiset(table.read().filter("key IS DISTINCT FROM 'a'")) == to_multiset(
        [("m", 4), ("z", 5), (None, 6)]
    )


def test_repeated_merges_of_contiguous_keys_each_rewrite_at_most_two_files(
    spark, table, configure
):
    def make_batch(start, end, value):
        return spark.range(start, end).selectExpr(
            "format_string('%05d', id) AS key", f"{value} AS value"
        )

    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert table.merge(make_batch(0, 35_000, 0).repartition("key"), BY_KEY) == (
        0,
        0,
        32,
    )
    for start in (9_000, 20_000, 9_100):
        files_before = set(table.data_files())
        report = table.merge(make_batch(start, start + 150, 1), BY_KEY)
        files_after = set(table.data_files())
        assert report == (
            len(files_before & files_after),
            len(files_before - files_after),
            len(files_after - files_before),
        )
        assert 1 <= report.replaced <= 2
    assert to_multiset(table.read().groupBy("value").count()) == to_multiset(
        [(1, 400), (0, 34_600)]
    )


def test_merge_matches_floating_point_nan_keys(table, rows):
    schema = "key double, value int"
    table.append(rows((float("nan"), 1), (0.5, 1), schema=schema))
    table.merge(rows((float("nan"), 2), schema=schema), BY_KEY)
    assert to_multiset(table.read().selectExpr("isnan(key)", "value")) == to_multiset(
        [(True, 2), (False, 1)]
    )


def test_writes_with_write_id_are_idempotent(table, rows):
    for batch_id in (0, 0, 1, 0):
        table.append(rows(("a", batch_id)), write_id=WriteId("load", batch_id))
        table.merge(rows((None, batch_id)), BY_KEY, WriteId("other load", batch_id))
    assert to_multiset(table.read()) == to_multiset(
        [("a", 0), ("a", 1), (None, 0), (None, 1)]
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_single_family_merge_matches_sequential_per_file_merges(table, rows, null_safe):
    rng = random.Random(1)
    target_rows = [
        (rng.choice("abc"), rng.choice([None, "x", "y"]), -n) for n in range(12)
    ]
    source_rows = [
        (rng.randrange(4), rng.choice([None, *"bcde"]), rng.choice([None, "x", "z"]), n)
        for n in range(90)
    ]

    expected = list(target_rows)
    for file_id in range(4):
        for key, row_number in {
            (a, b): row_number
            for row_file_id, a, b, row_number in source_rows
            if row_file_id == file_id
        }.items():
            if (null_safe or None not in key) and any(
                row[:2] == key for row in expected
            ):
                expected = [
                    (*key, row_number) if row[:2] == key else row for row in expected
                ]
            else:
                expected.append((*key, row_number))

    source_df = rows(
        *source_rows, schema="file int, a string, b string, row_number int"
    )
    family = FileFamily.of_column(source_df, "file", "row_number", "{}").select(
        "a", "b", "row_number"
    )
    table.append(rows(*target_rows, schema="a string, b string, row_number int"))
    table.merge(
        family.last_line_per_key(["a", "b"], null_safe),
        MergeRule(["a", "b"], null_safe),
    )
    assert to_multiset(table.read()) == to_multiset(expected)


def test_compaction_triggers_above_max_files_and_is_idempotent(spark, table):
    original_df = spark.range(600, numPartitions=12).selectExpr(
        "id", "nullif(id % 5, 0) AS a", "string(id % 7) AS b"
    )
    table.append(original_df)
    assert not table.compact(["a", "b"], max_files=12)
    assert table.compact(["a", "b"], max_files=11)
    files = table.data_files()
    assert len(files) == 1
    assert not table.compact(["a", "b"], max_files=0)
    assert table.data_files() == files
    assert to_multiset(table.read()) == to_multiset(original_df)


def test_incremental_compaction_skips_large_clustered_files(spark, table):
    limits = {"max_files": 3, "file_bytes": 2_000}
    table.append(spark.range(12_000, numPartitions=12).selectExpr("hash(id) AS a"))
    assert table.compact("a", **limits)
    clustered_files = set(table.data_files())
    assert len(clustered_files) > limits["max_files"] and not table.compact(
        "a", **limits
    )
    table.append(spark.range(2, numPartitions=2).selectExpr("int(id) AS a"))
    assert table.compact("a", **limits)
    assert clustered_files < set(table.data_files()) and table.read().count() == 12_002


def test_compaction_skips_clustered_files_in_unchanged_partitions(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), partition_by="key")
    table.append(rows(("a", 1), ("b", 2)))
    assert table.compact("value", max_files=1)
    files_before = set(table.data_files())
    table.append(rows(("b", 3)))
    assert table.compact("value", max_files=1)
    assert [
        Path(path).parent.name for path in files_before & set(table.data_files())
    ] == ["key=a"]


def test_compaction_clusters_by_every_key(spark, table):
    unclustered_df = spark.range(40_000, numPartitions=64).selectExpr(
        "hash(id) AS a", "hex(hash(id, 1)) AS b"
    )
    table.append(unclustered_df)
    assert table.compact(["a", "b"], max_files=10, file_bytes=40_000)
    clustered_df = table.read().withColumn("file", input_file_name())
    file_ranges = (
        clustered_df.groupBy("file")
        .agg(F.min("a"), F.max("a"), F.min("b"), F.max("b"))
        .collect()
    )
    assert len(file_ranges) > 8
    assert sum(
        low <= 300_000_000 <= high for _, low, high, _, _ in file_ranges
    ) <= 0.6 * len(file_ranges)
    assert sum(low <= "3" <= high for _, _, _, low, high in file_ranges) <= 0.6 * len(
        file_ranges
    )


def test_compaction_supports_primitive_key_types(spark, table):
    key_exprs = (
        "date_from_unix_date(int(id))",
        "timestamp_seconds(id)",
        "id / 7",
        "id < 9",
        "decimal(id)",
        "int(NULL)",
    )
    original_df = (
        spark.range(60, numPartitions=6).selectExpr(*key_exprs).toDF(*"abcdef")
    )
    table.append(original_df)
    assert table.compact(original_df.columns, max_files=5)
    assert to_multiset(table.read()) == to_multiset(original_df)


def test_merge_triggers_auto_compaction_above_500_files(spark, table, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    table.append(spark.range(500))
    configure({"spark.sql.files.maxRecordsPerFile": "0"})
    table.merge(spark.range(500, 501), MergeRule("id"))
    assert len(table.data_files()) == 1
    assert to_multiset(table.read()) == to_multiset(spark.range(501))
