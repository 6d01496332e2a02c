"""Tests for file sinks: save modes, partitioning, and equivalence of FileFamily and per-file writes."""

import pytest

from tallyflow import FileFamily, FileTarget, write_family, write_files
from tallyflow.errors import TargetExistsError
from tallyflow.sinks.files import read_output
from tallyflow.storage import Location
from tests.comparing import to_multiset
from tests.declaring import read_data_files


@pytest.fixture
def old(spark):
    return spark.sql("VALUES ('old', 'x'), ('old', 'y') AS t(value, part)")


@pytest.fixture
def new(spark):
    return spark.sql("VALUES ('new', 'y'), ('new', 'z') AS t(value, part)")


@pytest.fixture
def family(spark):
    df = spark.sql(
        """VALUES (1, 1, 'a', 'x'), (1, 2, 'b', 'y'), (1, 3, 'c', NULL), (2, 1, 'd', 'y'), (2, 2, 'e', 'y'),
                  (2, 3, 'f', ''), (3, 1, 'g', 'z') AS t(file, line, value, part)"""
    )
    return FileFamily.of_column(df, "file", "line", "file{}").select("value", "part")


@pytest.mark.parametrize(
    ("mode", "partition_by", "values"),
    [
        ("append", (), ["old", "old", "new", "new"]),
        ("overwrite", (), ["new", "new"]),
        ("overwrite", "part", ["old", "new", "new"]),
        ("ignore", (), ["old", "old"]),
    ],
)
def test_write_to_existing_directory_respects_save_mode(
    spark, tmp_path, old, new, mode, partition_by, values
):
    target = FileTarget(str(tmp_path / "out"), "json", mode, partition_by)
    assert write_files(old, target)
    assert write_files(new, target) == (mode != "ignore")
    assert to_multiset(
        read_output(spark, target, old.schema).select("value")
    ) == to_multiset((value,) for value in values)


def test_error_mode_leaves_existing_files_unchanged(tmp_path, old, new):
    target = FileTarget(str(tmp_path / "out"), "json", "ErrorIfExists")
    write_files(old, target)
    before = read_data_files(tmp_path)
    with pytest.raises(TargetExistsError):
        write_files(new, target)
    assert read_data_files(tmp_path) == before


def test_partition_overwrite_preserves_other_partitions(tmp_path, old, new):
    target = FileTarget(str(tmp_path), "parquet", "overwrite", "part")
    write_files(old, target)
    before = read_data_files(tmp_path / "part=x")
    write_files(new, target)
    assert before and read_data_files(tmp_path / "part=x") == before


@pytest.mark.parametrize(("partition_by", "files"), [((), 1), ("part", 3)])
def test_single_file_writes_one_file_per_directory(
    spark, tmp_path, partition_by, files
):
    df = spark.range(90, numPartitions=6).selectExpr("id", "id % 3 AS part")
    write_files(
        df,
        FileTarget(str(tmp_path), "json", "overwrite", partition_by, single_file=True),
    )
    assert len(read_data_files(tmp_path)) == files


def test_all_null_column_round_trips_through_json(spark, tmp_path):
    df = spark.sql("SELECT 'a' AS place, string(NULL) AS total")
    target = FileTarget(str(tmp_path / "out"), "json")
    write_files(df, target)
    assert to_multiset(read_output(spark, target, df.schema)) == to_multiset(df)


@pytest.mark.parametrize("partition_by", [(), "part"])
@pytest.mark.parametrize("mode", ["append", "overwrite", "ignore"])
def test_family_write_matches_sequential_file_writes(
    spark, tmp_path, family, mode, partition_by
):
    batch_target, sequential_target = (
        FileTarget(str(tmp_path / name), "json", mode, partition_by)
        for name in ("a", "b")
    )
    write_family(family, batch_target)
    for member in family.members:
        write_files(family.rows_of([member]), sequential_target)
    assert to_multiset(
        read_output(spark, batch_target, family.rows.schema)
    ) == to_multiset(read_output(spark, sequential_target, family.rows.schema))


def test_error_mode_rejects_multiple_files_before_writing(tmp_path, family):
    with pytest.raises(TargetExistsError):
        write_family(family, FileTarget(str(tmp_path / "out"), "json", "error"))
    assert not (tmp_path / "out").exists()


def test_each_file_overwrites_its_directory_even_with_no_rows(spark, tmp_path, family):
    target = FileTarget(str(tmp_path / "{{file_id}}"), "json", "overwrite")
    write_family(family, target)
    write_family(family.transform(lambda df: df.filter("part = 'y'")), target)
    counts = {
        path.name: spark.read.text(str(path)).count() for path in tmp_path.iterdir()
    }
    assert counts == {"file1": 1, "file2": 2, "file3": 0}


def test_append_with_receipt_resumes_idempotently_after_partial_failure(
    spark, tmp_path, monkeypatch
):
    df = spark.range(40, numPartitions=4)
    target = FileTarget(str(tmp_path), "json", "append")
    original_move_to = Location.move_to

    def fail_on_third_part_file(source, destination):
        if destination.name.startswith("part-00002"):
            raise OSError("storage is away")
        original_move_to(source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_on_third_part_file)
        write_files(df, target, "run-1")
    assert 0 < read_output(spark, target, df.schema).count() < 40
    for _ in range(2):
        write_files(df, target, "run-1")
        assert to_multiset(read_output(spark, target, df.schema)) == to_multiset(df)
    write_files(df, target, "run-2")
    assert read_output(spark, target, df.schema).count() == 80


def test_append_with_receipt_writes_to_existing_and_new_partitions(
    spark, tmp_path, old, new
):
    target = FileTarget(str(tmp_path), "json", "append", "part")
    for df, receipt in ((old, "run-1"), (new, "run-2"), (new, "run-2")):
        write_files(df, target, receipt)
    assert to_multiset(read_output(spark, target, old.schema)) == to_multiset(
        old
    ) + to_multiset(new)
