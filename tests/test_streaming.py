"""Tests for streaming loads, restarting the query between input batches. All test data is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyflow import Table
from tallyflow.operators.joins import build_id_ranges_filter
from tallyflow.sources.datasets import SCHEMAS
from tallyflow.streaming import revisions
from tallyflow.streaming.follow import Feed, with_rocksdb_state_store
from tallyflow.streaming.yearly_files import load_arriving_files
from tests.comparing import to_multiset
from tests.declaring import write_lines

HEADER = "provincia;municipio;sexo;total"


def make_revision(
    revision_id, day, total, sex="Hombres", place="a", published=None, province="P"
):
    revised_at = day and datetime(2025, 3, day)
    return (
        revision_id,
        revised_at,
        published or datetime(2025, 3, 30),
        province,
        place,
        sex,
        total,
        None,
    )


@pytest.fixture
def feed(tmp_path):
    return Feed(str(tmp_path / "inbox"), str(tmp_path / "progress"))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def deliver(spark, feed, table):
    def write_and_consume(consumer, *rows):
        if rows:
            spark.createDataFrame(
                list(rows), SCHEMAS["population_revisions"]
            ).write.parquet(feed.path, "append")
        consumer(feed, table).awaitTermination()
        return table.read()

    return write_and_consume


def test_out_of_order_revision_does_not_overwrite_newer_version(deliver):
    consumer = revisions.keep_latest_figures
    deliver(
        consumer,
        make_revision(5, 9, "new"),
        make_revision(6, 9, "tied", place="b"),
        make_revision(7, 9, "keyless", place=None),
    )
    result_df = deliver(
        consumer,
        make_revision(8, 2, "old"),
        make_revision(9, None, "undated"),
        make_revision(10, 9, None, place="b"),
    )
    assert to_multiset(
        result_df.select("municipio", "total", "revision_id")
    ) == to_multiset([("a", "new", 5), ("b", None, 10)])


def test_revisions_are_deduplicated_within_and_across_batches(deliver):
    consumer = revisions.log_each_revision_once
    deliver(
        consumer,
        make_revision(1, 1, "x"),
        make_revision(1, 1, "x"),
        make_revision(3, 1, "x"),
    )
    result_df = deliver(consumer, make_revision(1, 1, "x"), make_revision(2, 1, "x"))
    assert to_multiset(result_df) == to_multiset(
        make_revision(revision_id, 1, "x") for revision_id in (1, 2, 3)
    )


def test_id_ranges_filter_skips_gap_between_late_id_and_recent_ids(spark):
    batch_df = spark.range(900_000, 900_100).union(spark.range(5, 6))
    assert (
        spark.range(1_000_000).filter(build_id_ranges_filter(batch_df, "id")).count()
        == 101
    )
    assert (
        spark.range(9).filter(build_id_ranges_filter(batch_df.limit(0), "id")).isEmpty()
    )


def test_daily_counts_include_late_rows_and_ignore_daylight_saving_time(deliver):
    consumer = revisions.count_daily_revisions
    on_time = datetime(2025, 3, 31)
    late = datetime(2025, 3, 31, 0, 0, 1)
    deliver(
        consumer,
        make_revision(1, 30, "x", published=late, province=None),
        make_revision(2, None, "x"),
    )
    result_df = deliver(
        consumer, make_revision(3, 30, "x", published=on_time, province=None)
    )
    assert to_multiset(result_df) == to_multiset(
        [(date(2025, 3, 30), None, 2, 1, late)]
    )


def test_sex_total_mismatch_is_reported_and_resolved(deliver):
    consumer = revisions.watch_sex_totals
    assert deliver(
        consumer,
        make_revision(1, 5, "1.000", "Ambos sexos"),
        make_revision(2, 5, "400"),
    ).isEmpty()
    mismatches_df = deliver(
        consumer, make_revision(3, 5, "500", "Mujeres"), make_revision(4, 1, "500")
    )
    assert to_multiset(mismatches_df) == to_multiset([("P", "a", 1000, 400, 500, 100)])
    assert deliver(consumer, make_revision(5, 6, "600", "Mujeres")).isEmpty()


def test_per_municipality_state_uses_rocksdb_without_modifying_caller_session(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(
        spark.conf,
        "set",
        lambda *setting: pytest.fail(f"the caller's session was given {setting}"),
    )
    deliver(revisions.watch_sex_totals, make_revision(1, 5, "1"))
    assert "RocksDB" in (tmp_path / "progress/checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_cloned_session_preserves_checkpoint_dir_set_at_runtime(spark, tmp_path):
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path)
    )
    assert with_rocksdb_state_store(session).conf.get("spark.checkpoint.dir") == str(
        tmp_path
    )


def test_batch_replayed_after_crash_is_appended_exactly_once(
    tmp_path, feed, table, monkeypatch
):
    write_lines(
        tmp_path / "inbox/poblacion2024.csv",
        HEADER,
        "P;a;Hombres;1",
        "P;a;Hombres;1",
        "P;a;Ambos sexos;2",
    )
    original_append = Table.append

    def append_and_crash(*args, **kwargs):
        original_append(*args, **kwargs)
        raise OSError("the machine went down")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", append_and_crash)
        load_arriving_files(feed, table).awaitTermination()
    write_lines(tmp_path / "inbox/poblacion2025.csv", HEADER, "P;a;Mujeres;")
    load_arriving_files(feed, table).awaitTermination()
    expected = [("poblacion2024", "1"), ("poblacion2024", "1"), ("poblacion2025", None)]
    assert to_multiset(table.read().select("file_id", "total")) == to_multiset(expected)
    assert all("/load_date=" in path for path in table.data_files())


def test_header_mismatch_fails_streaming_query(tmp_path, feed, table):
    write_lines(
        tmp_path / "inbox/poblacion2024.csv",
        "municipio;provincia;sexo;total",
        "a;P;Hombres;1",
    )
    with pytest.raises(StreamingQueryException):
        load_arriving_files(feed, table).awaitTermination()
    assert table.read().isEmpty()


def test_table_exists_before_the_first_file_arrives(tmp_path, feed, table):
    (tmp_path / "inbox").mkdir()
    load_arriving_files(feed, table).awaitTermination()
    assert table.read().isEmpty() and table.read().columns == [
        "file_id",
        *HEADER.split(";"),
        "domain",
        "load_date",
    ]
