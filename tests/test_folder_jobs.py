"""Tests for jobs that process directories of raw files. All records, including corrupt ones, are synthetic."""

from datetime import date

from tallyflow import FileTarget, RunSettings, Table
from tallyflow.jobs.deliveries.raw_files import quarantine_broken_lines
from tallyflow.jobs.exports.folders import (
    attempt_publication,
    publish_last_snapshot,
    reload_partitions,
)
from tallyflow.jobs.history.folder import (
    append_history,
    count_history,
    read_history,
    rebuild_table,
    remove_repeated_lines,
)
from tallyflow.jobs.history.timelines import validity_periods
from tallyflow.jobs.loads.archive import backfill_archive, read_archive
from tallyflow.jobs.loads.declared import load_yearly_files
from tallyflow.jobs.population import FIGURE_COLUMNS, read_yearly_files
from tallyflow.sources.datasets import SCHEMAS, read_dataset
from tests.comparing import to_multiset
from tests.declaring import read_data_files, write_lines

HEADER = "provincia;municipio;sexo;total"
HISTORY = SCHEMAS["history_records"]


def test_read_archive_uses_per_file_headers(spark, tmp_path):
    write_lines(
        tmp_path / "archivo/poblacion2001.csv",
        HEADER,
        'P;"a;b";H; 1 ;surplus',
        "  ",
        'P;"cut;short',
        'P;"',
    )
    write_lines(tmp_path / "archivo/poblacion2002.csv", "Poblacion;PROVINCIA", "7;Q")
    df = read_archive(spark, str(tmp_path), [2001, 2002]).drop("periodo", "notas")
    assert to_multiset(df) == to_multiset(
        [
            ("poblacion2001", "P", "a;b", "H", " 1 ", None),
            ("poblacion2001", "P", "cut;short", None, None, None),
            ("poblacion2001", "P", None, None, None, None),
            ("poblacion2002", "Q", None, None, None, "7"),
        ]
    )


def test_read_archive_preserves_tab_only_lines_and_derived_file_id(spark, tmp_path):
    write_lines(
        tmp_path / "archivo/poblacion2001.csv", "provincia;FILE_ID", "\t", "P;other"
    )
    df = read_archive(spark, str(tmp_path), [2001]).select("file_id", "provincia")
    assert to_multiset(df) == to_multiset(
        [("poblacion2001", "\t"), ("poblacion2001", "P")]
    )


def test_backfill_prefers_latest_file_and_reports_skipped_files(spark, tmp_path):
    write_lines(tmp_path / "z/first.csv", HEADER, "P;a;H;1", "P;b;H;2", "P;;H;3")
    write_lines(
        tmp_path / "a/resent.csv",
        "Total;sexo;municipio;provincia",
        "4;H;a;P",
        "5;H;a;P",
    )
    write_lines(tmp_path / "a/short.csv", "provincia;municipio;total", "P;c;6")
    listing_df = spark.sql(
        """SELECT *, 2001 AS file_year FROM VALUES ('z/first.csv', TIMESTAMP_NTZ '2002-01-01'),
           ('a/resent.csv', TIMESTAMP_NTZ '2002-02-01'), ('a/short.csv', TIMESTAMP_NTZ '2002-03-01')
           AS t(file_path, modified_at)"""
    )
    table = Table(spark, str(tmp_path / "table"))
    assert backfill_archive(str(tmp_path), listing_df, table) == {
        "a/short.csv": "sexo is missing"
    }
    stored_df = table.read().select("municipio", "total", "file_path")
    assert to_multiset(stored_df) == to_multiset(
        [("a", "5", "a/resent.csv"), ("b", "2", "z/first.csv")]
    )


def test_every_archive_line_is_accepted_or_quarantined(spark, tmp_path, awkward_dir):
    quarantined_df = quarantine_broken_lines(
        spark, awkward_dir, str(tmp_path / "out")
    ).select("line_id", "line_text")
    accepted_df = spark.read.parquet(str(tmp_path / "out/verdict=accepted")).select(
        *quarantined_df.columns
    )
    assert to_multiset(quarantined_df) + to_multiset(accepted_df) == to_multiset(
        read_dataset(spark, awkward_dir, "archive_lines").select(
            *quarantined_df.columns
        )
    )


def test_read_history_preserves_corrupt_lines_as_text(spark, tmp_path):
    corrupt_lines = [
        '{"provincia": "cut',
        '{"provincia": "a"}{"provincia": "b"}',
        '[{"provincia": "a"}]',
        "{'sexo': 'a'}",
    ]
    valid_line = '{"total": " 1", "other": [1], "provincia": "P"}'
    write_lines(
        tmp_path / "load_date=2024-05-01/part-0", valid_line, "", *corrupt_lines
    )
    df = read_history(spark, str(tmp_path)).select(
        "provincia", "total", "load_date", "corrupt_text"
    )
    load_date = date(2024, 5, 1)
    assert to_multiset(df) == to_multiset(
        [
            ("P", " 1", load_date, None),
            *((None, None, load_date, line) for line in corrupt_lines),
        ]
    )


def test_append_history_omits_nulls_and_preserves_existing_files(spark, tmp_path):
    write_lines(tmp_path / "load_date=2026-03-01/part-old", '{"provincia": "P"}')
    before = read_data_files(tmp_path)
    population_df = spark.sql(
        "SELECT 'P' AS provincia, 'a' AS municipio, 'H' AS sexo, string(NULL) AS total"
    )
    append_history(population_df, str(tmp_path), date(2026, 3, 1))
    after = read_data_files(tmp_path)
    assert before.items() <= after.items()
    assert (
        b'{"provincia":"P","municipio":"a","sexo":"H","domain":"demography"}\n'
        in after.values()
    )
    assert to_multiset(count_history(spark, str(tmp_path))) == to_multiset(
        [(date(2026, 3, 1), "P", 2)]
    )


def test_deduplicated_history_contains_each_line_once(spark, tmp_path, small_dir):
    line_counts_df = remove_repeated_lines(spark, small_dir, str(tmp_path))
    assert to_multiset(spark.read.text(str(tmp_path))) == to_multiset(
        line_counts_df.select("json_text", "load_date")
    )


def test_rebuild_table_supports_point_in_time_recovery(spark, tmp_path):
    good_load_date = date(2024, 5, 1)
    bad_load_date = date(2024, 6, 1)
    format_line = (
        '{{"provincia": "P", "municipio": "a", "sexo": "H", "total": "{}"}}'.format
    )
    history_df = spark.createDataFrame(
        [
            (1, good_load_date, format_line(1)),
            (2, good_load_date, format_line(2)),
            (0, bad_load_date, format_line(9)),
        ],
        HISTORY,
    )
    history_df.write.parquet(str(tmp_path / "history_records.parquet"))
    for as_of_date, expected_total in ((bad_load_date, "9"), (good_load_date, "2")):
        rebuilt_df = rebuild_table(
            spark, str(tmp_path), str(tmp_path / "table"), as_of_date
        )
        assert to_multiset(rebuilt_df.select("total", "load_date")) == to_multiset(
            [(expected_total, as_of_date)]
        )


def test_validity_periods_require_string_keys(spark, tmp_path):
    key_fragments = (
        '12, "municipio": "a"',
        '"P", "municipio": {"a": "1"}',
        '"12", "municipio": "a: 1", "other": 1',
    )
    records = [
        (n, date(2024, 5, 1), f'{{"provincia": {fragment}, "sexo": "H", "total": "1"}}')
        for n, fragment in enumerate(key_fragments)
    ]
    spark.createDataFrame(records, HISTORY).write.parquet(
        str(tmp_path / "history_records.parquet")
    )
    assert to_multiset(validity_periods(spark, str(tmp_path))) == to_multiset(
        [("12", "a: 1", "H", "1", date(2024, 5, 1), None, 1)]
    )


def test_yearly_load_history_supports_deduplication_and_table_rebuild(spark, tmp_path):
    write_lines(tmp_path / "in/poblacion2024.csv", HEADER, "P;a;H;1", "P;b;H;2")
    write_lines(
        tmp_path / "in/poblacion2025.csv", HEADER, "P;a;H;3", "P;a;H;4", "P;b;H;2"
    )
    load_yearly_files(
        spark, RunSettings([2024, 2025], str(tmp_path / "in"), str(tmp_path / "out"))
    )
    history_dir = str(tmp_path / "out/historic")
    rebuilt_df = rebuild_table(spark, str(tmp_path), history_dir=history_dir)
    assert to_multiset(rebuilt_df.select("municipio", "total")) == to_multiset(
        [("a", "4"), ("b", "2")]
    )
    line_counts_df = remove_repeated_lines(
        spark, str(tmp_path), history_dir=history_dir
    )
    assert sorted(row.copies for row in line_counts_df.collect()) == [1, 1, 1, 2]


def test_snapshot_writes_latest_year_to_single_file(spark, tmp_path, small_dir):
    write_lines(tmp_path / "part-old", '{"provincia": "old"}')
    stored_df = publish_last_snapshot(
        read_yearly_files(spark, small_dir), str(tmp_path)
    )
    latest_year_df = read_dataset(spark, small_dir, "population_rows").filter(
        "file_year = 2025"
    )
    assert to_multiset(stored_df.select(*FIGURE_COLUMNS)) == to_multiset(
        latest_year_df.select(*FIGURE_COLUMNS)
    )
    assert len(read_data_files(tmp_path)) == 1


def test_reloading_a_year_overwrites_only_its_partition(spark, tmp_path):
    reload_partitions(
        spark.sql("VALUES ('old', 2023), ('old', 2024) AS t(total, file_year)"),
        str(tmp_path),
    )
    stored_df = reload_partitions(
        spark.sql("SELECT 'new' AS total, 2024 AS file_year"), str(tmp_path)
    )
    assert to_multiset(stored_df.drop("domain")) == to_multiset(
        [("old", date(2024, 4, 2)), ("new", date(2025, 4, 2))]
    )


def test_publication_reports_its_outcome(spark, tmp_path):
    def publish(mode):
        return tuple(
            attempt_publication(
                spark.range(3), FileTarget(str(tmp_path / "out"), "json", mode)
            ).first()
        )

    outcomes = [publish(mode) for mode in ("error", "error", "ignore", "append")]
    assert outcomes == [("written", 3), ("refused", 3), ("skipped", 3), ("written", 6)]
