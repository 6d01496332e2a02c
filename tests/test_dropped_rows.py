"""Tests for the report of rows dropped when merging on the place key. All data is synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyflow.jobs.merges import reports, sql
from tallyflow.jobs.population import MEN, WOMEN
from tallyflow.operators import spread
from tests.awkward_data import write_edge_case_data, write_dataset
from tests.comparing import assert_matches_sql, to_multiset, get_query_plan


@pytest.fixture(
    params=[spread.ROWS_PER_TASK, 12, 1],
    ids=["none crowded", "some crowded", "all crowded"],
)
def any_crowding(request, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", request.param)


def test_plan_has_single_shuffle_and_sort(spark, small_dir):
    plan = get_query_plan(reports.dropped_rows_report(spark, small_dir))
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert "HashAggregate" not in plan


def test_report_is_independent_of_skew_threshold(spark, awkward_dir, any_crowding):
    assert_matches_sql(
        reports.dropped_rows_report(spark, awkward_dir), awkward_dir, sql.DROPPED_ROWS
    )


def test_groups_nulls_together_and_counts_rows_with_duplicate_ids(
    spark, tmp_path, any_crowding
):
    rows_by_place = {
        None: [(1, MEN, None), (2, None, ""), (3, None, None), (4, None, None)],
        "alone": [(5, MEN, "1")],
        "twice": [(6, MEN, "1"), (6, MEN, "1"), (7, MEN, "2"), (7, MEN, "2")],
        "tied": [(8, MEN, "1"), (8, WOMEN, "1"), (8, None, "1")],
        "unnumbered": [(None, MEN, "1"), (None, MEN, "1")],
    }
    rows = [
        (row_id, 2020, None, place, sex, total)
        for place, group in rows_by_place.items()
        for row_id, sex, total in group
    ]
    write_dataset(tmp_path, "population_rows", rows)
    assert to_multiset(
        reports.dropped_rows_report(spark, str(tmp_path)).drop("file_year", "provincia")
    ) == to_multiset(
        [
            (None, 4, None, 3, 1, 1, 1),
            ("twice", 7, MEN, 3, 0, 2, 1),
            ("tied", 8, WOMEN, 2, 2, 0, 0),
            ("unnumbered", None, MEN, 1, 0, None, None),
        ]
    )


def test_empty_input_returns_empty_report(spark, tmp_path):
    write_dataset(tmp_path, "population_rows", [])
    assert reports.dropped_rows_report(spark, str(tmp_path)).isEmpty()


def test_hot_key_bypasses_window(spark, tmp_path, monkeypatch):
    partition_sizes = []
    original_compare = reports._compare_with_last_line

    def record_partition_sizes(df):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_compare(df)

    monkeypatch.setattr(spread, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(reports, "_compare_with_last_line", record_partition_sizes)
    rows = [
        (row_id, 2020, "P", str(row_id // 3) if row_id % 5 else None, MEN, str(row_id))
        for row_id in range(5_000)
    ]
    write_edge_case_data(tmp_path)
    write_dataset(tmp_path, "population_rows", rows)
    assert_matches_sql(
        reports.dropped_rows_report(spark, str(tmp_path)),
        str(tmp_path),
        sql.DROPPED_ROWS,
    )
    assert max(partition_sizes) < 400
