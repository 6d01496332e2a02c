"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql.functions import col

from tallyflow.jobs.catalog import JOBS
from tallyflow.operators import combinations
from tallyflow.operators.compare import diff_snapshots
from tests.comparing import get_query_plan

EXPECTED_SHUFFLE_COUNTS = {
    "add_fields_chain": 0,
    "derive_age_bounds": 0,
    "filter_compound_predicate": 0,
    "dedup_latest_revision": 1,
    "strict_sex_reconciliation": 1,
    "age_total_reconciliation": 1,
    "typed_year_changes": 1,
    "year_coverage_gaps": 1,
    "age_table_balancing": 2,
    "history_validity_periods": 2,
    "depopulation_streaks": 2,
}


def get_pre_shuffle_operators(plan):
    """Return the operator immediately before each shuffle, ordered from the scan onwards."""
    return re.findall(r"\bExchange .*\n(.*)", plan)[::-1]


@pytest.mark.parametrize(("name", "count"), EXPECTED_SHUFFLE_COUNTS.items())
def test_job_has_expected_shuffle_count_and_partial_aggregation(
    spark, small_dir, name, count
):
    operators = get_pre_shuffle_operators(get_query_plan(JOBS[name](spark, small_dir)))
    assert len(operators) == count
    assert not operators or "partial_" in operators[0]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "EqualTo(sexo,Ambos sexos)" in get_query_plan(
        JOBS["municipal_growth"](spark, small_dir), "formatted"
    )
    assert "struct<row_id:bigint,edad:string>" in get_query_plan(
        JOBS["derive_age_bounds"](spark, small_dir), "formatted"
    )


def test_ranking_applies_window_group_limit_before_province_shuffle(spark, small_dir):
    last_operator = get_pre_shuffle_operators(
        get_query_plan(JOBS["top_movers"](spark, small_dir))
    )[-1]
    assert re.search("WindowGroupLimit .* Partial", last_operator)


def test_diff_snapshots_limits_hot_key_rows_before_single_shuffle(spark, monkeypatch):
    plans = []
    original_materialize = combinations.materialize

    def record_plan(df, label):
        plans.append(get_query_plan(df))
        return original_materialize(df, label)

    monkeypatch.setattr(combinations, "materialize", record_plan)
    # Spark omits the window group limit when it knows the total input row count is below it.
    diff_snapshots(spark.range(900), spark.range(500), ["id"], col("id"), 0)
    (plan,) = plans
    (operator,) = get_pre_shuffle_operators(plan)
    assert re.search("WindowGroupLimit .* Partial", operator)


@pytest.mark.parametrize(
    "name",
    ["filter_by_subquery", "municipal_growth", "repair_labels", "unregistered_places"],
)
def test_job_does_not_force_broadcast_joins(spark, small_dir, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in get_query_plan(JOBS[name](spark, small_dir))
