"""Tests for declarative field expressions and filters."""

from datetime import date
from itertools import permutations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr

from tallyflow import Field, Scope, add_fields, filter_rows
from tallyflow.errors import DeclarationError
from tests.comparing import to_multiset

TODAY = date(2026, 3, 1)


@pytest.fixture
def rows(spark):
    return spark.sql(
        "VALUES ('a', 1), ('a', 3), ('b', 3), (NULL, NULL) AS t(place, total)"
    )


def test_fields_reference_earlier_fields_and_replace_columns_in_place(rows):
    fields = [
        Field("old", "total"),
        Field("TOTAL", "total * 10"),
        Field("sum", "old + total"),
        Field("old", "0"),
    ]
    result_df = add_fields(rows.filter("place = 'b'"), fields)
    assert result_df.columns == ["place", "TOTAL", "old", "sum"]
    assert to_multiset(result_df) == to_multiset([("b", 30, 0, 33)])


def test_empty_field_list_is_noop(rows):
    assert to_multiset(add_fields(rows, [])) == to_multiset(rows)


@pytest.mark.parametrize(
    "expression",
    [
        "upper(substr(place, 1, 3))",
        "date '2024-01-31' + make_interval(0, total)",
        "transform(array(total, 1), x -> x * 2)[0]",
        """get_json_object('{"k": "{select}"}', '$.k')""",
        "sum(total) OVER (PARTITION BY place)",
        "explode(sequence(1, total))",
        "(SELECT max(id) FROM range(5)) -- a comment",
        "to_json(struct(*))",
    ],
)
def test_add_fields_matches_chained_select_expr(rows, expression):
    result_df = add_fields(rows, [Field("first", "7"), Field("value", expression)])
    assert to_multiset(result_df) == to_multiset(
        rows.selectExpr("*", "7 AS first").selectExpr("*", expression)
    )


# Fields whose values depend on the row count when they are evaluated, mapped to their SQL equivalents.
ORDER_SENSITIVE_FIELDS = {
    Field(
        "window", "row_number() OVER (ORDER BY place, total)"
    ): "row_number() OVER (ORDER BY place, total)",
    Field("generator", "explode(array(7, 7))"): "explode(array(7, 7))",
    Field("id", "monotonically_increasing_id()"): "monotonically_increasing_id()",
    Field(
        "peers", "count(1)", aggregate_within=("place",)
    ): "count(1) OVER (PARTITION BY place)",
}


@pytest.mark.parametrize(
    "pair",
    list(permutations(ORDER_SENSITIVE_FIELDS, 2)),
    ids=lambda fields: f"{fields[0].name}-{fields[1].name}",
)
def test_fields_without_cross_references_still_apply_in_order(rows, pair):
    def normalize_ids(df):
        return (
            df.withColumn("id", expr("count(*) OVER (PARTITION BY id)"))
            if "id" in df.columns
            else df
        )

    expected_df = rows
    for field in pair:
        expected_df = expected_df.withColumn(
            field.name, expr(ORDER_SENSITIVE_FIELDS[field])
        )
    assert to_multiset(normalize_ids(add_fields(rows, pair))) == to_multiset(
        normalize_ids(expected_df)
    )


@pytest.mark.parametrize("expression", ["unknown_column", "sum(total)"])
def test_invalid_field_expression_fails_fast(rows, expression):
    with pytest.raises(AnalysisException):
        add_fields(rows, [Field("value", expression)])


def test_current_date_is_pinned_except_in_string_literals(rows):
    fields = [
        Field("a", "CURRENT_DATE"),
        Field("b", "date_add(current_date( ), 1)"),
        Field("c", "'current_date()'"),
    ]
    result_df = add_fields(rows, fields, Scope(today=TODAY)).select("a", "b", "c")
    assert tuple(result_df.first()) == (TODAY, date(2026, 3, 2), "current_date()")
    assert (
        filter_rows(rows, "current_date() = '2026-03-01'", Scope(today=TODAY)).count()
        == 4
    )


def test_aggregate_and_rank_fields_match_window_functions(rows):
    fields = [
        Field("sum", "sum(total)", aggregate_within=("place",)),
        Field("rank", "total", rank_within=("place",)),
    ]
    expected = [
        ("a", 1, 4, 2),
        ("a", 3, 4, 1),
        ("b", 3, 3, 1),
        (None, None, None, None),
    ]
    assert to_multiset(add_fields(rows, fields)) == to_multiset(expected)


def test_filter_drops_rows_where_predicate_is_null_or_false(rows):
    assert to_multiset(filter_rows(rows, "place != 'a'")) == to_multiset([("b", 3)])
    assert to_multiset(filter_rows(rows, "NOT place != 'a'")) == to_multiset(
        [("a", 1), ("a", 3)]
    )


def test_predicate_can_query_other_datasets_without_leaking_temp_views(spark, rows):
    scope = Scope("figures", {"closed places": spark.sql("SELECT 'a' AS label")})
    filtered_df = filter_rows(
        rows,
        "NOT EXISTS (SELECT 1 FROM `closed places` WHERE label = figures.place)",
        scope,
    )
    assert to_multiset(filtered_df) == to_multiset([("b", 3), (None, None)])
    assert not spark.catalog.listTables()


def test_missing_or_non_boolean_predicate_fails(rows):
    with pytest.raises(DeclarationError):
        filter_rows(rows, None)
    with pytest.raises(AnalysisException):
        filter_rows(rows, "total + 1")
