"""Tests for reading file families. All test data is synthetic."""

import re

import pytest
from py4j.protocol import Py4JJavaError

from tallyflow import FileSource, read_family
from tallyflow.errors import DeclarationError, MissingInputError, SchemaError
from tests.comparing import to_multiset, get_query_plan
from tests.declaring import CSV, write_lines


@pytest.fixture
def yearly(tmp_path):
    def make_source(**kwargs):
        return FileSource(str(tmp_path / "f{{ year }}.csv"), "csv", CSV, **kwargs)

    return make_source


def test_columns_are_matched_by_name_despite_schema_drift(spark, tmp_path, yearly):
    write_lines(tmp_path / "f1.csv", "place;total", "a;1")
    write_lines(tmp_path / "f2.csv", f"{chr(0xFEFF)}TOTAL;note;Place", "2;x;b")
    write_lines(tmp_path / "f3.csv", "place;place;a.b", "first;second;y")
    write_lines(tmp_path / "f4.csv", "place;total", "d;4")
    df = read_family(spark, yearly(), [4, 2, 3, 1]).rows
    assert df.columns == ["place", "total", "note", "a.b"]
    assert to_multiset(df) == to_multiset(
        [
            ("a", "1", None, None),
            ("b", "2", "x", None),
            ("first", None, None, "y"),
            ("d", "4", None, None),
        ]
    )


def test_column_inferred_as_string_in_one_file_is_string_in_all(spark, tmp_path):
    write_lines(tmp_path / "f1.csv", "total;area", "1;2")
    write_lines(tmp_path / "f2.csv", "Total;area", "n/a;2.5")
    source = FileSource(
        str(tmp_path / "f{{ year }}.csv"), "csv", {**CSV, "inferSchema": True}
    )
    assert to_multiset(read_family(spark, source, [1, 2]).rows) == to_multiset(
        [("1", 2.0), ("n/a", 2.5)]
    )


def test_files_are_ordered_by_id_with_row_counts(spark, tmp_path, yearly):
    write_lines(tmp_path / "f2024.csv", "place", "a", "a")
    write_lines(tmp_path / "f2025.csv", "place")
    family = read_family(spark, yearly(), ["2025", 2024, 2025])
    assert list(family.row_counts().items()) == [("f2024", 2), ("f2025", 0)]
    assert family.last_file().isEmpty()


def test_adds_year_and_file_id_columns(spark, tmp_path, yearly):
    write_lines(tmp_path / "f2024.csv", "place", "a")
    write_lines(tmp_path / "fsin año %20.csv", "place", "b")
    df = read_family(
        spark, yearly(year_column="year", file_id_column="file"), [2024, "sin año %20"]
    ).rows
    assert to_multiset(df) == to_multiset(
        [("a", "2024", "f2024"), ("b", "sin año %20", "fsin año %20")]
    )


def test_missing_file_fails_the_read(spark, tmp_path, yearly):
    write_lines(tmp_path / "f2024.csv", "place", "a")
    with pytest.raises(MissingInputError, match="f2025.csv"):
        read_family(spark, yearly(), [2024, 2025])


def test_error_lists_missing_required_columns(spark, tmp_path, yearly):
    write_lines(tmp_path / "f2024.csv", "place;Total", "a;1")
    with pytest.raises(SchemaError, match="f2024.csv lacks the columns sex, total"):
        read_family(spark, yearly(required_columns=("place", "sex", "total")), [2024])


def test_rejects_duplicate_file_ids(spark, tmp_path):
    for year in (2024, 2025):
        write_lines(tmp_path / f"{year}/f.csv", "place", "a")
    with pytest.raises(DeclarationError, match="the id 'f'"):
        read_family(
            spark,
            FileSource(str(tmp_path / "{{ year }}/f.csv"), "csv", CSV),
            [2024, 2025],
        )


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, yearly):
    write_lines(tmp_path / "f1.csv/part-0", "place;total", "a;1")
    write_lines(tmp_path / "f1.csv/part-1", "total;place", "2;b")
    with pytest.raises(Py4JJavaError, match="header"):
        read_family(spark, yearly(), [1]).rows.collect()


@pytest.mark.parametrize("middle", ["q1", "", "k"])
def test_header_validation_handles_column_names_ending_in_their_index(
    spark, tmp_path, yearly, middle
):
    write_lines(tmp_path / "f1.csv/part-0", f"k;{middle};total", "A;x;10")
    write_lines(tmp_path / "f1.csv/part-1", f"k;{middle};total", "B;y;20")
    assert to_multiset(
        read_family(spark, yearly(), [1]).rows.select("k", "total")
    ) == to_multiset([("A", "10"), ("B", "20")])
    write_lines(tmp_path / "f1.csv/part-1", f"total;{middle};k", "20;y;B")
    with pytest.raises(SchemaError, match="different headers"):
        read_family(spark, yearly(), [1]).rows.collect()


def test_line_by_line_mode_preserves_all_lines_in_order_across_part_files(
    spark, tmp_path, yearly, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    write_lines(
        tmp_path / "f1.csv/part-0",
        "key;line",
        *(f"a;{line}" for line in range(200)),
        "key;line",
        "\t",
        " ",
    )
    write_lines(tmp_path / "f1.csv/part-1", "key;line", "key;last")
    family = read_family(spark, yearly(line_by_line=True), [1])
    assert family.row_counts() == {"f1": 203}
    assert to_multiset(family.last_line_per_key(["key"])) == to_multiset(
        [("a", "199"), ("key", "last"), ("\t", None)]
    )
    write_lines(tmp_path / "f1.csv/part-2", "line;key")
    with pytest.raises(SchemaError, match="different headers"):
        read_family(spark, yearly(line_by_line=True), [1])


def test_header_must_match_explicit_schema(spark, tmp_path, yearly):
    write_lines(tmp_path / "f1.csv", "Place;total", "a;1")
    write_lines(tmp_path / "f2.csv", "total;place", "2;b")
    source = yearly(schema="place string, total string")
    assert to_multiset(read_family(spark, source, [1]).rows) == to_multiset(
        [("a", "1")]
    )
    with pytest.raises(Py4JJavaError, match="header"):
        read_family(spark, source, [1, 2]).rows.collect()


def test_last_line_per_key_respects_line_order_across_input_splits(
    spark, tmp_path, yearly, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    write_lines(
        tmp_path / "f1.csv", "key;line", *(f"{line % 7};{line}" for line in range(2100))
    )
    write_lines(
        tmp_path / "f0.csv", "key;line", *(f"{line % 8};old" for line in range(4000))
    )
    family = read_family(spark, yearly(), [0, 1])
    assert family.rows.rdd.getNumPartitions() > 10
    expected = [*((str(key), str(2093 + key)) for key in range(7)), ("7", "old")]
    assert to_multiset(family.last_line_per_key(["key"])) == to_multiset(expected)


def test_last_line_per_key_respects_part_file_order(spark, tmp_path, yearly):
    write_lines(tmp_path / "f1.csv/part-0", "key;line", "a;1")
    write_lines(tmp_path / "f1.csv/part-1", "key;line", *["a;2"] * 50, "a;3")
    assert to_multiset(
        read_family(spark, yearly(), [1]).last_line_per_key(["key"])
    ) == to_multiset([("a", "3")])


def test_line_numbers_are_excluded_from_shuffled_value_struct(spark, tmp_path, yearly):
    write_lines(tmp_path / "f1.csv", "key;total", "a;1", "a;2")
    latest_df = read_family(spark, yearly(), [1]).last_line_per_key(["key"])
    assert re.search(
        r"partial_max_by\(struct\(total, total#\d+\), ", get_query_plan(latest_df)
    )
    assert to_multiset(latest_df) == to_multiset([("a", "2")])


def test_parquet_deduplication_keeps_last_row_and_allows_predicate_pushdown(
    spark, tmp_path
):
    spark.range(900, numPartitions=3).selectExpr("id % 3 AS key", "id").write.parquet(
        str(tmp_path / "f")
    )
    family = read_family(spark, FileSource(str(tmp_path / "f"), "parquet"))
    latest_df = family.transform(lambda df: df.filter("id < 800")).last_line_per_key(
        ["key"]
    )
    assert to_multiset(latest_df) == to_multiset([(2, 797), (0, 798), (1, 799)])
    assert "LessThan(id,800)" in get_query_plan(latest_df, "formatted")


def test_only_requested_files_are_scanned(spark, tmp_path):
    write_lines(tmp_path / "f1.json", "deliberately not JSON")
    write_lines(tmp_path / "f2.json", '{"total": 2}')
    source = FileSource(
        str(tmp_path / "f{{ year }}.json"), "json", {"mode": "FAILFAST"}, "total int"
    )
    assert to_multiset(read_family(spark, source, [1, 2]).last_file()) == to_multiset(
        [(2,)]
    )


@pytest.mark.parametrize(
    ("file_format", "options"),
    [("json", {}), ("parquet", {}), ("orc", {}), ("xml", {"rowTag": "r"})],
)
def test_read_family_supports_non_csv_formats(spark, tmp_path, file_format, options):
    spark.sql("SELECT 'a' AS place").write.save(
        str(tmp_path / "f1"), file_format, **options
    )
    spark.sql("SELECT 'b' AS place, 2L AS total").write.save(
        str(tmp_path / "f2"), file_format, **options
    )
    family = read_family(
        spark, FileSource(str(tmp_path / "f{{ year }}"), file_format, options), [1, 2]
    )
    assert to_multiset(family.rows) == to_multiset([("a", None), ("b", 2)])
