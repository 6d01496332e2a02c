"""Test row-level functions against Python references. JSON inputs are synthetic and deliberately corrupted."""

import json
import random

import pytest
from pyspark.sql.functions import col

from tallyflow.concurrency import run_concurrently
from tallyflow.functions.balancing import fit_to_margins
from tallyflow.functions.json_text import json_object_sql, with_json_object

RECORD = r'{"name": "aé\n", "other": [1, {"deep": -2.5e3}, true], "none": null, "quote": "q\"r"}'


def make_corrupted_json(rng):
    chars = list(RECORD)
    for _ in range(rng.randint(1, 3)):
        position = rng.randrange(len(chars) + 1)
        if rng.random() < 0.5:
            del chars[position : position + rng.choice((1, 3, 50))]
        else:
            chars.insert(position, rng.choice([*'{}[],:"\\ 0a\t', "NaN", "},{"]))
    return "".join(chars)


def parse_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_only_one_complete_json_object_is_accepted(spark):
    rng = random.Random(3)
    json_strings = {
        RECORD,
        RECORD * 2,
        f"{RECORD},{RECORD}",
        "null",
        "[]",
        *(make_corrupted_json(rng) for _ in range(2000)),
    }
    df = spark.createDataFrame([(text,) for text in json_strings], "text string")
    parsed_df = with_json_object(df, "record", "text", "name string")
    for text, record, is_object in parsed_df.selectExpr(
        "*", f"({json_object_sql('text')}) IS NOT NULL"
    ).collect():
        expected = parse_strict_json_object(text)
        assert is_object == (record is not None) == (expected is not None), text
        assert record is None or record.name == expected.get("name"), text


def scaled(cells, total):
    return [cell * total / sum(cells) for cell in cells] if sum(cells) else cells


@pytest.mark.parametrize("iterations", [0, 1, 20])
def test_fit_to_margins_matches_iterative_proportional_fitting(spark, iterations):
    rng = random.Random(5)
    tables = [
        [rng.choices((0, 0, 1, 7, 999_999_999), k=size) for size in (6, 2, 3)]
        for _ in range(200)
    ]
    df = spark.createDataFrame(
        tables, "cells array<bigint>, by_row array<bigint>, by_column array<bigint>"
    )
    fitted_df = df.withColumn(
        "fitted", fit_to_margins(*map(col, df.columns), iterations)
    )
    for cells, row_totals, column_totals, actual in fitted_df.collect():
        table = [cells[:3], cells[3:]]
        for _ in range(iterations):
            columns = zip(*map(scaled, table, row_totals))
            table = list(zip(*map(scaled, columns, column_totals)))
        assert actual == pytest.approx([*table[0], *table[1]], rel=1e-12, abs=0)


def test_run_concurrently_preserves_order_and_raises_first_error(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), range(12)
    ) == list(range(12))
    with pytest.raises(ValueError, match="'first'"):
        run_concurrently(spark, int, ["1", "first", "second"])
