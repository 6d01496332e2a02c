"""Parse delimited files strictly line by line, for legacy inputs with truncated or badly quoted lines.

Spark's CSV reader drops tab-only lines and reads a lone quote as a value. Here every line that is not empty
or all spaces becomes one row, split using the rules in `functions.lines`. A file can still be read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    transform,
)

from tallyflow.errors import SchemaError
from tallyflow.functions.lines import field_value, is_blank, split_fields, strip_bom
from tallyflow.sources.family import FILE_METADATA, LINE_NO, line_number


def parse_delimited_lines(text_df: DataFrame, delimiter: str, path: str) -> DataFrame:
    """Parse a text scan into columns named by its header line, followed by `LINE_NO`.

    Empty and missing fields become null, extra fields are dropped, and repeated header lines are treated as data.
    """

    def parse_fields(line: Column) -> Column:
        return transform(split_fields(line, delimiter), field_value)

    header = get_common_first_row(text_df, path) or [""]
    names = (
        text_df.sparkSession.sql("VALUES 0")
        .select(parse_fields(strip_bom(lit(header[0]))))
        .first()[0]
    )
    lines_df = text_df.select("value", line_number(text_df).alias(LINE_NO)).filter(
        ~is_blank(col("value"))
    )
    matches_header = col("value") == header[0]
    occurrence = row_number().over(
        Window.partitionBy(col(LINE_NO)["part"]).orderBy(LINE_NO)
    )
    repeated_headers_df = (
        lines_df.filter(matches_header)
        .withColumn("copy", occurrence)
        .filter("copy > 1")
        .drop("copy")
    )
    df = (
        lines_df.filter(~matches_header)
        .union(repeated_headers_df)
        .withColumn("value", parse_fields(col("value")))
    )
    return df.select(
        *(get("value", i).alias(name or f"_c{i}") for i, name in enumerate(names)),
        LINE_NO,
    )


def get_common_first_row(scan: DataFrame, path: str) -> tuple | None:
    """Return the first row shared by all part files of a scan. Raise `SchemaError` if their first rows differ."""
    if len(scan.inputFiles()) < 2:
        return scan.first()
    metadata = scan.metadataColumn(FILE_METADATA)
    columns = (metadata["file_path"], monotonically_increasing_id(), struct("*"))
    first_blocks_df = (
        scan.filter(metadata["file_block_start"] == 0)
        .select(*columns)
        .toDF("part", "position", "row")
    )
    first_rows = (
        first_blocks_df.groupBy("part")
        .agg(min_by("row", "position"))
        .drop("part")
        .distinct()
        .take(2)
    )
    if len(first_rows) > 1:
        raise SchemaError(f"the parts of {path} have different headers")
    return first_rows[0][0] if first_rows else None
