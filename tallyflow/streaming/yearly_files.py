"""Streaming ingestion of the yearly CSV files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_date, expr
from pyspark.sql.streaming import StreamingQuery

from tallyflow.jobs.population import (
    CSV_OPTIONS,
    PLACE,
    add_load_metadata,
    drop_total_rows,
)
from tallyflow.operators.columns import conform
from tallyflow.sinks.table import Table, WriteId
from tallyflow.sources.datasets import POPULATION_COLUMNS_DDL
from tallyflow.streaming.follow import Feed

# The name before '.csv', taken from the file itself or, for a part file, from its parent directory.
_FILE_ID = """substring_index(
    if(startswith(_metadata.file_name, 'part-'), substring_index(_metadata.file_path, '/', -2), _metadata.file_name),
    '.csv', 1)"""


def load_arriving_files(
    feed: Feed, table: Table, run_date: date | None = None
) -> StreamingQuery:
    """Append the per-sex rows of each new file exactly once, adding its `file_id` and the load date.

    A missing table is created immediately, partitioned by load date. A header that does not match the schema, or
    a line with too few or too many fields, fails the stream instead of loading values into the wrong columns.
    """
    table = Table(table.spark, table.path, partition_by="load_date")
    raw_df = feed.read(
        table.spark, "csv", POPULATION_COLUMNS_DDL, **CSV_OPTIONS, enforceSchema=False
    )
    stream_df = raw_df.select(expr(_FILE_ID).alias("file_id"), "*")

    # Filter the micro-batch rather than the stream, so the reader also validates the lines that are filtered out.
    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return add_load_metadata(drop_total_rows(batch_df), run_date or current_date())

    def append_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        table.append(prepare_batch(batch_df), write_id=write_id)
        table.compact(PLACE)

    if not table.exists():
        table.overwrite(prepare_batch(conform(table.spark.range(0), stream_df.schema)))
    return feed.start(stream_df, append_batch)
