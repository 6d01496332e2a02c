"""Consumers of the revision feed: Parquet files with late, out-of-order rows and at-least-once delivery.

No consumer uses a watermark, because late revisions must never be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.names import any_null
from tallyflow.functions.numbers import parse_count
from tallyflow.jobs.population import (
    BY_SEX,
    FIGURE_COLUMNS,
    FIGURE_KEY,
    PLACE,
    REVISION_ORDER,
)
from tallyflow.operators.clustering import range_partition_and_sort
from tallyflow.operators.joins import build_id_ranges_filter
from tallyflow.operators.latest import latest_per_key
from tallyflow.operators.upsert import MergeRule
from tallyflow.sinks.table import Table, WriteId
from tallyflow.sources.datasets import SCHEMAS
from tallyflow.storage import staged
from tallyflow.streaming.follow import Feed, with_rocksdb_state_store


def keep_latest_figures(feed: Feed, table: Table) -> StreamingQuery:
    """Upsert each figure's latest revision into `table`. Late revisions older than the stored version are ignored."""
    rule = MergeRule(FIGURE_KEY, version_by=REVISION_ORDER)
    revisions_df = _read_revisions(feed, table.spark)
    valid_df = revisions_df.filter(~any_null(FIGURE_KEY)).select(
        *FIGURE_COLUMNS, "revision_id", "revised_at"
    )
    return feed.start(
        valid_df,
        lambda df, write_id: table.merge(
            latest_per_key(df, FIGURE_KEY, REVISION_ORDER), rule, write_id
        ),
    )


def log_each_revision_once(feed: Feed, log: Table) -> StreamingQuery:
    """Append the revisions that are not already in `log`, deduplicating by `revision_id`.

    Duplicates can arrive at any time, so streaming state would grow without bound. The log already holds every id:
    its files are sorted by id, and only the ids of files near the micro-batch's id ranges are scanned.
    """

    def append_new(batch_df: DataFrame, write_id: WriteId) -> None:
        with staged(batch_df.dropDuplicates(["revision_id"]), "revisions") as new_df:
            if log.exists():
                logged_ids_df = (
                    log.read()
                    .filter(build_id_ranges_filter(new_df, "revision_id"))
                    .select("revision_id")
                )
                # Semi-join the log to the batch's ids first to avoid shuffling it when the batch is small.
                new_df = new_df.join(
                    logged_ids_df.join(new_df, "revision_id", "left_semi"),
                    "revision_id",
                    "left_anti",
                )
            log.append(
                range_partition_and_sort(new_df, ["revision_id"]), write_id=write_id
            )
        log.compact("revision_id")

    return feed.start(_read_revisions(feed, log.spark), append_new)


def count_daily_revisions(feed: Feed, table: Table) -> StreamingQuery:
    """Maintain counts of total and late (over 24 hours) deliveries per revision date and province in `table`."""
    counts_df = (
        _read_revisions(feed, table.spark)
        .filter("revised_at IS NOT NULL")
        .groupBy(col("revised_at").cast("date").alias("revised_on"), "provincia")
        .agg(
            count("*").alias("deliveries"),
            count_if(expr("published_at - revised_at > INTERVAL 24 HOURS")).alias(
                "late_deliveries"
            ),
            F.max("published_at").alias("last_published_at"),
        )
    )
    return feed.merge_updates(
        counts_df, table, MergeRule(("revised_on", "provincia"), null_safe=True)
    )


def watch_sex_totals(feed: Feed, findings: Table) -> StreamingQuery:
    """Track in `findings` the places whose latest stated total differs from their latest counts of men plus women.

    State is bounded at three versions per place, regardless of the number of revisions. Only places updated by a
    micro-batch are revalidated, and their finding is inserted, updated or deleted.
    """

    def get_latest_count(label: str) -> Column:
        return F.max(when(col("sexo") == label, struct(*REVISION_ORDER, "people")))[
            "people"
        ]

    totals_df = (
        _read_revisions(feed, with_rocksdb_state_store(findings.spark))
        .filter(~any_null(PLACE) & col("sexo").isin(*BY_SEX.labels.values()))
        .withColumn("people", parse_count("total"))
        .groupBy(*PLACE)
        .agg(
            *(
                get_latest_count(label).alias(name)
                for name, label in BY_SEX.labels.items()
            )
        )
        .withColumn("difference", expr("stated - men - women"))
    )
    return feed.merge_updates(
        totals_df, findings, MergeRule(PLACE, delete_when="coalesce(difference, 0) = 0")
    )


def _read_revisions(feed: Feed, spark: SparkSession) -> DataFrame:
    return feed.read(spark, "parquet", SCHEMAS["population_revisions"])
