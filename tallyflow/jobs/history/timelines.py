"""Population history queries. Versions are first deduplicated per date, so extra deliveries do not grow the windows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    last_day,
    lead,
    lit,
    make_date,
    max_by,
    month,
    row_number,
    sequence,
    struct,
    when,
)

from tallyflow.functions.names import any_null
from tallyflow.functions.numbers import parse_count
from tallyflow.jobs.history.folder import parse_records
from tallyflow.jobs.population import BOTH_SEXES, FIGURE_KEY, PLACE, REVISION_ORDER
from tallyflow.sources.datasets import read_dataset


def validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each published total was unchanged. `valid_to` is the start of the next period."""
    date_window = Window.partitionBy(*FIGURE_KEY).orderBy("load_date")
    loads_df = (
        parse_records(read_dataset(spark, data_dir, "history_records"))
        .filter(~any_null(FIGURE_KEY))
        .groupBy(*FIGURE_KEY, "load_date")
        .agg(max_by("total", "record_id").alias("total"))
        .withColumns(
            {
                "load_no": row_number().over(date_window),
                "load_count": count("*").over(Window.partitionBy(*FIGURE_KEY)),
                "earlier_total": lag("total").over(date_window),
            }
        )
    )
    next_period_start = coalesce(
        lead("load_no").over(date_window), col("load_count") + 1
    )
    return loads_df.filter(
        "load_no = 1 OR total IS DISTINCT FROM earlier_total"
    ).select(
        *FIGURE_KEY,
        "total",
        col("load_date").alias("valid_from"),
        lead("load_date").over(date_window).alias("valid_to"),
        (next_period_start - col("load_no")).alias("loads"),
    )


def population_as_known(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return each province's place count and population from the revisions published as of each month end in `year`."""
    published_date = col("published_at").cast("date")
    start_month = when(F.year(published_date) < year, 1).otherwise(
        month(published_date)
    )
    month_window = Window.partitionBy(*PLACE).orderBy("known_from")
    return (
        read_dataset(spark, data_dir, "population_revisions")
        .filter(
            (col("sexo") == BOTH_SEXES)
            & ~any_null(PLACE)
            & (F.year(published_date) <= year)
        )
        .groupBy(*PLACE, start_month.alias("known_from"))
        .agg(
            F.max(struct(*REVISION_ORDER, parse_count("total").alias("people"))).alias(
                "newest"
            )
        )
        .withColumns(
            {
                "current": F.max("newest").over(month_window),
                "known_until": lead("known_from", default=13).over(month_window) - 1,
            }
        )
        .select(
            "provincia",
            "current.people",
            explode(sequence("known_from", "known_until")).alias("month"),
        )
        .groupBy(
            last_day(make_date(lit(year), "month", lit(1))).alias("month_end"),
            "provincia",
        )
        .agg(
            count("*").alias("places"),
            coalesce(F.sum("people"), lit(0)).alias("people"),
        )
    )
