"""Resolve municipality successors and constant-boundary areas from boundary change records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tallyflow.jobs.population import get_place_populations
from tallyflow.operators.graphs import connected_components, follow_links
from tallyflow.operators.latest import latest_per_key
from tallyflow.sources.datasets import read_dataset


def successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each renamed or merged municipality to its current successor, using the latest change on conflict."""
    changes_df = read_dataset(spark, data_dir, "boundary_changes").filter(
        "change_kind IN ('rename', 'merger') AND new_municipio != old_municipio"
    )
    edges_df = latest_per_key(
        changes_df, "old_municipio", ("effective_on", "change_id")
    )
    return follow_links(edges_df, "old_municipio", "new_municipio").selectExpr(
        "node AS old_municipio",
        "end AS current_municipio",
        "int(hops) AS hops",
        "end IS NULL AS in_loop",
    )


def constant_boundary_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly population by constant-boundary area, identified by its minimum municipality label.

    Each area is a connected component of the boundary change graph. Mergers and splits only move population
    within an area, so its totals are comparable across years.
    """
    changes_df = read_dataset(spark, data_dir, "boundary_changes")
    areas_df = connected_components(
        changes_df, "old_municipio", "new_municipio"
    ).withColumnRenamed("node", "municipio")
    return (
        get_place_populations(spark, data_dir)
        .join(areas_df, "municipio", "left")
        .groupBy(coalesce("component", "municipio").alias("area"), "file_year")
        .agg(count("*").alias("places"), F.sum("people").alias("people"))
    )
