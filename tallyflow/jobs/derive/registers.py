"""Fields derived from the municipality register and the revision feed."""

from pyspark.sql import DataFrame, SparkSession

from tallyflow.functions.json_text import json_object_sql
from tallyflow.operators.expressions import Field, add_fields
from tallyflow.sources.datasets import read_dataset

ATTRIBUTES = (
    Field("attributes", json_object_sql("attributes_json")),
    Field("valid_json", "attributes IS NOT NULL"),
    Field("altitud", "variant_get(attributes, '$.altitud')"),
    Field(
        "altitud",
        "CASE WHEN schema_of_variant(altitud) = 'BIGINT' THEN try_cast(altitud AS INT) END",
    ),
    Field("comarca", "try_variant_get(attributes, '$.comarca.nombre', 'string')"),
    Field("rural", "try_variant_get(attributes, '$.comarca.rural', 'boolean')"),
    Field("postales", "try_variant_get(attributes, '$.postales', 'array<string>')"),
)


def register_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each municipality's JSON attributes into typed columns. A type mismatch affects only that field."""
    df = add_fields(read_dataset(spark, data_dir, "municipalities"), ATTRIBUTES)
    return df.select(
        "municipio", "valid_json", "altitud", "comarca", "rural", "postales"
    )


# Spark orders NaN above infinity, so the upper bound also excludes NaN.
USABLE_AREA = "CASE WHEN area_km2 > 0 AND area_km2 < double('inf') THEN area_km2 END"

GEOGRAPHY = (
    Field("radius_km", f"sqrt({USABLE_AREA} / pi())"),
    Field(
        "grid_cell",
        """CASE WHEN centre.lat BETWEEN -90 AND 90 AND centre.lon BETWEEN -180 AND 180
                THEN named_struct('lat_cell', int(floor(centre.lat * 4)), 'lon_cell', int(floor(centre.lon * 4)))
           END""",
    ),
    Field(
        "problems",
        """map('area', CASE WHEN area_km2 IS NULL THEN 'missing' WHEN radius_km IS NULL THEN 'out_of_range' END,
               'centre', CASE WHEN centre.lat IS NULL OR centre.lon IS NULL THEN 'missing'
                              WHEN grid_cell IS NULL THEN 'out_of_range' END)""",
    ),
    Field(
        "problems", "map_filter(problems, (subject, problem) -> problem IS NOT NULL)"
    ),
)


def geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's equal-area radius and quarter-degree grid cell, with a reason if either is null."""
    df = add_fields(read_dataset(spark, data_dir, "municipalities"), GEOGRAPHY)
    return df.select("municipio", "radius_km", "grid_cell", "problems")


ALIASES = (
    Field(
        "aliases",
        "array_distinct(filter(transform(aliases, name -> trim(name)), name -> name != ''))",
    ),
    Field("alias_count", "size(aliases)"),
    Field(
        "entry",
        "explode(transform(aliases, (name, index) -> named_struct('name', name, 'index', index)))",
    ),
    Field("position", "entry.index + 1"),
    Field("alias", "entry.name"),
)


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each municipality's distinct, non-empty aliases into rows, numbered in register order."""
    df = add_fields(read_dataset(spark, data_dir, "municipalities"), ALIASES)
    return df.select("municipio", "position", "alias", "alias_count")


# Direct subtraction keeps the timestamps timezone-naive; timestampdiff would apply the session time zone.
REVISION_DATES = (
    Field("revised_on", "date(revised_at)"),
    Field("revised_month", "trunc(revised_on, 'month')"),
    Field("revised_week", "trunc(revised_on, 'week')"),
    Field("delay_seconds", "(published_at - revised_at) DIV INTERVAL 1 SECOND"),
    Field("delay_days", "datediff(date(published_at), revised_on)"),
    Field("review_on", "revised_on + INTERVAL 1 MONTH"),
)


def revision_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each revision's month, week, publication delay and review date."""
    df = add_fields(
        read_dataset(spark, data_dir, "population_revisions"), REVISION_DATES
    )
    return df.select(
        "revision_id",
        "revised_month",
        "revised_week",
        "delay_seconds",
        "delay_days",
        "review_on",
    )
