"""The Parquet datasets that the jobs expect in a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

POPULATION_COLUMNS_DDL = "provincia string, municipio string, sexo string, total string"
AGE_COLUMNS_DDL = "provincia string, municipio string, seccion string, sexo string, edad string, poblacion string"

SCHEMAS = {
    # Rows from the yearly files. Within a file, row_id increases in line order.
    "population_rows": f"row_id bigint, file_year int, {POPULATION_COLUMNS_DDL}",
    # Rows from the files broken down by census section and age.
    "population_ages": f"row_id bigint, file_year int, {AGE_COLUMNS_DDL}",
    # A batch of corrections to population_ages. correction_id increases in line order.
    "age_corrections": f"correction_id bigint, file_year int, {AGE_COLUMNS_DDL}",
    # Archived raw text files: file metadata and unparsed lines, excluding headers.
    "archive_files": (
        "file_no bigint, file_path string, file_year int, header_line string, modified_at timestamp_ntz"
    ),
    "archive_lines": "line_id bigint, file_no bigint, line_text string",
    # Data written by previous loads to the keyed table and the JSON history folder.
    "stored_population": f"{POPULATION_COLUMNS_DDL}, domain string, load_date date",
    "history_records": "record_id bigint, load_date date, json_text string",
    # Revisions to the current figures, with at-least-once delivery.
    "population_revisions": (
        f"revision_id bigint, revised_at timestamp_ntz, published_at timestamp_ntz, {POPULATION_COLUMNS_DDL}, remark string"
    ),
    # Reference tables.
    "provinces": "provincia string, comunidad string, coastal boolean",
    "municipalities": (
        "municipio string, provincia string, area_km2 double, centre struct<lat: double, lon: double>,"
        " aliases array<string>, attributes_json string"
    ),
    "boundary_changes": (
        "change_id bigint, old_municipio string, new_municipio string, change_kind string, effective_on date"
    ),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from `data_dir` with an explicit schema to enforce types and skip schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
