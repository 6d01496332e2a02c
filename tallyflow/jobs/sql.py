"""Shared fragments for the `sql` modules, which define a DuckDB reference query for each job.

The reference queries follow each result's definition literally and are not tuned for performance. The tests
validate the Spark jobs against them.
"""


def parse_count_sql(expr: str) -> str:
    """Return SQL that parses a string as a population count, yielding null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *([0-9]{{1,9}}|[0-9]{{1,3}}([.][0-9]{{3}}){{1,2}}) *')
        THEN replace(trim({expr}, ' '), '.', '')::BIGINT END"""


def deduplicate_sql(partition_by: str, order_by: str) -> str:
    """Return a QUALIFY clause that keeps the first row per key."""
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def is_json_object_sql(expr: str) -> str:
    """Return SQL that checks whether a string is a single valid JSON object."""
    return (
        f"CASE WHEN json_valid({expr}) THEN json_type({expr}) = 'OBJECT' ELSE false END"
    )


def string_field(name: str) -> str:
    """Return SQL that selects a field of the JSON column `object` as `name`, yielding null if it is not a string."""
    return f"CASE WHEN json_type(object, '{name}') = 'VARCHAR' THEN object ->> '{name}' END AS {name}"


def split_fields_sql(line: str) -> str:
    """Return SQL that splits a semicolon-delimited line, strips quotes and converts empty fields to null."""
    return f"""[nullif(if(f[2] = '"', trim(f[2:], '"'), f[2:]), '')
        FOR f IN regexp_extract_all(';' || {line}, ';("[^"]*"?|[^;]*)')]"""


LOAD_METADATA = "'demography' AS domain, DATE '2026-03-01' AS load_date"
LATEST_REVISION_ORDER = "revised_at DESC NULLS LAST, revision_id DESC"
KEY_NOT_NULL = "provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL"

LATEST_ROWS = f"""last_lines AS (
    SELECT *, {parse_count_sql("total")} AS people FROM population_rows
    {deduplicate_sql("file_year, provincia, municipio, sexo", "row_id DESC")})"""

POPULATIONS = f"""{LATEST_ROWS}, populations AS (
    SELECT file_year, provincia, municipio, people FROM last_lines
    WHERE {KEY_NOT_NULL} AND sexo = 'Ambos sexos' AND people IS NOT NULL)"""

CONSECUTIVE_YEARS = f"""{POPULATIONS}, steps AS (
    SELECT b.*, a.people AS people_before FROM populations a JOIN populations b
    ON a.provincia = b.provincia AND a.municipio = b.municipio AND a.file_year = b.file_year - 1)"""

AGE_CELLS = f"""age_groups AS (
    SELECT age, if(age = 85, '85+', age || '-' || (age + 4)) AS edad FROM range(0, 90, 5) t(age)
), last_age_lines AS (
    SELECT *, {parse_count_sql("poblacion")} AS people FROM population_ages
    WHERE {KEY_NOT_NULL} AND seccion IS NOT NULL AND edad IS NOT NULL
    {deduplicate_sql("file_year, provincia, municipio, seccion, sexo, edad", "row_id DESC")}
), cells AS (SELECT * FROM last_age_lines LEFT JOIN age_groups USING (edad))"""

ARCHIVE = f"""headers AS (
    SELECT *, regexp_replace(header_line, '^' || chr(65279), '') AS header,
        coalesce({split_fields_sql("lower(header)")}, []) AS names
    FROM archive_files
), data_lines AS (
    SELECT *, {split_fields_sql("line_text")} AS fields FROM archive_lines WHERE trim(line_text, ' ') <> '')"""

RECORDS = f"""objects AS (
    SELECT *, CASE WHEN {is_json_object_sql("json_text")} THEN json_text END AS object
    FROM history_records WHERE trim(json_text, ' ') <> ''
), records AS (
    SELECT {", ".join(map(string_field, ("provincia", "municipio", "sexo", "total", "domain")))}, load_date,
        CASE WHEN object IS NULL THEN json_text END AS corrupt_text, record_id
    FROM objects)"""
