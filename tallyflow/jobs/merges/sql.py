"""DuckDB SQL equivalents of the table updates and merge reports."""

from tallyflow.jobs.sql import (
    LATEST_ROWS,
    LATEST_REVISION_ORDER,
    LOAD_METADATA,
    KEY_NOT_NULL,
    deduplicate_sql,
)

_KEY = "provincia, municipio, sexo"


def _upsert_sql(equality_op: str = "=") -> str:
    """Build SQL for an upsert of `source` into the stored table, as a union of unchanged, updated and inserted rows."""
    join_condition = " AND ".join(
        f"t.{name} {equality_op} s.{name}" for name in _KEY.split(", ")
    )
    return f"""
        SELECT t.* FROM stored_population t ANTI JOIN source s ON {join_condition}
        UNION ALL BY NAME SELECT s.* FROM stored_population t JOIN source s ON {join_condition}
        UNION ALL BY NAME SELECT s.* FROM source s ANTI JOIN stored_population t ON {join_condition}"""


TABLE_WITH_APPENDED_YEARS = f"""
SELECT * FROM stored_population
UNION ALL SELECT {_KEY}, total, {LOAD_METADATA} FROM population_rows WHERE sexo <> 'Ambos sexos'"""

TABLE_WITHOUT_NULL_KEYS = f"SELECT * FROM stored_population WHERE {KEY_NOT_NULL}"

TABLE_WITH_MERGED_YEARS = f"""
WITH {LATEST_ROWS}, source AS (
    SELECT {_KEY}, total, {LOAD_METADATA} FROM last_lines
    QUALIFY file_year = max(file_year) OVER (PARTITION BY {_KEY}) OR NOT ({KEY_NOT_NULL}))
{_upsert_sql()}"""

TABLE_WITH_MONTHLY_REVISIONS = f"""
WITH batches AS (
    SELECT *, date_trunc('month', published_at) AS batch FROM population_revisions
    {deduplicate_sql(f"batch, {_KEY}", LATEST_REVISION_ORDER)}
), source AS (
    SELECT {_KEY}, total, 'demography' AS domain, published_at::DATE AS load_date FROM batches
    {deduplicate_sql(_KEY, "batch DESC")})
{_upsert_sql("IS NOT DISTINCT FROM")}"""

LATEST_REVISIONS = (
    f"SELECT * FROM population_revisions {deduplicate_sql(_KEY, LATEST_REVISION_ORDER)}"
)

TABLE_WITH_REMARKS = f"""
WITH source AS (SELECT {_KEY}, total, {LOAD_METADATA}, revised_at, remark FROM ({LATEST_REVISIONS}))
{_upsert_sql()}"""

_AGE_CELL = "file_year, provincia, municipio, seccion, sexo, edad"

TABLE_WITH_CORRECTED_AGES = f"""
WITH batch AS (FROM age_corrections {deduplicate_sql(_AGE_CELL, "correction_id DESC")})
SELECT {_AGE_CELL}, if(correction_id IS NULL, t.poblacion, s.poblacion) AS poblacion,
    if(correction_id IS NULL, DATE '2026-03-01', DATE '2026-03-02') AS load_date
FROM population_ages t FULL JOIN batch s USING ({_AGE_CELL})"""

DROPPED_ROWS = """
WITH compared AS (
    SELECT *, first(row_id) OVER w AS kept_row_id, first(sexo) OVER w AS kept_sexo,
        sexo IS NOT DISTINCT FROM kept_sexo AS same_sex, total IS NOT DISTINCT FROM first(total) OVER w AS same_total
    FROM population_rows WINDOW w AS (PARTITION BY file_year, provincia, municipio ORDER BY row_id DESC))
SELECT file_year, provincia, municipio, kept_row_id, kept_sexo, count(*) AS dropped_rows,
    count(*) FILTER (NOT same_sex) AS dropped_other_sex,
    count(*) FILTER (same_sex AND NOT same_total) AS dropped_conflicts,
    count(*) FILTER (same_sex AND same_total) AS dropped_copies
FROM compared WHERE row_id <> kept_row_id GROUP BY ALL"""

CHANGE_COUNTS = f"""
WITH {LATEST_ROWS}, effects AS (
    SELECT n.row_id, CASE WHEN o.row_id IS NULL THEN 'inserted'
        WHEN o.total IS DISTINCT FROM n.total THEN 'changed' ELSE 'unchanged' END AS effect
    FROM last_lines n ASOF LEFT JOIN last_lines o
    ON n.provincia = o.provincia AND n.municipio = o.municipio AND n.sexo = o.sexo AND n.file_year > o.file_year)
SELECT file_year, count(*) AS rows_read, count(*) FILTER (effect IS NULL) AS discarded,
    count(*) FILTER (effect = 'inserted') AS inserted, count(*) FILTER (effect = 'changed') AS changed,
    count(*) FILTER (effect = 'unchanged') AS unchanged,
    (sum(inserted) OVER (ORDER BY file_year))::BIGINT AS table_rows
FROM population_rows LEFT JOIN effects USING (row_id) GROUP BY file_year"""

KEY_CANDIDATE_COUNTS = " UNION ALL ".join(
    f"""SELECT file_year, '{key}' AS merge_key, count(DISTINCT [{key}]) AS kept, count(*) - kept AS discarded,
        count(DISTINCT [{key}]) FILTER (list_count([{key}]) < len([{key}])) AS never_matching,
        max(lines) AS largest_group
    FROM (SELECT *, count(*) OVER (PARTITION BY file_year, {key}) AS lines FROM population_rows) GROUP BY file_year"""
    for key in ("provincia,municipio", "provincia,municipio,sexo", "municipio,sexo")
)

STALE_KEYS = f"""
SELECT {_KEY}, count(*) AS stored_rows, max(load_date) AS last_load_date,
    (SELECT max(file_year) FROM population_rows r
     WHERE r.provincia = s.provincia AND r.municipio = s.municipio AND r.sexo = s.sexo) AS last_file_year
FROM stored_population s
ANTI JOIN (FROM population_rows QUALIFY file_year = max(file_year) OVER ()) USING ({_KEY})
WHERE {KEY_NOT_NULL} GROUP BY {_KEY}"""
