"""DuckDB reference queries for the data quality checks."""

from tallyflow.jobs.sql import (
    AGE_CELLS,
    LATEST_ROWS,
    POPULATIONS,
    CONSECUTIVE_YEARS,
    KEY_NOT_NULL,
    deduplicate_sql,
)

_SEXES = f"""{LATEST_ROWS}, places AS (
    SELECT DISTINCT file_year, provincia, municipio FROM population_rows
    WHERE provincia IS NOT NULL AND municipio IS NOT NULL
), sexes AS (
    SELECT file_year, provincia, municipio, b.people AS stated, m.people AS men, w.people AS women,
        b.row_id AS stated_id, m.row_id AS men_id, w.row_id AS women_id
    FROM places
    LEFT JOIN (FROM last_lines WHERE sexo = 'Ambos sexos') b USING (file_year, provincia, municipio)
    LEFT JOIN (FROM last_lines WHERE sexo = 'Hombres') m USING (file_year, provincia, municipio)
    LEFT JOIN (FROM last_lines WHERE sexo = 'Mujeres') w USING (file_year, provincia, municipio))"""

SEX_PROBLEMS = f"""
WITH {_SEXES}, sizes AS (
    SELECT file_year, provincia, municipio, count(*) AS known_rows FROM population_rows
    WHERE sexo IN ('Ambos sexos', 'Hombres', 'Mujeres') GROUP BY ALL)
SELECT file_year, provincia, municipio, stated, men, women, stated - men - women AS difference,
    CASE WHEN stated_id IS NULL THEN 'missing_total' WHEN men_id IS NULL OR women_id IS NULL THEN 'missing_part'
         WHEN difference IS NULL THEN 'unreadable' WHEN difference <> 0 THEN 'mismatch'
         WHEN known_rows > 3 THEN 'repeated' END AS problem
FROM sexes LEFT JOIN sizes USING (file_year, provincia, municipio) WHERE problem IS NOT NULL"""

IMPLIED_TOTALS = f"""
WITH {_SEXES}
SELECT file_year, provincia, municipio, sexo, CASE WHEN implied >= 0 THEN implied END AS people,
    if(id IS NULL, 'missing', 'unreadable') AS cause
FROM (
    SELECT *, 'Ambos sexos' AS sexo, men + women AS implied, stated_id AS id FROM sexes WHERE stated IS NULL
    UNION ALL SELECT *, 'Hombres', stated - women, men_id FROM sexes WHERE men IS NULL
    UNION ALL SELECT *, 'Mujeres', stated - men, women_id FROM sexes WHERE women IS NULL)
WHERE implied IS NOT NULL"""

AGE_PROBLEMS = f"""
WITH {AGE_CELLS}, sums AS (
    SELECT file_year, provincia, municipio, seccion, sexo, max(people) FILTER (edad = 'Total') AS stated,
        coalesce(sum(people) FILTER (age IS NOT NULL), 0)::BIGINT AS parts_sum,
        (count(people) FILTER (age IS NOT NULL))::INT AS parts_found
    FROM cells GROUP BY ALL)
SELECT *, if(stated IS NULL OR parts_found < 18, 'incomplete', 'mismatch') AS problem FROM sums
WHERE problem = 'incomplete' OR stated <> parts_sum"""

SECTION_PROBLEMS = f"""
WITH {AGE_CELLS}, {LATEST_ROWS}, sums AS (
    SELECT file_year, provincia, municipio, sexo, count(*) AS sections,
        CASE WHEN bool_and(people IS NOT NULL) THEN sum(people)::BIGINT END AS section_sum
    FROM cells WHERE edad = 'Total' GROUP BY ALL)
SELECT sums.*, people AS stated,
    CASE WHEN row_id IS NULL THEN 'no_yearly_row' WHEN people + section_sum IS NULL THEN 'unreadable'
         WHEN people <> section_sum THEN 'mismatch' END AS problem
FROM sums LEFT JOIN last_lines USING (file_year, provincia, municipio, sexo) WHERE problem IS NOT NULL"""

DUPLICATE_KEYS = """
SELECT file_year, provincia, municipio, seccion, sexo, edad, count(*) AS row_count, min(row_id) AS first_row_id,
    max(row_id) AS last_row_id, count(DISTINCT [poblacion]) AS distinct_values, distinct_values > 1 AS conflict
FROM population_ages GROUP BY file_year, provincia, municipio, seccion, sexo, edad HAVING count(*) > 1"""

UNREGISTERED_PLACES = """
SELECT r.provincia, r.municipio,
    CASE WHEN r.provincia IS NULL OR r.municipio IS NULL THEN 'null_key'
         WHEN p.provincia IS NULL THEN 'unknown_province' WHEN m.municipio IS NULL THEN 'unknown_municipality'
         WHEN m.provincia IS DISTINCT FROM r.provincia THEN 'wrong_province' END AS problem,
    count(*) AS row_count, min(file_year) AS first_year, max(file_year) AS last_year
FROM population_rows r
LEFT JOIN provinces p ON p.provincia = r.provincia LEFT JOIN municipalities m ON m.municipio = r.municipio
WHERE problem IS NOT NULL GROUP BY ALL"""

# DuckDB computes edit distance in bytes, so first map each pair's non-ASCII characters to unused ASCII ones.
NEAREST_LABELS = rf"""
WITH unknown AS (
    SELECT DISTINCT provincia, municipio FROM population_rows
    WHERE provincia IS NOT NULL AND municipio IS NOT NULL AND municipio NOT IN (SELECT municipio FROM municipalities)
), pairs AS (
    SELECT u.*, m.municipio AS matched_municipio,
        lower(trim(u.municipio, ' ')) AS a, lower(trim(m.municipio, ' ')) AS b,
        coalesce(array_to_string(list_distinct(regexp_extract_all(a || b, '[^\x00-\x7f]')), ''), '') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow,
        levenshtein(translate(a, wide, narrow), translate(b, wide, narrow))::INT AS distance
    FROM unknown u JOIN municipalities m USING (provincia) WHERE abs(length(a) - length(b)) <= 2
), nearest AS (FROM pairs WHERE distance <= 2 {deduplicate_sql("provincia, municipio", "distance, matched_municipio")})
SELECT provincia, municipio, matched_municipio, distance FROM unknown LEFT JOIN nearest USING (provincia, municipio)"""

REPAIRED_LINES = f"""
SELECT row_id, file_year, provincia, coalesce(matched_municipio, r.municipio) AS municipio,
    coalesce(usual, r.sexo) AS sexo, total, matched_municipio IS NOT NULL OR (usual <> r.sexo) IS TRUE AS repaired
FROM population_rows r LEFT JOIN ({NEAREST_LABELS}) USING (provincia, municipio)
LEFT JOIN (VALUES ('Ambos sexos'), ('Hombres'), ('Mujeres')) s(usual) ON lower(usual) = lower(trim(r.sexo, ' '))"""

TYPED_CHANGES = f"""
WITH {LATEST_ROWS}, keyed AS (FROM last_lines WHERE {KEY_NOT_NULL})
SELECT file_year, provincia, municipio, sexo,
    CASE WHEN a.row_id IS NULL THEN 'added' WHEN b.row_id IS NULL THEN 'removed'
         WHEN a.people + b.people IS NULL THEN 'unreadable' WHEN a.people <> b.people THEN 'changed' END AS change_type,
    a.people AS people_before, b.people AS people_after,
    if(b.row_id IS NULL, 0, b.people) - if(a.row_id IS NULL, 0, a.people) AS difference
FROM (SELECT * REPLACE (file_year + 1 AS file_year) FROM keyed) a
FULL JOIN keyed b USING (file_year, provincia, municipio, sexo)
WHERE change_type IS NOT NULL
    AND file_year IN (SELECT file_year FROM population_rows INTERSECT SELECT file_year + 1 FROM population_rows)"""

CHANGE_BREAKDOWN = f"""
WITH {POPULATIONS}, causes AS (
    SELECT file_year, provincia,
        coalesce(sum(difference) FILTER (change_type = 'changed'), 0)::BIGINT AS changed,
        coalesce(sum(difference) FILTER (change_type = 'added'), 0)::BIGINT AS added,
        coalesce(sum(difference) FILTER (change_type = 'removed'), 0)::BIGINT AS removed
    FROM ({TYPED_CHANGES}) WHERE sexo = 'Ambos sexos' GROUP BY ALL
), moves AS (
    SELECT c.*, coalesce(sum(if(p.file_year = c.file_year, people, -people)), 0)::BIGINT AS people_change
    FROM causes c LEFT JOIN populations p ON p.provincia = c.provincia AND c.file_year - p.file_year IN (0, 1)
    GROUP BY ALL)
SELECT file_year, provincia, people_change, changed, added, removed,
    people_change - changed - added - removed AS unreadable
FROM moves"""

COVERAGE_GAPS = f"""
SELECT provincia, municipio, sexo, a.file_year + 1 AS gap_from, min(b.file_year) - 1 AS gap_to,
    min(b.file_year) - a.file_year - 1 AS missing_years
FROM (SELECT DISTINCT * EXCLUDE (row_id, total) FROM population_rows WHERE {KEY_NOT_NULL}) a
JOIN population_rows b USING (provincia, municipio, sexo) WHERE b.file_year > a.file_year
GROUP BY provincia, municipio, sexo, a.file_year HAVING missing_years > 0"""

GROWTH_OUTLIERS = f"""
WITH {CONSECUTIVE_YEARS}, rates AS (
    SELECT file_year, provincia, municipio, people / people_before - 1 AS growth,
        median(growth) OVER (PARTITION BY file_year, provincia) AS median_growth
    FROM steps WHERE people_before > 0)
SELECT *, median(abs(growth - median_growth)) OVER (PARTITION BY file_year, provincia) AS spread FROM rates
QUALIFY spread > 0 AND abs(growth - median_growth) > 10 * spread"""
