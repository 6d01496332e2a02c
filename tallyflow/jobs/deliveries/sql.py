"""DuckDB reference queries for the file validation and profiling jobs."""

from tallyflow.jobs.sql import ARCHIVE

_EXPECTED_COLUMNS = "['provincia', 'municipio', 'sexo', 'total']"

MISSING_COLUMNS = f"""
WITH {ARCHIVE}, named AS (
    SELECT *, regexp_replace(string_split(file_path, '/')[-1], '[.][^.]*$', '') AS file_id,
        coalesce(array_to_string(
            [c FOR c IN {_EXPECTED_COLUMNS} IF NOT list_contains(string_split(coalesce(header, ''), ';'), c)], ','
        ), '') AS missing_columns
    FROM headers)
SELECT file_path, file_id, missing_columns, count(*) OVER (PARTITION BY file_id) > 1 AS id_clash,
    missing_columns = '' AND NOT id_clash AS passed,
    (SELECT count(*) FROM data_lines d WHERE d.file_no = named.file_no) AS row_count
FROM named"""

SCHEMA_DRIFT = f"""
WITH {ARCHIVE}, listed AS (
    SELECT file_no, file_path, column_name, list_position(names, column_name) AS position,
        list_position({_EXPECTED_COLUMNS}, column_name) AS expected
    FROM headers, unnest(list_distinct(names || {_EXPECTED_COLUMNS})) t(column_name))
SELECT file_path, column_name, position,
    CASE WHEN position IS NULL THEN 'missing' WHEN expected IS NULL THEN 'extra'
         WHEN position <> expected THEN 'moved' ELSE 'same' END AS status,
    count(fields[position]) AS filled_rows
FROM listed LEFT JOIN data_lines USING (file_no) GROUP BY ALL"""

MALFORMED_LINES = f"""
WITH {ARCHIVE}, judged AS (
    SELECT *, len(string_split(regexp_replace(line_text, '"[^"]*"', '', 'g'), ';'))::INT AS found,
        coalesce(len(string_split(header, ';')), 0) AS width,
        CASE WHEN file_path IS NULL THEN 'no_file'
             WHEN trim(line_text, ' ') = '' THEN 'blank'
             WHEN line_text = header THEN 'header_repeat'
             WHEN NOT regexp_full_match(line_text || ';', '(([^;"]*|"([^"]|"")*");)+') THEN 'bad_quotes'
             WHEN found < width THEN 'too_few' WHEN found > width THEN 'too_many' END AS reason
    FROM archive_lines LEFT JOIN headers USING (file_no))
SELECT line_id, file_path, reason, CASE WHEN reason LIKE 'too%' THEN found END AS field_count, line_text
FROM judged WHERE reason IS NOT NULL"""

COLUMN_AUDIT = """
SELECT source, file_year, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_count, max(length(text))::INT AS max_length
FROM (
    SELECT 'population_rows' AS source, * FROM population_rows
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (provincia, municipio, sexo, total))
    UNION ALL
    SELECT 'population_ages', * FROM population_ages
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (provincia, municipio, seccion, sexo, edad, poblacion)))
GROUP BY ALL"""
