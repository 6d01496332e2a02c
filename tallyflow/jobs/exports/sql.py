"""DuckDB SQL queries for the expected output of the export jobs."""

ROWS_BY_FILE = """
SELECT 'poblacion' || file_year AS file_id, provincia, municipio, sexo, total, 'demography' AS domain
FROM population_rows WHERE sexo <> 'Ambos sexos'"""

ROWS_BY_CATEGORY = """
SELECT row_id,
    CASE sexo WHEN 'Ambos sexos' THEN 'both' WHEN 'Hombres' THEN 'men' WHEN 'Mujeres' THEN 'women'
        ELSE 'other' END AS output,
    * EXCLUDE (row_id)
FROM population_rows"""

ROWS_BY_FORMAT = """
SELECT unnest(['json', 'parquet', 'orc']) AS file_format, * FROM population_rows
UNION ALL
SELECT 'csv', row_id, file_year, nullif(provincia, ''), nullif(municipio, ''), nullif(sexo, ''), nullif(total, '')
FROM population_rows"""
