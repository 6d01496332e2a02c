"""DuckDB SQL equivalents of the load jobs."""

from tallyflow.jobs.sql import KEY_NOT_NULL, parse_count_sql

ROW_STATUSES = f"""
WITH alone AS (
    SELECT *, {parse_count_sql("total")} AS people,
        CASE WHEN NOT ({KEY_NOT_NULL}) THEN 'null_key'
             WHEN sexo NOT IN ('Ambos sexos', 'Hombres', 'Mujeres') THEN 'bad_category'
             WHEN row_id < max(row_id) OVER (PARTITION BY file_year, provincia, municipio, sexo) THEN 'superseded'
             WHEN people IS NULL THEN 'bad_total' END AS fault
    FROM population_rows)
SELECT row_id, file_year, people,
    CASE WHEN fault IS NOT NULL THEN fault
         WHEN count(*) OVER together < 3 THEN 'incomplete'
         WHEN sum(if(sexo = 'Ambos sexos', people, -people)) OVER together <> 0 THEN 'mismatch'
         ELSE 'loaded' END AS status
FROM alone WINDOW together AS (PARTITION BY file_year, provincia, municipio, fault)"""

PUBLISHED_ROW_COUNTS = f"""
WITH totals AS (SELECT *, {parse_count_sql("total")} AS people FROM population_rows WHERE sexo = 'Ambos sexos')
SELECT output, count(*) AS row_count FROM (
    SELECT if(people IS NULL, 'totals_to_clarify', 'totals_by_year') AS output FROM totals
    UNION ALL
    SELECT 'oldest_in_towns' FROM population_ages
    SEMI JOIN (FROM totals WHERE people >= 2000) USING (file_year, municipio)
    WHERE sexo = 'Ambos sexos' AND edad = '85+')
GROUP BY output"""
