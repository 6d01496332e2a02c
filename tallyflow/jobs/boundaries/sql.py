"""DuckDB reference queries for the boundary jobs."""

from tallyflow.jobs.sql import POPULATIONS, deduplicate_sql

SUCCESSORS = f"""
WITH RECURSIVE links AS (
    FROM boundary_changes WHERE change_kind IN ('rename', 'merger') AND new_municipio <> old_municipio
    {deduplicate_sql("old_municipio", "effective_on DESC NULLS LAST, change_id DESC")}
), ended AS (
    SELECT old_municipio, new_municipio AS current_municipio, 1 AS hops FROM links
    WHERE new_municipio NOT IN (SELECT old_municipio FROM links)
    UNION ALL
    SELECT l.old_municipio, current_municipio, hops + 1 FROM links l JOIN ended e ON l.new_municipio = e.old_municipio)
SELECT old_municipio, current_municipio, hops, hops IS NULL AS in_loop
FROM links LEFT JOIN ended USING (old_municipio)"""

AREA_POPULATIONS = f"""
WITH RECURSIVE {POPULATIONS}, edges AS (
    SELECT unnest([old_municipio, new_municipio]) AS one, unnest([new_municipio, old_municipio]) AS other
    FROM boundary_changes WHERE new_municipio IS NOT NULL
), reached AS (
    SELECT one AS municipio, one FROM edges UNION SELECT municipio, other FROM reached JOIN edges USING (one)
), areas AS (SELECT municipio, min(one) AS smallest FROM reached GROUP BY municipio)
SELECT coalesce(smallest, municipio) AS area, file_year, count(*) AS places, sum(people)::BIGINT AS people
FROM populations LEFT JOIN areas USING (municipio) GROUP BY ALL"""
