"""DuckDB SQL equivalents of the demography jobs."""

from tallyflow.jobs.sql import AGE_CELLS, POPULATIONS, CONSECUTIVE_YEARS

TOTALS_BY_LEVEL = f"""
WITH {POPULATIONS}, placed AS (
    SELECT file_year, coalesce(comunidad, 'unknown') AS comunidad, provincia, people
    FROM populations LEFT JOIN provinces USING (provincia))
SELECT file_year, 'province' AS level, comunidad, provincia, count(*) AS places, sum(people)::BIGINT AS people
FROM placed GROUP BY ALL
UNION ALL SELECT file_year, 'region', comunidad, NULL, count(*), sum(people)::BIGINT FROM placed GROUP BY ALL
UNION ALL SELECT file_year, 'country', NULL, NULL, count(*), sum(people)::BIGINT FROM placed GROUP BY ALL"""

MUNICIPAL_GROWTH = f"""
WITH {POPULATIONS}
SELECT b.*, a.file_year AS previous_year, b.people - a.people AS change,
    pow(b.people / nullif(a.people, 0), 1 / (b.file_year - a.file_year)) AS annual_factor,
    CASE WHEN isfinite(area_km2) AND area_km2 > 0 THEN b.people / area_km2 END AS density
FROM populations b
ASOF LEFT JOIN populations a ON a.provincia = b.provincia AND a.municipio = b.municipio AND b.file_year > a.file_year
LEFT JOIN municipalities m ON m.municipio = b.municipio"""

TOP_MOVERS = f"""
WITH {CONSECUTIVE_YEARS}
SELECT file_year, provincia, if(people > people_before, 'gain', 'loss') AS direction,
    (row_number() OVER (
        PARTITION BY file_year, provincia, direction ORDER BY abs(people - people_before) DESC, municipio
    ))::INT AS position,
    municipio, people - people_before AS change
FROM steps WHERE people <> people_before QUALIFY position <= 5"""

DEPOPULATION_STREAKS = f"""
WITH {CONSECUTIVE_YEARS}, falls AS (
    SELECT *, file_year - rank() OVER (PARTITION BY provincia, municipio ORDER BY file_year) AS run
    FROM steps WHERE people < people_before)
SELECT provincia, municipio, min(file_year) - 1 AS start_year, max(file_year) AS end_year,
    arg_min(people_before, file_year) AS people_start, arg_max(people, file_year) AS people_end
FROM falls GROUP BY provincia, municipio, run HAVING count(*) >= 3"""

TREND_FORECAST = f"""
WITH {POPULATIONS}, fitted AS (
    SELECT provincia, municipio, count(*)::INT AS years_used, regr_slope(people, file_year - 2026) AS rise,
        regr_intercept(people, file_year - 2026) AS level
    FROM populations GROUP BY ALL HAVING count(*) >= 3)
SELECT provincia, municipio, years_used, if(abs(rise) < 1e-9, 0, rise) AS slope,
    if(level < 1e-6, 0, level) AS forecast
FROM fitted"""

AGE_PYRAMID = f"""
WITH {AGE_CELLS}, sums AS (
    SELECT file_year, provincia, edad, sum(if(sexo = 'Hombres', people, 0))::BIGINT AS men,
        sum(if(sexo = 'Mujeres', people, 0))::BIGINT AS women
    FROM cells WHERE sexo IN ('Hombres', 'Mujeres') AND age IS NOT NULL AND people IS NOT NULL GROUP BY ALL)
SELECT *, 100 * men / nullif(women, 0) AS men_per_100_women,
    (men + women) / nullif(sum(men + women) OVER (PARTITION BY file_year, provincia), 0) AS share
FROM sums"""

_PLACE_AGES = f"""{AGE_CELLS}, place_ages AS (
    SELECT file_year, provincia, municipio, age, edad, sum(people)::BIGINT AS people FROM cells
    WHERE sexo = 'Ambos sexos' AND age IS NOT NULL AND people IS NOT NULL GROUP BY ALL)"""

AGE_INDICATORS = f"""
WITH {_PLACE_AGES}, running AS (
    SELECT *, sum(people) OVER (place ORDER BY age) AS reached, sum(people) OVER place AS everyone
    FROM place_ages WINDOW place AS (PARTITION BY file_year, provincia, municipio))
SELECT file_year, provincia, municipio, sum(if(age < 15, people, 0))::BIGINT AS children,
    sum(if(age BETWEEN 15 AND 64, people, 0))::BIGINT AS working, sum(if(age > 64, people, 0))::BIGINT AS seniors,
    (children + seniors) / nullif(working, 0) AS dependency_ratio,
    arg_min(edad, age) FILTER (everyone > 0 AND 2 * reached >= everyone) AS median_group
FROM running GROUP BY file_year, provincia, municipio"""

_SECTION = "file_year, provincia, municipio, seccion"

BALANCED_CELLS = f"""
WITH RECURSIVE {AGE_CELLS}, start AS (
    SELECT {_SECTION}, c.sexo, c.edad, c.people AS original, s.people AS sex_target, a.people AS age_target
    FROM (FROM cells WHERE sexo IN ('Hombres', 'Mujeres') AND age IS NOT NULL) c
    JOIN (SELECT {_SECTION}, sexo, people FROM cells WHERE edad = 'Total') s USING ({_SECTION}, sexo)
    JOIN (SELECT {_SECTION}, edad, people FROM cells WHERE sexo = 'Ambos sexos') a USING ({_SECTION}, edad)
    QUALIFY count(original + sex_target + age_target) OVER (PARTITION BY {_SECTION}) = 36
), fitted AS (
    SELECT *, original::DOUBLE AS balanced, 0 AS half_step FROM start
    UNION ALL
    SELECT * REPLACE (
        coalesce(balanced * if(half_step % 2 = 0, sex_target, age_target) / nullif(
            sum(balanced) OVER (PARTITION BY {_SECTION}, if(half_step % 2 = 0, sexo, edad)), 0), 0) AS balanced,
        half_step + 1 AS half_step)
    FROM fitted WHERE half_step < 40)
SELECT {_SECTION}, sexo, edad, original, balanced FROM fitted WHERE half_step = 40"""

COHORT_PROJECTION = f"""
WITH RECURSIVE {_PLACE_AGES}, complete AS (
    FROM place_ages WHERE file_year IN (2020, 2025) AND people > 0
    QUALIFY count(*) OVER (PARTITION BY provincia, municipio) = 36
), feeds AS (
    SELECT age AS fed, unnest(CASE age WHEN 0 THEN [20, 25, 30, 35, 40] WHEN 85 THEN [80, 85] ELSE [age - 5] END) AS age
    FROM age_groups
), ratios AS (
    SELECT provincia, municipio, age AS fed, people / source AS ratio FROM complete JOIN (
        SELECT provincia, municipio, fed AS age, sum(people) AS source FROM complete JOIN feeds USING (age)
        WHERE file_year = 2020 GROUP BY provincia, municipio, fed) USING (provincia, municipio, age)
    WHERE file_year = 2025
), projected AS (
    SELECT provincia, municipio, file_year AS projected_year, age, people::DOUBLE AS people
    FROM complete WHERE file_year = 2025
    UNION ALL
    SELECT provincia, municipio, projected_year + 5, fed, ratio * sum(people)
    FROM projected JOIN feeds USING (age) JOIN ratios USING (provincia, municipio, fed)
    WHERE projected_year < 2050 GROUP BY provincia, municipio, projected_year, fed, ratio)
SELECT provincia, municipio, projected_year, edad, people FROM projected JOIN age_groups USING (age)
WHERE projected_year > 2025"""
