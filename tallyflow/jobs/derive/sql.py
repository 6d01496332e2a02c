"""DuckDB SQL equivalents of the derived fields and filters."""

from tallyflow.jobs.sql import parse_count_sql, is_json_object_sql

SIZE_CLASSES = """
WITH stripped AS (SELECT row_id, replace(trim(total, ' '), '.', '') AS total FROM population_rows),
classed AS (
    SELECT *, CASE WHEN regexp_full_match(total, '[0-9]{1,9}') THEN total::BIGINT END AS people,
        CASE WHEN people < 1000 THEN 'small' WHEN people >= 1000 THEN 'large' ELSE 'unknown' END AS size_class
    FROM stripped)
SELECT row_id, total, 'demography/' || size_class AS domain, DATE '2026-03-01' AS load_date, people, size_class
FROM classed"""

PLACE_CODES = """
WITH labels AS (
    SELECT row_id, trim(provincia, ' ') AS p, trim(municipio, ' ') AS m,
        regexp_extract(p, '(?s)^([0-9]+) +(.+)$', ['code', 'name']) AS ps,
        regexp_extract(m, '(?s)^([0-9]+) +(.+)$', ['code', 'name']) AS ms
    FROM population_rows)
SELECT row_id, nullif(ps.code, '') AS province_code, if(province_code IS NULL, p, ps.name) AS province_name,
    nullif(ms.code, '') AS municipality_code, if(municipality_code IS NULL, m, ms.name) AS municipality_name,
    starts_with(municipality_code, province_code) AS code_matches
FROM labels"""

NAME_KEYS = r"""
SELECT row_id, municipio, nullif(trim(regexp_replace(turned, '[^a-zA-Z0-9]+', ' ', 'g'), ' '), '') AS name_key
FROM (
    SELECT *, translate(lower(replace(municipio, chr(160), ' ')), 'áéíóúüñç', 'aeiouunc') AS plain,
        regexp_replace(plain, '[\x{300}-\x{36f}]', '', 'g') AS unmarked,
        rtrim(regexp_replace(unmarked, '^[0-9 ]+', ''), ' ') AS bare,
        regexp_replace(bare, '(?s)^(.*), (el|la|los|las)$', '\2 \1') AS turned
    FROM population_rows)"""

TOTALS_BY_NOTATION = """
SELECT row_id, total,
    CASE WHEN regexp_full_match(total, ' *-?[0-9]{1,12}([.][0-9]{1,3})? *')
        THEN total::DECIMAL(15, 3) END AS plain_value,
    CASE WHEN regexp_full_match(total, ' *-?([0-9]{1,12}|[0-9]{1,3}([.][0-9]{3}){1,3})(,[0-9]{1,3})? *')
        THEN replace(replace(total, '.', ''), ',', '.')::DECIMAL(15, 3) END AS local_value,
    CASE WHEN total IS NULL OR trim(total, ' ') = '' THEN 'missing'
         WHEN plain_value = local_value THEN 'same' WHEN plain_value <> local_value THEN 'ambiguous'
         WHEN plain_value IS NOT NULL THEN 'plain_only' WHEN local_value IS NOT NULL THEN 'local_only'
         ELSE 'unreadable' END AS status
FROM population_rows"""

AGE_BOUNDS = """
WITH labels AS (
    SELECT row_id, lower(trim(edad, ' ')) AS label,
        regexp_extract(label, '^([0-9]{1,3})(?:(?:-| a )([0-9]{1,3})|([+]))?$', ['n', 'm', 'plus']) AS parts,
        nullif(parts['n'], '')::INT AS n, coalesce(nullif(parts['m'], '')::INT, n) AS m
    FROM population_ages)
SELECT row_id, CASE WHEN n <= m THEN n END AS age_from,
    CASE WHEN n <= m AND parts.plus IS DISTINCT FROM '+' THEN m END AS age_to,
    CASE WHEN label = 'total' THEN 'all' WHEN age_from IS NULL THEN 'unknown' WHEN age_from >= 65 THEN 'senior'
         WHEN age_to <= 14 THEN 'child' WHEN age_from >= 15 AND age_to <= 64 THEN 'working'
         ELSE 'mixed' END AS band
FROM labels"""

PROVINCE_SHARES = f"""
SELECT row_id, people, (sum(people) OVER peers)::BIGINT AS province_people,
    people / nullif(province_people, 0) AS share,
    CASE WHEN people IS NOT NULL THEN rank() OVER (peers ORDER BY people DESC NULLS LAST) END::INT AS size_rank
FROM (SELECT *, {parse_count_sql("total")} AS people FROM population_rows)
WINDOW peers AS (PARTITION BY file_year, provincia, sexo)"""

REGISTER_ATTRIBUTES = f"""
SELECT municipio, object IS NOT NULL AS valid_json,
    CASE WHEN json_type(object, '$.altitud') LIKE '%BIGINT' THEN try_cast(object ->> 'altitud' AS INT) END AS altitud,
    object ->> '$.comarca.nombre' AS comarca, (object ->> '$.comarca.rural')::BOOLEAN AS rural,
    from_json(object -> 'postales', '["VARCHAR"]') AS postales
FROM (SELECT *, CASE WHEN {is_json_object_sql("attributes_json")} THEN attributes_json END AS object FROM municipalities)"""

GEOGRAPHY = """
SELECT municipio, CASE WHEN isfinite(area_km2) AND area_km2 > 0 THEN sqrt(area_km2 / pi()) END AS radius_km,
    CASE WHEN abs(centre.lat) <= 90 AND abs(centre.lon) <= 180
        THEN {'lat_cell': floor(centre.lat * 4)::INT, 'lon_cell': floor(centre.lon * 4)::INT} END AS grid_cell,
    map_from_entries(
        if(radius_km IS NULL, [('area', if(area_km2 IS NULL, 'missing', 'out_of_range'))], [])
        || if(grid_cell IS NULL, [('centre', if(centre.lat + centre.lon IS NULL, 'missing', 'out_of_range'))], [])
    ) AS problems
FROM municipalities"""

ALIASES = """
WITH listed AS (
    SELECT municipio, trim(unnest(aliases), ' ') AS alias, generate_subscripts(aliases, 1) AS place
    FROM municipalities)
SELECT municipio, (row_number() OVER (PARTITION BY municipio ORDER BY min(place)))::INT AS position, alias,
    (count(*) OVER (PARTITION BY municipio))::INT AS alias_count
FROM listed WHERE alias <> '' GROUP BY municipio, alias"""

REVISION_DATES = """
SELECT revision_id, date_trunc('month', revised_at)::DATE AS revised_month,
    date_trunc('week', revised_at)::DATE AS revised_week,
    (epoch_us(published_at) - epoch_us(revised_at)) // 1000000 AS delay_seconds,
    (published_at::DATE - revised_at::DATE)::INT AS delay_days,
    (revised_at::DATE + INTERVAL 1 MONTH)::DATE AS review_on
FROM population_revisions"""

OLDEST_OR_UNCOUNTED = """
SELECT * FROM population_ages
WHERE sexo <> 'Ambos sexos' AND (edad = '80-84' OR ends_with(edad, '+') OR poblacion IS NULL)
    AND NOT (seccion = '000001' AND starts_with(provincia, '0'))"""

CURRENT_COASTAL = """
SELECT r.* FROM population_rows r
SEMI JOIN provinces p ON p.provincia = r.provincia AND p.coastal
ANTI JOIN boundary_changes c ON c.old_municipio = r.municipio AND c.change_kind IN ('rename', 'merger')"""
