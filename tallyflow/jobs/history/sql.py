"""DuckDB SQL equivalents of the history jobs."""

from tallyflow.jobs.sql import (
    LATEST_REVISION_ORDER,
    RECORDS,
    KEY_NOT_NULL,
    parse_count_sql,
    deduplicate_sql,
)

LINE_COUNTS = """
SELECT load_date, json_text, count(*) AS copies FROM history_records WHERE trim(json_text, ' ') <> '' GROUP BY ALL"""

VALIDITY_PERIODS = f"""
WITH {RECORDS}, daily AS (
    FROM records WHERE {KEY_NOT_NULL} {deduplicate_sql("provincia, municipio, sexo, load_date", "record_id DESC")}
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY provincia, municipio, sexo ORDER BY load_date)
        - row_number() OVER (PARTITION BY provincia, municipio, sexo, total ORDER BY load_date) AS run
    FROM daily)
SELECT provincia, municipio, sexo, total, min(load_date) AS valid_from,
    lead(min(load_date)) OVER (PARTITION BY provincia, municipio, sexo ORDER BY min(load_date)) AS valid_to,
    count(*) AS loads
FROM runs GROUP BY provincia, municipio, sexo, total, run"""

POPULATION_AS_OF = f"""
WITH known AS (
    SELECT last_day(make_date(2025, month, 1)) AS month_end, provincia, {parse_count_sql("total")} AS people
    FROM range(1, 13) t(month) JOIN population_revisions ON published_at::DATE <= last_day(make_date(2025, month, 1))
    WHERE {KEY_NOT_NULL} AND sexo = 'Ambos sexos' {deduplicate_sql("month, provincia, municipio", LATEST_REVISION_ORDER)})
SELECT month_end, provincia, count(*) AS places, coalesce(sum(people), 0)::BIGINT AS people FROM known GROUP BY ALL"""

REBUILT_TABLE = f"""
WITH {RECORDS} SELECT provincia, municipio, sexo, total, domain, load_date FROM records WHERE {KEY_NOT_NULL}
{deduplicate_sql("provincia, municipio, sexo", "load_date DESC, record_id DESC")}"""
