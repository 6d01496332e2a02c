"""Test every job with an exact result against its reference SQL, on typical and edge-case data."""

import pytest

from tallyflow.jobs.boundaries import changes
from tallyflow.jobs.boundaries import sql as boundaries_sql
from tallyflow.jobs.catalog import JOBS
from tallyflow.jobs.deliveries import profiles, raw_files
from tallyflow.jobs.deliveries import sql as deliveries_sql
from tallyflow.jobs.demography import ages, models, trends
from tallyflow.jobs.demography import sql as demography_sql
from tallyflow.jobs.derive import figures, filters, registers
from tallyflow.jobs.derive import sql as derive_sql
from tallyflow.jobs.exports import declared as exports
from tallyflow.jobs.exports import sql as exports_sql
from tallyflow.jobs.history import folder, timelines
from tallyflow.jobs.history import sql as history_sql
from tallyflow.jobs.loads import checked
from tallyflow.jobs.loads import declared as loads
from tallyflow.jobs.loads import sql as loads_sql
from tallyflow.jobs.merges import reports, stored
from tallyflow.jobs.merges import sql as merges_sql
from tallyflow.jobs.quality import keys, totals, years
from tallyflow.jobs.quality import sql as quality_sql
from tests.comparing import assert_matches_sql, get_query_plan

REFERENCE_SQL = {
    loads.run_and_count: loads_sql.PUBLISHED_ROW_COUNTS,
    checked.checked_load: loads_sql.ROW_STATUSES,
    raw_files.required_columns_check: deliveries_sql.MISSING_COLUMNS,
    raw_files.schema_drift_report: deliveries_sql.SCHEMA_DRIFT,
    raw_files.quarantine_broken_lines: deliveries_sql.MALFORMED_LINES,
    profiles.input_audit: deliveries_sql.COLUMN_AUDIT,
    figures.size_classes: derive_sql.SIZE_CLASSES,
    figures.place_codes: derive_sql.PLACE_CODES,
    figures.comparable_names: derive_sql.NAME_KEYS,
    figures.totals_by_notation: derive_sql.TOTALS_BY_NOTATION,
    figures.age_bounds: derive_sql.AGE_BOUNDS,
    figures.province_shares: derive_sql.PROVINCE_SHARES,
    registers.register_attributes: derive_sql.REGISTER_ATTRIBUTES,
    registers.geography: derive_sql.GEOGRAPHY,
    registers.aliases: derive_sql.ALIASES,
    registers.revision_dates: derive_sql.REVISION_DATES,
    filters.oldest_or_uncounted: derive_sql.OLDEST_OR_UNCOUNTED,
    filters.current_coastal: derive_sql.CURRENT_COASTAL,
    exports.export_by_file: exports_sql.ROWS_BY_FILE,
    exports.export_by_category: exports_sql.ROWS_BY_CATEGORY,
    exports.export_by_format: exports_sql.ROWS_BY_FORMAT,
    stored.append_years: merges_sql.TABLE_WITH_APPENDED_YEARS,
    stored.purge_null_keys: merges_sql.TABLE_WITHOUT_NULL_KEYS,
    stored.merge_years: merges_sql.TABLE_WITH_MERGED_YEARS,
    stored.merge_monthly_revisions: merges_sql.TABLE_WITH_MONTHLY_REVISIONS,
    stored.merge_with_remarks: merges_sql.TABLE_WITH_REMARKS,
    stored.merge_age_corrections: merges_sql.TABLE_WITH_CORRECTED_AGES,
    stored.latest_revisions: merges_sql.LATEST_REVISIONS,
    reports.dropped_rows_report: merges_sql.DROPPED_ROWS,
    reports.change_counts: merges_sql.CHANGE_COUNTS,
    reports.key_candidates: merges_sql.KEY_CANDIDATE_COUNTS,
    reports.stale_keys: merges_sql.STALE_KEYS,
    totals.sex_reconciliation: quality_sql.SEX_PROBLEMS,
    totals.fill_missing_totals: quality_sql.IMPLIED_TOTALS,
    totals.age_reconciliation: quality_sql.AGE_PROBLEMS,
    totals.sections_against_yearly_totals: quality_sql.SECTION_PROBLEMS,
    keys.duplicate_keys: quality_sql.DUPLICATE_KEYS,
    keys.unregistered_places: quality_sql.UNREGISTERED_PLACES,
    keys.match_misspelt_places: quality_sql.NEAREST_LABELS,
    keys.repair_labels: quality_sql.REPAIRED_LINES,
    years.typed_year_changes: quality_sql.TYPED_CHANGES,
    years.change_breakdown: quality_sql.CHANGE_BREAKDOWN,
    years.coverage_gaps: quality_sql.COVERAGE_GAPS,
    years.growth_outliers: quality_sql.GROWTH_OUTLIERS,
    folder.remove_repeated_lines: history_sql.LINE_COUNTS,
    folder.rebuild_table: history_sql.REBUILT_TABLE,
    timelines.validity_periods: history_sql.VALIDITY_PERIODS,
    timelines.population_as_known: history_sql.POPULATION_AS_OF,
    trends.totals_by_level: demography_sql.TOTALS_BY_LEVEL,
    trends.municipal_growth: demography_sql.MUNICIPAL_GROWTH,
    trends.top_movers: demography_sql.TOP_MOVERS,
    trends.depopulation_streaks: demography_sql.DEPOPULATION_STREAKS,
    trends.trend_forecast: demography_sql.TREND_FORECAST,
    ages.age_pyramid: demography_sql.AGE_PYRAMID,
    ages.age_indicators: demography_sql.AGE_INDICATORS,
    ages.balance_age_tables: demography_sql.BALANCED_CELLS,
    ages.cohort_projection: demography_sql.COHORT_PROJECTION,
    changes.successors: boundaries_sql.SUCCESSORS,
    changes.constant_boundary_series: boundaries_sql.AREA_POPULATIONS,
}
APPROXIMATE_JOBS = {
    profiles.file_profile,
    profiles.size_quantiles,
    profiles.review_sample,
    models.age_profile_clusters,
    models.decline_risk,
}


def test_every_job_has_reference_sql_or_is_approximate():
    assert set(JOBS.values()) == REFERENCE_SQL.keys() | APPROXIMATE_JOBS


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_result_matches_reference_sql(spark, data_dir, job):
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df, data_dir, REFERENCE_SQL[job])
    plan = get_query_plan(result_df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]
