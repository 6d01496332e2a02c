"""Registry of jobs that require only a data directory, keyed by CLI name."""

from tallyflow.jobs.boundaries import changes
from tallyflow.jobs.deliveries import profiles, raw_files
from tallyflow.jobs.demography import ages, models, trends
from tallyflow.jobs.derive import figures, filters, registers
from tallyflow.jobs.exports import declared as exports
from tallyflow.jobs.history import folder, timelines
from tallyflow.jobs.loads import checked
from tallyflow.jobs.loads import declared as loads
from tallyflow.jobs.merges import reports, stored
from tallyflow.jobs.quality import keys, totals, years

JOBS = {
    # Pre-load validation and profiling
    "required_columns_check": raw_files.required_columns_check,
    "schema_drift_report": raw_files.schema_drift_report,
    "csv_malformed_quarantine": raw_files.quarantine_broken_lines,
    "input_audit": profiles.input_audit,
    "approx_file_profile": profiles.file_profile,
    "approx_size_quantiles": profiles.size_quantiles,
    "review_sample": profiles.review_sample,
    # Data quality checks on values and keys
    "strict_sex_reconciliation": totals.sex_reconciliation,
    "fill_missing_totals": totals.fill_missing_totals,
    "age_total_reconciliation": totals.age_reconciliation,
    "ages_against_yearly_totals": totals.sections_against_yearly_totals,
    "duplicate_key_report": keys.duplicate_keys,
    "unregistered_places": keys.unregistered_places,
    "place_name_matching": keys.match_misspelt_places,
    "repair_labels": keys.repair_labels,
    "typed_year_changes": years.typed_year_changes,
    "province_change_breakdown": years.change_breakdown,
    "year_coverage_gaps": years.coverage_gaps,
    "growth_outliers": years.growth_outliers,
    # Derived columns and filters
    "add_fields_chain": figures.size_classes,
    "derive_place_codes": figures.place_codes,
    "normalize_place_names": figures.comparable_names,
    "parse_locale_totals": figures.totals_by_notation,
    "derive_age_bounds": figures.age_bounds,
    "derive_population_shares": figures.province_shares,
    "derive_register_attributes": registers.register_attributes,
    "derive_nested_geography": registers.geography,
    "expand_aliases": registers.aliases,
    "derive_revision_dates": registers.revision_dates,
    "filter_compound_predicate": filters.oldest_or_uncounted,
    "filter_by_subquery": filters.current_coastal,
    # Loads and exports
    "checked_load_with_quarantine": checked.checked_load,
    "any_declared_dataflow": loads.run_and_count,
    "per_file_export": exports.export_by_file,
    "category_split_export": exports.export_by_category,
    "format_conversion": exports.export_by_format,
    # Keyed table writes and merge reports
    "merge_key_candidates": reports.key_candidates,
    "merge_dropped_rows_report": reports.dropped_rows_report,
    "merge_change_counts": reports.change_counts,
    "stale_stored_keys": reports.stale_keys,
    "raw_table_append": stored.append_years,
    "table_overwrite": stored.purge_null_keys,
    "merge_years_into_stored": stored.merge_years,
    "merge_revisions_null_safe": stored.merge_monthly_revisions,
    "merge_schema_evolution": stored.merge_with_remarks,
    "incremental_merge": stored.merge_age_corrections,
    "dedup_latest_revision": stored.latest_revisions,
    # History
    "history_rerun_cleanup": folder.remove_repeated_lines,
    "history_table_rebuild": folder.rebuild_table,
    "history_validity_periods": timelines.validity_periods,
    "population_as_of": timelines.population_as_known,
    # Demography
    "population_totals_by_level": trends.totals_by_level,
    "municipal_growth": trends.municipal_growth,
    "top_movers": trends.top_movers,
    "depopulation_streaks": trends.depopulation_streaks,
    "population_trend_forecast": trends.trend_forecast,
    "municipality_successors": changes.successors,
    "constant_boundary_series": changes.constant_boundary_series,
    "age_pyramid": ages.age_pyramid,
    "age_indicators": ages.age_indicators,
    "age_table_balancing": ages.balance_age_tables,
    "cohort_projection": ages.cohort_projection,
    "age_profile_clusters": models.age_profile_clusters,
    "decline_risk_model": models.decline_risk,
}
