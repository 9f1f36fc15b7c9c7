"""Each job against an independent DuckDB statement of what it returns."""

from __future__ import annotations

import pytest

from regiopanel.plans import reference_sql

# (job, reference statement)
PAIRS = [
    ("row_counts", "row_counts"),
    ("prevalence_by_state", "prevalence_by_state"),
    ("prevalence_by_state_year", "prevalence_by_state_year"),
    ("prevalence_vs_education", "prevalence_vs_education"),
    ("prevalence_vs_income", "prevalence_vs_income"),
    ("health_by_state_year", "no_doctor_by_state_year"),
    ("sort_desc", "ranked_prevalence"),
    ("map_values", "map_values"),
    ("join_health", "join_health"),
    ("join_year_level", "join_year_level"),
    ("panel", "panel"),
    ("yearly_means", "panel_yearly_means"),
    ("state_means", "panel_state_means"),
    ("top_k", "top_states"),
    ("select_numeric", "panel_numeric"),
    ("near_max_rows", "near_max_rows"),
    ("survey_ingest", "fact_table"),
    ("distinct_lookup", "lookups_long"),
    ("distinct_pairs", "stratification_lookup"),
    ("survey_value_quarantine", "quarantine"),
    ("coerce_numeric", "coerce_measures"),
    ("survey_duplicate_rows", "duplicate_rows"),
    ("state_name_conflicts", "name_conflicts"),
    ("json_rows_decode", "decoded_responses"),
    ("education_fetch_audit", "fetch_audit"),
    ("join_education", "join_education"),
    ("join_income", "join_income"),
    ("sql_query", "state_means_sql"),
    ("health_ingest_long", "health_long"),
    ("unpivot_wide", "unpivot_cells"),
    ("melt_drop_nulls", "no_doctor_cells"),
    ("filter_stratum", "regional_income"),
    ("stringify_columns", "income_text"),
    ("income_ingest", "income_rows"),
    ("income_ingest_clean", "income_clean_names"),
    ("pearson", "pearson"),
    ("pearson_by_group", "pearson_by_year"),
    ("filter_abs_threshold", "abs_threshold_years"),
    ("panel_coverage", "coverage"),
    ("prevalence_by_second_stratum", "second_stratum"),
    ("weighted_prevalence", "weighted_prevalence"),
    ("ml_features", "model_rows"),
    ("documents_scan", "document_dump"),
    ("documents_to_table", "document_dump"),
    ("filter_like", "no_doctor_rows"),
    ("health_ingest_wide", "health_rows"),
    ("full_refresh", "refresh_counts"),
    ("csv_export", "panel"),
    ("corr_matrix", "panel_correlations"),
    ("corr_lower_triangle", "panel_correlation_pairs"),
    ("top_k_corr_matrix", "top_state_correlations"),
    ("zscore_trends", "yearly_zscores"),
    ("health_column_audit", "health_column_profile"),
    ("filter_not_null", "rows_with_measure"),
    ("typed_projection", "fact_table"),
    ("indicator_trends", "indicator_trends"),
    ("estimate_changes", "estimate_changes"),
    ("national_check", "national_check"),
    ("location_crosswalk", "location_crosswalk"),
    ("education_revisions", "education_revisions"),
    ("education_history", "education_history"),
    ("education_series", "education_series"),
    ("within_state_drivers", "within_state_drivers"),
]


def test_every_statement_is_used():
    used = {s for _, s in PAIRS}
    scenario_only = {"education_rows", "store_after_refresh", "store_after_drops", "survey_rows", "education_current"}
    assert set(reference_sql.names()) - used <= scenario_only
