"""Spark jobs against reference SQL run in DuckDB over the same landed tables."""

import pytest

from crimepanel import jobs
from crimepanel.functions import cells_sql as C
from crimepanel.operators import audit_sql as A
from crimepanel.operators import enrich_sql as EN
from crimepanel.plans import municipal_sql as S
from crimepanel.plans import state_sql as ST
from crimepanel.plans.state import StatePanelError
from crimepanel.sources import population_sql as PS
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    ("current_workbook_rows", S.CURRENT_WORKBOOK_ROWS_SQL),
    ("rejected_workbook_files", S.REJECTED_WORKBOOK_FILES_SQL),
    ("rollup_yearly", S.ROLLUP_YEARLY_SQL),
    ("monthly_series", S.MONTHLY_SERIES_SQL),
    ("totals_by_measure", S.TOTALS_BY_MEASURE_SQL),
    ("unmapped_indicators", S.UNMAPPED_INDICATORS_SQL),
    ("state_total_coverage", S.STATE_TOTAL_COVERAGE_SQL),
    ("slice_vocabulary", S.SLICE_VOCABULARY_SQL),
    ("ambiguous_municipalities", S.AMBIGUOUS_MUNICIPALITIES_SQL),
    ("filter_panel_by_categories", S.FILTER_PANEL_BY_CATEGORIES_SQL),
    ("filter_panel_by_states", S.FILTER_PANEL_BY_STATES_SQL),
    ("filter_panel_by_years", S.FILTER_PANEL_BY_YEARS_SQL),
    ("filter_panel_by_typologies", S.FILTER_PANEL_BY_TYPOLOGIES_SQL),
    ("filter_panel_by_municipality_names", S.FILTER_PANEL_BY_MUNICIPALITY_NAMES_SQL),
    ("query_municipal_monthly", S.QUERY_MUNICIPAL_MONTHLY_SQL),
    ("select_value", S.SELECT_VALUE_SQL),
    ("panel_manifest", S.PANEL_MANIFEST_SQL),
]


CELL_CASES = [
    ("normalize_key", C.NORMALIZE_KEY_SQL),
    ("clean_counts", C.CLEAN_COUNTS_SQL),
    ("clean_weights", C.CLEAN_WEIGHTS_SQL),
    ("reference_month", C.REFERENCE_MONTH_SQL),
    ("resolve_states", C.RESOLVE_STATES_SQL),
    ("harmonize_typologies", C.HARMONIZE_TYPOLOGIES_SQL),
    ("harmonize_classic", C.HARMONIZE_CLASSIC_SQL),
    ("date_from_month_name", C.DATE_FROM_MONTH_NAME_SQL),
    ("list_typologies", C.LIST_TYPOLOGIES_SQL),
    ("inventory_landed_files", C.INVENTORY_LANDED_FILES_SQL),
    ("validate_landed_files", PS.VALIDATE_LANDED_FILES_SQL),
    ("load_population", PS.LOAD_POPULATION_SQL),
    ("population_for_years", PS.POPULATION_FOR_YEARS_SQL),
    ("state_panel_problems", ST.STATE_PANEL_REJECTED_ROWS_SQL),
    ("split_place_label", EN.SPLIT_PLACE_LABEL_SQL),
    ("build_municipality_registry", EN.BUILD_MUNICIPALITY_REGISTRY_SQL),
    ("add_municipal_rate", EN.ADD_MUNICIPAL_RATE_SQL),
    ("add_municipality_code", EN.ADD_MUNICIPALITY_CODE_SQL),
    ("rank_by_rate", EN.RANK_BY_RATE_SQL),
    ("rollup_to_state", EN.ROLLUP_TO_STATE_SQL),
    ("load_boundaries", EN.LOAD_BOUNDARIES_SQL),
    ("state_population_by_year", EN.STATE_POPULATION_BY_YEAR_SQL),
    ("query_municipal_by_code", EN.QUERY_MUNICIPAL_BY_CODE_SQL),
    ("rollup_yearly_by_file", S.ROLLUP_YEARLY_BY_FILE_SQL),
    ("municipal_population_by_year", EN.MUNICIPAL_POPULATION_BY_YEAR_SQL),
    ("attach_municipal_geometry", EN.ATTACH_MUNICIPAL_GEOMETRY_SQL),
    ("unmatched_lookups", EN.UNMATCHED_LOOKUPS_SQL),
    ("query_municipal_yearly_rated", EN.QUERY_MUNICIPAL_YEARLY_RATED_SQL),
    ("filter_panel_by_municipality_codes", EN.FILTER_PANEL_BY_MUNICIPALITY_CODES_SQL),
    ("audit_municipal_panel", A.AUDIT_MUNICIPAL_PANEL_SQL),
]

STATE_CASES = [
    ("build_state_panel", ST.STATE_PANEL_SQL),
    ("add_state_rate", ST.ADD_STATE_RATE_SQL),
    ("audit_state_panel", A.AUDIT_STATE_PANEL_SQL),
    ("attach_state_geometry", ST.ATTACH_STATE_GEOMETRY_SQL),
    ("query_state_yearly_rated", ST.QUERY_STATE_YEARLY_RATED_SQL),
    ("query_state_monthly", ST.QUERY_STATE_MONTHLY_SQL),
    ("audit_summary", A.AUDIT_SUMMARY_SQL),
    ("top_discrepancies", A.TOP_DISCREPANCIES_SQL),
    ("one_sided_groups", A.ONE_SIDED_GROUPS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CELL_CASES, ids=[c[0] for c in CELL_CASES])
def test_cell_job_matches_sql(spark, data_dir, folder_name, name, sql):
    folder = f"{data_dir}/{folder_name}"
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_municipal_panel_matches_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    assert_same_rows(jobs.build_municipal_panel(spark, folder), folder, S.MUNICIPAL_PANEL_SQL)


def test_manifest_counts_files_that_left_a_year(spark, odd):
    assert_same_rows(jobs.panel_manifest(spark, odd), odd, S.PANEL_MANIFEST_SQL)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)


def test_export_reads_back_identically(spark, sf001):
    assert_same_rows(jobs.export_panel_csv(spark, sf001), sf001, S.MUNICIPAL_PANEL_SQL)


@pytest.mark.parametrize("name,sql", STATE_CASES, ids=[c[0] for c in STATE_CASES])
def test_state_job_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)


def test_state_panel_fails_exactly_when_rows_cannot_be_mapped(spark, odd):
    _, problems = duckdb_rows(odd, ST.STATE_PANEL_PROBLEMS_SQL)
    assert problems, "the odd tables hold unmappable state rows"
    for name, _ in STATE_CASES:
        with pytest.raises(StatePanelError):
            getattr(jobs, name)(spark, odd)
