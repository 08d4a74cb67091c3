"""Every report with reference SQL matches it on the sf0.01 tables and on the odd-rows copy."""

import os

import pytest

from lfsurvey.plans import landing, persons
from lfsurvey.plans.reference_sql import reference_sql

from .compare import compare, duck

JOBS = {
    "indicators_by_area": persons.indicators_by_area,
    "indicators_national_view": persons.indicators_national_view,
    "indicators_by_area_per_file": persons.indicators_by_area_per_file,
    "poverty_by_area": persons.poverty_by_area,
    "poverty_national": persons.poverty_national,
    "weighted_status_totals": persons.weighted_status_totals,
    "weighted_mean_income": persons.weighted_mean_income,
    "duplicate_person_ids": persons.duplicate_person_ids,
    "period_load_summary": persons.period_load_summary,
    "person_rejects": persons.person_rejects,
    "strict_file_validation": persons.strict_file_validation,
    "load_geo_dictionary": persons.load_geo_dictionary,
    "geo_dictionary_conflicts": persons.geo_dictionary_conflicts,
    "geo_enrich": persons.geo_enrich,
    "unmatched_geo_codes": persons.unmatched_geo_codes,
    "indicators_by_parish": persons.indicators_by_parish,
    "poverty_by_parish": persons.poverty_by_parish,
    "indicators_by_province": persons.indicators_by_province,
    "indicator_input_files": persons.indicator_input_files_plan,
    "harmonize_person_rows": persons.harmonize_person_rows,
    "indicators_national": persons.indicators_national,
    "indicators_by_city": persons.indicators_by_city,
    "batch_indicators_by_area": persons.batch_indicators_by_area,
    "ledger_latest_status": landing.ledger_latest_status,
    "missing_periods": landing.missing_periods,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql = reference_sql()[name]
    problems = compare(JOBS[name](spark, data_dir), duck(data_dir), sql, tol=1e-6)
    assert not problems, problems
