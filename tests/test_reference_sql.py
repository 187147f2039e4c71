"""Each job agrees with its reference SQL on the tiny tables and on the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from arealkit.plans import atoms, blocks, checks, coverage, estimates
from conftest import assert_same_rows

CASES = [
    (atoms.atom_unit_assignment, atoms.ATOM_UNIT_ASSIGNMENT_SQL),
    (atoms.unit_totals, atoms.UNIT_TOTALS_SQL),
    (atoms.share_weights, atoms.SHARE_WEIGHTS_SQL),
    (atoms.unit_race_shares, atoms.UNIT_RACE_SHARES_SQL),
    (atoms.unit_tenure_shares, atoms.UNIT_TENURE_SHARES_SQL),
    (atoms.top_units_by_population, atoms.TOP_UNITS_BY_POPULATION_SQL),
    (atoms.uncovered_population, atoms.UNCOVERED_POPULATION_SQL),
    (atoms.uncovered_cousubs, atoms.UNCOVERED_COUSUBS_SQL),
    (atoms.place_spans, atoms.PLACE_SPANS_SQL),
    (atoms.atom_cousub_consistency, atoms.ATOM_COUSUB_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_job_matches_reference_sql(spark, tiny_dir, odd_dir, job, sql, which):
    d = tiny_dir if which == "tiny" else odd_dir
    assert_same_rows(job(spark, d), sql, d)




COVERAGE_CASES = [
    (coverage.county_rollover, coverage.COUNTY_ROLLOVER_SQL),
    (coverage.cousub_rollover, coverage.COUSUB_ROLLOVER_SQL),
    (coverage.place_rollover, coverage.PLACE_ROLLOVER_SQL),
    (coverage.dropped_records, coverage.DROPPED_RECORDS_SQL),
    (coverage.duplicate_coverage_check, coverage.DUPLICATE_COVERAGE_CHECK_SQL),
    (coverage.unit_name_conflicts, coverage.UNIT_NAME_CONFLICTS_SQL),
    (coverage.unit_geography_long, coverage.UNIT_GEOGRAPHY_LONG_SQL),
    (coverage.units_per_level, coverage.UNITS_PER_LEVEL_SQL),
    (coverage.concat_denominator, coverage.CONCAT_DENOMINATOR_SQL),
    (coverage.rollover_change_summary, coverage.ROLLOVER_CHANGE_SUMMARY_SQL),
    (coverage.coverage_list_clean, coverage.COVERAGE_LIST_CLEAN_SQL),
    (checks.bin_total_check, checks.BIN_TOTAL_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", COVERAGE_CASES, ids=[c[0].__name__ for c in COVERAGE_CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_coverage_job_matches_reference_sql(spark, tiny_dir, odd_dir, job, sql, which):
    d = tiny_dir if which == "tiny" else odd_dir
    assert_same_rows(job(spark, d), sql, d)


ESTIMATE_CASES = [
    (blocks.block_unit_assignment, blocks.BLOCK_UNIT_ASSIGNMENT_SQL),
    (blocks.urban_rural_profile, blocks.URBAN_RURAL_PROFILE_SQL),
    (blocks.unit_block_density, blocks.UNIT_BLOCK_DENSITY_SQL),
    (blocks.unmatched_blocks_report, blocks.UNMATCHED_BLOCKS_REPORT_SQL),
    (blocks.population_compare, blocks.POPULATION_COMPARE_SQL),
    (estimates.header_standardisation, estimates.HEADER_STANDARDISATION_SQL),
    (estimates.column_controls, estimates.COLUMN_CONTROLS_SQL),
    (estimates.seed_estimates, estimates.SEED_ESTIMATES_SQL),
]


@pytest.mark.parametrize("job,sql", ESTIMATE_CASES, ids=[c[0].__name__ for c in ESTIMATE_CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_estimate_job_matches_reference_sql(spark, tiny_dir, odd_dir, job, sql, which):
    d = tiny_dir if which == "tiny" else odd_dir
    assert_same_rows(job(spark, d), sql, d)
