"""Reports against DuckDB queries stating their results, on sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_root, duck_rows
from hoefslag.plans import reports

CASES = [
    (reports.match_rate_by_province, reports.MATCH_RATE_BY_PROVINCE_SQL),
    (reports.unmatched_postcodes, reports.UNMATCHED_POSTCODES_SQL),
    (reports.postcode_conflicts, reports.POSTCODE_CONFLICTS_SQL),
    (reports.register_duplicates_across_files, reports.REGISTER_DUPLICATES_ACROSS_FILES_SQL),
    (reports.kvk_shared_by_businesses, reports.KVK_SHARED_BY_BUSINESSES_SQL),
    (reports.top_postcodes_by_locations, reports.TOP_POSTCODES_BY_LOCATIONS_SQL),
    (reports.locations_per_business, reports.LOCATIONS_PER_BUSINESS_SQL),
    (reports.postcode_kind_counts, reports.POSTCODE_KIND_COUNTS_SQL),
    (reports.pending_lookup_requests, reports.PENDING_LOOKUP_REQUESTS_SQL),
    (reports.register_vs_lookup_agreement, reports.REGISTER_VS_LOOKUP_AGREEMENT_SQL),
    (reports.match_rate_by_month, reports.MATCH_RATE_BY_MONTH_SQL),
    (reports.late_location_records, reports.LATE_LOCATION_RECORDS_SQL),
    (reports.postcode_changes_in_resends, reports.POSTCODE_CHANGES_IN_RESENDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_query(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_approx_coverage_within_five_percent(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {r["source"]: (r["n_rows"], r["distinct_keys"])
           for r in reports.approx_postcode_coverage(spark, data_dir).collect()}
    _, exact = duck_rows(data_dir, reports.APPROX_POSTCODE_COVERAGE_EXACT_SQL)
    for source, n_rows, distinct in exact:
        assert got[source][0] == n_rows
        assert abs(got[source][1] - distinct) <= 0.05 * distinct
