"""Enrichment jobs against DuckDB queries stating their results, on sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_root
from hoefslag.plans import enrich

CASES = [
    (enrich.best_register_per_postcode, enrich.BEST_REGISTER_PER_POSTCODE_SQL),
    (enrich.enrich_locations, enrich.ENRICH_LOCATIONS_SQL),
    (enrich.backfill_locations, enrich.BACKFILL_LOCATIONS_SQL),
    (enrich.enrich_and_backfill, enrich.ENRICH_AND_BACKFILL_SQL),
    (enrich.backfill_source_mix, enrich.BACKFILL_SOURCE_MIX_SQL),
    (enrich.clean_locations, enrich.CLEAN_LOCATIONS_SQL),
    (enrich.allowed_postcodes, enrich.ALLOWED_POSTCODES_SQL),
    (enrich.current_locations, enrich.CURRENT_LOCATIONS_SQL),
    (enrich.enrich_locations_all_names, enrich.ENRICH_LOCATIONS_ALL_NAMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_query(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_enrich_keeps_row_count(spark, sf001):
    from hoefslag.sources import tables

    out = enrich.enrich_locations(spark, sf001)
    assert out.count() == tables.locations(spark, sf001).count()
