"""Physical plans: no cartesian products, no Python evaluation besides the
page tokenizer, and every window partitioned (the top-k report's ranking runs
after its limit, on at most k rows)."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from hoefslag.plans import clusters, enrich, harvest, lookup, pages, reports

JOBS = [
    enrich.enrich_locations, enrich.backfill_locations, enrich.enrich_and_backfill, enrich.backfill_source_mix,
    enrich.current_locations, enrich.enrich_locations_all_names, enrich.best_register_per_postcode,
    reports.match_rate_by_province, reports.unmatched_postcodes, reports.postcode_conflicts,
    reports.kvk_shared_by_businesses, reports.locations_per_business, reports.pending_lookup_requests,
    reports.register_vs_lookup_agreement, reports.approx_postcode_coverage,
    pages.company_page_records, pages.directory_detail_records, pages.listing_block_fields,
    harvest.harvest_register, lookup.lookup_directory, clusters.business_entity_clusters,
]


def top_level_groups(text: str) -> int:
    """Number of top-level [...] groups in a plan node's argument line."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def window_arguments(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Window\n.*\nArguments: (.*)", plan)


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not re.search(r"\b(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas)\b", plan)
    for args in window_arguments(plan):
        assert top_level_groups(args) == 3, f"window without partition keys: {args}"


def test_unpartitioned_window_is_detected(spark, sf001):
    plan = plan_of(reports.top_postcodes_by_locations(spark, sf001))
    assert [top_level_groups(a) for a in window_arguments(plan)] == [2]


def test_enrichment_prunes_columns(spark, sf001):
    plan = plan_of(reports.match_rate_by_province(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<postcode_laden:string,provincie:string>" in schemas
