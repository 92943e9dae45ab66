"""Name comparison, postcode recovery, the business list and the refresh of enriched
locations. All rows written here are made up for the tests."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from conftest import assert_same, data_root, rows_of
from hoefslag.plans import master, matching, recovery
from hoefslag.plans.enrich import enrich
from hoefslag.sources import tables
from hoefslag.streaming import refresh
from hoefslag.streaming.upsert import committed, current_table

REGISTER = "seq long, source_file string, postcode string, naam_manege string, straat_en_huisnummer string, " \
           "plaats string, telefoonnummer string"
COMPANY = "url string, name string, pc6 string, street string, place string, phone string, kvk string"
DETAIL = "url string, name string, pc6 string, street string, place string, phone string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (matching.match_known_names, matching.MATCH_KNOWN_NAMES_SQL),
    (recovery.recover_missing_postcodes, recovery.RECOVER_MISSING_POSTCODES_SQL),
], ids=["names", "postcodes"])
def test_matches_duckdb_query(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_most_similar_name_wins(spark):
    register = spark.createDataFrame([
        (1, "f", "1234AB", "Aarde", "", "", ""), (2, "f", "1234 ab", "Stal De Hoef", "", "", ""),
        (3, "f", "1234AB", "hoef, stal (de)", "", "", ""), (4, "f", "1234AB", "Stal", "", "", "")], REGISTER)
    locations = spark.createDataFrame([
        ("1234AB", "DE HOEF stal"), ("1234AB", "Manege"), ("1234AB", " N.V.T. "), ("1234AB", "--"), ("x", "Stal"),
        ("1234AB", "Aarde")], "postcode string, naam string")
    got = {r.naam: (r.reg_seq, r.similarity, r.differs) for r in matching.match_names(locations, register).collect()}
    assert got == {"DE HOEF stal": (2, 1.0, True), "Manege": (None, None, None), "Aarde": (1, 1.0, False)}


def test_pairs_of_names_are_not_shuffled(spark, sf0001, capsys):
    matching.match_known_names(spark, sf0001).explain()
    dealt = re.findall(r"hashpartitioning\((.*)\), ENSURE", capsys.readouterr().out)
    assert dealt and not [keys for keys in dealt if " words#" in keys and "reg_words#" in keys]


def test_business_list_takes_the_first_known_value(spark):
    register = spark.createDataFrame([
        (2, "f", "1234AB", "Stal  A", "Weg 2", "Goes", "0612345678901"), (1, "f", "1234 ab", " stal a ", "n.v.t.", None, "1234567.0"),
        (3, "f", "12345", "Stal B", "", "", "")], REGISTER)
    companies = spark.createDataFrame([
        ("u2", "Stal A", "1234AB", "Weg 4", "Tholen", "1", "7654321"), ("u1", "STAL A", "1234AB", "Weg 3", " ", "2", None),
        ("u3", "N.v.t.", "1234AB", "", "", "", "")], COMPANY)
    details = spark.createDataFrame([("d", "Stal A", "1234AB", "Weg 5", "Yerseke", "3"), ("e", "C", "9999ZZ", None, "", "4")], DETAIL)
    rows = {tuple(r) for r in master.consolidate(register, companies, details).collect()}
    assert rows == {("1234AB", "stal a", " stal a ", "Weg 2", "Goes", "0612345678901", "1234567", 2, 2, 1),
                    ("9999ZZ", "c", "C", None, None, "4", None, 0, 0, 1)}


def test_refresh_rewrites_only_buckets_of_changed_postcodes(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="refresh-")
    locations, old = tables.locations(spark, sf0001), tables.register_rows(spark, sf0001)
    missing = enrich(locations, old).filter("pc6 IS NOT NULL AND reg_name IS NULL AND reg_kvk IS NULL").first().pc6
    new = old.unionByName(spark.createDataFrame([(10**9, "harvest", missing, "Stal Nieuw", "Weg 1", "Goes", "n.v.t.")], REGISTER))
    refresh.store_enriched(locations, old, f"{folder}/table")
    before = committed(spark, f"{folder}/table")
    (change,) = refresh.refresh(spark, f"{folder}/table", old, new, f"{folder}/first").collect()
    n = enrich(locations, old).filter(f"pc6 = '{missing}'")
    assert tuple(change) == (missing, None, "Stal Nieuw", False, 10**9, n.count(), n.select("location_id").distinct().count())
    after = committed(spark, f"{folder}/table")
    assert sum(before[b] != after[b] for b in before) == 1
    want = enrich(locations, new)
    assert rows_of(current_table(spark, f"{folder}/table").select(*want.columns)) == rows_of(want)
    assert refresh.refresh(spark, f"{folder}/table", old, new, f"{folder}/second").count() == 0
    assert committed(spark, f"{folder}/table") == after


def test_page_records_are_stored_before_they_are_consolidated(spark, sf0001, monkeypatch):
    plans, consolidate = [], master.consolidate

    def watched(register, *pages):
        plans.extend(records._jdf.queryExecution().optimizedPlan().toString() for records in pages)
        return consolidate(register, *pages)

    monkeypatch.setattr(master, "consolidate", watched)
    assert master.business_master(spark, sf0001).count()
    assert len(plans) == 2 and not any("nodes" in plan for plan in plans)
