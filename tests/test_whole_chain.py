"""Loading files, identifying businesses and enriching from pages alone, compared with
plain SQL over the jobs' inputs. Small rows and files are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from conftest import _norm_value, data_root, rows_of
from hoefslag.plans import from_pages, harvest, identify, ingest, lookup, master
from hoefslag.plans import sqlbits as q
from hoefslag.sources import csv_io, tables

_KVK = "CASE WHEN regexp_full_match({0}, '[0-9]{{6,10}}') THEN {0}::BIGINT END"
_PHONE = "nullif(regexp_replace(regexp_replace({0}, '[^0-9+]', '', 'g'), '^(\\+31|0031)', '0'), '')"

IDENTIFIED_SQL = f"""
WITH b AS (SELECT *, {_KVK.format(q.clean_id('kvk'))} AS k, {_PHONE.format('phone')} AS p FROM businesses),
l AS (SELECT *, row_number() OVER () AS row_no, {_KVK.format(q.clean_id('kvk_nummer'))} AS k,
             {_PHONE.format('tel_nummer')} AS p, {q.pc6('postcode_laden')} AS l_pc6,
             CASE WHEN NOT {q.blank('naam_stal')} AND lower({q.utrim('naam_stal')}) <> 'n.v.t.'
                  THEN lower({q.collapse('naam_stal')}) END AS l_name FROM locations),
met AS (
  SELECT row_no, 1 AS rule, b FROM l JOIN b USING (k) UNION ALL SELECT row_no, 2, b FROM l JOIN b USING (p)
  UNION ALL SELECT row_no, 3, b FROM l JOIN b ON pc6 = l_pc6 AND name_key = l_name
  UNION ALL SELECT row_no, 4, b FROM l JOIN b ON pc6 = l_pc6),
one AS (SELECT row_no, rule, any_value(b) AS b FROM met GROUP BY row_no, rule HAVING count(*) = 1
        QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY rule) = 1)
SELECT location_id, loaded_at, postcode_laden, ['kvk', 'phone', 'name', 'postcode'][rule] AS matched_by, b.pc6, b.name, b.street,
       b.place, b.phone, b.kvk, (SELECT count(*) FROM businesses WHERE pc6 = l_pc6) AS n
FROM l LEFT JOIN one USING (row_no)
"""

FROM_PAGES_SQL = f"""
WITH best AS (SELECT * FROM harvested
              QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY naam_manege, company_url) = 1),
found AS (SELECT DISTINCT {q.norm('request')} AS k, f.* EXCLUDE (location_id, request, status) FROM answers f)
SELECT location_id, loaded_at, postcode_laden, {q.pc6('postcode_laden')} AS pc6,
       CASE WHEN {q.blank('naam_manege')} THEN name ELSE naam_manege END,
       CASE WHEN {q.blank('straat_en_huisnummer')} THEN street ELSE straat_en_huisnummer END,
       CASE WHEN {q.blank('best.plaats')} THEN place ELSE best.plaats END,
       CASE WHEN {q.blank('tel_nummer')} THEN phone ELSE tel_nummer END, telefoonnummer
FROM locations l LEFT JOIN best ON postcode = {q.pc6('postcode_laden')} LEFT JOIN found ON k = {q.norm('postcode_laden')}
"""


def sql_rows(sql: str, **views) -> dict:
    from collections import Counter

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, path in views.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm_value(v) for v in r) for r in con.execute(sql).fetchall())


def stored(df) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="chain-"), "table")
    df.write.parquet(path)
    return f"{path}/*.parquet"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identified_businesses(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    businesses = stored(master.business_master(spark, data_dir))
    locations = tables.locations(spark, data_dir)
    # Records that carry the numbers and names of known businesses, in other forms.
    known = spark.read.parquet(os.path.dirname(businesses)).limit(300)
    told = known.selectExpr("concat(' ', lower(pc6)) AS postcode_laden", "upper(name) AS naam_stal",
                            "replace(phone, '06', '+31 6') AS tel_nummer", "concat(ltrim('0', kvk), '.0') AS kvk_nummer",
                            "1L AS location_id", "timestamp'2024-05-01' AS loaded_at")
    locations = locations.unionByName(told, allowMissingColumns=True)
    out = identify.identify(locations, spark.read.parquet(os.path.dirname(businesses)))
    got = rows_of(out.select("location_id", "loaded_at", "postcode_laden", "matched_by", "biz_pc6", *master.FIELDS, "n_at_postcode"))
    assert got == sql_rows(IDENTIFIED_SQL, businesses=businesses, locations=stored(locations))
    assert {r[3] for r in got} >= {"kvk", "phone", "name", "postcode", None}
    narrow = identify.identify(locations, spark.read.parquet(os.path.dirname(businesses)), keep=["location_id", "loaded_at", "postcode_laden"])
    assert rows_of(narrow) == got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enriched_from_pages(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    target = os.path.join(tempfile.mkdtemp(prefix="chain-"), "final")
    got = rows_of(from_pages.enrich_from_pages(spark, data_dir, target))
    assert got == sql_rows(FROM_PAGES_SQL, harvested=stored(harvest.harvest_register(spark, data_dir)),
                           answers=stored(lookup.lookup_directory(spark, data_dir)), locations=f"{data_dir}/locations.parquet")
    assert csv_io.read_csv(spark, target, sep=";").count() == sum(got.values())


def test_no_index_page_is_an_error(spark, sf0001):
    pages = tables.register_pages(spark, sf0001)
    with pytest.raises(Exception, match="index"):
        from_pages.enrich_with_pages(tables.locations(spark, sf0001), pages.filter("url NOT LIKE '%fokken%'"),
                                     tables.directory_pages(spark, sf0001)).count()


def _file(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="chain-"), "file.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_unreadable_records_are_set_aside(spark):
    path = _file('location_id;Postcode;afvoer_datum;gewicht_kg\n01; 1234AB ;2024-02-29;1.5\n2;"a;""b""\nc";2024-02-30;x\n'
                 "3;;;\n4;x\n5;;2024;1e3\nzes;;;2\n7;;;1;2\n")
    target = os.path.join(tempfile.mkdtemp(prefix="chain-"), "locations")
    rows = {tuple(str(v) for v in r[:5]): r.record for r in ingest.load_locations(spark, path, target).collect()}
    assert set(rows) == {
        ("1", " 1234AB ", "2024-02-29", "1.5", "None"), ("2", 'a;"b"\nc', "None", "None", "afvoer_datum"),
        ("3", "None", "None", "None", "None"), ("4", "None", "None", "None", "fields"),
        ("5", "None", "None", "1000.0", "afvoer_datum"), ("None", "None", "None", "2.0", "location_id"),
        ("7", "None", "None", "None", "fields")}
    assert rows["4", "None", "None", "None", "fields"] == "4;x"
    assert '"2024-02-30"' in rows["2", 'a;"b"\nc', "None", "None", "afvoer_datum"]
    assert spark.read.parquet(f"{target}/quarantined=false").count() == 2
    with pytest.raises(ValueError):
        ingest.load_locations(spark, _file("id;plaats\n1;Goes\n"), target + "-2")


def test_postcode_list_with_titles(spark):
    businesses = spark.createDataFrame([("1234AB", "a", "A", None, None, None, None), ("1234AB", "b", "B", None, None, None, None),
                                        ("9999ZZ", "c", "C", None, None, None, None)],
                                       "pc6 string, name_key string, name string, street string, place string, phone string, kvk string")
    path = _file('NL locaties \r\n\r\nDe POSTCODES\r\n1234 ab\r\n"1234AB"\r\n"x,y"\r\npostcode\r\n4321AA\r\n')
    target = os.path.join(tempfile.mkdtemp(prefix="chain-"), "answers")
    got = {tuple(r)[:3] for r in ingest.answer_postcode_list(spark, path, businesses, target).collect()}
    assert got == {("1234AB", 2, "a"), ("1234AB", 2, "b"), ("4321AA", 1, None)}
    assert csv_io.read_csv(spark, target).count() == 3
    with pytest.raises(ValueError):
        ingest.listed_postcodes(spark, _file("1234AB\n"))
