"""Page rules on small pages built here, one per rule branch.

All pages, names, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from hoefslag.operators import html_nodes
from hoefslag.operators.html_nodes import parse_html, parse_pages
from hoefslag.plans import harvest, lookup, pages

BASE = "https://www.paardenbedrijven.example"


def _pages(spark, rows):
    return spark.createDataFrame([(i + 1, url, html) for i, (url, html) in enumerate(rows)],
                                 "page_id long, url string, html string")


def _records(spark, rows):
    out = pages.company_fields(parse_pages(_pages(spark, rows))).collect()
    return {r["url"]: r for r in out}


# --------------------------------------------------------------------------- tokenizer

def test_tokenizer_is_lenient():
    html = ('<html><head><script>var q="</p>";</script><style>p{}</style></head><body>'
            '<p>a &amp; b<!-- Telefoonnummer: 0000 -->c<b>open<footer><P>x</p></footer></body>')
    frags, nodes = parse_html(html)
    assert frags == ["a & b", "c", "open", "x"]
    assert all(n["pos"] == i for i, n in enumerate(nodes))
    assert all(n["end_pos"] >= n["pos"] for n in nodes)
    tags = [n["tag"] for n in nodes if n["kind"] == "element"]
    assert "p" in tags and "script" in tags and "footer" in tags


def test_tokenizer_invariants_on_stored_pages(spark, sf001):
    from hoefslag.sources import tables

    parsed = parse_pages(tables.register_pages(spark, sf001).filter(F.col("html").isNotNull()))
    bad = parsed.select(F.exists("nodes", lambda n: (n["end_pos"] < n["pos"]) | (n["parent"] >= n["pos"])
                                 | (n["end_pos"] >= F.size("nodes"))).alias("bad")).filter("bad").count()
    assert bad == 0


# --------------------------------------------------------------------------- names

def test_name_from_slug_when_heading_is_contact_prompt(spark):
    r = _records(spark, [(f"{BASE}/ruinen/stal_de-4winden", "<h1>Telefonisch contact</h1>")])
    assert r[f"{BASE}/ruinen/stal_de-4winden"]["name"] == "Stal De 4Winden"


def test_name_from_emphasis_when_h1_empty(spark):
    r = _records(spark, [(f"{BASE}/x/y", "<h1> </h1><h2>A</h2><strong>B</strong>")])
    assert r[f"{BASE}/x/y"]["name"] == "B"


def test_name_from_h2_without_h1(spark):
    r = _records(spark, [(f"{BASE}/x/y", "<h2>Stal <i>Zon</i></h2><b>Other</b>")])
    assert r[f"{BASE}/x/y"]["name"] == "StalZon"


# --------------------------------------------------------------------------- addresses

SECTION = ("<div><div><b>Hoofdvestiging X</b></div><div>Dorpsweg 12</div><div>1234 AB Den Ham</div>"
           "<div>Nederland</div></div><h4>Geregistreerde handelsnamen</h4>")


def test_section_address(spark):
    r = _records(spark, [(f"{BASE}/a/b", SECTION)])[f"{BASE}/a/b"]
    assert (r["sec_street"], r["sec_pc6"], r["sec_place"]) == ("Dorpsweg 12", "1234AB", "Den Ham")


def test_section_street_is_heading_when_postcode_follows_it(spark):
    r = _records(spark, [(f"{BASE}/a/b", "<div><b>Hoofdvestiging X</b><div>1234 AB Ruinen</div></div>")])
    r = r[f"{BASE}/a/b"]
    assert (r["sec_street"], r["sec_pc6"], r["sec_place"]) == ("Hoofdvestiging X", "1234AB", "Ruinen")


def test_section_stops_before_next_heading(spark):
    html = ("<div><b>Hoofdvestiging X</b><p>Dorpsweg 12</p><p>Telefoon</p><p>1234 AB Den Ham</p></div>")
    r = _records(spark, [(f"{BASE}/a/b", html)])[f"{BASE}/a/b"]
    assert r["sec_pc6"] is None and r["sec_street"] is None


def test_prose_address(spark):
    html = "<p>Gevestigd op het adres: Dorpsweg 12 a 1234 AB te Den Ham.</p>"
    r = _records(spark, [(f"{BASE}/a/b", html)])[f"{BASE}/a/b"]
    assert (r["prose_street"], r["prose_pc6"], r["prose_place"]) == ("Dorpsweg 12 a", "1234AB", "Den")


def test_prose_address_without_street_keeps_full_stop(spark):
    html = "<p>Gevestigd op het adres: Dorpsweg 12, 1234 AB te Ruinen.</p>"
    r = _records(spark, [(f"{BASE}/a/b", html)])[f"{BASE}/a/b"]
    assert (r["prose_street"], r["prose_pc6"], r["prose_place"]) == (None, "1234AB", "Ruinen.")


def test_prose_street_on_long_text(spark):
    # A long run of words before the postcode: the street match must stay exact.
    words = " ".join(["woord"] * 5000)
    html = f"<p>{words} Dorpsweg 12 1234 AB te Ruinen</p>"
    r = _records(spark, [(f"{BASE}/a/b", html)])[f"{BASE}/a/b"]
    assert r["prose_street"] == f"{words} Dorpsweg 12"


# --------------------------------------------------------------------------- contacts

def test_phone_in_section(spark):
    r = _records(spark, [(f"{BASE}/a/b", "<p>Telefoonnummer 020-1234567</p>")])[f"{BASE}/a/b"]
    assert (r["phone"], r["contact"]) == ("020-1234567", "020-1234567")


def test_mobile_number_falls_back_to_kvk(spark):
    html = "<p>Telefoonnummer 06-12345678</p><p>KvK nummer: 01234567</p><!-- Telefoonnummer 0201234567 -->"
    r = _records(spark, [(f"{BASE}/a/b", html)])[f"{BASE}/a/b"]
    assert (r["phone"], r["kvk"], r["contact"]) == (None, "01234567", "01234567")


# --------------------------------------------------------------------------- directory pages

DETAIL = ("<html><body><h1> Stal Zon </h1><address>Dorpsweg 12<br>\n 1234 AB Den Ham<br>Nederland</address>"
          "<a href='tel:0201234567'> 020 1234567 </a></body></html>")


def test_directory_detail_lines(spark):
    df = spark.createDataFrame([(1, "https://www.stallenwijzer.example/fnrs-bedrijven/stal-zon-1", None, 200,
                                 dt.datetime(2026, 3, 1), DETAIL)],
                               "page_id long, url string, query_postcode string, status_code int, "
                               "fetched_at timestamp, html string")
    r = pages.directory_records(df).collect()[0]
    assert (r["h1_count"], r["name"], r["street"], r["pc6"], r["place"], r["phone"]) == (
        1, "Stal Zon", "Dorpsweg 12", "1234AB", "Ham", "020 1234567")


def test_lookup_statuses(spark):
    site = "https://www.stallenwijzer.example"
    t = dt.datetime(2026, 3, 1)
    rows = [
        (1, f"{site}/fnrs-bedrijven?postcode=1234AB", "1234AB", 200, t,
         "<a href='/fnrs-bedrijven/other-1'>O</a><a href='/fnrs-bedrijven/stal-zon-1'>Z</a>"),
        (2, f"{site}/fnrs-bedrijven/other-1", None, 200, t,
         "<h1>Other</h1><address>Weg 1<br>9999 ZZ Elders</address>"),
        (3, f"{site}/fnrs-bedrijven/stal-zon-1", None, 200, t, DETAIL),
        (4, f"{site}/fnrs-bedrijven?postcode=2000AA", "2000AA", 200, t, "<p>Geen bedrijven gevonden</p>"),
        (5, f"{site}/fnrs-bedrijven?postcode=3000AA", "3000AA", 200, t, "<p>Een resultaat</p>"),
        (6, f"{site}/fnrs-bedrijven?postcode=4000AA", "4000AA", 200, t, "<a href='/fnrs-bedrijven/gone-9'>G</a>"),
        (7, f"{site}/fnrs-bedrijven?postcode=5000AA", "5000 AA", 500, t, None),
    ]
    dirp = spark.createDataFrame(rows, "page_id long, url string, query_postcode string, status_code int, "
                                       "fetched_at timestamp, html string")
    locs = spark.createDataFrame(
        [(1, " 1234 ab "), (2, "2000AA"), (3, "3000AA"), (4, "4000AA"), (5, "5000AA"), (6, None), (7, "1234AB")],
        "location_id long, postcode_laden string")
    out = {r["location_id"]: r for r in lookup.lookup(locs, dirp).collect()}
    assert out[1]["status"] == "mismatch" and out[1]["request"] == "1234 AB"
    assert out[7]["status"] == "mismatch"
    assert out[2]["status"] == "not_found"
    assert out[3]["status"] == "no_link"
    assert (out[4]["status"], out[4]["reason"]) == ("error", "detail_unavailable")
    assert (out[5]["status"], out[5]["reason"]) == ("error", "no_search_page")
    assert 6 not in out


# --------------------------------------------------------------------------- listing blocks and links

def test_block_fields(spark):
    html = "<ul><li><a href='/x'>Stal A</a> Dorpsweg 12, 1234 AB Den Ham 020-1234567</li></ul>"
    out = pages.block_fields(parse_pages(_pages(spark, [(f"{BASE}/x", html)]))).collect()
    li = [r for r in out if r["name"] == "Stal A"][0]
    assert (li["street"], li["pc6"], li["place"], li["phone"]) == ("Stal A Dorpsweg 12", "1234AB", "Den",
                                                                  "020-1234567")


def test_blocks_dedupe_by_key(spark):
    html = "<div class='bedrijf' id='k1'>A</div><article id='k1'>B</article><li>C</li><li>C</li>"
    out = pages.blocks(parse_pages(_pages(spark, [(f"{BASE}/x", html)]))).orderBy("block_no").collect()
    assert [(r["block_no"], r["tag"], r["block_key"]) for r in out] == [(1, "div", "k1"), (2, "li", "C")]


def _crawl(spark, rows):
    """A stored crawl of successful fetches, all at one time."""
    now = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(i + 1, url, now, 200, html) for i, (url, html) in enumerate(rows)],
                                 "page_id long, url string, fetched_at timestamp, status_code int, html string")


def test_place_links_take_nearest_heading(spark, tmp_path):
    html = ("<h2>Prov. Utrecht</h2><a href='/utrecht-1'>U</a><b>Nieuw</b><a href='/x/../nieuw-2'>N</a>"
            f"<a href='{harvest.INDEX_URL}'>self</a><a href='https://elders.example/x'>off</a>"
            "<a href='//cdn.paardenbedrijven.example/logo.png'>logo</a>")
    crawl = _crawl(spark, [(harvest.INDEX_URL, html), (harvest.INDEX_URL + "?pagina=99999999999", html)])
    crawl.write.parquet(f"{tmp_path}/register_pages.parquet")
    out = [(r["link_no"], r["place_url"], r["province"]) for r in
           harvest.place_province_map(spark, str(tmp_path)).orderBy("link_no").collect()]
    assert out == [(1, f"{BASE}/utrecht-1", "utrecht"), (2, f"{BASE}/nieuw-2", None),
                   (5, "https://cdn.paardenbedrijven.example/logo.png", None)]


def test_detail_links_first_occurrence(spark, tmp_path):
    html = ("<a href='/ruinen-1/stal-a'>A</a><a href='/Ruinen-1/Stal-B'>B</a><a href='/ruinen-1/stal-a'>A</a>"
            "<a href='/elders-2/stal-c'>C</a>")
    _crawl(spark, [(harvest.INDEX_URL, "<a href='/ruinen-1'>R</a>"), (f"{BASE}/ruinen-1", html)]) \
        .write.parquet(f"{tmp_path}/register_pages.parquet")
    out = [tuple(r) for r in harvest.detail_links(spark, str(tmp_path)).orderBy("link_no").collect()]
    assert out == [(f"{BASE}/ruinen-1", 1, f"{BASE}/ruinen-1/stal-a"), (f"{BASE}/ruinen-1", 2, f"{BASE}/Ruinen-1/Stal-B")]


def test_harvest_without_index_page_fails(spark, tmp_path):
    _crawl(spark, [(f"{BASE}/ruinen-1", "")]).write.parquet(f"{tmp_path}/register_pages.parquet")
    spark.createDataFrame([("7963AA",)], "postcode_laden string").write.parquet(f"{tmp_path}/locations.parquet")
    with pytest.raises(RuntimeError, match="index page"):
        harvest.harvest_register(spark, str(tmp_path))


def test_text_after_a_marked_section_is_kept():
    assert parse_html("<p>a</p><![x[ y ]]><p>b</p>")[0] == ["a", "b"]


def test_addresses_behind_emoji(spark):
    url = f"{BASE}/ruinen/stal"
    r = _records(spark, [(url, "<p>\U0001F40E\U0001F40E Stal Zon is gevestigd op het adres: Dorpsweg 12, "
                               "7963 AA te Ruinen en omstreken</p>")])[url]
    assert (r["prose_pc6"], r["prose_place"]) == ("7963AA", "Ruinen")
    block = pages.block_fields(parse_pages(_pages(spark, [
        (url, "<article><h2>Stal</h2>\U0001F40E\U0001F40E Dorpsweg 12, 7963 AA Ruinen</article>")]))).collect()[0]
    assert (block["pc6"], block["place"]) == ("7963AA", "Ruinen") and block["street"].endswith("Dorpsweg 12")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_harvest_keys_unique(spark, folder):
    out = harvest.harvest_register(spark, os.path.join(data_root(), folder))
    assert out.count() == out.select("company_url").distinct().count()
    assert out.filter(F.col("postcode").isNull() | (F.col("naam_manege") == "")).count() == 0


def test_detail_page_text_breaks_only_where_a_browser_breaks_it(spark):
    html = ("<h1>Stal\n  Zon</h1><address>Dorpsweg\n 12<br>7963 AA\n Ruinen<br>Nederland</address>"
            "<a href='tel:0'>0522\t 123456</a>")
    row = pages.detail_fields(parse_pages(_pages(spark, [(f"{BASE}/x", html)]))).collect()[0]
    assert (row["name"], row["street"], row["pc6"], row["place"], row["phone"]) == \
        ("Stal Zon", "Dorpsweg 12", "7963AA", "Ruinen", "0522 123456")


def test_pages_are_parsed_a_few_at_a_time():
    texts = ["<p>x</p>" * 10000, None, "", "<p>y</p>" * 50000, "<p>z</p>"] * 3
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(15)), "html": texts})
    parts = list(html_nodes._parts(batch, "html"))
    assert [i for part in parts for i in part["page_id"].to_pylist()] == list(range(15))
    longest = max(len(text or "") for text in texts)
    assert max(sum(len(text or "") for text in part["html"].to_pylist()) for part in parts) <= html_nodes.PART_BYTES + longest
    assert list(html_nodes._parts(batch.slice(0, 0), "html")) == []


def test_pages_of_one_partition_are_shared_out(spark):
    stored = spark.range(0, 400, 1, 1).select(F.col("id").alias("page_id"), F.lit("<p>Manege</p>").alias("html"))
    shares = [r["count"] for r in parse_pages(stored).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 400
    assert max(shares) < 100
